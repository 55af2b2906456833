"""Detect benchmark contamination in a corpus: copies, excerpts and paraphrases.

Documents and items are split into overlapping passages and embedded in a shared latent space
(see ``latent``). A passage with high cosine similarity to an item passage is a candidate. Its
surrounding text is aligned with the full item by longest common subsequence and checked for the
answer. Verbatim copies and quotes are found by exact lookup at any similarity (see ``quotes``).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.llm.alignment import longest_common_subsequence
from voltweave.llm.joins import join_with_bloom_filter
from voltweave.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    TermTexts,
    fit_latent_space,
)
from voltweave.llm.quotes import QuoteIndex
from voltweave.llm.words import Vocabulary, Words, iter_text_blocks, make_text_udf
from voltweave.plans.workspace import materialise, materialise_result

_LEAK_SCHEMA = (
    "doc_id long, item_id long, kind string, cosine double, coverage double, answer_found boolean,"
    " first_word long, last_word long"
)
_COSINES_PER_BATCH = 1 << 20

# (cosine similarity, document index, item index, estimated word offset of the item in the document)
_Candidate = tuple[float, int, int, int]


@dataclass(frozen=True)
class LeakPolicy:
    """Thresholds for classifying benchmark leaks. Coverage shares are IDF-weighted.

    - ``copy``: the common subsequence covers at least ``copy_share`` of the item.
    - ``paraphrase``: it covers ``paraphrase_share``, and ``answer_share`` of the answer appears
      nearby in any order. Items without an answer use their last ``closing_words`` words instead.
    - ``excerpt``: the document contains ``excerpt_words`` consecutive words of the item.

    ``min_cosine`` is relative to the cosine between an item passage and its latent projection.
    Items shorter than ``min_item_words`` words are skipped because they would match by chance.
    """

    rank: int = 128
    passes: int = 2
    min_cosine: float = 0.35
    copy_share: float = 0.7
    paraphrase_share: float = 0.45
    answer_share: float = 0.6
    closing_words: int = 5
    excerpt_words: int = 13
    min_item_words: int = 5


def _find_passage_index(
    text_indices: np.ndarray, starts: np.ndarray, text_idx: int, word_pos: int
) -> int:
    """Return the index of a text's last passage that starts at or before ``word_pos``."""
    lo, hi = np.searchsorted(text_indices, (text_idx, text_idx + 1))
    return lo + np.searchsorted(starts[lo:hi], word_pos, "right") - 1


class _LeakSearcher:
    """Searches blocks of encoded documents for a set of benchmark items."""

    def __init__(
        self, items: pa.Table, terms: TermTexts, space: LatentSpace, policy: LeakPolicy
    ):
        self._ids = items["item_id"].to_numpy()
        self._items = terms
        self._space, self._policy = space, policy
        answer_lengths = Words.folded(items["answer"].combine_chunks()).counts
        self._answer_words = np.where(
            answer_lengths > 0, answer_lengths, policy.closing_words
        )
        passages = Passages.of(terms)
        has_min_length = np.diff(terms.offsets)[passages.text] >= policy.min_item_words
        embeddings = space.project(passages)[has_min_length]
        self._targets = (
            embeddings / np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-12)
        ).T
        self._item_of = passages.text[has_min_length]
        self._start_of = passages.start[has_min_length]
        self._quote_index = QuoteIndex(
            terms, policy.excerpt_words, policy.min_item_words
        )

    def _candidates(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[_Candidate]:
        """Yield a candidate for each passage pair with similarity of at least ``min_cosine``."""
        batch_size = max(_COSINES_PER_BATCH // max(len(self._item_of), 1), 1)
        for offset in range(0, len(embeddings), batch_size):
            cosines = embeddings[offset : offset + batch_size] @ self._targets
            hits = np.flatnonzero(cosines >= self._policy.min_cosine)
            for row, target in zip(*np.unravel_index(hits, cosines.shape)):
                item_start = passages.start[offset + row] - self._start_of[target]
                yield cosines[row, target], passages.text[offset + row], self._item_of[
                    target
                ], item_start

    def _quotes(
        self, docs: TermTexts, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[_Candidate]:
        """Yield a candidate for each item that a document quotes, regardless of similarity."""
        for doc, item, doc_pos, item_pos in self._quote_index.find(docs):
            row = _find_passage_index(passages.text, passages.start, doc, doc_pos)
            target = _find_passage_index(self._item_of, self._start_of, item, item_pos)
            yield embeddings[row] @ self._targets[
                :, target
            ], doc, item, doc_pos - item_pos

    def _check(
        self, doc_terms: np.ndarray, item: int, item_start: int, is_quote: bool
    ) -> dict | None:
        policy = self._policy
        item_terms = self._items[item]
        padding = PASSAGE_WORDS + len(item_terms) // 4
        window_start = max(item_start - padding, 0)
        window = doc_terms[
            window_start : item_start + len(item_terms) + padding
        ].tolist()
        window_terms = set(window)
        weights = self._space.idf[item_terms].astype(np.float64)
        in_window = np.array([term in window_terms for term in item_terms.tolist()])
        has_min_overlap = (
            weights[in_window].sum() >= policy.paraphrase_share * weights.sum()
        )
        if not has_min_overlap and not is_quote:
            return None
        item_positions, window_positions = np.array(
            longest_common_subsequence(item_terms.tolist(), window)
        ).T
        coverage = weights[item_positions].sum() / weights.sum()
        answer_span = slice(-self._answer_words[item], None)
        answer_found = (
            np.average(in_window[answer_span], weights=weights[answer_span])
            >= policy.answer_share
        )
        if coverage >= policy.copy_share:
            kind = "copy"
        elif coverage >= policy.paraphrase_share and answer_found:
            kind = "paraphrase"
        elif is_quote:
            kind = "excerpt"
        else:
            return None
        return {
            "kind": kind,
            "coverage": coverage,
            "answer_found": answer_found,
            "first_word": window_start + window_positions[0],
            "last_word": window_start + window_positions[-1],
        }

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the first confirmed leak for each document-item pair.

        Candidates are checked in descending order of similarity, followed by exact quotes.
        """
        for block in iter_text_blocks(batches):
            docs = TermTexts.from_arrow(block["text"], self._items.unknown)
            doc_ids, leaks = block["doc_id"].to_numpy(), {}
            passages = Passages.of(docs)
            embeddings = self._space.project(passages)
            ranked = sorted(self._candidates(passages, embeddings), reverse=True)
            for is_quote, candidates in (
                (False, ranked),
                (True, self._quotes(docs, passages, embeddings)),
            ):
                for cosine, doc, item, item_start in candidates:
                    if (doc, item) in leaks:
                        continue
                    if leak := self._check(docs[doc], item, item_start, is_quote):
                        ids = {"doc_id": doc_ids[doc], "item_id": self._ids[item]}
                        leaks[doc, item] = {**ids, "cosine": float(cosine), **leak}
            if leaks:
                column_order = [column.split()[0] for column in _LEAK_SCHEMA.split(",")]
                yield pa.RecordBatch.from_pylist(list(leaks.values())).select(
                    column_order
                )


def _search_benchmark_chunk(
    texts: DataFrame, items: pa.Table, policy: LeakPolicy
) -> DataFrame:
    """Find leaks of one benchmark chunk. Only its words can match, so they form the vocabulary."""
    item_texts = items["text"].combine_chunks()
    vocabulary = Vocabulary(Words.folded(item_texts).hashes())
    terms = TermTexts.encode(item_texts, vocabulary)
    encode = make_text_udf(
        lambda block: TermTexts.encode(block, vocabulary).to_arrow(), "binary"
    )

    def encode_and_search() -> DataFrame:
        corpus = materialise(texts.withColumn("text", encode("text")), "encoded")
        space = fit_latent_space(corpus, terms, policy.rank, policy.passes)
        return corpus.mapInArrow(
            _LeakSearcher(items, terms, space, policy).search, _LEAK_SCHEMA
        )

    return materialise_result(texts.sparkSession, encode_and_search, "leaks")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    policy: LeakPolicy = LeakPolicy(),
    key: str = "doc_id",
    text: str = "text",
    answer: str | None = None,
    bytes_per_part: int = 1 << 20,
) -> DataFrame:
    """Return one row per document (integer ``key``) and benchmark ``item_id`` that it leaks.

    The other columns are the ``kind`` of leak, the candidate's ``cosine``, the item ``coverage``,
    ``answer_found``, and the ``first_word`` and ``last_word`` of the match. An item consists of
    its ``text`` followed by the ``answer`` column, if given. Case and punctuation are ignored,
    and documents are read in full without a shuffle. The benchmark is processed in chunks of
    about ``bytes_per_part`` to limit the data sent to each task.

    Null or empty texts never match, and rows with a null id are dropped. Duplicate rows in either
    input yield only the best match. Either table may be empty.
    """
    texts = docs.select(F.col(key).cast("long"), text).toDF("doc_id", "text").dropna()
    answers = (F.col(answer) if answer else F.lit(None)).cast("string")
    full_text = F.concat_ws(" ", "text", answers)
    items = benchmark.select(F.col("item_id").cast("long"), full_text, answers)
    items = items.toDF("item_id", "text", "answer").dropna(subset="item_id")
    num_chunks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bytes_per_part
    )
    chunks = (
        items.filter(F.pmod(F.xxhash64("item_id"), num_chunks) == n)
        for n in range(num_chunks)
    )
    chunk_leaks = (
        _search_benchmark_chunk(texts, chunk.toArrow().sort_by("item_id"), policy)
        for chunk in chunks
    )
    leaks = reduce(lambda acc, df: acc.union(df), chunk_leaks)
    details = F.struct(
        "coverage", "cosine", "kind", "answer_found", "first_word", "last_word"
    )
    best_matches = leaks.groupBy("doc_id", "item_id").agg(F.max(details).alias("best"))
    return best_matches.select("doc_id", "item_id", "best.*").select(leaks.columns)


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    policy: LeakPolicy = LeakPolicy(),
    key: str = "doc_id",
    text: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Drop documents that leak a benchmark item and return the remaining rows unchanged."""
    contaminated_ids = (
        find_leaks(docs, benchmark, policy, key, text, answer)
        .select("doc_id")
        .distinct()
    )
    return join_with_bloom_filter(
        docs, materialise(contaminated_ids.toDF(key), "leaking"), [key], "left_anti"
    )
