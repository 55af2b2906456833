"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

The decomposition is the subspace iteration of Halko, Martinsson and Tropp, "Finding structure
with randomness" (SIAM Review 2011). The passage matrix A is never materialised: each task computes
its partition's contribution to A^T A Q, and only those small partial products are summed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltweave.llm.arrays import (
    from_lists,
    matrix_from_lists,
    matrix_to_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from voltweave.llm.words import Vocabulary, Words, iter_text_blocks

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16

_OVERSAMPLING = 8
_BLOCK_SIZE = 512
_LONG_LIST_THRESHOLD = 64


@dataclass(frozen=True)
class TermTexts:
    """Texts encoded as sequences of term ids. Out-of-vocabulary words get the id ``unknown``."""

    offsets: np.ndarray
    terms: np.ndarray
    unknown: int

    @classmethod
    def encode(cls, texts: pa.Array, vocabulary: Vocabulary) -> "TermTexts":
        words = Words.folded(texts)
        oov_id = len(vocabulary)
        terms = np.full(len(words.starts), oov_id, np.min_scalar_type(oov_id))
        positions, term_ids = vocabulary.find(words.hashes())
        terms[positions] = term_ids
        return cls(words.offsets, terms, oov_id)

    @classmethod
    def from_arrow(cls, encoded: pa.Array, oov_id: int) -> "TermTexts":
        texts = [
            np.frombuffer(text, np.min_scalar_type(oov_id))
            for text in encoded.to_pylist()
        ]
        return cls(
            lengths_to_offsets([len(text) for text in texts]),
            np.concatenate(texts),
            oov_id,
        )

    def to_arrow(self) -> pa.Array:
        return pa.array(
            [self[row].tobytes() for row in range(len(self.offsets) - 1)], pa.binary()
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.terms[self.offsets[row] : self.offsets[row + 1]]


@dataclass(frozen=True)
class Passages:
    """Overlapping sliding windows that cover each text in full.

    Each window stores its distinct in-vocabulary ``terms`` and, in ``strangers``, its count of
    out-of-vocabulary words.
    """

    text: np.ndarray
    start: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    strangers: np.ndarray

    @classmethod
    def of(cls, texts: TermTexts) -> "Passages":
        lengths = np.diff(texts.offsets)
        remaining_words = np.maximum(lengths - PASSAGE_WORDS, 0)
        counts = np.where(lengths > 0, 1 - (-remaining_words // PASSAGE_STRIDE), 0)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        starts = PASSAGE_STRIDE * concat_ranges(np.zeros_like(counts), counts)
        padded = np.append(texts.terms, np.zeros(PASSAGE_WORDS, np.int32))
        all_windows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)
        windows = all_windows[texts.offsets[text_indices] + starts]
        in_bounds = np.arange(PASSAGE_WORDS) < (lengths[text_indices] - starts)[:, None]
        oov_counts = np.count_nonzero(in_bounds & (windows == texts.unknown), axis=1)
        windows[~in_bounds] = texts.unknown
        windows.sort(axis=1)
        mask = windows != texts.unknown
        mask[:, 1:] &= windows[:, 1:] != windows[:, :-1]
        return cls(
            text_indices,
            starts,
            lengths_to_offsets(mask.sum(axis=1)),
            windows[mask],
            oov_counts,
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's full TF-IDF vector.

        Out-of-vocabulary words never match, but each adds the mean squared IDF to the squared norm.
        """
        squared_idf = idf**2
        oov_sums = self.strangers * (squared_idf.mean() if len(squared_idf) else 1)
        in_vocab_sums = reduce_lists(np.add, squared_idf[self.terms], self.offsets)
        return np.sqrt(in_vocab_sums + oov_sums, dtype=np.float32)


def _sum_rows(
    matrix: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each index list (a sparse-dense matrix product)."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts, lengths = offsets[order], lengths[order]
    sums = np.zeros((len(order), matrix.shape[1]), matrix.dtype)
    num_long_lists = np.count_nonzero(lengths > _LONG_LIST_THRESHOLD)
    for i in range(num_long_lists):
        sums[i] = matrix.take(indices[starts[i] : starts[i] + lengths[i]], axis=0).sum(
            axis=0
        )
    for step in range(lengths[num_long_lists:].max(initial=0)):
        active = slice(num_long_lists, np.count_nonzero(lengths > step))
        sums[active] += matrix.take(indices[starts[active] + step], axis=0)
    return sums.take(np.argsort(order), axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """``term_vectors`` is an orthonormal basis with a row per term, scaled by the term's IDF."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def spanned_by(cls, basis: np.ndarray, idf: np.ndarray) -> "LatentSpace":
        return cls(idf, (basis * idf[:, None]).astype(np.float32))

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        sums = _sum_rows(self.term_vectors, passages.offsets, passages.terms)
        sums /= passages.norms(self.idf)[:, None]
        return sums

    def add_gram_product(self, passages: Passages, acc: np.ndarray) -> None:
        """Add A^T A Q to ``acc`` in place, where A is the passage matrix and Q is the basis."""
        scaled = self.project(passages)
        scaled /= passages.norms(self.idf)[:, None]
        entries = np.sort(
            passages.terms.astype(np.int64) << 32
            | offsets_to_parent_indices(passages.offsets)
        )
        offsets = run_offsets(entries >> 32)
        terms = entries[offsets[:-1]] >> 32
        acc[terms] += (
            _sum_rows(scaled, offsets, entries & 0xFFFFFFFF) * self.idf[terms, None]
        )


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, values in zip(
            batch["slab"].to_pylist(), matrix_from_lists(batch["values"])
        ):
            sums[block_id] = sums.get(block_id, 0) + values.astype(np.float64)
    if sums:
        yield pa.record_batch({"slab": list(sums), "values": list(sums.values())})


def _sum_over_passages(
    corpus: DataFrame,
    vocab_size: int,
    shape: tuple[int, ...],
    accumulate: Callable[[Passages, np.ndarray], None],
) -> np.ndarray:
    """Accumulate each partition's passages into an array, then sum the arrays block by block."""
    size = int(np.prod(shape))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros((-(-size // _BLOCK_SIZE), _BLOCK_SIZE), np.float32)
        for text_block in iter_text_blocks(batches):
            passages = Passages.of(TermTexts.from_arrow(text_block["text"], vocab_size))
            accumulate(passages, blocks.ravel()[:size].reshape(shape))
        nonzero = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {"slab": nonzero, "values": matrix_to_lists(blocks[nonzero])}
        )

    partials = corpus.select("text").mapInArrow(
        aggregate_partition, "slab long, values array<float>"
    )
    summed = partials.repartition("slab").mapInArrow(
        _sum_blocks, "slab long, values array<double>"
    )
    summed = summed.toArrow()
    total = np.zeros((-(-size // _BLOCK_SIZE), _BLOCK_SIZE))
    total[summed["slab"].to_numpy()] = from_lists(summed["values"])[1].reshape(
        -1, _BLOCK_SIZE
    )
    return total.ravel()[:size].reshape(shape)


def fit_latent_space(
    corpus: DataFrame, queries: TermTexts, rank: int, passes: int
) -> LatentSpace:
    """Compute the top ``rank`` right singular vectors of the combined corpus and query passages.

    ``corpus`` holds encoded texts in its ``text`` column. Query passages get the same total weight
    as corpus passages, so that their rare words are represented in the latent space. Each of the
    ``passes`` scans the corpus once and improves the approximation.
    """
    vocab_size = queries.unknown
    query_passages = Passages.of(queries)

    def add_counts(passages: Passages, counts: np.ndarray) -> None:
        counts[:-1] += np.bincount(passages.terms, minlength=vocab_size)
        counts[-1] += len(passages.text)

    counts = _sum_over_passages(corpus, vocab_size, (vocab_size + 1,), add_counts)
    idf = (1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))).astype(np.float32)
    basis = np.random.default_rng(0).standard_normal(
        (vocab_size, min(rank + _OVERSAMPLING, vocab_size))
    )
    for _ in range(passes):
        space = LatentSpace.spanned_by(basis, idf)
        product = _sum_over_passages(
            corpus, vocab_size, basis.shape, space.add_gram_product
        )
        product *= len(query_passages.text) / max(counts[-1], 1)
        space.add_gram_product(query_passages, product)
        basis = np.linalg.svd(product, full_matrices=False).U
    return LatentSpace.spanned_by(basis[:, :rank], idf)
