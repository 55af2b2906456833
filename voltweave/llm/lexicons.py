"""Lexicon mining: find the words and stems that are predictive of a document class."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import (
    GOLDEN_RATIO_64,
    matrix_to_lists,
    offsets_to_parent_indices,
    reduce_lists,
    run_offsets,
)
from voltweave.llm.minhash import ShingleSets
from voltweave.llm.words import Vocabulary, Words, iter_text_blocks, make_text_udf

STEM_BYTES = (4, 5, 6, 7)
MAX_TERMS = 50_000
# Minimum term reliability for grades 1, 2 and 3.
GRADE_THRESHOLDS = (0.45, 0.6, 0.8)

_SIGNATURE_LENGTH = 16
_MAX_USES_PER_DOCUMENT = 8
_WILSON_Z_SCORE = 2.0


def term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, hashes) for whole words, then for the stems of each length."""
    yield np.arange(len(words.starts)), words.hashes()
    prefixes = words.heads(8)
    lengths = words.ends - words.starts
    for width in STEM_BYTES:
        positions = np.flatnonzero(lengths >= width)
        yield positions, (
            prefixes[positions] & np.uint64(256**width - 1)
        ) * GOLDEN_RATIO_64


@dataclass(frozen=True)
class LexiconMatches:
    """Parallel arrays of matched word positions (``places``), term ids and stem-match flags."""

    places: np.ndarray
    terms: np.ndarray
    by_stem: np.ndarray


@dataclass(frozen=True)
class GradedLexicon:
    vocabulary: Vocabulary
    grades: np.ndarray

    def hits(self, words: Words) -> LexiconMatches:
        matches = []
        for index, (positions, hashes) in enumerate(term_hashes(words)):
            matched, terms = self.vocabulary.find(hashes)
            matches.append((positions[matched], terms, np.full(len(terms), index > 0)))
        return LexiconMatches(*map(np.concatenate, zip(*matches)))


def count_matched_words(words: Words, positions: np.ndarray) -> np.ndarray:
    """Count the matched words in each text, ignoring duplicates in ``positions``."""
    return np.diff(np.searchsorted(np.unique(positions), words.offsets))


def minhash_signature(text_col: str) -> Column:
    """Compute each text's MinHash signature for near-duplicate detection."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(ShingleSets.of(texts, 3).signatures(_SIGNATURE_LENGTH))

    return make_text_udf(compute_signatures, "array<long>")(text_col)


def find_canonical_ids(signatures: DataFrame) -> DataFrame:
    """Return each id (``ticket``) that is the smallest for over half its ``signature`` values."""
    values = signatures.select("ticket", F.explode("signature").alias("value"))
    min_ids = values.groupBy("value").agg(F.min("ticket").alias("ticket"))
    canonical_ids = (
        min_ids.groupBy("ticket").count().filter(2 * F.col("count") > _SIGNATURE_LENGTH)
    )
    return canonical_ids.select("ticket")


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove exact and near-duplicate texts from a materialised sample.

    A text is kept if it has the smallest id for more than half of its MinHash values. Otherwise, a
    heavily duplicated text would make all its words look predictive of its class.
    """
    hashed_df = sample.withColumn("ticket", F.xxhash64("text"))
    canonical_ids = find_canonical_ids(
        hashed_df.withColumn("signature", minhash_signature("text"))
    )
    return hashed_df.dropDuplicates(["ticket"]).join(
        canonical_ids, "ticket", "left_semi"
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's occurrences, both overall and in positive documents.

    Within a document, a repeated word counts once and a stem counts once per distinct word.
    """
    for block in iter_text_blocks(batches):
        words = Words.folded(block["text"]).once_per_text()
        positions, terms = map(np.concatenate, zip(*term_hashes(words)))
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        text_indices = offsets_to_parent_indices(words.offsets)[positions[order]]
        pair_runs = run_offsets(terms, text_indices)
        terms = terms[pair_runs[:-1]]
        counts = np.minimum(np.diff(pair_runs), _MAX_USES_PER_DOCUMENT)
        is_positive = (
            block["positive"].cast(pa.int64()).to_numpy()[text_indices[pair_runs[:-1]]]
        )
        term_runs = run_offsets(terms)
        yield pa.record_batch(
            {
                "term": terms[term_runs[:-1]].view(np.int64),
                "uses": reduce_lists(np.add, counts, term_runs),
                "positives": reduce_lists(np.add, counts * is_positive, term_runs),
            }
        )


def mine_lexicon(labelled_df: DataFrame) -> GradedLexicon:
    """Return up to ``MAX_TERMS`` terms that predict the positive class in (text, positive) rows.

    A term's reliability is the Wilson lower bound on the fraction of its occurrences that are in
    positive documents.
    """
    term_counts = labelled_df.select("text", "positive").mapInArrow(
        _count_terms, "term long, uses long, positives long"
    )
    total = F.sum("uses")
    positives = F.sum("positives")
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * F.sqrt(
        positives * (1 - positives / total) + z_squared / 4
    )
    reliability = (positives + z_squared / 2 - margin) / (total + z_squared)
    top_terms = (
        term_counts.groupBy("term")
        .agg(reliability.alias("reliability"))
        .filter(F.col("reliability") >= GRADE_THRESHOLDS[0])
        .orderBy(F.desc("reliability"), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    hashes = top_terms["term"].to_numpy().view(np.uint64)
    grades = np.searchsorted(
        GRADE_THRESHOLDS, top_terms["reliability"].to_numpy(), "right"
    )
    return GradedLexicon(Vocabulary(hashes), grades[np.argsort(hashes)])
