"""Deduplicate passages across documents using a sparse suffix array.

1. Sample suffixes at minimiser positions, about one word in eighteen (see ``suffixes``).
2. Deduplicate suffixes with identical contexts, which are already known to be repeats.
3. Sort the remaining suffixes that share a prefix (``head``). Compare adjacent suffixes and
   extend their matches in both directions.
4. Fall back to per-window matching for skewed prefixes with too many suffixes for one task.

The result is exact: a word is repeated if and only if it lies in a window of ``min_words`` words
that also occurs in another document. Words and windows are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
    to_lists,
)
from voltweave.llm.joins import (
    join_with_bloom_filter,
    join_skewed_aggregate,
    unique_column_name,
)
from voltweave.llm.suffixes import RetainedSuffixes, extend_matches
from voltweave.llm.words import Words, iter_text_blocks, make_text_udf
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, materialise_result

SUFFIXES_PER_PREFIX = 2_000

_SPANS_TYPE = "array<struct<start:int,end:int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_OUTPUT_TYPES = {
    "n_words": "long",
    "repeated_words": "long",
    "removed_words": "long",
    "repeated_spans": _SPANS_TYPE,
    "removed_spans": _SPANS_TYPE,
    "clean_text": "string",
}


def _select_suffixes(
    block: pa.RecordBatch, min_words: int
) -> tuple[Words, np.ndarray, RetainedSuffixes]:
    """Sample suffixes. Prefixes of a third of a window keep them sparse with few chance matches."""
    words = Words.between_whitespace(block["text"])
    hashes = words.hashes()
    prefix_words = max(min_words // 3, 1)
    return (
        words,
        hashes,
        RetainedSuffixes.of(hashes, words.offsets, min_words, prefix_words),
    )


def _build_suffix_table(texts: DataFrame, min_words: int) -> DataFrame:
    def extract_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, _, suffixes = _select_suffixes(block, min_words)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(suffixes.text),
                    "version": block["version"].take(suffixes.text),
                    "start": (suffixes.start - words.offsets[suffixes.text]).astype(
                        np.int32
                    ),
                    "end": (suffixes.end - words.offsets[suffixes.text]).astype(
                        np.int32
                    ),
                    "head": suffixes.head,
                    "context": suffixes.context,
                }
            )

    schema = "doc_id long, version int, start int, end int, head long, context long"
    return texts.mapInArrow(extract_suffixes, schema)


def _with_context_words(
    texts: DataFrame, candidates: DataFrame, min_words: int
) -> DataFrame:
    """Return the word hashes of each candidate suffix's right and reversed left context."""

    def extract_context(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, hashes, suffixes = _select_suffixes(block, min_words)
            offsets, starts = from_lists(block["starts"])
            text_idx = offsets_to_parent_indices(offsets)
            suffix_idx = np.searchsorted(
                suffixes.start, words.offsets[text_idx] + starts
            )
            positions = suffixes.place[suffix_idx]
            hashes = hashes.view(np.int64)
            right_len = suffixes.end[suffix_idx] - positions
            left_len = positions - suffixes.start[suffix_idx]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(text_idx),
                    "version": block["version"].take(text_idx),
                    "place": (positions - words.offsets[text_idx]).astype(np.int32),
                    "head": suffixes.head[suffix_idx],
                    "crowded": block["crowded"].flatten(),
                    "right": to_lists(
                        lengths_to_offsets(right_len),
                        hashes[concat_ranges(positions, right_len)],
                    ),
                    "left": to_lists(
                        lengths_to_offsets(left_len),
                        hashes[-concat_ranges(1 - positions, left_len)],
                    ),
                }
            )

    candidate_list = F.collect_list(F.struct("start", "crowded")).alias("asked")
    requests = candidates.groupBy("doc_id", "version").agg(candidate_list)
    requests = requests.selectExpr(
        "doc_id", "version", "asked.start AS starts", "asked.crowded"
    )
    return join_with_bloom_filter(
        texts, materialise(requests, "requests"), ["doc_id", "version"]
    ).mapInArrow(
        extract_context,
        "doc_id long, version int, place int, head long, crowded boolean,"
        " right array<long>, left array<long>",
    )


def _find_shared_prefixes(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("head").count().filter("count > 1")


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    """Return the minimum and maximum document ID for each distinct span."""
    return spans.groupBy("head", "context").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )


def _find_duplicate_spans(spans: DataFrame, span_stats: DataFrame) -> DataFrame:
    """Return spans that occur in full in multiple documents. Hot join keys are salted."""
    duplicates = join_lookup(
        spans, span_stats.filter("first != last").drop("head"), "context"
    )
    return duplicates.selectExpr(
        "doc_id", "version", "start", "end", "doc_id != first AS copy"
    )


def _expand_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Explode each suffix's context into one span per window of ``min_words`` words."""
    contexts = suffixes.withColumns(
        {
            "words": F.concat(F.reverse("left"), "right"),
            "origin": F.col("place") - F.size("left"),
        }
    )
    positions = F.sequence(F.lit(1), F.size("words") - min_words + 1)
    window_hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.slice("words", pos, min_words))
    )
    windows = F.posexplode(window_hashes).alias("step", "context")
    start = F.col("origin") + F.col("step")
    return contexts.select("doc_id", "version", "head", "origin", windows).withColumns(
        {"start": start, "end": start + min_words}
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, suffixes_per_head: int
) -> DataFrame:
    """Return a list of (start, end, copy), in word offsets, for each document with repeats."""

    def select_shared_prefix_suffixes() -> DataFrame:
        retained = materialise(_build_suffix_table(texts, min_words), "retained")
        return join_skewed_aggregate(
            retained, _find_shared_prefixes(retained), "head", "left_semi"
        )

    suffixes = materialise_result(
        texts.sparkSession, select_shared_prefix_suffixes, "suffixes"
    )
    contexts = materialise(_aggregate_spans(suffixes), "contexts")
    canonical_docs = contexts.withColumnRenamed("first", "doc_id")
    canonical_suffixes = suffixes.join(canonical_docs, ["doc_id", "head", "context"])
    candidates = join_skewed_aggregate(
        canonical_suffixes, _find_shared_prefixes(contexts), "head"
    )
    candidates = candidates.withColumn("crowded", F.col("count") > suffixes_per_head)
    context_words = materialise(
        _with_context_words(texts, candidates, min_words), "words"
    )
    extended = (
        context_words.filter("NOT crowded")
        .repartition("head")
        .sortWithinPartitions("head", "right")
        .mapInArrow(
            lambda batches: extend_matches(batches, min_words),
            "doc_id long, version int, start int, end int, copy boolean",
        )
    )
    windows = _expand_windows(context_words.filter("crowded"), min_words)
    return (
        extended.union(_find_duplicate_spans(suffixes, contexts))
        .union(_find_duplicate_spans(windows, _aggregate_spans(windows)))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "end", "copy")).alias("stretches"))
    )


def _merge_spans(spans: Iterable[dict]) -> list[list[int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list
) -> tuple[int, list, str]:
    """Return the word count of ``spans``, their code point offsets, and the text without them."""
    bounds = [
        0,
        *(bound for a, b in spans for bound in (starts[a], ends[b - 1])),
        len(text),
    ]
    segments = [text[a:b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]
    offsets = np.cumsum([len(segment) for segment in segments]).tolist()
    return (
        sum(b - a for a, b in spans),
        list(zip(offsets[::2], offsets[1::2])),
        "".join(segments[::2]),
    )


def _build_output_struct(texts: pa.Array, found: pa.Array) -> pa.StructArray:
    words = Words.between_whitespace(texts)
    repeated = [(0, [], None)] * len(texts)
    removed = [(0, [], None)] * len(texts)
    for row, spans in enumerate(found.to_pylist()):
        if spans:
            word_slice = slice(*words.offsets[row : row + 2])
            text_start = words.text_starts[row]
            text = texts[row].as_buffer().to_pybytes()
            bounds = (
                words.starts[word_slice] - text_start,
                words.ends[word_slice] - text_start,
            )
            repeated[row] = _remove_spans(text, *bounds, _merge_spans(spans))
            removed[row] = _remove_spans(
                text, *bounds, _merge_spans(s for s in spans if s["copy"])
            )
    repeated_words, repeated_spans, _ = zip(*repeated)
    removed_words, removed_spans, clean_texts = zip(*removed)
    return to_struct_array(
        n_words=words.counts,
        repeated_words=pa.array(repeated_words),
        removed_words=pa.array(removed_words),
        repeated_spans=pa.array(repeated_spans, _ARROW_SPANS_TYPE),
        removed_spans=pa.array(removed_spans, _ARROW_SPANS_TYPE),
        clean_text=pa.array(clean_texts, texts.type).fill_null(texts),
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    key_col: str = "doc_id",
    text_col: str = "text",
    suffixes_per_head: int = SUFFIXES_PER_PREFIX,
) -> DataFrame:
    """Add columns with each row's repeated passages and its deduplicated text.

    ``repeated_spans`` and ``repeated_words`` cover all windows of ``min_words`` words that also
    occur in a document with a different integer key (``key_col``). ``removed_spans`` and
    ``removed_words`` cover those that occur in a document with a smaller key, which are removed
    from ``clean_text``. Spans are end-exclusive code point offsets. Words are split on ASCII
    whitespace and must match exactly; ``n_words`` is the word count. Existing columns with these
    names are overwritten.

    Texts that are null, empty or shorter than ``min_words`` are unchanged, as are rows with a null
    key. Repeats within a document, or among rows with the same key, are ignored. Texts are not
    truncated, and empty input produces empty output.
    """
    texts = docs.select(F.col(key_col).cast("long"), F.hash(text_col), text_col)
    texts = texts.toDF("doc_id", "version", "text").dropna(subset="doc_id")
    spans = materialise_result(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, min_words, suffixes_per_head),
        "found",
    )
    version_col = unique_column_name(docs, "version")
    spans_col = unique_column_name(docs, "stretches")
    versioned = docs.withColumn(version_col, F.hash(text_col))
    joined = join_with_bloom_filter(
        versioned,
        spans.toDF(key_col, version_col, spans_col),
        [key_col, version_col],
        "left",
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_TYPES.items())
    output = make_text_udf(_build_output_struct, schema)(text_col, spans_col)
    return joined.withColumns({name: output[name] for name in _OUTPUT_TYPES}).drop(
        version_col, spans_col
    )
