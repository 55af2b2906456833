"""Task-local sparse suffix array operations: suffix sampling and match extension.

For each window of ``min_words`` words, only the suffix at the minimiser is retained: the start of
the n-gram of ``prefix_words`` words with the lowest hash (Roberts et al., Bioinformatics 2004;
Grabowski and Raniszewski, SPIRE 2015). Identical windows have the same minimiser, so every repeat
of at least ``min_words`` words contains a retained suffix at the same offset in all occurrences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from voltweave.llm.arrays import (
    from_lists,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from voltweave.llm.words import PhraseHasher

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class RetainedSuffixes:
    """Sampled suffixes, identified by their word position (``place``) within a block.

    Each represents the windows that share its minimiser, which span ``start`` to ``end``. ``head``
    is the hash of the suffix's prefix, and ``context`` is the hash of the full span.
    """

    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    head: np.ndarray
    context: np.ndarray

    @classmethod
    def of(
        cls,
        word_hashes: np.ndarray,
        offsets: np.ndarray,
        min_words: int,
        prefix_words: int,
    ) -> "RetainedSuffixes":
        hasher = PhraseHasher(word_hashes)
        prefix_starts = np.arange(max(len(word_hashes) - prefix_words + 1, 0))
        prefix_hashes = hasher(prefix_starts, prefix_starts + prefix_words)
        sort_keys = prefix_hashes & ~_POSITION_MASK | prefix_starts.view(np.uint64)
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - min_words + 1, 0)
        )
        minimisers = (
            _sliding_minimum(sort_keys, min_words - prefix_words + 1)[window_starts]
            & _POSITION_MASK
        )
        runs = run_offsets(minimisers)
        positions = minimisers[runs[:-1]].view(np.int64)
        start = window_starts[runs[:-1]]
        end = window_starts[runs[1:] - 1] + min_words
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        hashes = (
            prefix_hashes[positions].view(np.int64),
            hasher(start, end).view(np.int64),
        )
        return cls(text_idx, positions, start, end, *hashes)


def _pad_sequences(sequences: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word sequences as rows of a zero-padded matrix, along with their original lengths."""
    offsets, values = from_lists(sequences)
    matrix = np.zeros((len(sequences), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix.view(np.uint64), np.diff(offsets)


def _extend_sorted_matches(
    suffixes: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans around sorted suffixes.

    The longest common prefix (LCP) of adjacent suffixes gives their match length to the right.
    Suffixes with an LCP of at least ``min_words - n`` words form an interval of the array. Within
    an interval, each set of suffixes that also match for ``n`` words to the left is a repeat.
    """
    right, right_length = _pad_sequences(suffixes["right"], min_words)
    left, left_length = _pad_sequences(suffixes["left"], min_words)
    padded_lcp = np.cumprod(right[1:] == right[:-1], axis=1).sum(axis=1)
    lcp = np.append(0, np.minimum(padded_lcp, right_length[1:]))
    doc_ids = suffixes["doc_id"].to_numpy()
    positions = suffixes["place"].to_numpy()
    shared_mask, copy_mask = np.zeros((2, len(suffixes), min_words), bool)
    left_hash = np.zeros(len(suffixes), np.uint64)
    for n_left in range(left_length.max() + 1):
        interval_ids = np.cumsum(lcp < min_words - n_left)
        rows = np.flatnonzero(
            (left_length >= n_left) & (right_length >= min_words - n_left)
        )
        rows = rows[np.lexsort((left_hash[rows], interval_ids[rows]))]
        group_offsets = run_offsets(left_hash[rows], interval_ids[rows])
        min_doc_ids, max_doc_ids = (
            ufunc.reduceat(doc_ids[rows], group_offsets[:-1])[
                offsets_to_parent_indices(group_offsets)
            ]
            for ufunc in (np.minimum, np.maximum)
        )
        shared_mask[rows, n_left] = min_doc_ids != max_doc_ids
        copy_mask[rows, n_left] = min_doc_ids != doc_ids[rows]
        left_hash = mix64(left_hash + left[:, n_left])
    for is_copy, window_mask in ((False, shared_mask & ~copy_mask), (True, copy_mask)):
        rows = np.flatnonzero(window_mask.any(axis=1))
        min_left = window_mask[rows].argmax(axis=1)
        max_left = min_words - 1 - window_mask[rows, ::-1].argmax(axis=1)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "version": suffixes["version"].take(rows),
                "start": (positions[rows] - max_left).astype(np.int32),
                "end": (positions[rows] - min_left + min_words).astype(np.int32),
                "copy": np.full(len(rows), is_copy),
            }
        )


def extend_matches(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans from a sorted partition, buffering prefix groups across batches."""
    pending = []
    for batch in batches:
        suffixes = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(suffixes["head"].to_numpy())[-2]
        pending = [suffixes[last_group_start:]]
        if last_group_start:
            yield from _extend_sorted_matches(suffixes[:last_group_start], min_words)
    for suffixes in pending:
        yield from _extend_sorted_matches(suffixes, min_words)
