"""Shingle sets, MinHash signatures, and posting-list merging within a single task."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from voltweave.llm.arrays import (
    from_lists,
    matrix_from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    mix64,
)
from voltweave.llm.words import PhraseHasher, Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``percent``%.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few signature
    collisions to become a candidate. The probability is lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.min_collisions
        ):
            raise ValueError(
                "shingles need a word, and a low percentage needs more coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """Return the match threshold: the ``miss_rate`` quantile of a binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


@dataclass(frozen=True)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = Words.between_whitespace(texts, lower_ascii=True)
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        hashes = PhraseHasher(words.hashes())(
            starts, starts + np.repeat(widths, counts)
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        unique_indices = run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
        return cls(np.searchsorted(unique_indices, offsets), hashes[unique_indices])

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        hash_variants = (self.values, mix64(self.values))
        halves = [
            reduce_lists(np.add, hashes, self.offsets) for hashes in hash_variants
        ]
        return pa.array(
            [pair.tobytes() for pair in np.column_stack(halves)], pa.binary()
        )

    def signatures(self, coordinates: int) -> np.ndarray:
        """Return a MinHash signature per set, with one hash per (coordinate, minimum) pair."""
        multipliers = mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        non_empty = np.flatnonzero(np.diff(self.offsets))
        starts = self.offsets[non_empty]
        minima = np.zeros((len(self.offsets) - 1, coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            minima[non_empty, coordinate] = np.minimum.reduceat(
                self.values * multiplier, starts
            )
        return mix64(minima + multipliers).view(np.int64)


class _SetComparer:
    """Exact Jaccard similarity checks between the sets of one tile.

    Each set is encoded as a delta from the shingles present in most of the tile's sets. The
    symmetric difference of two sets equals that of their deltas, and only delta entries shared by
    several sets can cancel out. Near duplicates have few such entries.
    """

    def __init__(self, offsets: np.ndarray, values: np.ndarray):
        self._sizes = np.diff(offsets)
        set_ids = offsets_to_parent_indices(offsets)
        num_sets = len(self._sizes)
        _, shingle_ids, doc_freqs = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_majority = 2 * doc_freqs > num_sets
        in_majority = is_majority[shingle_ids]
        absent = np.ones((num_sets, is_majority.sum()), bool)
        absent[
            set_ids[in_majority], (np.cumsum(is_majority) - 1)[shingle_ids[in_majority]]
        ] = False
        absent_rows, absent_cols = np.nonzero(absent)
        set_ids = np.concatenate((set_ids[~in_majority], absent_rows))
        deltas = np.concatenate(
            (shingle_ids[~in_majority], np.flatnonzero(is_majority)[absent_cols])
        )
        self._departure_counts = np.bincount(set_ids, minlength=num_sets)
        is_shared = np.minimum(doc_freqs, num_sets - doc_freqs)[deltas] > 1
        self._shared = deltas[is_shared][np.argsort(set_ids[is_shared], kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(set_ids[is_shared], minlength=num_sets)
        )
        self._marks = np.zeros(len(doc_freqs), np.int32)

    def similar(self, doc: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        doc_deltas = self._shared[self._offsets[doc] : self._offsets[doc + 1]]
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        self._marks[doc_deltas] = 1
        matches = self._marks[
            self._shared[concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._marks[doc_deltas] = 0
        overlap = reduce_lists(np.add, matches, lengths_to_offsets(lengths))
        diff_size = (
            self._departure_counts[doc]
            + self._departure_counts[candidates]
            - 2 * overlap
        )
        total_size = self._sizes[doc] + self._sizes[candidates]
        return 100 * (total_size - diff_size) >= percent * (total_size + diff_size)


class _PostingLists:
    """The inverted index of a tile's prefixes."""

    def __init__(self, offsets: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self._offsets = offsets
        self._documents = offsets_to_parent_indices(offsets)[order]
        self._list_starts = np.searchsorted(keys[order], keys)
        self._ahead = np.argsort(order) - self._list_starts

    def merge_before(self, doc: int) -> np.ndarray:
        """Return a mask of the earlier documents that share a posting list with ``doc``."""
        doc_slice = slice(self._offsets[doc], self._offsets[doc + 1])
        mask = np.zeros(doc, bool)
        mask[
            self._documents[
                concat_ranges(self._list_starts[doc_slice], self._ahead[doc_slice])
            ]
        ] = True
        return mask


def link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a minimal set of (left, right) group edges connecting the tile's similar documents.

    Only the posting lists in a document's prefix are merged. Longer lists are skipped, and
    collisions are counted from the signatures instead. Candidates that meet the match threshold
    are verified on the full sets in descending order of collisions, skipping any that have already
    been merged into the document's group.
    """
    signatures = matrix_from_lists(tile["signature"])
    postings = _PostingLists(*from_lists(tile["prefix"]))
    comparer = _SetComparer(*from_lists(tile["shingles"]))
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    threshold = similarity.min_collisions
    for doc in range(1, len(tile)):
        candidates = np.flatnonzero(
            postings.merge_before(doc) & (groups[:doc] != groups[doc])
        )
        collisions = np.count_nonzero(signatures[candidates] == signatures[doc], axis=1)
        pending = candidates[np.argsort(-collisions)][: np.sum(collisions >= threshold)]
        batch_size = 8
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 16 * batch_size
            matches = batch[comparer.similar(doc, batch, similarity.percent)]
            if len(matches):
                groups_to_merge = np.append(groups[matches], groups[doc])
                groups[np.isin(groups, groups_to_merge, kind="sort")] = (
                    groups_to_merge.min()
                )
                pending = pending[groups[pending] != groups[doc]]
    changed = groups != initial_groups
    left, first_indices = np.unique(initial_groups[changed], return_index=True)
    return pa.table({"left": left, "right": groups[changed][first_indices]})
