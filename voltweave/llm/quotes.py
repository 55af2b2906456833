"""Find texts that quote an item by matching hashed word n-grams."""

from collections.abc import Iterator

import numpy as np

from voltweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from voltweave.llm.latent import TermTexts
from voltweave.llm.words import PhraseHasher, Vocabulary


def _runs(
    texts: TermTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start of each n-gram with no out-of-vocabulary words."""
    oov_positions = np.flatnonzero(texts.terms == texts.unknown)
    run_starts = np.sort(
        np.concatenate((texts.offsets[:-1], oov_positions + 1)), kind="stable"
    )
    run_lengths = (
        np.sort(np.concatenate((texts.offsets[1:], oov_positions)), kind="stable")
        - run_starts
    )
    valid_runs = np.flatnonzero(run_lengths >= ngram_size)
    run_starts = run_starts[valid_runs]
    run_lengths = run_lengths[valid_runs]
    positions = concat_ranges(run_starts, run_lengths)
    ngram_counts = run_lengths - ngram_size + 1
    starts = concat_ranges(lengths_to_offsets(run_lengths)[:-1], ngram_counts)
    text_idx = np.repeat(
        np.searchsorted(texts.offsets, run_starts, "right") - 1, ngram_counts
    )
    hasher = PhraseHasher(
        mix64(texts.terms[positions].astype(np.uint64) + GOLDEN_RATIO_64)
    )
    return (
        hasher(starts, starts + ngram_size),
        text_idx,
        positions[starts] - texts.offsets[text_idx],
    )


class _NgramIndex:
    """Inverted index of the word n-grams in the items selected by ``item_mask``."""

    def __init__(self, items: TermTexts, item_mask: np.ndarray, ngram_size: int):
        hashes, item_idx, starts = _runs(items, ngram_size)
        selected = np.flatnonzero(item_mask[item_idx])
        self._width = ngram_size
        self._item_count = len(item_mask)
        self._runs = Vocabulary(hashes[selected])
        ngram_ids = np.searchsorted(self._runs.terms, hashes[selected])
        first_idx = np.unique(
            ngram_ids * len(item_mask) + item_idx[selected], return_index=True
        )[1]
        self._item = item_idx[selected[first_idx]]
        self._start = starts[selected[first_idx]]
        self._offsets = lengths_to_offsets(np.bincount(ngram_ids[first_idx]))

    def find(self, texts: TermTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, text start, item start) for each pair's first shared n-gram."""
        hashes, text_idx, starts = _runs(texts, self._width)
        hits, ngram_ids = self._runs.find(hashes)
        first_idx = np.sort(
            np.unique(text_idx[hits] * len(self._runs) + ngram_ids, return_index=True)[
                1
            ]
        )
        hits = hits[first_idx]
        ngram_ids = ngram_ids[first_idx]
        item_counts = self._offsets[ngram_ids + 1] - self._offsets[ngram_ids]
        hits = np.repeat(hits, item_counts)
        postings = concat_ranges(self._offsets[ngram_ids], item_counts)
        pair_keys = text_idx[hits] * self._item_count + self._item[postings]
        first_idx = np.unique(pair_keys, return_index=True)[1]
        hits = hits[first_idx]
        postings = postings[first_idx]
        return zip(
            text_idx[hits], self._item[postings], starts[hits], self._start[postings]
        )


class QuoteIndex:
    """Index of quotes: ``ngram_size`` consecutive words of an item, or all of a shorter item.

    Items with fewer than ``min_words`` words are not indexed.
    """

    def __init__(self, items: TermTexts, ngram_size: int, min_words: int):
        lengths = np.diff(items.offsets)
        sizes = np.where(lengths >= min_words, np.minimum(lengths, ngram_size), 0)
        self._indexes = [
            _NgramIndex(items, sizes == n, n) for n in np.unique(sizes) if n
        ]

    def find(self, texts: TermTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, text start, item start) for each text's first quote of each item."""
        for index in self._indexes:
            yield from index.find(texts)
