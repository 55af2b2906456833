"""Tokenise Arrow batches of texts into hashed words without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)

# Texts are processed in blocks that fit in the CPU cache. An oversized text gets its own block.
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1 << 10

_SPACE = 0x20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else _SPACE for c in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def _iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into blocks of one or more whole rows."""
    for batch in batches:
        for block_slice in _iter_block_slices(batch["text"]):
            yield batch[block_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` block by block. The first column must be text."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        block_slices = _iter_block_slices(columns[0])
        return pa.concat_arrays(
            [func(*(c[block_slice] for c in columns)) for block_slice in block_slices]
        )

    return F.arrow_udf(apply_in_blocks, return_type)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer with spaces around each text, and the byte offsets of the texts."""
    texts = texts.cast(pa.string()).fill_null("")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), " ")[0]
    offsets = 1 + lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return b"".join((b" ", joined.as_buffer(), b" " * 9)), offsets


def _replace_unicode_punctuation(data: np.ndarray) -> None:
    """Replace Latin-1, general and CJK punctuation with spaces, in place.

    Covers U+0080-00BF, U+2000-203F and U+3000-303F.
    """
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data | 1 == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    data[
        np.concatenate(
            (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
        )
    ] = _SPACE


def normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and replace punctuation with spaces; return bytes and text offsets."""
    joined, offsets = _concat_texts(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(joined.translate(_PUNCTUATION_TO_SPACE)), np.uint8)
    _replace_unicode_punctuation(data)
    return data, offsets


def sliding_integer_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view in which element i is ``data[i:i + width]`` as a little-endian integer."""
    return np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A tokenised block of texts. Null texts contain no words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _between_blanks(cls, data: np.ndarray, text_starts: np.ndarray) -> "Words":
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @classmethod
    def between_whitespace(cls, texts: pa.Array, lower_ascii: bool = False) -> "Words":
        """Tokenise on ASCII whitespace only, leaving punctuation attached to words."""
        joined, text_starts = _concat_texts(texts)
        table = _WHITESPACE_TO_SPACE.lower() if lower_ascii else _WHITESPACE_TO_SPACE
        return cls._between_blanks(
            np.frombuffer(joined.translate(table), np.uint8), text_starts
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenise on whitespace and punctuation."""
        return cls._between_blanks(*normalise_to_bytes(texts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def once_per_text(self) -> "Words":
        """Deduplicate words within each text, keeping the first occurrence."""
        text_indices = offsets_to_parent_indices(self.offsets).view(np.uint64)
        first_indices = np.sort(
            np.unique(self.hashes() + text_indices, return_index=True)[1]
        )
        offsets = np.searchsorted(first_indices, self.offsets)
        return replace(
            self,
            starts=self.starts[first_indices],
            ends=self.ends[first_indices],
            offsets=offsets,
        )

    def heads(self, width: int) -> np.ndarray:
        """Return each word's prefix of ``width`` bytes (at most eight) as an integer."""
        prefix_lengths = np.minimum(self.ends - self.starts, width)
        return (
            sliding_integer_view(self.data, 8)[self.starts]
            & _LOW_BYTE_MASKS[prefix_lengths]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8)) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_indices] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_word_indices), chunk_counts)
        word_indices = np.repeat(long_word_indices, chunk_counts)
        chunks = sliding_integer_view(self.data, 8)[
            self.starts[word_indices] + chunk_offsets
        ]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)


class PhraseHasher:
    """Hashes any span of consecutive words in constant time using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(count, GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(np.full(count + 1, _GOLDEN_INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class Vocabulary:
    """Maps a fixed set of 64-bit term hashes to term IDs assigned in sorted order."""

    _SLOT_SHIFT = np.uint64(64 - 18)

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self._taken = np.zeros(1 << 18, bool)
        self._taken[self.terms >> self._SLOT_SHIFT] = True

    def __len__(self) -> int:
        return len(self.terms)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of in-vocabulary terms in ``hashes`` and their term IDs."""
        positions = np.flatnonzero(
            self._taken[(hashes >> self._SLOT_SHIFT).view(np.int64)]
        )
        term_ids = np.searchsorted(self.terms[:-1], hashes[positions])
        is_match = self.terms[term_ids] == hashes[positions]
        return positions[is_match], term_ids[is_match]


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    count_udf = make_text_udf(
        lambda texts: pa.array(Words.between_whitespace(texts).counts), "long"
    )
    return count_udf(text)
