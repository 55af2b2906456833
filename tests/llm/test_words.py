"""Tests for executor-side text helpers against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from voltweave.llm.alignment import longest_common_subsequence
from voltweave.llm.words import (
    BLOCK_BYTES,
    PhraseHasher,
    Vocabulary,
    Words,
    iter_text_blocks,
)

TEXTS = st.lists(
    st.none() | st.text("aAb \n\x00é—😀,", max_size=60), min_size=1, max_size=5
)
TERMS = st.lists(st.integers(0, 4), max_size=25)
no_deadline = settings(deadline=None, database=None)


def decode_words(words: Words) -> list[list[str]]:
    tokens = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    return [tokens[a:b] for a, b in pairwise(words.offsets)]


@no_deadline
@given(TEXTS)
def test_tokenisation_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = Words.between_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    assert decode_words(words) == [split_words(text) for text in texts]
    pairs = set(zip(sum(decode_words(words), []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@no_deadline
@given(TEXTS)
def test_normalised_words_ignore_case_and_punctuation(texts):
    expected = [re.findall("[abé😀]+", (text or "").lower()) for text in texts]
    assert decode_words(Words.folded(pa.array(texts, pa.string()))) == expected


def test_phrase_hash_depends_on_word_order_but_not_offset():
    hasher = PhraseHasher(
        Words.between_whitespace(pa.array(["a b c", "b a b c"])).hashes()
    )
    first, reordered, repeated = hasher(np.array([0, 2, 4]), np.array([3, 5, 7]))
    assert first == repeated != reordered


def test_vocabulary_matches_only_known_terms():
    hashes = Words.folded(pa.array(["one two three two"])).hashes()
    assert Vocabulary(hashes[1:2]).find(hashes)[0].tolist() == [1, 3]
    assert Vocabulary(hashes[:0]).find(hashes)[0].tolist() == []


def test_blocks_preserve_all_rows_without_splitting_texts():
    batch = pa.record_batch({"text": ["a", None, "b" * 2 * BLOCK_BYTES, "c"]})
    assert [len(block) for block in iter_text_blocks([batch])] == [2, 1, 1]


@no_deadline
@given(TERMS, TERMS)
def test_longest_common_subsequence_is_valid_and_optimal(query, text):
    lengths = np.zeros((len(query) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(query), len(text)):
        match_length = lengths[i, j] + (query[i] == text[j])
        lengths[i + 1, j + 1] = max(match_length, lengths[i, j + 1], lengths[i + 1, j])
    pairs = longest_common_subsequence(query, text)
    assert len(pairs) == lengths[-1, -1] and all(query[i] == text[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
