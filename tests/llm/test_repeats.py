"""Tests for repeated passage removal against a brute-force n-gram index."""

import re
from collections import defaultdict
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values
from voltweave.llm.queries import read_corpus_table, repeated_passages
from voltweave.llm.repeats import remove_repeated_passages
from voltweave.session import scoped_settings

COLUMNS = "doc_id n_words repeated_words repeated_spans removed_words removed_spans clean_text"


def brute_force_repeats(rows, length):
    def get_ngrams(text):
        words = split_words(text)
        return [" ".join(words[n : n + length]) for n in range(len(words) - length + 1)]

    ngram_index = defaultdict(set)
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            ngram_index[ngram].add(doc_id)

    def compute_coverage(doc_id, text, predicate):
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and predicate(ngram_index[ngram])
        ]
        covered = {
            position for start in starts for position in range(start, start + length)
        }
        words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        runs = [
            list(run)
            for is_covered, run in groupby(words, lambda w: w[0] in covered)
            if is_covered
        ]
        return len(covered), [(run[0][1].start(), run[-1][1].end()) for run in runs]

    for doc_id, text in rows:
        repeated = compute_coverage(doc_id, text, lambda doc_ids: len(doc_ids) > 1)
        removed = compute_coverage(doc_id, text, lambda doc_ids: min(doc_ids) < doc_id)
        clean_text = text
        for start, end in reversed(removed[1]):
            clean_text = clean_text[:start] + clean_text[end:]
        yield doc_id, len(split_words(text)), *repeated, *removed, clean_text


def collect_as_lists(df):
    rows = values(df, *COLUMNS.split())
    return [
        [list(map(tuple, v)) if isinstance(v, list) else v for v in row] for row in rows
    ]


def test_sample_matches_brute_force(sample):
    rows = values(
        read_corpus_table(sample.spark, sample.folder, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        collect_as_lists(repeated_passages(sample.spark, sample.folder)),
        brute_force_repeats(rows, 50),
    )


@pytest.mark.parametrize("length, suffixes_per_head", [(12, 2000), (12, 8), (50, 8)])
def test_overlapping_excerpts_and_edge_cases_match_brute_force(
    make, length, suffixes_per_head
):
    generator = TextGenerator(length, "cc")
    passage = generator.words(4 * length)
    rng = generator.random

    def sample_excerpt():
        start = rng.randrange(3 * length)
        return rng.choice(" \n").join(
            passage[start : start + length + rng.randint(-2, 9)]
        )

    texts = [
        *(
            f"{generator.text(n % 20)} {sample_excerpt()} 😀 {generator.text(n % 7)} {sample_excerpt()}"
            for n in range(80)
        ),
        *(" ".join(rng.choices("ab", k=150)) for _ in range(30)),
        *(
            EDGE_CASE_TEXTS * 2
            + ["x " * 300, "x " * length, "alone in one text " * 100]
        ),
        f"{generator.text(100_000)} {' '.join(passage)}",
    ]
    rows = list(enumerate(texts))
    rows += [rows[0], rows[-2], (3, texts[9]), (None, texts[5])]
    docs = make.table("doc_id long, text string", rows)
    docs = with_conflicting_columns(docs, "version", "stretches", "clean_text")
    result_df = remove_repeated_passages(
        docs, length, suffixes_per_head=suffixes_per_head
    )
    assert_same_rows(collect_as_lists(result_df), brute_force_repeats(rows, length))
    assert set(values(result_df, "version", "stretches")) == {("the caller's",) * 2}


def test_finds_frequent_passage_with_auto_broadcast_disabled(spark, make):
    generator = TextGenerator(1, "dd")
    passage = generator.text(120)
    texts = [
        f"{generator.text(5)} {passage * (n % 4 > 0)} {generator.text(60)}"
        for n in range(400)
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_as_lists(remove_repeated_passages(make_documents(make, texts)))
    assert_same_rows(actual, brute_force_repeats(list(enumerate(texts)), 50))


def test_empty_input_returns_no_rows(make):
    assert remove_repeated_passages(make_documents(make, [])).isEmpty()
