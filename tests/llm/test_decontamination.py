"""Tests for benchmark decontamination, using synthetic items and documents with injected leaks."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_conflicting_columns,
)
from tests.rows import values
from voltweave.llm.arrays import offsets_to_parent_indices
from voltweave.llm.decontamination import (
    LeakPolicy,
    drop_contaminated_documents,
    find_leaks,
)
from voltweave.llm.latent import Passages, TermTexts, fit_latent_space
from voltweave.llm.queries import benchmark_leaks, read_corpus_table
from voltweave.llm.words import Vocabulary, Words

BENCHMARK_SCHEMA = "item_id long, text string"


def test_sample_leaks_match_substring_search(sample):
    def read_normalised(table, key):
        rows = values(
            read_corpus_table(sample.spark, sample.folder, table), key, "text"
        )
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    items = sorted(read_normalised("benchmark", "item_id"))
    docs = read_normalised("documents", "doc_id")
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    result = benchmark_leaks(sample.spark, sample.folder).collect()
    assert {row.doc_id: row.item_ids for row in result} == expected
    assert (
        sum(row.contaminated for row in result) == sum(map(bool, expected.values())) > 0
    )


def test_detects_copies_paraphrases_and_excerpts_when_item_count_exceeds_rank(make):
    generator = TextGenerator(1)
    items = [
        (n, generator.text(generator.random.randint(12, 50)), f"answer{n}")
        for n in range(400)
    ]
    items[:2] = [(0, generator.text(200), None), (1, generator.text(40), "forty two")]
    paraphrase = " ".join(
        word if n % 5 < 3 else "other" for n, word in enumerate(items[1][1].split())
    )
    snippets = [
        " ".join(items[0][1].split()[90:130]),
        paraphrase + " two and forty",
        paraphrase + " without a solution",
        *(
            f"{text.upper().replace(' ', ', ')}? {answer}."
            for _, text, answer in items[3:60]
        ),
        *(
            f"{generator.edited(text, len(text.split()) // 8)} {answer}"
            for _, text, answer in items[60:120]
        ),
        *[""] * 200,
    ]
    texts = [
        f"{generator.text(n % 70)} {snippet} {generator.text(90)}"
        for n, snippet in enumerate(snippets)
    ]
    docs = make_documents(make, texts)
    benchmark = make.table(BENCHMARK_SCHEMA + ", solution string", items)
    leaks = find_leaks(docs, benchmark, LeakPolicy(rank=64), answer="solution")
    expected = [
        (0, 0, "excerpt"),
        (1, 1, "paraphrase"),
        *((n, n, "copy") for n in range(3, 120)),
    ]
    assert sorted(values(leaks, "doc_id", "item_id", "kind")) == expected


def test_flags_quotes_of_at_least_thirteen_words_but_not_clean_text(make):
    generator = TextGenerator(3)
    items = [generator.words(15 + n % 45) for n in range(360)]

    def sample_quote(words, length):
        start = generator.random.randint(0, max(len(words) - length, 0))
        return " ".join(words[start : start + length])

    quotes = [sample_quote(words, 13 + n % 12) for n, words in enumerate(items)]
    short_quotes = [
        f"quote {sample_quote(words, 12)} unquote" for words in items if len(words) > 50
    ]
    snippets = [*quotes, *short_quotes, *[""] * 200]
    texts = [
        f"{generator.text(n % 70)} {snippet} {generator.text(90)}"
        for n, snippet in enumerate(snippets)
    ]
    items.append([*generator.words(20), *quotes[0].split(), *generator.words(20)])
    leaks = find_leaks(
        make_documents(make, texts),
        make.table(BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
    )
    expected = [(0, 360), *((n, n) for n in range(360))]
    assert sorted(values(leaks, "doc_id", "item_id")) == sorted(expected)


def test_detects_verbatim_copies_of_short_items(make):
    item_generator = TextGenerator(4)
    doc_generator = TextGenerator(5, "bb")
    items = [item_generator.text(5 + n % 4) for n in range(200)]
    texts = [
        f"{doc_generator.text(n % 70)} {item} {doc_generator.text(n % 50)}"
        for n, item in enumerate(items)
    ]
    leaks = find_leaks(
        make_documents(make, texts), make.table(BENCHMARK_SCHEMA, enumerate(items))
    )
    expected = [(n, n, "copy") for n in range(200)]
    assert sorted(values(leaks, "doc_id", "item_id", "kind")) == expected


def test_keeps_edge_case_rows_and_drops_long_document_with_trailing_leak(make):
    generator = TextGenerator(2)
    first = generator.text(20)
    second = generator.text(20)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "12"),
        (None, second),
    ]
    long_text = f"{generator.text(100_000)} {first}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, first), (7, long_text), (8, second)]
    docs = make.table("doc_id long, text string", rows + rows[-1:] + rows[:1])
    docs = with_conflicting_columns(docs, "item_id", "found_0")
    leaks = find_leaks(
        docs,
        make.table(BENCHMARK_SCHEMA, items),
        LeakPolicy(passes=1),
        bytes_per_part=300,
    )
    assert sorted(values(leaks, "doc_id", "item_id", "last_word")) == [
        (7, 1, 100_019),
        (8, 2, 19),
    ]
    clean_docs = drop_contaminated_documents(
        docs, make.table(BENCHMARK_SCHEMA, items), LeakPolicy(passes=1)
    )
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(EDGE_CASE_TEXTS) + 2
    )


def test_empty_documents_or_benchmark_returns_no_leaks(make):
    docs = make_documents(make, ["a b c d e f"])
    benchmark = make.table(BENCHMARK_SCHEMA, [(0, "a b c d e f")])
    assert find_leaks(docs.limit(0), benchmark).isEmpty()
    assert find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_distributed_decomposition_matches_dense_svd(spark):
    texts = pa.array(
        [TextGenerator(n, ("aa", "bb", "cc")[n % 3]).text(70) for n in range(90)]
    )
    vocabulary = Vocabulary(Words.folded(texts[:6]).hashes())
    corpus, queries = (
        TermTexts.encode(batch, vocabulary) for batch in (texts, texts[:6])
    )
    corpus_df = spark.createDataFrame(
        pa.table({"text": corpus.to_arrow()})
    ).repartition(3)
    space = fit_latent_space(corpus_df, queries, rank=10, passes=3)

    def build_weighted_matrix(encoded):
        passages = Passages.of(encoded)
        dense = np.zeros((len(passages.text), len(vocabulary)))
        dense[offsets_to_parent_indices(passages.offsets), passages.terms] = space.idf[
            passages.terms
        ]
        return dense / passages.norms(space.idf)[:, None] / np.sqrt(len(dense))

    matrix = np.vstack([build_weighted_matrix(corpus), build_weighted_matrix(queries)])
    projected_norm = np.linalg.norm(matrix @ (space.term_vectors / space.idf[:, None]))
    assert projected_norm == pytest.approx(
        np.linalg.norm(np.linalg.svdvals(matrix)[:10]), rel=0.01
    )
