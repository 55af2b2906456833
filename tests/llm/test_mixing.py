"""Tests for temperature mixing: exponent selection, token budgets and ordering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import split_words, with_conflicting_columns
from tests.rows import values
from voltweave.llm.mixing import (
    MixTarget,
    choose_exponent,
    compute_entropy,
    mix_sources,
    compute_source_weights,
)
from voltweave.llm.queries import read_corpus_table, source_mix

SOURCE_SIZE_COUNTS = {90_000: 1, 4_000: 2, 2_000: 1}


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    unconstrained = choose_exponent(SOURCE_SIZE_COUNTS, MixTarget(1.5, max_epochs=99))
    assert compute_entropy(unconstrained, SOURCE_SIZE_COUNTS) == pytest.approx(1.5)
    constrained = choose_exponent(SOURCE_SIZE_COUNTS, MixTarget(1.9, max_epochs=3))
    assert 100_000 * compute_source_weights(constrained, SOURCE_SIZE_COUNTS)[
        2_000
    ] == pytest.approx(3 * 2_000)
    assert choose_exponent(SOURCE_SIZE_COUNTS, MixTarget(0.1)) == 1
    assert choose_exponent(SOURCE_SIZE_COUNTS, MixTarget(5, max_epochs=99)) == 0
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(budget=5)


def test_budgets_are_met_by_full_epochs_and_one_permuted_partial_epoch(spark):
    source_expr = (
        "CASE WHEN id < 200 THEN 'small' WHEN id >= 500 THEN 'hot' END AS source"
    )
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 40 AS size"
    )
    target = MixTarget(entropy_bits=1.2, max_epochs=9)
    mix = mix_sources(docs, target, F.col("size")).toPandas().fillna("none")
    totals = docs.toPandas().fillna("none").groupby("source")["size"].sum()
    weights = totals ** mix.exponent[0] / (totals ** mix.exponent[0]).sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2)
    assert (
        (mix.groupby("source")["size"].sum() - weights * totals.sum()).abs() <= 21
    ).all()
    assert not mix.duplicated(["doc_id", "epoch"]).any()
    assert np.ptp(mix[mix.source == "small"].doc_id.value_counts().to_numpy()) == 1

    prefix = mix[mix.position < 0.2]
    proportions = prefix.groupby("source")["size"].sum() / prefix["size"].sum()
    assert proportions.tolist() == pytest.approx(weights.tolist(), abs=0.01)
    assert prefix[prefix.source == "hot"].doc_id.mean() == pytest.approx(2750, abs=200)

    repartitioned_mix = mix_sources(docs.repartition(7), target, F.col("size"))
    columns = ["doc_id", "epoch", "position"]
    assert_same_rows(
        values(repartitioned_mix, *columns), mix[columns].itertuples(index=False)
    )


def test_mixing_preserves_sample_word_count(sample):
    def count_words(df):
        return sum(len(split_words(text)) for text in values(df, "text"))

    docs = read_corpus_table(sample.spark, sample.folder, "documents")
    assert count_words(source_mix(sample.spark, sample.folder)) == pytest.approx(
        count_words(docs), rel=0.02
    )


def test_handles_edge_case_rows(make):
    nonempty_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "long " * 200_000, None),
    ]
    rows = [*nonempty_rows, (3, None, "x"), (4, " ", "wordless")]
    docs = make.table("doc_id long, text string, source string", rows)
    docs = with_conflicting_columns(docs, "id", "tokens", "epoch")
    mix = mix_sources(docs, MixTarget(flattening=0, budget=2))
    expected = [
        (*row, "the caller's", epoch) for row in nonempty_rows for epoch in (0, 1)
    ]
    assert_same_rows(values(mix, "doc_id", "text", "source", "id", "epoch"), expected)
    assert mix_sources(docs.limit(0)).isEmpty()
