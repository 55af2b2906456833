"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.rows import values
from voltweave.llm import neighbours
from voltweave.llm.adaptive_scan import (
    AdaptiveScan,
    BlockLayout,
    pruning_threshold,
    normalise_rows,
)
from voltweave.llm.arrays import matrix_to_lists
from voltweave.llm.neighbours import VectorIndex
from voltweave.llm.queries import read_corpus_table, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def assert_exact_scores_and_recall(result, embeddings):
    ids, vectors = zip(*sorted(values(embeddings, "vec_id", "embedding")))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::50] @ unit_vectors.T
    ground_truth = {
        (50 * q, n) for q, row in enumerate(similarities) for n in np.argsort(-row)[1:6]
    }
    rows = sorted(result.collect())
    assert ids == tuple(range(len(ids)))
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * len(similarities)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert all(
        abs(row.score - similarities[row.query_id // 50, row.vec_id]) < 1e-12
        for row in rows
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)


def test_sample_search_has_exact_scores_and_high_recall(sample):
    result = nearest_neighbours(sample.spark, sample.folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_exact_scores_and_recall(
        result, read_corpus_table(sample.spark, sample.folder, "embeddings")
    )


def test_recall_holds_with_small_training_sample_and_lists_split_into_cells(
    make, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 25)
    vectors = np.random.default_rng(1).standard_normal((1500, 40))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    embeddings = make.table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings, sample_size=100)
    assert index.rows.count() == 1500
    assert_exact_scores_and_recall(
        index.search(embeddings.filter("vec_id % 50 = 0"), k=5), embeddings
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(make):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (3, [2, 0]),
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [4, 0]),
        (4, [0, 1]),
        (None, [1, 0]),
    ]
    embeddings = make.table(
        VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    embeddings = with_conflicting_columns(embeddings, "vector", "list", "score")
    result = VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id = 3 OR vec_id >= 10"), k=5
    )
    assert sorted(result.collect()) == [(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, 0.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(make, rows):
    embeddings = make.table(VECTOR_SCHEMA, rows)
    assert VectorIndex.build(embeddings).search(embeddings, k=5).isEmpty()


def test_pruning_threshold_matches_quantile_of_squared_norm_fraction():
    squares = np.random.default_rng(2).standard_normal((100_000, 64)) ** 2
    fractions = squares[:, :16].sum(axis=1) / squares.sum(axis=1)
    assert (fractions > pruning_threshold(16, 64, 0.01)).mean() == pytest.approx(
        0.01, abs=0.002
    )


def test_most_candidates_are_pruned_before_last_block():
    vectors = np.random.default_rng(3).standard_normal((2000, 64))
    layout = BlockLayout.random(64, 16)
    blocks = dict(
        zip(layout.names, map(matrix_to_lists, layout.split(normalise_rows(vectors))))
    )
    cell = pa.table(
        {"vec_id": range(2000), "vector": matrix_to_lists(vectors), **blocks}
    )
    queries = pa.table(
        {"query_id": range(20), "vector": cell["vector"][:20], "radius": [4.0] * 20}
    )
    candidate_counts = [
        len(rows) for rows, _ in AdaptiveScan(layout, 5, 0.002).survivors(queries, cell)
    ]
    assert (
        candidate_counts == sorted(candidate_counts, reverse=True)
        and candidate_counts[2] < 0.25 * 20 * 2000
    )
