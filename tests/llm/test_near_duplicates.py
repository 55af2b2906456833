"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_matches_reference_sql,
    make_documents,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values
from voltweave.llm.grouping import connected_components
from voltweave.llm.minhash import SimilarityConfig
from voltweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from voltweave.llm.queries import near_duplicate_components


def label_components(num_vertices, edges):
    labels = list(range(num_vertices))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(texts, shingle_size, threshold_percent):
    def extract_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        num_shingles = max(len(words) - shingle_size + 1, bool(words))
        return {tuple(words[n : n + shingle_size]) for n in range(num_shingles)}

    shingle_sets = [extract_shingles(text) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    ]
    labels = label_components(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_sample_matches_reference_sql(sample):
    result = near_duplicate_components(sample.spark, sample.folder)
    assert_matches_reference_sql(result, "near_duplicate_components", sample.folder)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_threshold_cluster_matches_brute_force_across_many_tiles(
    make, width, percent
):
    generator = TextGenerator(width)
    original = generator.text(150)
    edit_chain = [generator.text(120)]
    boilerplate = generator.text(60)
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    variants = [
        generator.edited(original, generator.random.randrange(9)) for _ in range(150)
    ]
    edited_variants = [generator.edited(text, 1) for text in variants[::3]]
    boundary_words = [f"w{n}" for n in range(99 + width)]
    long_text = generator.text(60_000)
    texts = [
        *(edit_chain + variants + edited_variants + EDGE_CASE_TEXTS * 2),
        *(f"{boilerplate} {generator.text(n % 30)}" for n in range(90)),
        *(
            " ".join(boundary_words[: n + width - 1])
            for n in (100, percent, percent**2 // 100 - 1)
        ),
        *(
            "One two",
            "one\nTWO",
            "É",
            "é",
            long_text,
            long_text + " more",
            long_text[:100_000],
        ),
    ]
    generator.random.shuffle(texts)
    docs = with_conflicting_columns(
        make_documents(make, texts), "group", "kept", "signature"
    )
    result = near_duplicate_groups(
        docs, SimilarityConfig(width, percent), block_weight=40_000
    )
    assert_same_rows(
        result.collect(), brute_force_near_duplicates(texts, width, percent)
    )


def test_keeps_one_unmodified_row_per_group(make):
    text = TextGenerator(1).text(100)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (7, "short"),
        (7, "a b c d e f"),
        (8, None),
    ]
    docs = make.table("id int, body string", [*rows, (9, None), (None, text)])
    docs = with_conflicting_columns(docs, "doc_id", "row", "count")
    deduplicated_docs = drop_near_duplicates(docs, key="id", text="body")
    assert deduplicated_docs.dtypes == docs.dtypes
    expected = [(5, text), (7, "a b c d e f"), (8, None), (9, None), (None, text)]
    assert_same_rows(values(deduplicated_docs, "id", "body"), expected)


def test_empty_input_returns_no_groups(make):
    assert near_duplicate_groups(make_documents(make, [])).isEmpty()


def test_rejects_threshold_too_low_for_minhash_signature():
    assert (
        0
        < SimilarityConfig(percent=80).min_collisions
        < SimilarityConfig(percent=85).min_collisions
    )
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(percent=5)


def test_connected_components_handles_path_and_star_graphs_across_tasks(make):
    edges = [(n, n + 1) for n in range(300) if n % 100] + [
        (400, n) for n in range(401, 700)
    ]
    random.Random(2).shuffle(edges)
    result = connected_components(
        make.table("left long, right long", edges), links_per_task=100
    ).collect()
    expected = label_components(700, edges)
    vertices = {vertex for edge in edges for vertex in edge}
    assert_same_rows(
        result,
        [
            (vertex, expected[vertex], expected.count(expected[vertex]))
            for vertex in vertices
        ],
    )
