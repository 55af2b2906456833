"""Tests for slot table shard assignment: balance, stability and written output."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import with_conflicting_columns
from tests.rows import values
from voltweave.llm.queries import NUM_SHARDS, read_corpus_table, document_shards
from voltweave.llm.sharding import (
    assign_shards,
    build_slot_table,
    iter_slot_preferences,
    write_shards,
)


def test_slots_are_allocated_in_proportion_to_shard_weights():
    assert sorted(iter_slot_preferences(3, 101)) == list(range(101))
    assert set(Counter(build_slot_table(10, 1009)).values()) == {100, 101}
    slot_counts = Counter(build_slot_table({7: 1, 8: 2, 9: 5}, 1009))
    assert [slot_counts[shard] for shard in (7, 8, 9)] == pytest.approx(
        [126, 252, 631], abs=1
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(50)
    after = build_slot_table(dict.fromkeys(range(1, 50), 1))
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("shards, slots", [(0, 7), (8, 7), (2, 9), ({1: 0}, 7)])
def test_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_sample_is_sharded_by_slot_table_without_python_udfs(sample):
    sharded_df = document_shards(sample.spark, sample.folder)
    slot_table = build_slot_table(NUM_SHARDS)
    rows = sharded_df.collect()
    assert "Python" not in get_executed_plan(
        sharded_df
    ) and "ExistingRDD" not in get_executed_plan(sharded_df)
    assert all(row.shard == slot_table[row.slot] for row in rows)
    docs = read_corpus_table(sample.spark, sample.folder, "documents")
    assert_same_rows([row[:-2] for row in rows], docs.collect())


def test_edge_case_rows_round_trip_through_shards(spark, make, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, None), (None, ""), (2, "long " * 200_000)]
    docs = with_conflicting_columns(
        make.table("doc_id long, text string", rows), "slot", "shard"
    )
    write_shards(assign_shards(docs, 5, slots=503), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(values(stored_df, "doc_id", "text"), rows)
    assert len(set(values(stored_df, "doc_id", "shard"))) == 3
    assert assign_shards(docs.limit(0), 5).isEmpty()
