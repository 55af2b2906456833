"""Tests for table overwrites, file layout, exports and upserts. Corrupt lines are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    count_shuffled_rows,
)
from tests.rows import values, write_csv, write_table
from voltweave import schemas
from voltweave.session import scoped_settings
from voltweave.sinks import tables
from voltweave.sinks.exports import write_export
from voltweave.sinks.journal import WriteAheadLog
from voltweave.sinks.keyed import KeyedTable
from voltweave.sources.exports import read_export

KEY_AMOUNT_SCHEMA = schemas.build_schema(key=schemas.STRING, amount=schemas.LONG)


def test_replace_table_drops_stale_partitions(spark, make, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for rows in ([("a", 1), (None, 2)], [("b", 3)], []):
            stored_df = tables.replace_table(
                make.table(KEY_AMOUNT_SCHEMA, rows), str(tmp_path), ["key"]
            )
            assert_same_rows(stored_df.collect(), rows)


def test_replace_table_rejects_non_table_directory(make, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        tables.replace_table(make.table(KEY_AMOUNT_SCHEMA, [("a", 1)]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("foreign", ["a.txt", "notes.txt", "z.txt"])
def test_replace_table_detects_unrelated_file_among_part_files(make, tmp_path, foreign):
    for name in (foreign, *(f"part-{i:05d}.parquet" for i in range(300))):
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=foreign):
        tables.replace_table(make.table(KEY_AMOUNT_SCHEMA, [("a", 1)]), str(tmp_path))


def test_stale_staging_directories_do_not_block_writes(make, tmp_path):
    for name in ("_temporary", ".spark-staging-1"):
        (tmp_path / name).mkdir()
    tables.replace_partitions(
        make.table(KEY_AMOUNT_SCHEMA, [("a", 1)]), str(tmp_path), ["key"]
    )
    assert (tmp_path / "key=a").is_dir()


def test_null_in_required_column_fails_write(make, tmp_path):
    df = tables.with_not_null_checks(make.table(KEY_AMOUNT_SCHEMA, [(None, 1)]), "key")
    with pytest.raises(Exception, match="key is required"):
        tables.replace_table(df, str(tmp_path))


def test_clustering_spreads_hot_key_across_files(spark, tmp_path):
    skewed_df = spark.range(8000, numPartitions=8).select(F.lit("hot").alias("key"))
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tables.replace_table(tables.cluster_by_range(skewed_df, "key"), str(tmp_path))
    assert len(list_data_files(tmp_path)) >= 4


def test_bucketed_table_aggregates_without_shuffle(make, tmp_path):
    df = make.table(KEY_AMOUNT_SCHEMA, [("a", 1), ("b", 2), ("a", 3)])
    for _ in range(2):
        tables.save_bucketed(df, str(tmp_path / "it's here"), "key", 4, ["amount"])
    bucketed_df = tables.read_bucketed(
        df.sparkSession, str(tmp_path / "it's here"), KEY_AMOUNT_SCHEMA, "key", 4
    )
    totals = bucketed_df.groupBy("key").sum()
    assert "Exchange" not in get_executed_plan(totals)
    assert_same_rows(totals.collect(), [("a", 4), ("b", 2)])


def test_export_round_trips_and_overwrites_previous_export(spark, make, tmp_path):
    texts = [
        " padded ",
        '"',
        '""a"",b',
        "a,b",
        "back\\slash\\",
        "two\r\nlines",
        "#Ünï",
        " ",
        None,
    ]
    edge_values = {
        "event_time": datetime(2024, 3, 10, 2, 30, 0, 1),
        "net_flow_mwh": "-99999999.9999",
    }
    landing = make.landing(
        [{}, *({"region": t, "node_type": t, **edge_values} for t in texts)]
    )
    for _ in range(2):
        assert write_export(landing, str(tmp_path)) == len(texts) + 1
    headers = {file.read_text().partition("\n")[0] for file in tmp_path.glob("*.csv")}
    assert headers == {",".join(schemas.LANDING.names)}
    reloaded_df = read_export(spark, str(tmp_path), schemas.LANDING)
    assert_same_rows(reloaded_df.collect(), landing.collect())


@pytest.mark.parametrize(
    "line, complaint",
    [("b", "MALFORMED"), ("b,1,2", "MALFORMED"), ("b,oops", "bad value")],
)
def test_malformed_export_line_fails_even_on_count(spark, tmp_path, line, complaint):
    export_dir = write_csv(tmp_path / "part-0.csv", "a,1", line)
    with pytest.raises(Exception, match=complaint):
        read_export(spark, export_dir, KEY_AMOUNT_SCHEMA).count()


def add_amounts(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_upsert_keeps_latest_value_and_replace_resets_table(spark, make, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])
    assert not table.exists() and table.read().isEmpty()
    table.replace(make.table(KEY_AMOUNT_SCHEMA, [("gone", 0)]))
    table.replace(make.table(KEY_AMOUNT_SCHEMA, [("a", 1), ("b", 1), (None, 1)]))
    table.upsert(make.table(KEY_AMOUNT_SCHEMA, [("a", 2), (None, 2)]))
    table.upsert(make.table(KEY_AMOUNT_SCHEMA, [("a", None), ("c", 3)]))
    assert_same_rows(
        table.read().collect(), [("a", None), ("b", 1), ("c", 3), (None, 2)]
    )
    table.replace(make.table(KEY_AMOUNT_SCHEMA, [("d", 4)]))
    assert_same_rows(table.read().collect(), [("d", 4)])


def test_upsert_with_batch_id_is_idempotent_across_snapshots(spark, make, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], add_amounts, snapshot_every=2
    )
    for batch_id in (0, 0, 1, 1, 2, 3, 4, 4):
        table.upsert(make.table(KEY_AMOUNT_SCHEMA, [("a", 10**batch_id)]), batch_id)
    assert (tmp_path / "generation-4" / "snapshot").is_dir()
    assert values(table.read(), "amount") == [11111]
    assert values(table.read(before=3), "amount") == [111]


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, make, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], add_amounts)
    table.upsert(make.table(KEY_AMOUNT_SCHEMA, [("a", 1)]), 0)
    uncommitted_file = tmp_path / "generation-0" / "upsert-1" / "part-0.parquet"
    write_table(uncommitted_file, KEY_AMOUNT_SCHEMA, [{"key": "a", "amount": 10}])
    assert values(table.read(), "amount") == [1]
    table.upsert(make.table(KEY_AMOUNT_SCHEMA, [("a", 10)]), 1)
    assert values(table.read(), "amount") == [11]


def test_small_upsert_does_not_rewrite_or_shuffle_large_snapshot(spark, make, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], add_amounts, snapshot_every=1
    )
    table.replace(
        spark.range(20_000).selectExpr("nullif(string(id), '0') key", "id amount")
    )
    table.upsert(make.table(KEY_AMOUNT_SCHEMA, [("7", 100), (None, 100), ("new", 100)]))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        merged_df = table.read()
        assert "LeftAnti, BuildRight" in get_executed_plan(merged_df)
        amounts = dict(merged_df.collect())
    assert (
        len(amounts) == 20_001 and not (tmp_path / "generation-1" / "snapshot").exists()
    )
    assert [amounts[key] for key in ("7", "8", None, "new")] == [107, 8, 100, 100]


def test_small_upserts_are_compacted_and_read_without_broadcast(spark, make, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"], snapshot_every=2
    )
    table.replace(spark.range(20_000).selectExpr("string(id) key", "id amount"))
    for batch_id in range(11):
        table.upsert(
            make.table(KEY_AMOUNT_SCHEMA, [("always", batch_id), (str(batch_id), -1)]),
            batch_id,
        )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = table.read()
        input_dirs = {Path(file).parent.name for file in merged_df.inputFiles()}
        amounts = dict(merged_df.collect())
    assert input_dirs == {"snapshot", "since-0", "since-8", "upsert-10"}
    assert count_shuffled_rows(merged_df) < 100
    assert [amounts[key] for key in ("always", "0", "9", "10", "11")] == [
        10,
        -1,
        -1,
        -1,
        11,
    ]
    filtered_df = table.read(
        before=9,
        keys=make.table(KEY_AMOUNT_SCHEMA, [("always", 0), ("9", 0), ("none", 0)]),
    )
    assert_same_rows(filtered_df.collect(), [("always", 8), ("9", 9)])


def test_write_ahead_log_prepares_change_once_and_retries_until_applied(
    spark, tmp_path
):
    wal = WriteAheadLog(spark, str(tmp_path))
    applied = []
    with pytest.raises(ZeroDivisionError):
        wal.change(lambda: "first attempt", lambda _: 1 / 0, number=0)
    for change_id in (0, 0, 1):
        wal.change(lambda: f"change {change_id}", applied.append, change_id)
    assert applied == ["first attempt", "change 1"] and wal.number() == 2
