"""Test physical plan properties that matter at scale, and the related planning helpers."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from voltweave.analytics.hourly import hourly_consumption_stats
from voltweave.filesystem import Location
from voltweave.plans import workspace
from voltweave.plans.concurrency import run_concurrently
from voltweave.plans.inspection import estimate_size_bytes, fits_broadcast
from voltweave.queries.catalog import all_queries
from voltweave.queries.reports import energy, quality
from voltweave.session import scoped_settings
from voltweave.sources.csv_lines import parse_keys
from voltweave.sources.messages import decode_messages
from voltweave.streaming.rules import detect_faults

REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (energy.__name__, quality.__name__)
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(sample, name):
    with scoped_settings(sample.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(REPORTS[name](sample.spark, sample.folder))
    assert not re.search("Broadcast|Cartesian|NestedLoop|Python", plan)


def test_report_scans_use_column_pruning_and_predicate_pushdown(sample):
    with scoped_settings(sample.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        gaps_plan = get_executed_plan(quality.reading_gaps(sample.spark, sample.folder))
        trend_plan = get_executed_plan(
            energy.generation_trend(sample.spark, sample.folder)
        )
    assert (
        "PushedFilters: [IsNotNull(node_id), IsNotNull(reading_timestamp)]" in gaps_plan
    )
    assert (
        "ReadSchema: struct<node_id:string,reading_timestamp:timestamp_ntz>"
        in gaps_plan
    )
    assert "voltage_kv" not in trend_plan and "node_id" not in trend_plan


def test_filters_do_not_duplicate_parse_expressions(sample):
    alerts_plan = get_executed_plan(
        detect_faults(decode_messages(sample["grid_messages"]))
    )
    keys_plan = get_executed_plan(parse_keys(sample["node_lines"], 11))
    assert alerts_plan.count("from_json") == 1 and keys_plan.count("from_csv") == 1


def test_materialise_if_needed_skips_simple_scans(sample):
    scan = sample["grid_nodes"].filter("capacity_mw > 0").select("region")
    assert workspace.materialise_if_needed(scan, "scan") is scan
    file, *_ = workspace.materialise_if_needed(scan.distinct(), "computed").inputFiles()
    assert Path(workspace.get_shared_folder(sample.spark)).name in file


def test_fits_broadcast_rejects_large_highly_compressed_table(spark, tmp_path):
    spark.range(5_000_000).select(F.lit("one id")).write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert estimate_size_bytes(duplicates_df) < 100_000
    assert not fits_broadcast(duplicates_df) and fits_broadcast(
        duplicates_df.distinct()
    )


def test_materialise_result_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(workspace.materialise(spark.range(3), "step"))
        return intermediate_dfs[0]

    assert workspace.materialise_result(spark, compute, "result").count() == 3
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()


def test_unordered_report_skips_global_sort(sample):
    readings = sample["landed_readings"]
    assert "rangepartitioning" in get_executed_plan(hourly_consumption_stats(readings))
    assert "rangepartitioning" not in get_executed_plan(
        hourly_consumption_stats(readings, False)
    )


def test_cluster_requires_configured_shared_folder():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        workspace.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session({}))


def test_scoped_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "1", "voltweave.unset": "x"}
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_run_concurrently_returns_results_by_name_and_propagates_errors(spark):
    assert run_concurrently(spark, {"a": spark.range(3).count, "b": lambda: 1}) == {
        "a": 3,
        "b": 1,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"a": spark.range(3).count, "b": lambda: 1 / 0})
