"""Integration tests for batch jobs on real files, covering audit outputs and idempotency.

The malformed input lines are synthetic.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_same_rows,
    list_data_files,
    count_scanned_partitions,
    run_sql,
    corrupt_data_files,
    to_tuples,
)
from tests.rows import START, timestamp_at, make_reading_series, values, write_csv
from voltweave.analytics.hourly import hourly_node_summary
from voltweave.analytics.replays import clean_readings
from voltweave.functions.times import DAY
from voltweave.jobs import compaction, loads, merges, message_summary, stores, transfer
from voltweave.jobs.checks import ReconciliationError, require_equal_counts
from voltweave.jobs.file_alerts import alert_on_files
from voltweave.jobs.hourly_refresh import HourlySummaryStore
from voltweave.jobs.loads import Delivery
from voltweave.jobs.regional_summary import build_regional_summary
from voltweave.jobs.warehouses import build_landing_warehouse, landing_audit
from voltweave.queries.storage.tables import landing_compaction
from voltweave.sinks.keyed import KeyedTable
from voltweave.sources.messages import decode_messages, read_feed
from voltweave.streaming.job import StreamJob
from voltweave.streaming.rules import detect_faults


def test_regional_summary_reports_dropped_rows_and_overwrites_output(spark, tmp_path):
    nodes = Delivery(
        spark, write_csv(tmp_path / "nodes" / "n.csv", "A,,Wind,West,,1,true", "oops")
    )
    output_path = str(tmp_path / "out")
    old_meters_path = write_csv(
        tmp_path / "earlier" / "m.csv", "r,A,2020-01-01,1,1,1,1,,,false"
    )
    build_regional_summary(nodes, Delivery(spark, old_meters_path), output_path)

    lines = [
        "r,A,2024-03-01,1,2,3,1,,,true",
        "r,A,2024-03-01,,,,,,,",
        "r,B,2024-03-01,,,,,,,",
        "",
    ]
    meters = Delivery(spark, write_csv(tmp_path / "meters" / "m.csv", *lines))
    outputs = build_regional_summary(nodes, meters, output_path)
    expected = [("West", "Wind", date(2024, 3, 1), 1.0, 2.0, 3.0, 0.5, 1, 2.0, 2)]
    assert outputs["summary"].collect() == expected
    assert [path.name for path in tmp_path.glob("out/summary/date=*")] == [
        "date=2024-03-01"
    ]
    assert outputs["unknown_nodes"].collect() == [("B", 1)]
    assert values(outputs["dropped_node_lines"], "line_no", "line_text") == [
        (3, "oops")
    ]
    assert values(outputs["dropped_meter_lines"], "line_no", "reason") == [
        (5, "field_count")
    ]


def test_malformed_line_is_reported_and_aborts_only_its_folder(spark, tmp_path):
    line = ",r,A,,2.5" + "," * 10
    write_csv(tmp_path / "in" / "good" / "1.csv", line, line)
    write_csv(tmp_path / "in" / "bad" / "1.csv", line)
    write_csv(tmp_path / "in" / "bad" / "2.csv", line, line.replace("2.5", "n/a"), "")
    write_csv(tmp_path / "in" / "loose.csv")
    load = loads.load_exports(
        Delivery(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert sorted(load.report().collect()) == [
        ("bad", "aborted", 2, 0, 0.0),
        ("good", "loaded", 0, 2, 5.0),
        ("loose.csv", "loaded", 0, 0, 0.0),
    ]
    (bad_line,) = values(load.verdicts.filter("bad_lines > 0"), "first_bad_line")
    assert (bad_line.file_name, bad_line.line_no, bad_line.field_position) == (
        "bad/2.csv",
        3,
        5,
    )


def test_strict_load_appends_valid_deliveries_and_skips_invalid_ones(spark, tmp_path):
    def load(folder, consumption, **options):
        line = f",r,A,,{consumption}" + "," * 10
        write_csv(tmp_path / consumption / folder / "1.csv", line)
        delivery = Delivery(spark, str(tmp_path / consumption))
        loaded_df = loads.load_exports(delivery, str(tmp_path / "out"), **options).rows
        return sorted(values(loaded_df, "folder", "consumption_mwh"))

    assert (
        load("007", "1") == load("007", "oops") == load("bad", "junk") == [("007", 1)]
    )
    assert load("day 2", "2") == load("day 2", "2") == [("007", 1), ("day 2", 2)]
    assert load("day 3", "3", replace=True) == [("day 3", 3)]


def test_regional_summary_rounds_half_up_and_handles_large_values(spark, tmp_path):
    nodes = Delivery(
        spark, write_csv(tmp_path / "nodes" / "n.csv", "A,,Wind,West,,1,true")
    )
    lines = [f"r,A,2024-03-01,1.000025,{10**30},0.000024999999,0.9000005,,,false"] * 2
    meters = Delivery(spark, write_csv(tmp_path / "meters" / "m.csv", *lines))
    (row,) = build_regional_summary(nodes, meters, str(tmp_path / "out"))[
        "summary"
    ].collect()
    assert row[3:7] == (2.0001, 2e30, 0.0, 0.900001)


def test_load_nodes_supports_custom_delimiters(spark, tmp_path):
    folder = write_csv(
        tmp_path / "in" / "n.csv", 'A;"Mill; old";Gas, peak' + ";" * 8, "B", end="|"
    )
    load = loads.load_nodes(Delivery(spark, folder, ";", "|"), str(tmp_path / "out"))
    assert values(load.rows(), "node_name", "node_type") == [("Mill; old", "Gas, peak")]
    assert (load.accepted, load.rejected) == (1, 1)


def test_alert_lookup_prunes_date_partitions(sample, tmp_path):
    delivery = Delivery(sample.spark, sample.path("alert_lines"))
    alerts = loads.load_alerts(delivery, str(tmp_path)).rows()
    result = loads.find_alerts(
        alerts, date(2024, 3, 20), date(2024, 3, 21), alert_type="Outage"
    )
    expected = alerts.filter(
        "alert_type = 'Outage' AND string(alert_timestamp) RLIKE '-03-2[01] '"
    )
    assert count_scanned_partitions(result) == 2 and not expected.isEmpty()
    assert_same_rows(result.collect(), expected.collect())


def test_time_store_sorts_files_by_node_and_prunes_date_partitions(sample, tmp_path):
    readings = sample["power_readings"]
    store = stores.store_partitioned_by_time(readings, str(tmp_path))
    for name in list_data_files(tmp_path):
        node_ids = (
            pq.ParquetFile(tmp_path / name).read()["node_id"].drop_null().to_pylist()
        )
        assert node_ids == sorted(node_ids)
    evening_df = stores.read_time_range(
        store, datetime(2024, 3, 1, 18), datetime(2024, 3, 2)
    )
    day_df = readings.filter("date(reading_timestamp) = '2024-03-01'")
    expected = day_df.filter("hour(reading_timestamp) >= 18")
    assert count_scanned_partitions(evening_df) == 1
    assert_same_rows(values(evening_df, *readings.columns), expected.collect())


def test_time_store_supports_hourly_partitions(make, tmp_path):
    readings = make.readings(
        [*make_reading_series("A", consumption_mwh=[1, 2]), {"reading_id": "untimed"}]
    )
    for _ in range(2):
        store = stores.store_partitioned_by_time(
            readings, str(tmp_path), hourly_partitions=True
        )
    assert (tmp_path / "reading_date=2024-03-01" / "reading_hour=1").is_dir()
    assert values(stores.store_manifest(store), "row_count") == [1, 1, 1]


def test_rebuilding_landing_warehouse_with_buckets_preserves_totals(make, tmp_path):
    rows = make_reading_series(
        "A", DAY, consumption_mwh=[1, 9], outage_flag=[True, True]
    )
    tables = make.landing(
        rows + make_reading_series("B", consumption_mwh=[4])
    ), make.nodes(A={})
    warehouse = build_landing_warehouse(*tables, str(tmp_path))
    assert (
        count_scanned_partitions(
            warehouse["landing"].filter("reading_date = '2024-03-02'")
        )
        == 1
    )
    range_audit = landing_audit(warehouse).collect()
    bucket_audit = landing_audit(
        build_landing_warehouse(*tables, str(tmp_path), buckets=2)
    ).collect()
    assert ("surges", 1, 9.0) in range_audit
    assert_same_rows(bucket_audit, range_audit)


def test_count_mismatch_raises_reconciliation_error():
    require_equal_counts(stored=3, given=3)
    with pytest.raises(ReconciliationError, match="stored = 2, given = 3"):
        require_equal_counts(stored=2, given=3)


def test_published_messages_are_ordered_and_decode_to_loaded_rows(sample, tmp_path):
    delivery = Delivery(sample.spark, sample.path("reading_lines"))
    feed = tmp_path / "feed"
    published = transfer.publish_readings(delivery, str(feed))
    tables = [
        pq.read_table(feed / name).to_pylist() for name in sorted(list_data_files(feed))
    ]
    sort_keys = [
        (row["partition_key"], row["message_id"]) for table in tables for row in table
    ]
    load = loads.load_readings(delivery, str(tmp_path / "loaded"))
    assert sort_keys == sorted(sort_keys) and published.sent == len(sort_keys)
    assert len({message_id for _, message_id in sort_keys}) == len(sort_keys)
    assert published.sent + published.skipped == load.accepted + load.rejected

    columns = ["reading_id", "reading_timestamp", "consumption_mwh", "voltage_kv"]
    decoded_df = decode_messages(published.messages, columns).select(columns)
    assert load.rows().select(columns).exceptAll(decoded_df).isEmpty()


def test_message_summary_resumes_from_failed_stage(spark, make, tmp_path, monkeypatch):
    def publish(name, *consumption):
        lines = [f"r,A,2024-03-01T00:00:00Z,{value},,,,,,,," for value in consumption]
        delivery = Delivery(spark, write_csv(tmp_path / name / "r.csv", *lines))
        transfer.publish_readings(delivery, str(tmp_path / "feed" / name))

    def run():
        feed = read_feed(spark, str(tmp_path / "feed"))
        summary = message_summary.summarise_messages(
            feed, make.nodes(A={}), str(tmp_path / "out")
        )
        return values(summary, "total_consumption_mwh", "reading_count")

    publish("first", 1, 2)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(message_summary, "clean_readings", lambda *_: 1 / 0)
        run()
    export_files = list_data_files(tmp_path / "out" / "export")
    assert (
        run() == [(2.0, 1)]
        and list_data_files(tmp_path / "out" / "export") == export_files
    )
    publish("correction", 5)
    assert run() == [(5.0, 1)]


def test_merge_nodes_is_idempotent(spark, make, tmp_path):
    table = merges.node_master(spark, str(tmp_path / "nodes"))
    table.replace(make.nodes(A={"node_name": "old"}, B={}, C={"node_name": "kept"}))
    lines = [prefix + "," * 9 for prefix in ("A,first", "A,", "B,", "D,new")]
    delivery = Delivery(
        spark, write_csv(tmp_path / "in" / "n.csv", *lines, "C,too short")
    )

    def merge():
        merged_df = merges.merge_nodes(
            table, delivery, str(tmp_path / "lines")
        ).orderBy("node_id")
        return list(zip(*values(merged_df, "node_name", "change_type")))

    expected_names = (None, None, "kept", "new")
    assert merge() == [expected_names, ("updated", "unchanged", "absent", "inserted")]
    assert merge() == [
        expected_names,
        ("unchanged", "unchanged", "absent", "unchanged"),
    ]


def test_refresh_retry_recovers_and_keeps_unchanged_partitions(
    spark, make, tmp_path, monkeypatch
):
    times = [
        timestamp_at(days=0),
        timestamp_at(days=1),
        timestamp_at(days=2),
        timestamp_at(days=2, hours=1),
        None,
    ]
    initial_rows = make_reading_series(
        "A", reading_timestamp=times, consumption_mwh=[1, 2, 3, 4, 5]
    )
    later_event_time = {"event_time": timestamp_at(days=9)}
    incoming_rows = [
        {**initial_rows[0], **later_event_time},
        {
            **initial_rows[1],
            **later_event_time,
            "reading_timestamp": timestamp_at(days=5),
        },
        {**initial_rows[2], **later_event_time, "reading_timestamp": None},
        {**initial_rows[3], "event_time": START, "consumption_mwh": 99},
    ]
    store = HourlySummaryStore(spark, str(tmp_path))
    store.build(make.landing(initial_rows))
    files_before = list_data_files(tmp_path / "summary")

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        store.refresh(make.landing(incoming_rows))
    changes = values(
        store.refresh(make.landing(incoming_rows)), "hour_bucket", "change_type"
    )
    expected_changes = [
        (timestamp_at(days=1), "deleted"),
        (timestamp_at(days=2), "deleted"),
        (timestamp_at(days=5), "inserted"),
    ]
    assert_same_rows(changes, [*expected_changes, (None, "updated")])
    files_after = list_data_files(tmp_path / "summary")
    rebuilt_df = hourly_node_summary(
        clean_readings(make.landing(initial_rows + incoming_rows))
    )
    parquet_df = spark.read.parquet(str(tmp_path / "summary"))
    assert_same_rows(parquet_df.drop("reading_date").collect(), rebuilt_df.collect())
    assert_same_rows(store.read().collect(), parquet_df.collect())
    assert [name.partition("/")[0] for name in files_before & files_after] == [
        "reading_date=2024-03-01"
    ]

    assert store.refresh(make.landing(incoming_rows)).isEmpty()
    assert list_data_files(tmp_path / "summary") == files_after


def test_refresh_does_not_read_unaffected_partitions(spark, make, tmp_path):
    initial_rows = make_reading_series("A", DAY, consumption_mwh=[1, 2])
    store = HourlySummaryStore(spark, str(tmp_path))
    store.build(make.landing(initial_rows))
    for table in ("summary", "clean"):
        corrupt_data_files(tmp_path / table / "reading_date=2024-03-01")
    replay, correction = (
        {**row, "event_time": timestamp_at(days=9)} for row in initial_rows
    )
    changes = store.refresh(
        make.landing([replay, {**correction, "consumption_mwh": 7}])
    )
    assert values(changes, "change_type", "total_consumption_mwh") == [("updated", 7.0)]


def test_file_alerts_are_emitted_exactly_once_with_unique_keys(
    sample, tmp_path, monkeypatch
):
    spark = sample.spark
    paths = (str(tmp_path / "feed"), str(tmp_path / "alerts"))
    delivery = Delivery(spark, sample.path("reading_lines"))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(StreamJob, "catch_up", lambda _: 1 / 0)
        alert_on_files(delivery, *paths)
    run = alert_on_files(delivery, *paths)
    published = transfer.publish_readings(delivery, str(tmp_path / "elsewhere"))
    expected = detect_faults(
        decode_messages(published.messages), carried=run.alerts.columns[:2]
    )
    assert_same_rows(
        run.alerts.drop("event_time").collect(), expected.drop("event_time").collect()
    )
    assert (run.sent, run.skipped) == (
        published.sent,
        published.skipped,
    ) and run.alerted > 0

    next_delivery = Delivery(
        spark, write_csv(tmp_path / "later" / "r.csv", "r,A,,,,,,,,,,True")
    )
    for _ in range(2):
        rerun = alert_on_files(next_delivery, *paths)
    ids = values(rerun.alerts, "message_id")
    assert rerun.alerted == 1 and len(set(ids)) == len(ids) == run.alerted + 1


def test_compaction_recovers_without_data_loss_and_is_idempotent(
    make, tmp_path, monkeypatch
):
    rows = [
        {
            **row,
            "event_time": timestamp_at(days=i % 6),
            "reading_timestamp": START if i else None,
        }
        for node in "CAB"
        for i, row in enumerate(make_reading_series(node, consumption_mwh=range(12)))
    ]
    landing_df = stores.backfill_landing_table(
        make.landing(rows + rows[:5]), str(tmp_path)
    )
    expected = landing_df.collect()
    files_before = list_data_files(tmp_path)
    job = compaction.PartitionCompactor(landing_df.sparkSession, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(compaction, "replace_partitions", lambda *_, **__: 1 / 0)
        job.run()
    corrupt_data_files(tmp_path / "reading_date=2024-03-01")
    job.run()
    compacted_file, null_date_file = sorted(
        name for name in list_data_files(tmp_path) if not name.startswith("_")
    )
    node_ids = pq.ParquetFile(tmp_path / compacted_file).read()["node_id"].to_pylist()
    assert (
        len(files_before) == 7
        and null_date_file in files_before
        and node_ids == sorted(node_ids)
    )
    assert_same_rows(
        landing_df.sparkSession.read.parquet(str(tmp_path)).collect(), expected
    )
    job.run()
    assert {compacted_file, null_date_file} <= list_data_files(tmp_path)


def test_compaction_report_accounts_for_every_row(awkward):
    report = landing_compaction(awkward.spark, awkward.folder).collect()
    expected_sql = """
        SELECT reading_timestamp::DATE, count(*), count(DISTINCT reading_id),
            count(DISTINCT event_time::DATE), sum(consumption_mwh)::DOUBLE
        FROM landed_readings GROUP BY ALL"""
    assert_same_rows(
        [row[:5] for row in report], to_tuples(run_sql(expected_sql, awkward.folder))
    )
    assert all(
        row.files_before >= row.arrival_dates and row.files_after == 1 for row in report
    )
