"""Tests for streaming output timing and consistency across batching, restarts and failures."""

import os
from datetime import datetime, timedelta
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    list_data_files,
    count_scanned_partitions,
    corrupt_data_files,
)
from tests.rows import (
    START,
    timestamp_at,
    message,
    make_reading_series,
    values,
    write_csv,
    write_table,
)
from voltweave import schemas
from voltweave.filesystem import Location
from voltweave.functions.times import MINUTE
from voltweave.jobs.activity_refresh import activity_changes, activity_refresh_job
from voltweave.jobs.compaction import PartitionCompactor
from voltweave.operators.lookup import annotate_hot_keys
from voltweave.plans.workspace import get_shared_folder
from voltweave.queries.streams.monitoring import (
    alert_latency_report,
    overvoltage_latency_report,
)
from voltweave.session import scoped_settings
from voltweave.sinks.loads import accepted_rows, rejected_lines
from voltweave.sinks.messages import publish_heartbeat
from voltweave.sources.messages import decode_messages, read_feed
from voltweave.streaming import detectors, rules, screening, sessions, upserts
from voltweave.streaming.file_loads import (
    incremental_load_job,
    incremental_warehouse_job,
)
from voltweave.streaming.forwarding import forwarding_job
from voltweave.streaming.job import StreamJob
from voltweave.streaming.landing import partitioned_landing_job
from voltweave.streaming.lookups import MonitorLookups
from voltweave.streaming.monitor import MonitorSettings, monitor_job
from voltweave.streaming.node_updates import NodeAwareLanding
from voltweave.streaming.replay import Replay


class FeedFixture:
    """A file stream source that tests write to, with an output path for the job under test."""

    def __init__(self, spark, base_dir, schema=schemas.MESSAGES):
        self.folder = base_dir / "feed"
        self.target = str(base_dir / "job")
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), schema)
        self._numbers = count()

    def send(self, *rows):
        write_table(
            self.folder / f"{next(self._numbers)}.parquet", self.stream.schema, rows
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FeedFixture(spark, tmp_path)


@pytest.fixture
def lookups(awkward):
    return MonitorLookups.load(awkward)


@pytest.fixture
def crash_once(monkeypatch):
    """Make batch handlers fail once after processing batch 1, before Spark commits it."""
    original_each_batch = StreamJob.each_batch

    def failing_each_batch(job, name, df, handler, mode="append"):
        attempts = count()

        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and next(attempts) == 0:
                raise OSError("lost")

        return original_each_batch(job, name, df, handle_and_crash, mode)

    monkeypatch.setattr(StreamJob, "each_batch", failing_each_batch)

    def crash_and_resume(job):
        with pytest.raises(StreamingQueryException, match="lost"):
            job.catch_up()
        return job.catch_up()

    return crash_and_resume


def test_one_minute_windows_match_batch_results_across_restarts(
    awkward, lookups, tmp_path
):
    replay = Replay(awkward["grid_messages"], min_slices=3, drain=True)
    readings = rules.with_window_time(decode_messages(awkward["grid_messages"]))
    nodes = lookups.nodes
    nominal_voltages = lookups.nominal_voltages
    expected = {
        "overvoltage": rules.detect_sustained_overvoltage(
            readings, nodes, nominal_voltages, MINUTE
        ),
        "peak": rules.detect_peak_demand(
            readings, nodes, lookups.region_capacity, MINUTE
        ),
        "renewable": rules.compute_renewable_mix(readings, nodes, MINUTE),
    }
    settings = MonitorSettings(**{f"{name}_window": MINUTE for name in expected})
    job = replay.play(
        monitor_job(replay.stream, lookups, str(tmp_path), list(expected), settings)
    )
    for name, expected_df in expected.items():
        assert (
            job.counters[name]["dropped_by_watermark"] == 0
            and not expected_df.isEmpty()
        )
        assert_same_rows(
            job[name].collect(), expected_df.drop("reading_count").collect()
        )
    partitions = {path.name for path in (tmp_path / "renewable").glob("date=*")}
    assert partitions == {"date=2024-03-09", "date=2024-03-10"}


def test_replay_emits_each_row_once_in_order_and_deletes_staged_files(
    awkward, tmp_path
):
    messages = awkward["grid_messages"]
    replay = Replay(messages, max_rows_per_task=10)
    batches = []
    stream_df = replay.stream.withColumn("file", F.col("_metadata.file_path"))
    job = StreamJob(awkward.spark, str(tmp_path))
    replay.play(
        job.each_batch(
            "seen", stream_df, lambda batch_df, _: batches.append(batch_df.collect())
        )
    )
    event_times = [[row.event_time for row in batch] for batch in batches]
    assert len(batches) == 10 and all(max(a) < min(b) for a, b in pairwise(event_times))
    assert_same_rows(
        [row[:-1] for batch in batches for row in batch], messages.collect()
    )
    assert not Location(awkward.spark, batches[0][0].file).exists()


def test_replay_closes_last_window_and_balances_slices_despite_outlier_timestamp(
    make, tmp_path
):
    event_times = [
        *(timestamp_at(seconds=second) for second in range(9)),
        datetime(9500, 1, 1),
    ]
    archive = make.messages(
        message(n, time, outage_flag=True) for n, time in enumerate(event_times)
    )
    replay = Replay(archive, drain=True)
    assert values(archive.groupBy(replay.slice_number()).count(), "count") == [5, 5]
    job = replay.play(sessions.fault_episode_job(replay.stream, str(tmp_path)))
    assert sorted(values(job["episodes"], "fault_count")) == [1, 9]


def test_counters_persist_across_restarts_and_beyond_progress_retention(spark, feed):
    def create_job():
        job = StreamJob(spark, feed.target).append("copy", feed.stream)
        job.settings["spark.sql.streaming.numRecentProgressUpdates"] = "3"
        return job

    job = create_job().start(timedelta(0))
    for minute in range(5):
        publish_heartbeat(spark, str(feed.folder), timestamp_at(minutes=minute))
        job.settle()
    job.stop()
    feed.send(message(1, START))
    assert create_job().catch_up().counters["copy"]["rows_read"] == 6


def test_window_emits_after_watermark_and_drops_late_data(spark, feed, lookups):
    def restart_job():
        return monitor_job(
            feed.stream, lookups, feed.target, ["overvoltage"]
        ).catch_up()

    def make_message(message_id, kv, **offset):
        return message(message_id, timestamp_at(**offset), "hot", voltage_kv=kv)

    feed.send(
        make_message(1, 200, minutes=1), make_message(2, 100, minutes=5, seconds=10)
    )
    assert restart_job()["overvoltage"].isEmpty()
    feed.send(make_message(3, 100, minutes=4, seconds=59))
    publish_heartbeat(spark, str(feed.folder), timestamp_at(minutes=5, seconds=20))
    assert values(restart_job()["overvoltage"], "avg_voltage_kv") == [150.0]
    feed.send(make_message(4, 900, minutes=2))
    job = restart_job()
    assert values(job["overvoltage"], "avg_voltage_kv") == [150.0]
    assert job.counters["overvoltage"]["dropped_by_watermark"] == 1


def test_running_monitor_ingests_messages_without_duplicates_on_restart(feed, lookups):
    job = monitor_job(feed.stream, lookups, feed.target).start(timedelta(0))
    write_table(feed.folder / ".partial", schemas.MESSAGES, [message(1, START, "hot")])
    (feed.folder / ".partial").rename(feed.folder / "complete.parquet")
    job.settle()
    job.stop()
    assert values(job.catch_up()["landing"], "reading_id", "region") == [
        ("R1", "North")
    ]
    assert (
        count_scanned_partitions(job["landing"].where("reading_date = '2024-03-02'"))
        == 0
    )


@pytest.mark.parametrize("noted", [False, True])
def test_stream_joins_lookup_too_large_to_broadcast(spark, make, feed, noted):
    messages = [message(n, START, "hot" if n % 3 else f"n{n}") for n in range(300)]
    feed.send(*messages)
    nodes = make.nodes(hot={"region": "West"}, n3={"region": "East"})
    if noted:
        nodes = annotate_hot_keys(
            nodes, "node_id", decode_messages(make.messages(messages))
        )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched_df = rules.enrich_readings(decode_messages(feed.stream), nodes)
        job = StreamJob(spark, feed.target).append("landing", enriched_df).catch_up()
    assert sorted(values(job["landing"], "region")) == ["East"] + ["West"] * 200


def test_stored_alerts_are_forwarded_to_another_sink(spark, feed, lookups, tmp_path):
    monitor = monitor_job(feed.stream, lookups, feed.target, ["faults"]).catch_up()
    sink_options = {"path": str(tmp_path / "receiver")}
    forwarder = forwarding_job(
        monitor.follow("faults"), str(tmp_path / "on"), "json", sink_options
    )
    for message_id in (1, 2):
        feed.send(message(message_id, START, outage_flag=True))
        monitor.catch_up()
        forwarder.catch_up()
    assert sorted(values(spark.read.json(sink_options["path"]), "message_id")) == [1, 2]


def test_query_failure_stops_other_queries(spark, feed):
    feed.send(message(1, START))
    failing_df = feed.stream.withColumn("body", F.raise_error("broken").cast("string"))
    job = (
        StreamJob(spark, feed.target)
        .append("sound", feed.stream)
        .append("broken", failing_df)
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        job.start().wait()
    assert not spark.streams.active


def test_silent_node_is_reported_before_it_resumes_sending(feed):
    job = sessions.silent_node_job(feed.stream, feed.target)
    feed.send(message(1, START, "quiet"), message(2, START, "punctual"))
    job.catch_up()
    null_key_message = {**message(4, timestamp_at(minutes=31)), "partition_key": None}
    feed.send(message(3, timestamp_at(minutes=30), "punctual"), null_key_message)
    assert_same_rows(
        job.catch_up()["silences"].collect(),
        [("quiet", START, timestamp_at(minutes=30))],
    )


def test_fault_episode_spans_batches_and_emits_when_session_closes(feed):
    job = sessions.fault_episode_job(feed.stream, feed.target)
    feed.send(message(1, START, outage_flag=True))
    assert job.catch_up()["episodes"].isEmpty()
    feed.send(
        message(2, timestamp_at(minutes=5), frequency_hz=49.5),
        message(3, timestamp_at(minutes=11)),
    )
    episodes = job.catch_up()["episodes"].collect()
    assert_same_rows(episodes, [("A", START, timestamp_at(minutes=5), 2, 1, 49.5)])


def test_dead_letter_job_preserves_body_and_ignores_heartbeats(spark, feed):
    invalid_message = message(2, START, voltage_kv="--")
    feed.send(message(1, START, voltage_kv=1), invalid_message)
    publish_heartbeat(spark, str(feed.folder), START)
    job = screening.dead_letter_job(feed.stream, feed.target).catch_up()
    assert values(job["quarantine"], "body") == [invalid_message["body"]]
    assert values(job["sound"], "message_id", "voltage_kv") == [(1, 1)]


def test_future_timestamp_does_not_mark_other_messages_late(make, feed, crash_once):
    job = screening.late_arrival_job(feed.stream, make.nodes(A={}), feed.target)
    feed.send(
        message(1, START, timestamp=timestamp_at(days=9)),
        message(2, START, consumption_mwh=1),
    )
    job.catch_up()
    feed.send(
        message(3, timestamp_at(seconds=20), timestamp=START, consumption_mwh=2),
        message(4, timestamp_at(seconds=20.001), timestamp=START, consumption_mwh=4),
    )
    expected = [
        (timestamp_at(minutes=15), None, 2, 3),
        (timestamp_at(days=9, minutes=15), None, 1, None),
    ]
    assert sorted(crash_once(job)["totals"].collect()) == expected
    assert (
        values(job["late"], "message_id") == [4]
        and screening.count_late_messages(job) == 1
    )


def test_deduplication_emits_earliest_record_exactly_once(spark, tmp_path, crash_once):
    def make_record(reading_id, **offset):
        return {"reading_id": reading_id, "event_time": timestamp_at(**offset)}

    feed = FeedFixture(spark, tmp_path, schemas.LANDING)
    job = screening.deduplication_job(feed.stream, feed.target)
    feed.send(
        make_record("a", seconds=2),
        make_record("a", seconds=1),
        make_record("a", seconds=1),
    )
    job.catch_up()
    feed.send(make_record("a", days=400), make_record("b", days=400))
    deduplicated = values(crash_once(job)["first_copies"], "reading_id", "event_time")
    assert sorted(deduplicated) == [
        ("a", timestamp_at(seconds=1)),
        ("b", timestamp_at(days=400)),
    ]
    assert screening.count_dropped_duplicates(job) == 3

    feed.send(make_record("b", days=401))
    restarted_job = screening.deduplication_job(feed.stream, feed.target).catch_up()
    assert screening.count_dropped_duplicates(restarted_job) == 4
    state = spark.read.format("statestore").load(job.path("_checkpoints/first_copies"))
    assert "string" not in state.schema["value"].dataType.simpleString()


def test_spike_detection_keeps_state_and_skips_out_of_order_readings(feed, crash_once):
    def make_message(message_id, minute, consumption):
        measured_at = timestamp_at(minutes=minute)
        return message(
            message_id,
            timestamp_at(hours=message_id),
            timestamp=measured_at,
            consumption_mwh=consumption,
        )

    job = detectors.demand_spike_job(feed.stream, feed.target)
    feed.send(make_message(1, 5, 10), make_message(2, 5, 500))
    job.catch_up()
    feed.send(make_message(3, 4, 900), make_message(4, 6, 20))
    crash_once(job)
    feed.send(make_message(5, 7, 5))
    spikes = values(job.catch_up()["spikes"], "message_id", "pct_change")
    assert sorted(spikes) == [(4, 100.0), (5, -75.0)]


def test_spike_detection_loads_state_only_for_nodes_in_batch(feed, monkeypatch):
    job = detectors.demand_spike_job(feed.stream, feed.target)
    feed.send(*(message(n, START, f"n{n}", consumption_mwh=1) for n in range(50)))
    job.catch_up()
    processed_nodes = []
    original_along = detectors.along

    def spy_along(df, *args, **kwargs):
        processed_nodes.extend(values(df, "node_id"))
        return original_along(df, *args, **kwargs)

    monkeypatch.setattr(detectors, "along", spy_along)
    feed.send(message(50, timestamp_at(minutes=1), "n7", consumption_mwh=2))
    assert values(job.catch_up()["spikes"], "message_id") == [
        50
    ] and processed_nodes == ["n7", "n7"]


def test_late_message_is_counted_without_changing_node_status(feed, crash_once):
    job = upserts.node_status_job(feed.stream, feed.target)
    feed.send(message(1, timestamp_at(minutes=5), outage_flag=True))
    job.catch_up()
    feed.send(message(2, timestamp_at(minutes=6), timestamp=START))
    assert values(crash_once(job)["status"], "status", "message_count") == [
        ("Outage", 2)
    ]


def test_upsert_does_not_overwrite_newer_record_with_older(make, feed, crash_once):
    landing = make.landing(
        {"reading_id": key, "event_time": timestamp_at(hours=1)} for key in "ab"
    )
    job = upserts.clean_upsert_job(feed.stream, make.nodes(A={}), landing, feed.target)
    feed.send(
        message(9, timestamp_at(hours=1), reading_id="a"),
        message(8, timestamp_at(hours=2), reading_id="c"),
    )
    job.catch_up()
    feed.send(
        *(message(n, START, reading_id=key) for n, key in enumerate("abc", start=10))
    )
    assert_same_rows(
        values(crash_once(job)["clean"], "reading_id", "message_id", "change_type"),
        [("a", 9, "updated"), ("b", None, "kept"), ("c", 8, "inserted")],
    )


def test_late_message_rewrites_only_its_date_partition(
    make, feed, tmp_path, crash_once
):
    job = upserts.live_regional_summary_job(feed.stream, make.nodes(A={}), feed.target)
    feed.send(
        message(1, START, consumption_mwh=1),
        message(2, timestamp_at(days=1), consumption_mwh=2),
    )
    job.catch_up()
    files_before = list_data_files(tmp_path / "job" / "summary")
    feed.send(message(3, timestamp_at(days=30), timestamp=START, consumption_mwh=4))
    totals = values(crash_once(job)["summary"].orderBy("date"), "total_consumption_mwh")
    (unchanged_file,) = files_before & list_data_files(tmp_path / "job" / "summary")
    assert totals == [5.0, 2.0] and unchanged_file.startswith("date=2024-03-02")


def test_incremental_load_processes_each_file_exactly_once(spark, tmp_path, crash_once):
    line = "r,A,2024-03-01T00:00:00Z,2,,,,,,,,"
    input_dir = write_csv(
        tmp_path / "inbox" / "first.csv", line, line, "a made-up bad line"
    )
    job = incremental_load_job(spark, input_dir, str(tmp_path / "job")).catch_up()
    write_csv(tmp_path / "inbox" / "sub" / "second.csv", line)
    write_csv(tmp_path / "inbox" / "empty.csv")
    os.utime(tmp_path / "inbox" / "sub" / "second.csv", (1e9, 1e9))
    scratch_dir = Location(spark, f"{get_shared_folder(spark)}/voltweave")
    entries_before = set(scratch_dir.entries())
    assert sorted(crash_once(job).catch_up()["ledger"].collect()) == [
        ("empty.csv", "loaded", 0, 0, 0, 0.0),
        ("first.csv", "loaded", 3, 1, 2, 4.0),
        ("sub/second.csv", "loaded", 1, 0, 1, 2.0),
    ]
    assert set(scratch_dir.entries()) == entries_before
    assert accepted_rows(job["lines"]).columns == schemas.READINGS.names
    assert accepted_rows(job["lines"]).count() == 3
    assert values(rejected_lines(job["lines"]), "file_name", "line_no") == [
        ("first.csv", 4)
    ]


def test_latency_report_counts_all_messages_and_alerts(sample):
    report = alert_latency_report(sample.spark, sample.folder).toPandas()
    messages = sample["grid_messages"]
    assert report.message_count.sum() == messages.count()
    assert (
        report.alert_count.sum()
        == rules.detect_faults(decode_messages(messages)).count()
    )
    assert (report.lag_seconds < report.mean_latency_seconds).all()
    assert (report.within_target == (report.max_latency_seconds + 10 <= 30)).all()


def test_overvoltage_latency_report_covers_closed_windows(awkward):
    report = overvoltage_latency_report(awkward.spark, awkward.folder).toPandas()
    assert report.alert_count.sum() > 0 and (report.max_latency_seconds > 0).all()
    assert (
        (report.after_window_end_seconds - report.max_latency_seconds)
        .round()
        .eq(31)
        .all()
    )


def test_invalid_export_directory_is_aborted_without_affecting_other_loads(
    spark, tmp_path, crash_once
):
    line = ",r,A,,2.5" + "," * 10
    input_dirs = [str(tmp_path / name) for name in ("exports", "nodes", "alerts")]
    job = incremental_warehouse_job(spark, *input_dirs, str(tmp_path / "warehouse"))
    write_csv(tmp_path / "exports" / "monday" / "1.csv", line)
    write_csv(tmp_path / "nodes" / "1.csv", "A" + "," * 10, "a made-up bad line")
    job.catch_up()
    write_csv(tmp_path / "exports" / "tuesday" / "1.csv", line)
    write_csv(tmp_path / "exports" / "tuesday" / "2.csv", "a made-up bad line")
    write_csv(tmp_path / "exports" / "wednesday" / "1.csv", line, line)
    assert sorted(crash_once(job)["export_ledger"].collect()) == [
        ("monday/1.csv", "loaded", 1, 0, 1, 2.5),
        ("tuesday/1.csv", "aborted", 1, 0, 0, 0.0),
        ("tuesday/2.csv", "aborted", 1, 1, 0, 0.0),
        ("wednesday/1.csv", "loaded", 2, 0, 2, 5.0),
    ]
    loaded_counts = [
        accepted_rows(job[name]).count() for name in ("landing", "nodes", "alerts")
    ]
    assert loaded_counts == [3, 1, 0]
    assert (line, "folder_aborted") in values(
        rejected_lines(job["landing"]), "line_text", "reason"
    )


def test_activity_refresh_merges_each_file_once_into_affected_partitions(
    make, tmp_path, crash_once
):
    archive = make.readings(
        make_reading_series("A", timedelta(days=1), voltage_kv=[100, 200])
    )
    input_dir = write_csv(
        tmp_path / "inbox" / "1.csv", "r,A,2024-03-01T00:30:00Z,,,,130,,,,,"
    )
    job = activity_refresh_job(archive, input_dir, str(tmp_path / "job")).catch_up()
    expected = [(115.0, 2, "updated"), (200.0, 1, "kept")]
    columns = ("avg_voltage_kv", "reading_count", "change_type")
    assert_same_rows(values(activity_changes(job), *columns), expected)

    corrupt_data_files(tmp_path / "job" / "activity" / "reading_date=2024-03-02")
    write_csv(tmp_path / "inbox" / "2.csv", "r,A,2024-03-01T00:45:00Z,,,,160,,,,,")
    first_day_df = crash_once(job)["activity"].where("reading_date = '2024-03-01'")
    assert values(first_day_df, *columns[:2]) == [(130.0, 3)]


@pytest.mark.parametrize("hourly", [False, True])
def test_late_message_is_appended_to_its_historical_partition(
    spark, make, feed, crash_once, hourly
):
    def create_job():
        history = make.landing(
            make_reading_series("A", timedelta(days=1), consumption_mwh=[1, 2])
        )
        return partitioned_landing_job(
            feed.stream, make.nodes(A={}), history, feed.target, hourly
        )

    feed.send(message(1, timestamp_at(days=9), consumption_mwh=4))
    create_job().catch_up()
    feed.send(message(2, timestamp_at(days=9), timestamp=START, consumption_mwh=8))
    job = crash_once(create_job())
    PartitionCompactor(spark, job.path("landing")).run()
    table = spark.read.parquet(job.path("landing"))
    first_day_df = table.where("reading_date = '2024-03-01'")
    assert sorted(values(first_day_df, "consumption_mwh", "is_streamed")) == [
        (1, False),
        (8, True),
    ]
    assert (
        count_scanned_partitions(first_day_df) == 1
        and table.count() == 4
        and len(table.inputFiles()) == 3
    )


def test_held_messages_are_loaded_once_when_node_is_registered(make, feed, crash_once):
    landing = NodeAwareLanding(
        feed.stream, make.nodes(A={"region": "West"}), feed.target
    )
    feed.send(message(1, START, "A"), message(2, START, "B"), message(3, START, "C"))
    landing.job.catch_up()
    feed.send(message(4, timestamp_at(hours=1), "B"))
    with pytest.raises(StreamingQueryException, match="lost"):
        landing.job.catch_up()
    for _ in range(2):
        landing.take_up(
            make.nodes(A={"region": "East"}, B={"region": "North"}),
            timestamp_at(hours=5),
        )
    feed.send(
        *(
            message(n + 1, timestamp_at(hours=n), node)
            for n, node in enumerate("AAB", start=4)
        )
    )
    landing.job.catch_up()
    assert sorted(values(landing.statuses(), "message_id", "status", "region")) == [
        (1, "landed", "West"),
        (2, "recovered", "North"),
        (3, "held", None),
        (4, "recovered", "North"),
        (5, "landed", "West"),
        (6, "landed", "East"),
        (7, "landed", "North"),
    ]
