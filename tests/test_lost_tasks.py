"""Test that results are unchanged when every input task fails partway through and is retried."""

from pyspark import TaskContext

from tests.compare import assert_same_rows
from voltweave import schemas
from voltweave.analytics.outages import outage_events
from voltweave.analytics.replays import clean_readings
from voltweave.jobs.stores import store_partitioned_by_time
from voltweave.sinks.loads import store_load
from voltweave.sources.csv_lines import parse_typed
from voltweave.streaming.replay import Replay
from voltweave.streaming.upserts import node_status_job


def flaky(rows):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("lost")
            yield batch

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_load_stores_and_counts_each_line_once_after_task_retry(awkward, tmp_path):
    lines = awkward["reading_lines"]
    baseline = store_load(
        parse_typed(lines, schemas.READINGS), str(tmp_path / "steady")
    )
    retried = store_load(
        parse_typed(flaky(lines), schemas.READINGS), str(tmp_path / "retried")
    )
    assert (retried.accepted, retried.rejected) == (
        baseline.accepted,
        baseline.rejected,
    )
    assert_same_rows(retried.lines.collect(), baseline.lines.collect())


def test_clustered_table_preserves_all_rows_after_task_retry(awkward, tmp_path):
    readings = awkward["power_readings"]
    stored_df = store_partitioned_by_time(flaky(readings), str(tmp_path)).select(
        readings.columns
    )
    assert_same_rows(stored_df.collect(), readings.collect())


def test_order_dependent_reports_are_unchanged_after_task_retry(awkward):
    landing = awkward["landed_readings"]
    retried, baseline = (
        outage_events(clean_readings(df)) for df in (flaky(landing), landing)
    )
    assert_same_rows(retried.collect(), baseline.collect())


def test_stream_counts_each_message_once_after_task_retry(awkward, tmp_path):
    def run_status_job(name, num_batches, transform):
        replay = Replay(awkward["grid_messages"], num_batches)
        job = node_status_job(transform(replay.stream), str(tmp_path / name))
        return replay.play(job)["status"].collect()

    assert_same_rows(
        run_status_job("retried", 3, flaky), run_status_job("steady", 1, lambda df: df)
    )
