"""Streaming anomaly detectors that compare each message with its node's baseline or state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.analytics.anomalies import filter_by_z_score, node_baselines
from voltweave.analytics.spikes import is_spike
from voltweave.functions.logic import all_present
from voltweave.functions.numbers import safe_divide
from voltweave.functions.times import epoch_micros
from voltweave.operators.dedupe import deduplicate_by_key
from voltweave.operators.sequence import along, preceding_max
from voltweave.plans.workspace import materialise, scratch_scope
from voltweave.sinks.keyed import KeyedTable
from voltweave.sinks.tables import replace_table
from voltweave.sources.messages import decode_messages
from voltweave.streaming.job import StreamJob

_SPIKE_FIELDS = ("node_id", "reading_timestamp", "consumption_mwh")


def store_baselines(history: DataFrame, path: str) -> DataFrame:
    """Write each node's historical consumption mean and standard deviation, then read them back."""
    baselines = node_baselines(history.filter(all_present("node_id")))
    return replace_table(baselines.select("node_id", "node_mean", "node_std"), path)


def live_zscore_job(
    messages: DataFrame, baselines: DataFrame, location: str, sigma: float = 3.0
) -> StreamJob:
    """Append messages over ``sigma`` standard deviations from their baseline to ``anomalies``."""
    readings = decode_messages(messages, ["node_id", "consumption_mwh"])
    anomalies = filter_by_z_score(readings, baselines, sigma).select(
        "message_id",
        "event_time",
        "node_id",
        F.col("consumption_mwh").cast("double"),
        "node_mean",
        "node_std",
        F.col("z").alias("z_score"),
    )
    return StreamJob(messages.sparkSession, location).append("anomalies", anomalies)


def _recency_key() -> Column:
    """Return a sort key ranking the latest measurement highest, with ties to the earliest arrival.

    The maximum over any sequence of a node's messages is the last accepted one.
    """
    return F.struct(
        "reading_timestamp",
        (-epoch_micros("event_time")).alias("promptness"),
        F.bitwise_not("message_id").alias("precedence"),
        "consumption_mwh",
    )


def _get_last_accepted(readings: DataFrame) -> DataFrame:
    return deduplicate_by_key(readings, ["node_id"], [_recency_key().desc()])


def _detect_spikes(readings: DataFrame, fraction: float) -> DataFrame:
    """Return readings that spike relative to the previous accepted reading in column ``last``."""
    current = F.col("consumption_mwh")
    previous = F.col("last.consumption_mwh")
    is_accepted = F.col("reading_timestamp") > F.col("last.reading_timestamp")
    return readings.filter(is_accepted & is_spike(current, previous, fraction)).select(
        "message_id",
        "node_id",
        "reading_timestamp",
        current.cast("double"),
        previous.cast("double").alias("prev_consumption_mwh"),
        safe_divide((current - previous) * 100, previous).alias("pct_change"),
    )


def demand_spike_job(
    messages: DataFrame, location: str, fraction: float = 0.5
) -> StreamJob:
    """Append a row to ``spikes`` when consumption jumps from the node's last accepted reading.

    A reading is accepted if it was measured after all of the node's earlier arrivals, which skips
    replays and out-of-order readings. The last accepted readings are kept in a table rather than
    in per-key state, so that a hot node's rows in a batch can be split across tasks. Each batch
    reads and upserts state only for the nodes it contains.
    """
    readings = (
        decode_messages(messages, _SPIKE_FIELDS)
        .filter(all_present(*_SPIKE_FIELDS))
        .select("message_id", "event_time", *_SPIKE_FIELDS)
    )
    job = StreamJob(messages.sparkSession, location)
    state_table = KeyedTable(
        job.spark,
        job.path("last_readings"),
        readings.schema,
        ["node_id"],
        _get_last_accepted,
    )
    spike_schema = _detect_spikes(
        readings.withColumn("last", _recency_key()), fraction
    ).schema
    write_spikes = job.batch_table("spikes", spike_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_df = materialise(batch_df, "batch")
            state_df = state_table.read(before=batch_id, keys=batch_df).withColumn(
                "is_new", F.lit(False)
            )
            combined_df = batch_df.withColumn("is_new", F.lit(True)).union(state_df)
            arrival_order = ["is_new", "event_time", "message_id"]
            with_previous_df = along(
                combined_df,
                ["node_id"],
                arrival_order,
                last=preceding_max(_recency_key()),
            )
            write_spikes(_detect_spikes(with_previous_df, fraction), batch_id)
            state_table.upsert(_get_last_accepted(batch_df), batch_id)

    return job.each_batch("spikes", readings, process_batch)
