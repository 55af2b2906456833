"""Forward a stream to an external system, such as the operators' database or a message broker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from voltweave.streaming.job import StreamJob


def forwarding_job(
    stream_df: DataFrame, location: str, sink_format: str, options: Mapping[str, str]
) -> StreamJob:
    """Append a stream to any Spark sink, for example ``jdbc`` with ``url`` and ``dbtable``.

    Delivery is at-least-once: the sink is not covered by the checkpoint, so an interrupted batch
    is resent in full and the receiver should deduplicate by key. Forward a persisted output with
    ``StreamJob.follow`` so that an unreachable receiver does not block the upstream job.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.write.format(sink_format).options(**options).mode("append").save()

    return StreamJob(stream_df.sparkSession, location).each_batch(
        "forwarded", stream_df, write_batch
    )
