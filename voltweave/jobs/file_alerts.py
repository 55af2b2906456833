"""End-to-end alerting pipeline: publish reading files as messages, then raise fault alerts."""

import hashlib
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltweave import schemas
from voltweave.filesystem import Location
from voltweave.jobs.loads import Delivery
from voltweave.jobs.transfer import get_max_message_id, publish_readings
from voltweave.sources.messages import decode_messages, read_feed
from voltweave.streaming.job import StreamJob
from voltweave.streaming.rules import FAULT_FIELDS, detect_faults

log = logging.getLogger(__name__)

_PUBLISHED_SCHEMA = schemas.build_schema(
    **schemas.get_column_types(schemas.MESSAGES), position=schemas.LONG
)


@dataclass(frozen=True)
class AlertRunResult:
    """The stored alerts, and how many of the delivery's lines were sent, skipped and alerted on."""

    alerts: DataFrame
    sent: int
    skipped: int
    alerted: int


def _publish_if_absent(delivery: Delivery, feed: str) -> dict:
    """Publish a delivery unless already in the feed, and return its message counts and id range.

    The messages are written to a hidden staging folder, then moved into the feed atomically.
    """
    spark = delivery.spark
    delivery_id = hashlib.sha256(
        Location(spark, delivery.location).uri().encode()
    ).hexdigest()[:16]
    receipt_path = Location(spark, f"{feed}/{delivery_id}/_receipt")
    if not receipt_path.exists():
        staging_dir = f"{feed}/_outgoing/{delivery_id}"
        after_id = get_max_message_id(spark, feed)
        published = publish_readings(delivery, staging_dir, after_id)
        id_range = [after_id + 1, get_max_message_id(spark, staging_dir)]
        receipt = {
            "sent": published.sent,
            "skipped": published.skipped,
            "ids": id_range,
        }
        Location(spark, f"{staging_dir}/_receipt").write_text(json.dumps(receipt))
        Location(spark, staging_dir).move_to(f"{feed}/{delivery_id}")
    return json.loads(receipt_path.read_text())


def alert_on_files(delivery: Delivery, feed: str, location: str) -> AlertRunResult:
    """Publish a delivery to ``feed`` and append the feed's new fault alerts to ``faults``.

    Each alert includes its message's key and position, which trace it to the source line. A
    delivery is identified by its location and published only once, so the job is idempotent: a
    rerun after success, or after a failure at either stage, adds only what is missing.
    """
    receipt = _publish_if_absent(delivery, feed)
    readings = decode_messages(
        read_feed(delivery.spark, feed, _PUBLISHED_SCHEMA), FAULT_FIELDS
    )
    faults = detect_faults(readings, carried=["partition_key", "position"])
    alerts = (
        StreamJob(delivery.spark, location)
        .append("faults", faults)
        .catch_up()["faults"]
    )
    alert_count = alerts.filter(alerts["message_id"].between(*receipt["ids"])).count()
    run = AlertRunResult(alerts, receipt["sent"], receipt["skipped"], alert_count)
    log.info(
        "%s: %d sent, %d skipped, %d alerted", feed, run.sent, run.skipped, run.alerted
    )
    return run
