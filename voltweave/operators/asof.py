"""As-of join that matches each row to the nearest event in time with the same key."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present
from voltweave.functions.times import epoch_micros, to_micros
from voltweave.operators.dedupe import deduplicate_by_key
from voltweave.operators.sequence import along, last_non_null


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with the names of its timestamp column and tie-breaking ID column."""

    rows: DataFrame
    time: str
    id: str


def asof_join(
    probes: Timeline,
    events: Timeline,
    join_key: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Return every probe row with a struct column ``match`` holding its nearest event, or null.

    A backward join picks the latest event at or before the probe, breaking ties by highest ID. A
    forward join picks the earliest at or after it, breaking ties by lowest ID. The tolerance is
    inclusive, and null keys or timestamps never match. The inputs are unioned into one ordered
    sequence and events are forward-filled along it, which avoids a many-to-many join.
    """
    direction = -1 if forward else 1
    tie_breaker = F.asc(events.id) if forward else F.desc(events.id)
    candidates = deduplicate_by_key(
        events.rows.filter(all_present(join_key, events.time)),
        [join_key, events.time],
        [tie_breaker],
    )
    event_rows = candidates.select(
        join_key,
        (epoch_micros(events.time) * direction).alias("step"),
        F.lit(False).alias("is_probe"),
        F.struct(*[name for name in candidates.columns if name != join_key]).alias(
            "event"
        ),
    )
    probe_rows = probes.rows.select(
        join_key,
        (epoch_micros(probes.time) * direction).alias("step"),
        F.lit(True).alias("is_probe"),
        F.col(probes.id).alias("probe_id"),
        F.struct(*probes.rows.columns).alias("probe"),
    )
    merged = along(
        event_rows.unionByName(probe_rows, allowMissingColumns=True),
        [join_key],
        ["step", "is_probe", "probe_id"],
        nearest=last_non_null(F.col("event")),
    )
    gap_micros = F.col("step") - epoch_micros(F.col("nearest")[events.time]) * direction
    match = F.when(gap_micros <= to_micros(tolerance), F.col("nearest"))
    return merged.filter("is_probe").select("probe.*", match.alias("match"))
