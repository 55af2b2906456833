"""Reports on the alerts that operators have logged."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present, is_true
from voltweave.functions.numbers import sum_or_zero
from voltweave.functions.times import DAY, MINUTE, elapsed
from voltweave.operators.asof import Timeline, asof_join
from voltweave.operators.lookup import join_lookup
from voltweave.operators.median import exact_median
from voltweave.operators.proximity import group_by_proximity
from voltweave.operators.sequence import along, last_non_null, running_sum
from voltweave.plans.workspace import materialise


def _with_region(alerts: DataFrame, nodes: DataFrame) -> DataFrame:
    pruned_df = alerts.drop("resolution_action")
    return join_lookup(pruned_df, nodes.select("node_id", "region"), "node_id", "left")


def _daily_backlog_changes(alerts: DataFrame) -> DataFrame:
    """Return opened and closed alert counts and net change in affected MW per region and date."""
    opened_on = F.to_date("alert_timestamp")
    closed_on = F.greatest(opened_on, F.to_date("resolution_timestamp"))

    def build_delta(date: Column, sign: int) -> Column:
        return F.struct(date.alias("backlog_date"), F.lit(sign).alias("sign"))

    deltas = F.array(
        build_delta(opened_on, 1),
        build_delta(F.when(F.col("is_resolved"), closed_on), -1),
    )
    sign = F.col("sign")
    return (
        alerts.select("region", "affected_mw", F.inline(deltas))
        .filter(F.col("backlog_date").isNotNull())
        .groupBy("region", "backlog_date")
        .agg(
            F.count_if(sign > 0).alias("opened_count"),
            F.count_if(sign < 0).alias("closed_count"),
            F.sum(F.col("affected_mw") * sign).alias("net_mw"),
        )
    )


def alert_backlog_daily(alerts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each region's end-of-day backlog for every date when any alert opened or closed."""
    valid_alerts = alerts.filter(all_present("alert_timestamp"))
    deltas = materialise(
        _daily_backlog_changes(_with_region(valid_alerts, nodes)), "backlog-movements"
    )
    # This set is bounded by the number of calendar days; the result has one row per date and region.
    dates = deltas.agg(F.collect_set("backlog_date")).scalar()
    date_spine = (
        deltas.select("region")
        .distinct()
        .withColumn("dates", dates)
        .select("region", F.explode("dates").alias("backlog_date"))
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region", "backlog_date")
        .agg(*[sum_or_zero(name).alias(name) for name in deltas.columns[2:]])
    )
    running_window = Window.partitionBy("region").orderBy("backlog_date")
    return daily_deltas.select(
        "region",
        "backlog_date",
        "opened_count",
        "closed_count",
        F.sum(F.col("opened_count") - F.col("closed_count"))
        .over(running_window)
        .alias("open_count"),
        F.sum("net_mw").over(running_window).cast("double").alias("open_affected_mw"),
    )


def alert_resolution_stats(alerts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count alerts by region, type and severity, with the mean and median time to resolve."""
    minutes = elapsed("alert_timestamp", "resolution_timestamp", MINUTE)
    durations = _with_region(alerts, nodes).select(
        F.struct("region", "alert_type", "severity").alias("kind"),
        "is_resolved",
        "affected_mw",
        F.when(F.col("is_resolved") & (minutes >= 0), minutes).alias("minutes"),
    )
    totals = durations.groupBy("kind").agg(
        F.count("*").alias("alert_count"),
        F.count_if(~is_true("is_resolved")).alias("open_count"),
        F.avg("minutes").alias("mean_minutes"),
        sum_or_zero("affected_mw").cast("double").alias("total_affected_mw"),
    )
    return totals.join(
        exact_median(durations, ["kind"], "minutes"), "kind", "left"
    ).select(
        "kind.*",
        "alert_count",
        "open_count",
        "mean_minutes",
        F.col("median").alias("median_minutes"),
        "total_affected_mw",
    )


def recurring_node_alerts(
    alerts: DataFrame, lookback: timedelta = 7 * DAY, min_prior: int = 2
) -> DataFrame:
    """Return alerts preceded by at least ``min_prior`` of the same node and type in ``lookback``.

    Uses a sweep line with three events per alert: read the running totals, add the alert to them,
    and subtract it when the lookback expires. Reads sort first at equal timestamps, which excludes
    simultaneous alerts and includes those exactly ``lookback`` old.
    """
    alert_time = F.col("alert_timestamp")

    def build_event(time: Column, phase: int, weight: int) -> Column:
        return F.struct(
            time.alias("time"),
            F.lit(phase).alias("phase"),
            F.lit(weight).alias("weight"),
        )

    events = F.array(
        build_event(alert_time, 0, 0),
        build_event(alert_time, 1, 1),
        build_event(alert_time + lookback, 2, -1),
    )
    weight = F.col("weight")
    totals = along(
        alerts.filter(all_present("node_id", "alert_type", "alert_timestamp")).select(
            "alert_id", "node_id", "alert_type", "affected_mw", F.inline(events)
        ),
        ["node_id", "alert_type"],
        ["time", "phase", "alert_id"],
        prior_alerts=running_sum(weight),
        previous_alert_at=last_non_null(F.when(weight > 0, F.col("time"))),
        prior_affected_mw=running_sum(F.col("affected_mw") * weight),
    )
    return totals.filter((weight == 0) & (F.col("prior_alerts") >= min_prior)).select(
        "alert_id",
        "node_id",
        "alert_type",
        F.col("time").alias("alert_timestamp"),
        "prior_alerts",
        "previous_alert_at",
        F.col("prior_affected_mw").cast("double"),
    )


def alert_reading_context(
    alerts: DataFrame, readings: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """As-of join each alert to its node's latest reading within ``lookback`` (nulls if none)."""
    alert_times = alerts.select("alert_id", "node_id", "alert_timestamp")
    measurements = readings.select(
        "node_id",
        "reading_id",
        "reading_timestamp",
        "voltage_kv",
        "frequency_hz",
        "outage_flag",
    )
    joined_df = asof_join(
        Timeline(alert_times, "alert_timestamp", "alert_id"),
        Timeline(measurements, "reading_timestamp", "reading_id"),
        "node_id",
        lookback,
    )
    return joined_df.select(*alert_times.columns, "match.*")


def alert_incident_groups(
    alerts: DataFrame,
    nodes: DataFrame,
    radius_km: float = 10.0,
    max_gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Cluster alerts into incidents by distance and time, each keyed by its minimum alert ID."""
    events = join_lookup(
        alerts.filter(all_present("node_id", "alert_timestamp")).select(
            F.col("alert_id").alias("id"),
            F.col("node_id").alias("source"),
            F.col("alert_timestamp").alias("time"),
        ),
        nodes.select(F.col("node_id").alias("source"), "lat", "lon"),
        "source",
        "left",
    )
    members = materialise(
        group_by_proximity(events, radius_km, max_gap), "incident-members"
    )
    incidents = members.groupBy("group").agg(
        F.min("id").alias("incident_id"),
        F.count("*").alias("incident_alerts"),
        F.count_distinct("source").alias("incident_nodes"),
        F.min("time").alias("incident_start"),
    )
    alert_groups = members.select(F.col("id").alias("alert_id"), "group")
    return join_lookup(alert_groups, incidents, "group").drop("group")
