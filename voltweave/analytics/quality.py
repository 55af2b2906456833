"""Data quality audits: key violations, orphan records, sensor defects and row counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave import schemas
from voltweave.functions.logic import all_present
from voltweave.functions.numbers import exact, sum_or_zero, varies

# Valid power factor range for a working sensor, inclusive.
POWER_FACTOR_RANGE = (0.75, 1.0)


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as ``label_column``."""
    labelled = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name and row_count for each table, 0 for an empty one."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def control_totals(
    tables: Mapping[str, DataFrame],
    measures: Mapping[str, str],
    label_column: str = "table_name",
) -> DataFrame:
    """Return row_count and measure_total for each (table, column) pair in ``measures``."""
    totals = {
        name: tables[name].agg(
            F.count("*").alias("row_count"),
            sum_or_zero(measure).cast("double").alias("measure_total"),
        )
        for name, measure in measures.items()
    }
    return union_with_label(totals, label_column)


def key_violations(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Report null and duplicate keys, given (file_name, key_value) rows per source table."""
    is_null_key = F.col("key_value").isNull()
    return (
        union_with_label(keys_by_table, "source_table")
        .groupBy("source_table", "key_value")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
        .filter(is_null_key | (F.col("line_count") > 1))
        .select(
            "source_table",
            F.when(is_null_key, "null_key")
            .otherwise("duplicate_key")
            .alias("violation"),
            "key_value",
            "line_count",
            "file_count",
        )
    )


def orphan_report(
    sources: Mapping[str, tuple[DataFrame, str]], nodes: DataFrame
) -> DataFrame:
    """Count rows with no match in ``nodes``. Each source is a (table, timestamp column) pair."""
    node_references = {
        name: df.select("node_id", F.col(timestamp_column).alias("seen"))
        for name, (df, timestamp_column) in sources.items()
    }
    per_node = (
        union_with_label(node_references, "source_table")
        .groupBy("source_table", "node_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    return per_node.join(nodes, "node_id", "left_anti").select(*per_node.columns)


def sensor_quality_report(
    readings: DataFrame, min_stuck_readings: int = 10
) -> DataFrame:
    """Count invalid readings per node and flag meters stuck at a constant value."""
    consumption = F.col("consumption_mwh")
    generation = F.col("generation_mwh")
    is_valid_power_factor = F.col("power_factor").between(
        *map(exact, POWER_FACTOR_RANGE)
    )
    return readings.groupBy("node_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("reading_timestamp").isNull()).alias("missing_time"),
        F.count_if(~all_present(*schemas.MEASURES.names)).alias("missing_measure"),
        F.count_if(~is_valid_power_factor).alias("bad_power_factor"),
        F.count_if((consumption < 0) | (generation < 0)).alias("negative_energy"),
        F.count_if(F.col("net_flow_mwh") != consumption - generation).alias(
            "unbalanced"
        ),
        ((F.count(consumption) >= min_stuck_readings) & ~varies(consumption)).alias(
            "is_stuck"
        ),
    )
