"""Load CSV deliveries under three error policies: tolerant, lenient and strict."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave import schemas
from voltweave.analytics.quality import union_with_label
from voltweave.functions.numbers import sum_as_double
from voltweave.operators.lookup import join_lookup
from voltweave.sinks.loads import StoredLoad, is_rejected, store_load
from voltweave.sinks.tables import replace_partitions, replace_table
from voltweave.sources.csv_lines import VALIDATION_COLUMNS, parse_typed
from voltweave.sources.files import read_lines
from voltweave.sources.lenient import METER_FIELDS, parse_meter_lines, parse_node_lines
from voltweave.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """CSV files with one header line each: a file, a folder or a line archive."""

    spark: SparkSession
    location: str
    field_separator: str = ","
    line_separator: str | None = None

    def lines(self) -> DataFrame:
        return read_lines(self.spark, self.location, self.line_separator)

    def parse(self, schema: StructType, id_required: bool = True) -> DataFrame:
        return parse_typed(self.lines(), schema, self.field_separator, id_required)


def load_readings(delivery: Delivery, target: str) -> StoredLoad:
    """Load reading files into a typed table, quarantining invalid lines."""
    return store_load(delivery.parse(schemas.READINGS), target)


def load_nodes(delivery: Delivery, target: str, id_required: bool = True) -> StoredLoad:
    """Load node files into the typed dimension table, quarantining invalid lines."""
    return store_load(delivery.parse(schemas.NODES, id_required), target)


def load_alerts(delivery: Delivery, target: str) -> StoredLoad:
    """Load alert files into a table partitioned for ``find_alerts``, quarantining invalid lines."""
    parsed = delivery.parse(schemas.ALERTS).withColumn(
        "alert_date", F.to_date("alert_timestamp")
    )
    return store_load(parsed, target, ["alert_date"], sort_by=["node_id", "alert_type"])


def find_alerts(
    alerts: DataFrame,
    start_date: date,
    end_date: date,
    node_id: str | None = None,
    alert_type: str | None = None,
) -> DataFrame:
    """Filter loaded alerts by inclusive date range, node and type, with date partition pruning."""
    filtered = alerts.filter(F.col("alert_date").between(start_date, end_date))
    for column, value in (("node_id", node_id), ("alert_type", alert_type)):
        if value is not None:
            filtered = filtered.filter(F.col(column) == value)
    return filtered


def quarantine_rejects(
    deliveries: Mapping[str, tuple[Delivery, StructType]], target: str
) -> DataFrame:
    """Store and return the lines that tolerant loads of the named deliveries would reject."""
    rejects = {
        name: delivery.parse(schema).filter(is_rejected()).select(*VALIDATION_COLUMNS)
        for name, (delivery, schema) in deliveries.items()
    }
    return replace_table(union_with_label(rejects, "source_table"), target)


def ingest_meter_readings(
    delivery: Delivery, target: str, field_order: Sequence[str] = METER_FIELDS
) -> StoredLoad:
    """Parse the planners' meter files leniently and store the accepted and rejected lines."""
    parsed = parse_meter_lines(delivery.lines(), field_order, delivery.field_separator)
    return store_load(parsed, target)


def ingest_nodes(delivery: Delivery, target: str) -> StoredLoad:
    """Parse node files leniently and store the accepted and rejected lines."""
    return store_load(
        parse_node_lines(delivery.lines(), delivery.field_separator), target
    )


@dataclass(frozen=True)
class ExportLoadResult:
    """The landing rows from valid export folders, and each folder's validation result."""

    rows: DataFrame
    verdicts: DataFrame

    def report(self) -> DataFrame:
        """Return each folder's load status, with its stored row count and total consumption."""
        folder_totals = self.rows.groupBy("folder").agg(
            F.count("*").alias("rows_loaded"),
            sum_as_double("consumption_mwh").alias("total_consumption_mwh"),
        )
        return self.verdicts.join(folder_totals, "folder", "left").select(
            "folder",
            F.when(F.col("bad_lines") == 0, "loaded")
            .otherwise("aborted")
            .alias("status"),
            "bad_lines",
            *[F.zeroifnull(name).alias(name) for name in folder_totals.columns[1:]],
        )


def load_exports(
    delivery: Delivery, location: str, replace: bool = False
) -> ExportLoadResult:
    """Load each top-level folder of a delivery into ``location``/landing, all or nothing.

    The table is partitioned by folder. A valid folder creates or overwrites its own partition;
    other partitions are preserved unless ``replace`` requests a full overwrite. Lines are staged
    first, so an aborted folder never modifies the table; ``folders`` records its first bad line.
    """
    staged = store_load(
        delivery.parse(schemas.LANDING, id_required=False), f"{location}/staged"
    )
    folder = F.substring_index("file_name", "/", 1)
    errors = (
        staged.rejects()
        .groupBy(folder.alias("folder"))
        .agg(
            F.count("*").alias("bad_lines"),
            F.min(F.struct("*")).alias("first_bad_line"),
        )
    )
    folders = staged.lines.select(folder.alias("folder")).distinct()
    validation_results = replace_table(
        folders.join(errors, "folder", "left").fillna({"bad_lines": 0}),
        f"{location}/folders",
    )
    if staged.rejected:
        log.warning("folders with bad lines were not loaded; see %s/folders", location)
    valid_folders = validation_results.filter(F.col("bad_lines") == 0).select("folder")
    df = join_lookup(
        staged.rows(with_origin=True).withColumn("folder", folder),
        valid_folders,
        "folder",
    )
    write = replace_table if replace else replace_partitions
    write(df, f"{location}/landing", ["folder"])
    return ExportLoadResult(
        read_table(delivery.spark, f"{location}/landing", df.schema), validation_results
    )
