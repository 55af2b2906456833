"""Read the grid tables from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave import schemas

TABLE_SCHEMAS = {
    "grid_nodes": schemas.NODES,
    "nominal_voltages": schemas.NOMINAL_VOLTAGES,
    "region_capacity": schemas.REGION_CAPACITY,
    "power_readings": schemas.READINGS,
    "landed_readings": schemas.LANDING,
    "grid_messages": schemas.MESSAGES,
    "alert_history": schemas.ALERTS,
    "reading_lines": schemas.LINES,
    "meter_lines": schemas.LINES,
    "export_lines": schemas.LINES,
    "node_lines": schemas.LINES,
    "alert_lines": schemas.LINES,
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in schema column order, even if it is partitioned or empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Return a single-row DataFrame of literals, without starting a Python worker."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def create_null_row_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a single-row DataFrame in which every column is null."""
    return create_single_row_df(
        spark, **{field.name: F.lit(None).cast(field.dataType) for field in schema}
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty."""
    return create_null_row_df(spark, schema).limit(0)


@dataclass(frozen=True)
class GridData:
    """A directory of tables stored as ``<name>.parquet``; ``data[name]`` reads a table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name in TABLE_SCHEMAS:
            self[name].createOrReplaceTempView(name)
