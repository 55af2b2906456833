"""Read CSV exports with fail-fast validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltweave import schemas
from voltweave.functions.logic import first_match
from voltweave.functions.text import convert_field, has_value
from voltweave.plans.barrier import with_pushdown_barrier

# CSV dialect shared by the export writer and reader.
EXPORT_CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export by field position, failing the job on a wrong field count or invalid value.

    Every field is validated, regardless of which columns are used downstream. Quoted values may
    span lines, so the files are not splittable and the writer limits their size.
    """
    raw_schema = schemas.build_schema(
        **{f"{name}_text": schemas.STRING for name in schema.names}
    )
    reader = spark.read.options(**EXPORT_CSV_OPTIONS, mode="FAILFAST", multiLine=True)
    typed_df = (
        reader.schema(raw_schema)
        .csv(path)
        .withColumns(
            {c.name: convert_field(F.col(f"{c.name}_text"), c.dataType) for c in schema}
        )
    )
    first_invalid = first_match(
        (
            F.col(field.name).isNull() & has_value(F.col(f"{field.name}_text")),
            field.name,
        )
        for field in schema
        if field.dataType != schemas.STRING
    )
    error_message = F.format_string(
        "bad value for %s in %s", "first_bad", F.input_file_name()
    )
    checked_df = typed_df.withColumn("first_bad", with_pushdown_barrier(first_invalid))
    assertion_passed = F.assert_true(
        F.col("first_bad").isNull(), error_message
    ).isNull()
    return checked_df.filter(assertion_passed).select(*schema.names)
