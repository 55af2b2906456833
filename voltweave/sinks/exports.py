"""CSV table exports for a downstream warehouse."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from voltweave.sinks.tables import get_overwrite_writer
from voltweave.sources.exports import EXPORT_CSV_OPTIONS

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
ROWS_PER_FILE = 1_000_000


def write_export(df: DataFrame, output_dir: str) -> int:
    """Overwrite the export in ``output_dir`` and return the number of rows written.

    Every file has a header. Timestamps keep microsecond precision and nulls become empty fields.
    """
    observation = Observation()
    writer = get_overwrite_writer(
        df.observe(observation, F.count("*").alias("rows")), output_dir
    )
    writer.options(
        **EXPORT_CSV_OPTIONS,
        timestampNTZFormat=TIME_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(output_dir)
    return observation.get["rows"]
