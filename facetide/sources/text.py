"""UTF-8 text files, read and written line by line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json
from pyspark.sql.types import TimestampType

from facetide.functions.times import format_utc
from facetide.sources import files
from facetide.sources.tables import get_load_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, into a ``line`` column with one row per line."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Atomically write a single string column to a new directory of text files. Line order is not guaranteed."""
    if not files.write_atomically(lines.sparkSession, folder, lines.write.text):
        raise FileExistsError(folder)


def log_rows(
    df: DataFrame, label: str, log_path: str, load: str | None = None
) -> DataFrame:
    """Append each row to a text log as ``<label> = <row as JSON>``, and return ``df`` unchanged.

    Executors write the log, so it scales with the data. Timestamps are formatted as ``2025-03-10 18:00:30 UTC``.
    """
    timestamp_cols = {
        f.name: format_utc(col(f.name))
        for f in df.schema
        if isinstance(f.dataType, TimestampType)
    }
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    lines = df.withColumns(timestamp_cols).select(concat(lit(f"{label} = "), row_json))
    files.write_atomically(
        df.sparkSession, get_load_path(log_path, load), lines.write.text
    )
    return df
