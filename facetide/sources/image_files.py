"""Readers for uploaded files. Spark skips empty files and those whose name starts with ``_`` or ``.``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampType

from facetide.functions.times import to_epoch
from facetide.schemas import optional, struct_type, required

# Fixed schema of Spark's ``binaryFile`` source, which streaming reads must declare explicitly.
BINARY_FILE_SCHEMA = struct_type(
    required("path", StringType()),
    required("modificationTime", TimestampType()),
    required("length", LongType()),
    optional("content", BinaryType()),
)


def files_to_uploads(binary_files: DataFrame) -> DataFrame:
    """Convert files to upload records. The upload time is the modification time, so it is stable across runs."""
    return binary_files.select(
        col("path").alias("file_path"),
        to_epoch(col("modificationTime")).alias("upload_ts"),
        col("length").alias("size_bytes"),
        "content",
    )


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory recursively, returning one upload record per file."""
    return files_to_uploads(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
