"""Append-only Parquet tables.

A table is a directory of *loads*, ``<table>/load=<name>/``, each committed atomically. Appending a load whose
name already exists is a no-op, which makes batch reruns and replayed micro-batches idempotent.
Batch and streaming jobs may append to the same table, and any Parquet reader can read it.
"""

from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    raise_error,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from facetide.schemas import HIT_SCHEMA
from facetide.session import temporary_settings
from facetide.sources import files

# Spark sizes input splits within this range, regardless of the per-row processing cost.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20

# Parsing this much compressed text outweighs the overhead of launching a task.
_MIN_TASK_BYTES = 256 << 10

# Parquet writers check their size only every 100 rows or more, and Spark decodes up to 4,096 rows of a row group
# at once, expanding them to 100x their stored size. With large arrays of hits, either would run out of memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

# Each open file buffers a compressed row group, so a task at this limit falls back to sorting its remaining rows.
_MAX_OPEN_LOADS = 16


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``.

    A null in a required field fails the job, and null arrays become empty arrays.
    """

    def conform_field(field: StructField) -> Column:
        value = col(field.name).cast(field.dataType)
        if isinstance(field.dataType, ArrayType):
            return coalesce(value, array())
        if not field.nullable:
            return coalesce(
                value, raise_error(lit(f"required field {field.name} is null"))
            )
        return value

    return df.select(*(conform_field(field).alias(field.name) for field in schema))


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write``, using small row groups if ``df`` contains arrays of hits, which grow with traffic."""
    has_hit_arrays = any(
        field.dataType == ArrayType(HIT_SCHEMA) for field in df.schema.toNullable()
    )
    return df.write.options(**_SMALL_ROW_GROUP_OPTIONS) if has_hit_arrays else df.write


def get_load_path(path: str, load: str | None) -> str:
    """Return the directory of a load, generating a unique load name if none is given."""
    return f"{path}/load={load or uuid4().hex}"


def list_loads(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a table's committed loads, or an empty list if the table does not exist."""
    return [
        name.removeprefix("load=")
        for name in files.list_names(spark, path)
        if name.startswith("load=")
    ]


def append_rows(
    df: DataFrame, path: str, schema: StructType | None = None, load: str | None = None
) -> DataFrame:
    """Append rows as one load, conformed to ``schema`` if one is given, and return the stored load."""
    spark = df.sparkSession
    conformed_df = df if schema is None else conform_to_schema(df, schema)
    load_path = get_load_path(path, load)
    files.write_atomically(spark, load_path, table_writer(conformed_df).parquet)
    return read_table(spark, load_path, conformed_df.schema)


def append_unless_empty(
    df: DataFrame, path: str, schema: StructType, load: str
) -> DataFrame | None:
    """Like ``append_rows``, but skip an empty load and return None, so an idle stream leaves no empty files."""
    spark = df.sparkSession
    load_path = get_load_path(path, load)

    def write(staging_path: str) -> bool:
        observation = Observation()
        table_writer(
            conform_to_schema(df, schema).observe(observation, count("*").alias("rows"))
        ).parquet(staging_path)
        return observation.get["rows"] > 0

    files.write_atomically(spark, load_path, write)
    return (
        read_table(spark, load_path, schema) if files.exists(spark, load_path) else None
    )


def write_loads(df: DataFrame, path: str) -> None:
    """Write a new directory partitioned by ``load``. ``df`` should already be shuffled to a few loads per task.

    Concurrent writers send rows straight to their files. By default, Spark sorts each task's rows first, uncompressed.
    """
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_LOADS)},
    ):
        table_writer(df).partitionBy("load").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file, or a directory of them recursively.

    Partition discovery is disabled, as it would make Spark ignore files that other writers put next to the loads.
    """
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of the table at ``path`` across idle cores ahead of expensive per-row work.

    The shuffle is skipped if the table's files and row groups already occupy more than half the cores.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.total_bytes(spark, path)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_tasks < 2 or size_bytes > num_cores * _MAX_SPLIT_BYTES:
        return df
    scan_df = read_table(spark, path, StructType())
    parallelism = len(scan_df.inputFiles()) + size_bytes // _MIN_SPLIT_BYTES
    if size_bytes > _MIN_SPLIT_BYTES and 2 * parallelism > num_tasks:
        # Splits can be skewed: row groups are unsplittable and duplicates compress away. Counting reads no columns.
        split_counts = scan_df.groupBy(spark_partition_id()).count()
        (parallelism,) = split_counts.agg(
            coalesce(F.sum("count") / F.max("count"), lit(num_tasks))
        ).first()
    return df.repartition(num_tasks) if 2 * parallelism <= num_tasks else df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. The data is embedded in the plan, so no Python worker is started."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
