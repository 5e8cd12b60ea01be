"""Maintenance jobs for the image and window tables. Inputs are never modified, and outputs are replaced atomically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampType

from facetide.functions.faces import array_length
from facetide.functions.times import DAY, date_at, event_time, format_day
from facetide.operators.detection import to_image_records
from facetide.operators.emotions import filter_valid_upload_times, image_hits
from facetide.operators.trends import (
    estimate_distinct_paths,
    build_hourly_path_sketches,
)
from facetide.operators.versions import get_latest_images, find_images_to_upsert
from facetide.operators.windows import collect_panes, merge_panes
from facetide.plans.ingestion import read_recorded_detections
from facetide.schemas import (
    IMAGE_TABLE_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
    struct_type,
    required,
)
from facetide.settings import Thresholds, Windowing
from facetide.sources import files
from facetide.sources.scratch import materialize
from facetide.sources.tables import read_table
from facetide.sources.versioned import VersionedTable

COMPACTED_WINDOWS_SCHEMA = struct_type(
    *(WINDOW_TABLE_SCHEMA[name] for name in WINDOW_KEY),
    required("panes", LongType()),
    WINDOW_TABLE_SCHEMA["count"],
    WINDOW_TABLE_SCHEMA["faces"],
)

# ``origin`` is "kept" for panes written by the window job and "rebuilt" for panes written by a backfill.
DAILY_WINDOWS_SCHEMA = struct_type(
    *WINDOW_TABLE_SCHEMA, required("origin", StringType())
)

PATH_SKETCHES_SCHEMA = struct_type(
    required("hour_start", TimestampType()),
    required("emotion", StringType()),
    required("hits", LongType()),
    required("sketch", BinaryType()),
)


def compact_window_table(
    spark: SparkSession, window_table: str, compacted: str
) -> DataFrame:
    """Write a compacted copy of the window table with one row per window and emotion, and return it."""
    table = VersionedTable(spark, compacted, COMPACTED_WINDOWS_SCHEMA)
    table.replace(merge_panes(read_table(spark, window_table, WINDOW_TABLE_SCHEMA)))
    return table.read()


def backfill_windows(
    spark: SparkSession,
    image_table: str,
    window_table: str,
    daily_table: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Recompute the windows for every UTC day present in the image table, and return the full ``daily_table``.

    ``daily_table`` is initialized from ``window_table`` and partitioned by day. Other partitions are not rewritten.
    """
    if (
        DAY % windowing.size_seconds
        or windowing.offset_seconds % windowing.size_seconds
    ):
        raise ValueError("days can be rebuilt only if no window crosses midnight")
    windowing.require_tumbling()
    window_day = format_day(col("window_start"))
    table = VersionedTable(spark, daily_table, DAILY_WINDOWS_SCHEMA, day=window_day)
    if not table.exists():
        table.replace(
            read_table(spark, window_table, WINDOW_TABLE_SCHEMA).withColumn(
                "origin", lit("kept")
            )
        )
    images = filter_valid_upload_times(
        read_table(spark, image_table, IMAGE_TABLE_SCHEMA)
    )
    days = images.select(date_at(event_time(col("upload_ts")))).distinct().collect()
    panes = collect_panes(image_hits(images, thresholds), windowing)
    rebuilt_panes = _repartition_by_day(
        window_day, panes.withColumn("origin", lit("rebuilt"))
    )
    table.replace_days(rebuilt_panes, [day.isoformat() for (day,) in days])
    return table.read()


def _repartition_by_day(day: Column, df: DataFrame) -> DataFrame:
    """Rebalance by day to avoid small files, since an earlier shuffle spreads each day across all tasks."""
    return df.withColumn("day", day).hint("rebalance", "day")


def _upload_day() -> Column:
    return coalesce(format_day(event_time(col("upload_ts"))), lit("unknown"))


def read_export(spark: SparkSession, export: str) -> DataFrame:
    """Read the image records from a JSON Lines export."""
    return spark.read.json(
        export, IMAGE_TABLE_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )


def export_images(spark: SparkSession, image_table: str, export: str) -> DataFrame:
    """Export the image table as JSON Lines partitioned by UTC day, and return a manifest computed from those files.

    Rows without a valid timestamp go to ``day=unknown``. Readers never see duplicates: a previously exported partition
    is replaced by the new one and backed up outside the export, in ``<export>-replaced``.
    """
    staging = files.ManagedPath(spark, export, "_draft")
    try:
        images = read_table(spark, image_table, IMAGE_TABLE_SCHEMA)
        images.withColumn("day", _upload_day()).write.partitionBy("day").json(
            staging.path
        )
        partitions = [
            name
            for name in files.list_names(spark, staging.path)
            if name.startswith("day=")
        ]
        existing_partitions = set(partitions) & set(files.list_names(spark, export))
        backup_folder = (
            files.new_backup_folder(spark, export) if existing_partitions else None
        )
        for partition in partitions:
            if partition in existing_partitions:
                files.rename(
                    spark, f"{export}/{partition}", f"{backup_folder}/{partition}"
                )
            files.rename(spark, f"{staging.path}/{partition}", f"{export}/{partition}")
    finally:
        staging.remove()
    face_count = array_length(col("faces_info"))
    return (
        read_export(spark, export)
        .groupBy(_upload_day().alias("upload_day"))
        .agg(
            count("*").alias("images"),
            count_distinct("file_path").alias("paths"),
            F.sum(face_count).alias("faces"),
            count_if(face_count == 0).alias("images_without_faces"),
        )
    )


def upsert_images(
    spark: SparkSession,
    image_table: str,
    uploads: str,
    responses: str,
    current_table: str,
) -> DataFrame:
    """Upsert new uploads into a table holding the latest image per object, and return that table.

    The ``change`` column gives the outcome for each path: inserted, updated or kept. On the first run,
    ``current_table`` is initialized with the latest rows of ``image_table``. It is partitioned by upload day, and only
    partitions that gain or lose an image are rewritten.
    """
    table = VersionedTable(spark, current_table, IMAGE_TABLE_SCHEMA, day=_upload_day())
    if not table.exists():
        table.replace(
            _repartition_by_day(
                _upload_day(),
                get_latest_images(
                    filter_valid_upload_times(
                        read_table(spark, image_table, IMAGE_TABLE_SCHEMA)
                    )
                ),
            )
        )
    changes = materialize(
        find_images_to_upsert(
            table.read(),
            to_image_records(read_recorded_detections(spark, uploads, responses)),
        )
    )
    affected_timestamps = changes.select(
        explode(array_compact(array("upload_ts", "replaced_ts"))).alias("upload_ts")
    )
    if affected_days := {
        day for (day,) in affected_timestamps.select(_upload_day()).distinct().collect()
    }:
        merged = (
            table.read_days(affected_days)
            .join(changes, "file_path", "anti")
            .unionByName(changes.drop("replaced_ts"))
        )
        table.replace_days(_repartition_by_day(_upload_day(), merged), affected_days)
    change_type = (
        when(col("replaced_ts").isNull(), "inserted")
        .otherwise("updated")
        .alias("change")
    )
    return (
        table.read()
        .join(changes.select("file_path", change_type), "file_path", "left")
        .fillna({"change": "kept"})
    )


def sketch_paths(
    spark: SparkSession,
    image_table: str,
    sketch_table: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write hourly sketches of the distinct paths per emotion, overwriting the day partitions that have hits.

    Returns approximate distinct path counts per hour, per day and overall, estimated from all stored sketches.
    """
    table = VersionedTable(
        spark, sketch_table, PATH_SKETCHES_SCHEMA, day=format_day(col("hour_start"))
    )
    table.replace_days(
        build_hourly_path_sketches(
            image_hits(read_table(spark, image_table, IMAGE_TABLE_SCHEMA), thresholds)
        )
    )
    return estimate_distinct_paths(table.read())
