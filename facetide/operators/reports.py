"""Human-readable reports on the image and window tables, sorted newest first.

Sorting uses range partitioning and runs before formatting, so only the smaller, unformatted rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    nanvl,
    spark_partition_id,
    struct,
    timestamp_seconds,
    transform,
)

from facetide.functions.times import (
    event_time,
    format_ctime,
    format_with_offset,
    round_epoch,
)
from facetide.schemas import CONFIDENCE_COLUMN, IMAGE_TABLE_SCHEMA, WINDOW_TOTALS_SCHEMA
from facetide.settings import REPORT_OFFSET


def _local_upload_time(face: Column, offset: str) -> Column:
    return format_with_offset(event_time(face["ts_seconds"]), offset)


def _sort_by_time_desc(df: DataFrame, time_col: Column) -> DataFrame:
    """Sort by time descending, breaking ties by source partition ID to spread a skewed timestamp across tasks."""
    return df.orderBy(time_col.desc_nulls_last(), spark_partition_id())


def format_recent_images(images: DataFrame, offset: str = REPORT_OFFSET) -> DataFrame:
    """Return each image with its local ``upload_time``, rounded to the nearest second. NaN timestamps sort last."""
    upload_time = format_with_offset(
        timestamp_seconds(round_epoch(col("upload_ts"))), offset
    )
    sorted_images = _sort_by_time_desc(images, nanvl("upload_ts", lit(None)))
    return sorted_images.select(
        upload_time.alias("upload_time"), *IMAGE_TABLE_SCHEMA.names
    )


def format_window_times(panes: DataFrame, offset: str = REPORT_OFFSET) -> DataFrame:
    """Return each pane with the local upload times of its faces."""
    upload_times = transform("faces", lambda face: _local_upload_time(face, offset))
    return _sort_by_time_desc(panes, col("window_start")).select(
        *WINDOW_TOTALS_SCHEMA.names, upload_times.alias("faces_formatted")
    )


def format_window_details(panes: DataFrame, offset: str = REPORT_OFFSET) -> DataFrame:
    """Return each pane with its face details and its window bounds formatted in local time."""

    def format_face(face: Column) -> Column:
        return struct(
            _local_upload_time(face, offset).alias("upload_time"),
            face[CONFIDENCE_COLUMN].alias("face_confidence"),
            face["likelihood"].alias("emotion_likelihood"),
            face["file_path"].alias("file_path"),
        )

    return _sort_by_time_desc(panes, col("window_start")).select(
        format_ctime(col("window_start"), offset).alias("window_start_local"),
        format_ctime(col("window_end"), offset).alias("window_end_local"),
        "emotion",
        "count",
        transform("faces", format_face).alias("faces"),
    )
