"""Version history and current state per path. Objects can be overwritten, so one path may have many images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from facetide.operators.emotions import filter_valid_upload_times
from facetide.operators.ordering import (
    PRECEDING_WEIGHT,
    NEXT,
    PREVIOUS,
    rank_within_groups,
)

_VERSION_FIELDS = ("upload_ts", "faces_number", "faces_info")


def build_version_history(images: DataFrame) -> DataFrame:
    """Number each path's versions from 1, with the time each was replaced and its change in face count."""
    uploads = (
        filter_valid_upload_times(images)
        .groupBy("file_path", "upload_ts")
        .agg(F.max("faces_number").alias("faces_number"))
    )
    return rank_within_groups(
        uploads, ["file_path"], ["upload_ts"], carry=["faces_number"]
    ).select(
        "file_path",
        (col(PRECEDING_WEIGHT) + 1).alias("version"),
        "upload_ts",
        col(NEXT)["upload_ts"].alias("replaced_ts"),
        "faces_number",
        (col("faces_number") - col(PREVIOUS)["faces_number"]).alias("faces_change"),
    )


def get_latest_images(images: DataFrame) -> DataFrame:
    """Return the latest row for each path, breaking ties by highest face count."""
    latest_df = images.groupBy("file_path").agg(
        F.max(struct(*_VERSION_FIELDS)).alias("image")
    )
    return latest_df.select("file_path", "image.*")


def find_images_to_upsert(
    current_images: DataFrame, new_images: DataFrame
) -> DataFrame:
    """Return the images to upsert into a table with one row per path. Only a strictly newer image replaces a row.

    ``replaced_ts`` is the upload time of the replaced image, or null for a new path. Stored face data is not read.
    """
    existing_versions = current_images.select(
        "file_path", col("upload_ts").alias("replaced_ts")
    )
    candidates = get_latest_images(new_images).join(
        existing_versions, "file_path", "left"
    )
    return candidates.filter(
        col("replaced_ts").isNull() | (col("upload_ts") > col("replaced_ts"))
    )
