"""Explode images into faces, and faces into *hits*: one row per high-confidence face and likely emotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StringType

from facetide.functions.faces import is_confident
from facetide.functions.times import is_plausible_epoch, truncate_epoch
from facetide.schemas import (
    EMOTIONS,
    LIKELIHOOD_COLUMN_BY_EMOTION,
    LIKELIHOOD_COLUMNS,
    struct_type,
    required,
)
from facetide.settings import Thresholds
from facetide.sources.tables import create_literal_df


def all_emotions(spark: SparkSession) -> DataFrame:
    """Return one row per emotion, so that reports can include emotions with no hits."""
    return create_literal_df(
        spark,
        [(emotion,) for emotion in EMOTIONS],
        struct_type(required("emotion", StringType())),
    )


def filter_valid_upload_times(images: DataFrame) -> DataFrame:
    """Keep the rows whose ``upload_ts`` is a plausible epoch timestamp."""
    return images.filter(is_plausible_epoch(col("upload_ts")))


def explode_faces(images: DataFrame) -> DataFrame:
    """Flatten ``faces_info`` into one row per face, keeping the other columns. Images without faces are dropped."""
    return images.select(
        inline("faces_info"), *(name for name in images.columns if name != "faces_info")
    )


def confident_faces(
    faces: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Keep the faces that meet the detection confidence threshold."""
    return faces.filter(is_confident(thresholds))


def unpivot_emotions(faces: DataFrame) -> DataFrame:
    """Unpivot each face's four likelihood columns into four rows of ``emotion`` and ``likelihood``."""
    id_columns = [name for name in faces.columns if name not in LIKELIHOOD_COLUMNS]
    value_columns = [
        col(name).alias(emotion)
        for emotion, name in LIKELIHOOD_COLUMN_BY_EMOTION.items()
    ]
    return faces.unpivot(id_columns, value_columns, "emotion", "likelihood")


def filter_likely_emotions(
    face_emotions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Keep the rows from ``unpivot_emotions`` that meet the likelihood threshold."""
    return face_emotions.filter(col("likelihood") >= thresholds.min_likelihood)


def face_hits(faces: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return zero to four hits per face event, with the upload time in whole seconds as ``ts_seconds``."""
    confident = confident_faces(faces, thresholds).withColumn(
        "ts_seconds", truncate_epoch(col("upload_ts"))
    )
    return filter_likely_emotions(unpivot_emotions(confident), thresholds)


def image_hits(images: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return the hits of all images with a valid upload time."""
    return face_hits(explode_faces(filter_valid_upload_times(images)), thresholds)
