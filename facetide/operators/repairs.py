"""Reconcile uploads, the image table and the message topic, and find the records to backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    struct,
    when,
)

from facetide.functions.faces import array_length, object_uri
from facetide.functions.numbers import is_finite
from facetide.operators.detection import get_first_deliveries
from facetide.operators.emotions import filter_valid_upload_times, explode_faces
from facetide.operators.messages import deduplicate_face_events, parse_messages
from facetide.operators.skew import join_lookup
from facetide.schemas import (
    CONFIDENCE_COLUMN,
    FACE_SCHEMA,
    FACE_EVENT_SCHEMA,
    IMAGE_TABLE_SCHEMA,
)
from facetide.sources.scratch import materialize

IMAGE_KEY = ("file_path", "upload_ts")


def reconcile_face_counts(images: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the images whose stored face count differs from their distinct message count.

    ``status`` is ``no_row``, ``missing_messages`` or ``extra_messages``. Duplicate image rows are not double-counted.
    """
    face_counts = filter_valid_upload_times(images).select(
        *IMAGE_KEY, array_length(col("faces_info")).alias("faces")
    )
    message_ids = parse_messages(messages).select(*IMAGE_KEY, "message_id").distinct()
    counts = (
        face_counts.unionByName(message_ids, allowMissingColumns=True)
        .groupBy(*IMAGE_KEY)
        .agg(F.max("faces").alias("table_faces"), count("message_id").alias("messages"))
    )
    status = (
        when(col("table_faces").isNull(), "no_row")
        .when(col("messages") < col("table_faces"), "missing_messages")
        .when(col("messages") > col("table_faces"), "extra_messages")
    )
    return counts.withColumn("status", status).filter(col("status").isNotNull())


def find_unpublished_faces(images: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the stored faces with no matching message, one row per missing message.

    Image rows are deduplicated first. Faces that cannot produce a valid message are excluded.
    """
    faces = explode_faces(
        filter_valid_upload_times(images).select(*IMAGE_TABLE_SCHEMA.names).distinct()
    ).select(*FACE_EVENT_SCHEMA.names)
    return (
        faces.dropna()
        .filter(is_finite(col(CONFIDENCE_COLUMN)))
        .exceptAll(deduplicate_face_events(messages))
    )


def rebuild_missing_images(images: DataFrame, messages: DataFrame) -> DataFrame:
    """Use the published messages to rebuild rows that are missing from the image table."""
    faces = materialize(
        parse_messages(messages).select("message_id", *FACE_EVENT_SCHEMA.names)
    )
    existing_keys = images.select(*IMAGE_KEY).distinct()
    unmatched_faces = join_lookup(
        faces, existing_keys, IMAGE_KEY, "left_anti"
    ).distinct()
    faces_info = sort_array(collect_list(struct(*FACE_SCHEMA.names)))
    return (
        unmatched_faces.groupBy(*IMAGE_KEY)
        .agg(count("*").alias("faces_number"), faces_info.alias("faces_info"))
        .select(*IMAGE_TABLE_SCHEMA.names)
    )


def find_undetected_uploads(uploads: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first delivery of each event with no successful response, with its attempt count and last error."""
    outcomes = responses.groupBy("event_id").agg(
        count("*").alias("attempts"),
        bool_or(col("error_code").isNull()).alias("succeeded"),
        max_by("error_code", struct("responded_at", "response_id")).alias(
            "last_error_code"
        ),
    )
    return (
        get_first_deliveries(
            uploads, ["bucket", "name", "content_type", "size_bytes", "time_created"]
        )
        .join(outcomes, "event_id", "left")
        .fillna({"attempts": 0, "succeeded": False})
        .filter(~col("succeeded"))
        .drop("succeeded")
        .withColumn("file_path", object_uri(col("bucket"), col("name")))
    )
