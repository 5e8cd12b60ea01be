"""Detect faces in uploads, either by running a detector or by looking up its recorded responses.

Both produce *detections*: the input rows with ``status`` and ``face_annotations`` columns. A failed detection is always
distinguishable from an image with no faces.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    greatest,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType

from facetide.functions.faces import array_length, object_uri, to_stored_faces
from facetide.functions.times import to_epoch
from facetide.operators.skew import join_lookup
from facetide.schemas import ANNOTATION_SCHEMA, optional, struct_type

OK = "ok"
FAILED = "failed"


class Annotation(NamedTuple):
    """A single face reported by a detector."""

    detection_confidence: float
    joy_likelihood: int
    surprise_likelihood: int
    anger_likelihood: int
    sorrow_likelihood: int


Detector = Callable[[Any], Iterable[Annotation]]


def run_detector(
    images: DataFrame,
    detector_factory: Callable[[], Detector],
    keep: Sequence[str],
    image: str = "content",
) -> DataFrame:
    """Run a detector on the ``image`` column (bytes or URI) of every row.

    ``detector_factory`` runs once per task, so it may load a model or open a client. If the detector raises or returns
    a malformed result, only that image fails, with the reason in ``error``. The image is omitted from the output.
    """
    faces_type = to_arrow_type(ArrayType(ANNOTATION_SCHEMA))
    result_fields = (
        optional("error", StringType()),
        optional("face_annotations", ArrayType(ANNOTATION_SCHEMA)),
    )
    schema = struct_type(*images.select(*keep).schema, *result_fields)

    def try_detect(detector: Detector, value: pa.Scalar) -> tuple[str | None, pa.Array]:
        try:
            return None, pa.array([list(detector(value.as_py()))], faces_type)
        except Exception as error:
            return repr(error), pa.nulls(1, faces_type)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = detector_factory()
        for batch in batches:
            *passthrough_columns, image_values = batch.columns
            results = [try_detect(detector, value) for value in image_values]
            errors = pa.array([error for error, _ in results], pa.string())
            faces = pa.chunked_array(
                [annotations for _, annotations in results], faces_type
            ).combine_chunks()
            yield pa.record_batch(
                [*passthrough_columns, errors, faces], names=schema.names
            )

    detections = images.select(*keep, col(image).alias("_image")).mapInArrow(
        detect, schema
    )
    return detections.withColumn(
        "status", when(col("error").isNull(), OK).otherwise(FAILED)
    )


def first_successes(responses: DataFrame) -> DataFrame:
    """Return each event's earliest successful response, breaking ties by the lowest ``response_id``."""
    first_response = F.min(
        struct("responded_at", "response_id", "face_annotations")
    ).alias("answer")
    earliest = (
        responses.where(col("error_code").isNull())
        .groupBy("event_id")
        .agg(first_response)
    )
    return earliest.select("event_id", "answer.responded_at", "answer.face_annotations")


def get_first_deliveries(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the time and ``columns`` of each event's earliest delivery, with its count of distinct ``deliveries``."""
    events = uploads.groupBy("event_id").agg(
        F.min(struct("received_at", *columns)).alias("first"),
        count_distinct("received_at").alias("deliveries"),
    )
    return events.select("event_id", "first.*", "deliveries")


def look_up_detections(
    uploads: DataFrame, successful_responses: DataFrame
) -> DataFrame:
    """Join upload events to the output of ``first_successes``, producing one detection per delivery.

    ``upload_ts`` is when processing began, and ``publish_time`` is when the detected faces became available.
    """
    return join_lookup(uploads, successful_responses, ["event_id"], "left").withColumns(
        {
            "file_path": object_uri(col("bucket"), col("name")),
            "upload_ts": to_epoch(col("received_at")),
            "publish_time": greatest("received_at", "responded_at"),
            "status": when(col("responded_at").isNotNull(), OK).otherwise(FAILED),
        }
    )


def with_stored_faces(detections: DataFrame) -> DataFrame:
    """Replace ``face_annotations`` with ``faces_number`` and ``faces_info``, which are null only for a failure."""
    faces = when(
        col("status") == OK, coalesce(to_stored_faces(col("face_annotations")), array())
    )
    with_faces = detections.withColumn("faces_info", faces).drop("face_annotations")
    return with_faces.withColumn("faces_number", array_length(col("faces_info")))


def to_image_records(detections: DataFrame) -> DataFrame:
    """Return the successful detections, with the columns of the image table."""
    return with_stored_faces(detections.where(col("status") == OK))


def failures(detections: DataFrame) -> DataFrame:
    """Return the uploads whose detection failed, without the response columns."""
    return detections.where(col("status") == FAILED).drop(
        "face_annotations", "responded_at", "publish_time"
    )
