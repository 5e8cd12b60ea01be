"""Ingestion: each upload becomes one row of the image table and one message per face."""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from facetide.operators.detection import (
    Detector,
    failures,
    first_successes,
    to_image_records,
    look_up_detections,
    run_detector,
)
from facetide.operators.emotions import explode_faces
from facetide.operators.messages import encode_messages
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
)
from facetide.sources import files
from facetide.sources.image_files import read_image_files
from facetide.sources.scratch import cached
from facetide.sources.tables import append_rows, read_table, repartition_small_scan
from facetide.sources.topics import publish


@dataclass(frozen=True)
class IngestionOutputs:
    """Output paths of an ingestion job."""

    image_table: str
    topic: str
    failed_uploads: str

    @classmethod
    def under(cls, folder: str) -> Self:
        """Build the default output paths under ``folder``."""
        return cls(f"{folder}/images", f"{folder}/topic", f"{folder}/failed_uploads")

    def create(self, spark: SparkSession) -> None:
        """Create all three folders so that downstream streams can start reading them before the first write."""
        for table in astuple(self):
            files.make_folder(spark, table)


def store_and_publish(
    detections: DataFrame, outputs: IngestionOutputs, load: str | None = None
) -> DataFrame:
    """Append the images, then publish their faces, then record the failures. Returns the written images.

    An image is always written before its messages. Rerunning an interrupted named ``load`` skips completed writes.
    """
    with cached(detections):
        images = to_image_records(detections)
        written_images = append_rows(
            images, outputs.image_table, IMAGE_TABLE_SCHEMA, load
        )
        publish(encode_messages(explode_faces(images)), outputs.topic, load)
        append_rows(failures(detections), outputs.failed_uploads, load=load)
    return written_images


def read_recorded_detections(
    spark: SparkSession, uploads: str, responses: str
) -> DataFrame:
    """Read upload events and look up their detections in a table of recorded detector responses."""
    events = repartition_small_scan(
        read_table(spark, uploads, UPLOAD_EVENT_SCHEMA), uploads
    )
    return look_up_detections(
        events, first_successes(read_table(spark, responses, DETECTOR_RESPONSE_SCHEMA))
    )


def ingest_uploads(
    spark: SparkSession,
    uploads: str,
    responses: str,
    outputs: IngestionOutputs,
    load: str | None = None,
) -> DataFrame:
    """Ingest a table of upload events using recorded detector responses."""
    return store_and_publish(
        read_recorded_detections(spark, uploads, responses), outputs, load
    )


def detect_and_ingest(
    uploads: DataFrame,
    make_detector: Callable[[], Detector],
    detections: str,
    outputs: IngestionOutputs,
    load: str | None = None,
    image: str = "content",
) -> DataFrame:
    """Ingest uploads with a live detector. ``image`` names the column that holds the image bytes or URI.

    Results are written to ``detections`` first, so the detector is called once per image. This keeps the image table
    and the topic consistent even if the detector would return different results after a restart.
    """
    # Rebalance to avoid small output files, since each task reads only a few images.
    results = run_detector(
        uploads, make_detector, ["file_path", "upload_ts"], image
    ).hint("rebalance")
    return store_and_publish(append_rows(results, detections, load=load), outputs, load)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    make_detector: Callable[[], Detector],
    detections: str,
    outputs: IngestionOutputs,
    load: str | None = None,
) -> DataFrame:
    """Ingest every file in a folder with a live detector."""
    return detect_and_ingest(
        read_image_files(spark, folder), make_detector, detections, outputs, load
    )
