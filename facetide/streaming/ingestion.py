"""Streaming ingestion jobs for uploaded images."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, substring_index
from pyspark.sql.types import DoubleType, LongType, StringType

from facetide.functions.faces import object_uri
from facetide.functions.times import to_epoch
from facetide.operators.detection import Detector, first_successes, look_up_detections
from facetide.plans.ingestion import (
    IngestionOutputs,
    detect_and_ingest,
    store_and_publish,
)
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    struct_type,
    required,
)
from facetide.sources.image_files import BINARY_FILE_SCHEMA, files_to_uploads
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import read_table
from facetide.streaming.job import Mode, StreamJob, StreamRun

FILE_RECORD_SCHEMA = struct_type(
    required("file_name", StringType()),
    required("upload_ts", DoubleType()),
    required("size_bytes", LongType()),
    required("sha256", StringType()),
)


class _ResponseLookup:
    """Provides each micro-batch with the first successful detector response per event.

    Live runs recompute the lookup for every batch because new responses keep arriving. Other runs do the same for
    their first few batches, since most are short. A run with a long backlog then materializes the lookup once,
    sorted by event ID.
    """

    _BATCHES_OF_A_SHORT_RUN = 2

    def __init__(self, spark: SparkSession, responses: str, mode: Mode) -> None:
        self._responses = responses
        self._table = (
            None
            if mode == Mode.LIVE
            else f"{create_scratch_folder(spark, 'answers')}/rows"
        )
        self._batches = 0

    def for_next_batch(self, spark: SparkSession) -> DataFrame:
        self._batches += 1
        responses_df = read_table(spark, self._responses, DETECTOR_RESPONSE_SCHEMA)
        if self._table is None or self._batches <= self._BATCHES_OF_A_SHORT_RUN:
            return first_successes(responses_df)
        if self._batches == self._BATCHES_OF_A_SHORT_RUN + 1:
            lookup_df = first_successes(responses_df.repartitionByRange("event_id"))
            lookup_df.sortWithinPartitions("event_id").write.parquet(self._table)
        return spark.read.parquet(self._table)


def start_ingestion(
    spark: SparkSession,
    run: StreamRun,
    uploads: str,
    responses: str,
    outputs: IngestionOutputs,
    in_order: bool = False,
) -> StreamJob:
    """Ingest a stream of upload events using recorded detector responses.

    Each image and message is written exactly once, even if the job stops between the two writes. Set ``in_order``
    if a window job consumes the topic, so that uploads that arrived together are published together.
    """

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        # Event IDs increase over time, so a range filter lets the scan skip nearly all unrelated responses.
        min_id, max_id = batch_df.agg(F.min("event_id"), F.max("event_id")).first()
        responses_df = lookup.for_next_batch(batch_df.sparkSession).filter(
            col("event_id").between(min_id, max_id)
        )
        store_and_publish(look_up_detections(batch_df, responses_df), outputs, load_id)

    job = StreamJob(spark, run)
    lookup = _ResponseLookup(spark, responses, run.mode)
    events_df = job.spread_source(uploads, UPLOAD_EVENT_SCHEMA, in_order)
    outputs.create(spark)
    return job.start("ingestion", events_df, ingest_batch)


def start_uri_ingestion(
    spark: SparkSession,
    run: StreamRun,
    uploads: str,
    make_detector: Callable[[], Detector],
    detections: str,
    outputs: IngestionOutputs,
) -> StreamJob:
    """Ingest a stream of upload events by calling a live detector with each object's URI.

    The detector is called for every event, since the object may have been overwritten. Its responses are written to
    ``detections`` before any other output, so a restart only repeats calls for batches with no stored responses.
    """

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        detect_and_ingest(
            batch_df, make_detector, detections, outputs, load_id, image="file_path"
        )

    job = StreamJob(spark, run)
    objects_df = job.spread_source(uploads, UPLOAD_EVENT_SCHEMA).select(
        object_uri(col("bucket"), col("name")).alias("file_path"),
        to_epoch(col("received_at")).alias("upload_ts"),
    )
    outputs.create(spark)
    return job.start("uris", objects_df, ingest_batch)


def start_folder_ingestion(
    spark: SparkSession,
    run: StreamRun,
    folder: str,
    make_detector: Callable[[], Detector],
    detections: str,
    outputs: IngestionOutputs,
) -> StreamJob:
    """Watch a folder and ingest each new file with a live detector."""

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        detect_and_ingest(batch_df, make_detector, detections, outputs, load_id)

    job = StreamJob(spark, run)
    uploads_df = files_to_uploads(job.source(folder, BINARY_FILE_SCHEMA, "binaryFile"))
    outputs.create(spark)
    return job.start("folder", uploads_df, ingest_batch)


def start_file_inventory(
    spark: SparkSession, run: StreamRun, folder: str, table: str
) -> StreamJob:
    """Watch a folder and record each new file once, with its upload time, size and checksum."""
    job = StreamJob(spark, run)
    records_df = files_to_uploads(
        job.source(folder, BINARY_FILE_SCHEMA, "binaryFile")
    ).withColumns(
        {
            "file_name": substring_index("file_path", "/", -1),
            "sha256": sha2("content", 256),
        }
    )
    # Each task reads only a few input files, so rebalance to avoid writing many small files.
    return job.append("files", records_df.hint("rebalance"), table, FILE_RECORD_SCHEMA)
