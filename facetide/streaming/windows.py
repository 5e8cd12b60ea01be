"""Streaming emotion counts over a topic, each emitted once when its window expires.

A hit is assigned to a window by its upload time, but its lateness is measured by the topic's ``publish_time``. Lateness
is therefore a row-level filter, and the job's clock only determines when a window is emitted and its state evicted.
Every message advances that clock. Results are independent of micro-batch boundaries, and a face with a future
timestamp cannot close a window early.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, least, when
from pyspark.sql.types import DoubleType, LongType, StringType

from facetide.functions.times import MICROS, add_seconds, event_time, micros_between
from facetide.operators.emotions import face_hits
from facetide.operators.messages import validate_messages, parse_messages
from facetide.operators.windows import (
    window_expiry_time,
    has_expired,
    hits_in_time,
    is_within_allowed_lateness,
    pane_aggregates,
    with_window,
)
from facetide.plans.emotion_windows import WindowOutputs
from facetide.plans.ingestion import IngestionOutputs
from facetide.schemas import (
    CONFIDENCE_COLUMN,
    FACE_SCHEMA,
    HIT_TABLE_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
    struct_type,
    required,
)
from facetide.settings import Thresholds, Windowing
from facetide.sources.scratch import cached
from facetide.sources.versioned import VersionedTable
from facetide.streaming.backlog import with_backlog_catchup
from facetide.streaming.ingestion import start_ingestion
from facetide.streaming.intake import MessageIntake
from facetide.streaming.job import (
    Mode,
    StreamJob,
    StreamRun,
    is_final_clock,
    to_watermark_time,
)

SLIDING_COUNTS = struct_type(
    *WINDOW_TOTALS_SCHEMA, required("mean_confidence", DoubleType())
)

EXPIRED_HIT = struct_type(
    required("message_id", LongType()),
    required("file_path", StringType()),
    WINDOW_TABLE_SCHEMA["window_start"],
    WINDOW_TABLE_SCHEMA["emotion"],
    required("overdue_micros", LongType()),
)


def pending_hits_table(spark: SparkSession, checkpoint: str) -> VersionedTable:
    """Return the state table of hits still buffered by the window job that uses this checkpoint."""
    return VersionedTable(spark, f"{checkpoint}/waiting_hits", HIT_TABLE_SCHEMA)


@dataclass(frozen=True)
class _WindowWriter:
    """Processes one micro-batch of validated messages and clock ticks."""

    waiting: VersionedTable
    intake: MessageIntake
    disorder_seconds: int

    def write(self, batch_df: DataFrame, load_id: str) -> None:
        # Pending hits are committed last, so if that table has this batch, all other outputs have it too.
        if self.waiting.has_load(load_id):
            return
        with cached(batch_df):
            summary = self.intake.summarize(batch_df)
            windowing = self.intake.windowing
            batch_watermark = (
                None
                if summary.clock is None
                else summary.clock - self.disorder_seconds * MICROS
            )
            prev_watermark, watermark = self.waiting.advance_clock(
                batch_watermark, load_id
            )
            hits_df = self.intake.open_hits(
                batch_df, summary, prev_watermark, load_id
            ).select(*HIT_TABLE_SCHEMA.names)
            is_expired = has_expired(windowing, watermark)
            if windowing.expiries_until(watermark // MICROS) > windowing.expiries_until(
                prev_watermark // MICROS
            ):
                newly_expired_df = hits_df.union(self.waiting.read()).filter(
                    is_expired & ~has_expired(windowing, prev_watermark)
                )
                self.intake.outputs.append_batch(
                    newly_expired_df.groupBy(*WINDOW_KEY).agg(*pane_aggregates()),
                    WINDOW_TABLE_SCHEMA,
                    load_id,
                )
            if is_final_clock(watermark):
                self.waiting.clear(load_id)
            elif summary.earliest_hit is not None:
                self.waiting.add(
                    hits_df.filter(~is_expired),
                    lambda pending_df: pending_df.filter(~is_expired),
                    load_id,
                )


@with_backlog_catchup(topic="publish_time")
def start_emotion_windows(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    outputs: WindowOutputs,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
    upload_order: bool = False,
) -> StreamJob:
    """Append one final row per window and emotion, including its faces, and quarantine invalid messages.

    Hits are buffered as raw rows in a table stored with the checkpoint, and aggregated once, when their window expires.

    Set ``upload_order`` if messages arrive in upload order rather than publish order, so that a slow detection has a
    later ``publish_time`` than adjacent messages. The clock is then capped at the latest upload time plus the allowed
    lateness.
    """
    job = StreamJob(spark, run)
    intake = MessageIntake(outputs, thresholds, windowing)
    max_clock = add_seconds(event_time(col("upload_ts")), windowing.lateness_seconds)
    capped_clock = when(max_clock.isNotNull(), least("publish_time", max_clock))
    time_columns = {
        "clock": capped_clock if upload_order else col("publish_time"),
        "arrival": col("publish_time"),
    }
    stream_df = job.with_ticks(
        intake.judge(job.topic(topic, in_order=True)).withColumns(time_columns), "clock"
    )
    writer = _WindowWriter(
        pending_hits_table(spark, run.checkpoint), intake, run.disorder_seconds
    )
    outputs.create(spark)
    return job.start("windows", stream_df, writer.write)


@with_backlog_catchup(topic="publish_time")
def start_sliding_counts(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    table: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(size_seconds=120, slide_seconds=30),
) -> StreamJob:
    """Append the count and mean confidence per window and emotion.

    Faces are not collected, so partial aggregation works at any volume.
    """
    job = StreamJob(spark, run)
    validated_df = validate_messages(job.topic(topic, in_order=True)).select(
        "publish_time", "upload_ts", *FACE_SCHEMA.names
    )
    watermarked_df = job.keep_time(
        validated_df.withColumn("clock", col("publish_time")), "clock"
    )
    # A group is emitted when the watermark passes its event-time key, so use the window expiry as that key.
    expires_at = to_watermark_time(window_expiry_time(windowing.lateness_seconds))
    counts_df = (
        hits_in_time(watermarked_df.drop("clock"), thresholds, windowing)
        .select(
            "*",
            expires_at.alias(
                "expires_at", metadata=watermarked_df.schema["clock"].metadata
            ),
        )
        .groupBy("expires_at", *WINDOW_KEY)
        .agg(count("*").alias("count"), avg(CONFIDENCE_COLUMN).alias("mean_confidence"))
    )
    return job.append("sliding", counts_df, table, SLIDING_COUNTS)


def start_expired_hits(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    table: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> StreamJob:
    """Append exactly the hits that the window jobs drop as late data, with each hit's delay past window expiry."""
    job = StreamJob(spark, run)
    hits_df = with_window(
        face_hits(parse_messages(job.topic(topic)), thresholds), windowing
    )
    overdue_micros = micros_between(
        window_expiry_time(windowing.lateness_seconds), col("publish_time")
    )
    expired_df = hits_df.filter(
        ~is_within_allowed_lateness(windowing.lateness_seconds)
    ).withColumn("overdue_micros", overdue_micros)
    return job.append("expired", expired_df, table, EXPIRED_HIT)


def start_uploads_to_windows(
    spark: SparkSession,
    run: StreamRun,
    uploads: str,
    responses: str,
    folder: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> StreamJob:
    """Run ingestion and the window job end to end, coupled only by the topic. All tables are stored under ``folder``.

    The jobs use separate checkpoints, ``run.stage("ingest")`` and ``run.stage("count")``, so each can also be
    stopped and resumed independently.
    """
    ingestion_outputs = IngestionOutputs.under(folder)
    window_outputs = WindowOutputs.under(folder)
    # The topic has no consumer yet, so the backlog can be published in bounded batches, in any order.
    start_ingestion(
        spark,
        replace(run.stage("ingest"), mode=Mode.CATCH_UP),
        uploads,
        responses,
        ingestion_outputs,
    ).wait()
    window_job = start_emotion_windows(
        spark,
        run.stage("count"),
        ingestion_outputs.topic,
        window_outputs,
        thresholds,
        windowing,
        upload_order=True,
    )
    if run.mode == Mode.LIVE:
        window_job.adopt(
            start_ingestion(
                spark,
                run.stage("ingest"),
                uploads,
                responses,
                ingestion_outputs,
                in_order=True,
            )
        )
    return window_job
