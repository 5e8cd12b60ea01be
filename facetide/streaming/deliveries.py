"""Streaming jobs for deliveries: deduplication, detector response matching and upload sessionization."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    pandas_udf,
    sequence,
    session_window,
    struct,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from facetide.functions.numbers import sum_or_zero
from facetide.functions.times import micros_between
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    optional,
    struct_type,
    required,
)
from facetide.streaming.backlog import with_backlog_catchup
from facetide.streaming.job import StreamJob, StreamRun, from_watermark_time

DELIVERY_MATCH_SCHEMA = struct_type(
    required("event_id", LongType()),
    required("received_at", TimestampType()),
    optional("response_id", LongType()),
    optional("error_code", IntegerType()),
    optional("wait_micros", LongType()),
)

UPLOAD_SESSION_SCHEMA = struct_type(
    required("bucket", StringType()),
    required("first_upload", TimestampType()),
    required("last_upload", TimestampType()),
    required("deliveries", LongType()),
    required("total_bytes", LongType()),
)

# Responses early in a period are replicated into the previous one, so longer periods replicate fewer rows.
_TIMEOUTS_PER_PERIOD = 10


def _deduplicate_within_batches(
    df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle. Only the integer keys leave the JVM.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise go to one task.
    """

    @pandas_udf("boolean")
    def is_duplicate(batch: pd.DataFrame) -> pd.Series:
        return batch.duplicated()

    return df.where(~is_duplicate.asNondeterministic()(struct(*keys)))


def start_deduplication(
    spark: SparkSession, run: StreamRun, topic: str, cleaned_topic: str
) -> StreamJob:
    """Deduplicate messages by ID and forward them unchanged, no matter how late a redelivery arrives.

    This requires retaining every ID. IDs are kept on disk in the state store, at a few bytes each.
    """
    job = StreamJob(spark, run)
    messages = _deduplicate_within_batches(
        job.source(topic, MESSAGE_SCHEMA), ["message_id"]
    ).dropDuplicates(["message_id"])
    return job.append("cleaned", messages, cleaned_topic, MESSAGE_SCHEMA)


@with_backlog_catchup(uploads="received_at", responses="responded_at")
def start_response_matching(
    spark: SparkSession,
    run: StreamRun,
    uploads: str,
    responses: str,
    table: str,
    timeout_seconds: int = 60,
) -> StreamJob:
    """Left join each distinct delivery to its event's responses within the timeout, emitting nulls if none arrive.

    The join key is the event ID plus a period spanning several timeouts, which spreads a hot event across tasks and
    compares each row only with those close in time. Rows that can no longer match are evicted from state.
    """
    if timeout_seconds < 1:
        raise ValueError("the timeout lasts at least one second")

    def to_period(timestamp: Column | str, lookback_seconds: int = 0) -> Column:
        return floor(
            (unix_seconds(timestamp) - lookback_seconds)
            / (timeout_seconds * _TIMEOUTS_PER_PERIOD)
        )

    job = StreamJob(spark, run)
    delivery_key = ["event_id", "received_at"]
    events = job.source(uploads, UPLOAD_EVENT_SCHEMA, in_order=True).select(
        *delivery_key
    )
    prefiltered_events = _deduplicate_within_batches(
        events, ["event_id", unix_micros("received_at")]
    )
    distinct_events = job.keep_time(prefiltered_events, "received_at").dropDuplicates(
        delivery_key
    )
    deliveries = distinct_events.withColumn(
        "period", to_period(from_watermark_time(col("received_at")))
    )
    candidate_periods = sequence(
        to_period("responded_at", timeout_seconds), to_period("responded_at")
    )
    responses_df = job.source(
        responses, DETECTOR_RESPONSE_SCHEMA, in_order=True
    ).select(
        col("event_id").alias("answered_event"),
        explode(candidate_periods).alias("answered_period"),
        "responded_at",
        "response_id",
        "error_code",
    )
    deadline = col("received_at") + expr(f"INTERVAL {timeout_seconds:d} SECONDS")
    joined_df = deliveries.join(
        job.keep_time(responses_df, "responded_at"),
        [
            col("event_id") == col("answered_event"),
            col("period") == col("answered_period"),
            col("responded_at") >= col("received_at"),
            col("responded_at") <= deadline,
        ],
        "left",
    )
    matches = joined_df.withColumn(
        "wait_micros", micros_between(col("received_at"), col("responded_at"))
    )
    return job.append(
        "matches",
        matches.withColumn("received_at", from_watermark_time(col("received_at"))),
        table,
        DELIVERY_MATCH_SCHEMA,
    )


@with_backlog_catchup(uploads="received_at")
def start_upload_sessions(
    spark: SparkSession,
    run: StreamRun,
    uploads: str,
    table: str,
    quiet_seconds: int = 300,
) -> StreamJob:
    """Append each bucket's upload sessions, which close after an inactivity gap of more than ``quiet_seconds``.

    Sessions are merged within each input partition before the shuffle, so a hot bucket shuffles only a few rows.
    """
    job = StreamJob(spark, run)
    events = job.source(uploads, UPLOAD_EVENT_SCHEMA, in_order=True).select(
        "bucket", "received_at", "size_bytes"
    )
    sessions = (
        job.keep_time(events, "received_at")
        .groupBy("bucket", session_window("received_at", f"{quiet_seconds} seconds"))
        .agg(
            from_watermark_time(F.min("received_at")).alias("first_upload"),
            from_watermark_time(F.max("received_at")).alias("last_upload"),
            count("*").alias("deliveries"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )
    return job.append("sessions", sessions, table, UPLOAD_SESSION_SCHEMA)
