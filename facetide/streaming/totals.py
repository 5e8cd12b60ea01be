"""Incrementally maintained aggregate tables. Input can arrive in any order, and late data is never dropped.

Each micro-batch is aggregated to one row per key and merged into a versioned table, which skips batches it has
already merged. Time-based tables rewrite only the day partitions that the batch affects. The other tables append
each batch as a partial aggregate; these are compacted periodically and merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from facetide.functions.times import (
    HOUR,
    event_time,
    floor_time,
    format_day,
    truncate_epoch,
)
from facetide.operators.emotions import face_hits
from facetide.operators.joins import with_likelihood_name
from facetide.operators.messages import parse_messages
from facetide.operators.series import SIDE_KEY, compute_side_moments
from facetide.operators.statistics import (
    MOMENTS_SCHEMA,
    estimate_quantiles,
    merge_moments,
    with_statistics,
)
from facetide.operators.windows import count_hits, compute_window_totals
from facetide.operators.words import count_words
from facetide.schemas import (
    LIKELIHOOD_LABEL_SCHEMA,
    SERIES_POINT_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
    WORD_COUNT_SCHEMA,
    optional,
    struct_type,
    required,
)
from facetide.settings import Thresholds, Windowing
from facetide.sources.tables import read_table
from facetide.sources.versioned import VersionedTable
from facetide.streaming.job import StreamJob, StreamRun

GRADE_COUNTS = struct_type(
    required("hour_start", TimestampType()),
    required("emotion", StringType()),
    required("likelihood", LongType()),
    optional("likelihood_name", StringType()),
    required("count", LongType()),
)

DELAY_QUANTILES = struct_type(
    required("hour_start", TimestampType()),
    required("percent", IntegerType()),
    required("n", LongType()),
    required("delay_seconds", LongType()),
)

SIDE_MOMENTS = struct_type(
    *(SERIES_POINT_SCHEMA[name] for name in SIDE_KEY), *MOMENTS_SCHEMA
)


def _add_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    key_cols = [name for name in new.columns if name != "count"]
    return (
        stored.select(*new.columns)
        .union(new)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"))
    )


def window_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``start_window_totals``."""
    return VersionedTable(
        spark, path, WINDOW_TOTALS_SCHEMA, day=format_day(col("window_start"))
    )


def start_window_totals(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    table: str,
    earlier_panes: str | None = None,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> StreamJob:
    """Maintain a running total per window and emotion. A new table is seeded from ``earlier_panes``, if given."""
    totals = window_totals_table(spark, table)
    if earlier_panes and not totals.exists():
        totals.replace(
            compute_window_totals(
                read_table(spark, earlier_panes, WINDOW_TOTALS_SCHEMA)
            )
        )
    job = StreamJob(spark, run)
    hits_df = face_hits(parse_messages(job.topic(topic)), thresholds).select(
        "upload_ts", "emotion"
    )
    return job.start(
        "totals",
        hits_df,
        lambda df, load_id: totals.merge(
            count_hits(df, windowing), _add_counts, load_id
        ),
    )


def grade_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``start_grade_counts``."""
    return VersionedTable(spark, path, GRADE_COUNTS, day=format_day(col("hour_start")))


def start_grade_counts(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    lookup_table: str,
    table: str,
    thresholds: Thresholds = Thresholds(),
) -> StreamJob:
    """Maintain hit counts per UTC upload hour, emotion and likelihood, enriched with the likelihood name."""
    counts = grade_counts_table(spark, table)

    def merge_and_label_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
        return with_likelihood_name(
            _add_counts(stored, new),
            read_table(spark, lookup_table, LIKELIHOOD_LABEL_SCHEMA),
        )

    def upsert_batch_counts(batch_df: DataFrame, load_id: str) -> None:
        counts.merge(
            batch_df.groupBy(*batch_df.columns).count(), merge_and_label_counts, load_id
        )

    job = StreamJob(spark, run)
    hour_start = floor_time(event_time(col("upload_ts")), HOUR).alias("hour_start")
    hits_df = face_hits(parse_messages(job.topic(topic)), thresholds).select(
        hour_start, "emotion", "likelihood"
    )
    return job.start("grades", hits_df, upsert_batch_counts)


def delay_quantiles_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``start_delay_quantiles``."""
    return VersionedTable(
        spark, path, DELAY_QUANTILES, day=format_day(col("hour_start"))
    )


def start_delay_quantiles(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    table: str,
    percents: Sequence[int] = (50, 90, 99),
) -> StreamJob:
    """Maintain approximate quantiles of the upload-to-publish delay, in whole seconds, per UTC publish hour.

    Each hour's sketch takes a few kilobytes in Spark's state store.
    """
    quantiles = delay_quantiles_table(spark, table)

    def upsert_by_hour(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.join(new, "hour_start", "left_anti").unionByName(new)

    job = StreamJob(spark, run)
    delays_df = parse_messages(job.topic(topic)).select(
        floor_time(col("publish_time"), HOUR).alias("hour_start"),
        (unix_seconds("publish_time") - truncate_epoch(col("upload_ts"))).alias(
            "delay"
        ),
    )
    hourly_df = estimate_quantiles(
        delays_df, ["hour_start"], "delay", percents
    ).withColumnRenamed("estimate", "delay_seconds")
    return job.start(
        "delays",
        hourly_df,
        lambda df, load_id: quantiles.merge(df, upsert_by_hour, load_id),
        "update",
    )


def _sum_word_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def start_word_counts(
    spark: SparkSession, run: StreamRun, texts: str, table: str
) -> StreamJob:
    """Maintain running word counts as text files arrive in a folder, reading each file once."""
    counts = VersionedTable(spark, table, WORD_COUNT_SCHEMA)
    job = StreamJob(spark, run)
    lines_df = job.source(texts, struct_type(required("line", StringType())), "text")
    return job.start(
        "words",
        lines_df,
        lambda df, load_id: counts.add(
            count_words(df, "line"), _sum_word_counts, load_id
        ),
    )


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """Return the current count per word from the table maintained by ``start_word_counts``."""
    return _sum_word_counts(VersionedTable(spark, table, WORD_COUNT_SCHEMA).read())


def _merge_side_moments(parts: DataFrame) -> DataFrame:
    return merge_moments(parts, SIDE_KEY)


def start_series_statistics(
    spark: SparkSession, run: StreamRun, points: str, table: str
) -> StreamJob:
    """Maintain running moments per series side. Use ``read_series_statistics`` to derive statistics from them."""
    moments = VersionedTable(spark, table, SIDE_MOMENTS)

    def append_batch_moments(batch_df: DataFrame, load_id: str) -> None:
        moments.add(compute_side_moments(batch_df), _merge_side_moments, load_id)

    job = StreamJob(spark, run)
    return job.start(
        "moments", job.source(points, SERIES_POINT_SCHEMA), append_batch_moments
    )


def read_series_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return the current count, minimum, maximum, mean, standard deviation and kurtosis for each series side."""
    stats_df = with_statistics(
        _merge_side_moments(VersionedTable(spark, table, SIDE_MOMENTS).read())
    )
    return stats_df.select(
        *SIDE_KEY, "n", "lowest", "highest", "mean", "stddev", "kurtosis"
    )
