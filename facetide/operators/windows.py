"""Event-time window assignment and aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    struct,
    unix_micros,
)

from facetide.functions.times import add_seconds, event_time, time_window
from facetide.operators.emotions import face_hits
from facetide.schemas import HIT_SCHEMA, WINDOW_KEY
from facetide.settings import Thresholds, Windowing


def with_window(df: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Add ``window_start`` and ``window_end`` based on ``upload_ts``. Rows without a valid event time are dropped."""
    windowed_df = df.select(
        "*", time_window(event_time(col("upload_ts")), windowing).alias("_window")
    )
    bounds = (
        col("_window.start").alias("window_start"),
        col("_window.end").alias("window_end"),
    )
    return windowed_df.select(*df.columns, *bounds)


def window_expiry_time(lateness_seconds: int) -> Column:
    """Return the time at which the row's window stops accepting hits."""
    return add_seconds(col("window_end"), lateness_seconds)


def has_expired(windowing: Windowing, clock_micros: int) -> Column:
    """Check whether the row's window has expired as of ``clock_micros`` on the topic's clock."""
    return unix_micros(window_expiry_time(windowing.lateness_seconds)) <= clock_micros


def is_within_allowed_lateness(lateness_seconds: int) -> Column:
    """Check whether the row was published before its window expired. Depends only on the row, never on batching."""
    return col("publish_time") < window_expiry_time(lateness_seconds)


def hits_in_time(
    events: DataFrame, thresholds: Thresholds, windowing: Windowing
) -> DataFrame:
    """Extract hits from parsed messages, assign windows and keep the hits published within the allowed lateness."""
    return with_window(face_hits(events, thresholds), windowing).filter(
        is_within_allowed_lateness(windowing.lateness_seconds)
    )


def pane_aggregates() -> list[Column]:
    """Return aggregates for the hit ``count`` and the ``faces`` array, sorted to be independent of arrival order."""
    return [
        count("*").alias("count"),
        sort_array(collect_list(struct(*HIT_SCHEMA.names))).alias("faces"),
    ]


def count_hits(hits: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Count hits per window and emotion. Only partial counts are shuffled."""
    return with_window(hits, windowing).groupBy(*WINDOW_KEY).count()


def collect_panes(hits: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Aggregate hits into one window-table row per window and emotion.

    The job fails if a row's faces exceed Spark's 2 GB limit. Counts and flat hits have no such limit.
    """
    return with_window(hits, windowing).groupBy(*WINDOW_KEY).agg(*pane_aggregates())


def compute_window_totals(panes: DataFrame) -> DataFrame:
    """Sum the pane counts for each window and emotion."""
    return panes.groupBy(*WINDOW_KEY).agg(F.sum("count").alias("count"))


def merge_panes(panes: DataFrame) -> DataFrame:
    """Merge the panes of each window and emotion into one row, with a pane count."""
    return panes.groupBy(*WINDOW_KEY).agg(
        count("*").alias("panes"),
        F.sum("count").alias("count"),
        sort_array(flatten(collect_list("faces"))).alias("faces"),
    )


def combine_per_window(
    df: DataFrame,
    aggregates: Mapping[str, Column] | None = None,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Aggregate each window into a single row. Empty windows produce no output.

    ``aggregates`` maps output column names to aggregate expressions and defaults to a row count. For aggregations
    written in Python, see ``hooks.aggregate_per_window``.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in (aggregates or {"count": count("*")}).items()
    ]
    return (
        with_window(df, windowing).groupBy("window_start", "window_end").agg(*agg_exprs)
    )
