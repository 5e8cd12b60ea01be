"""Emotion trends over time.

Each operator first aggregates its input by window, minute or hour, and materializes the result if it is reused.
Steps that need adjacent rows also partition by day, since partitioning by emotion alone would give only four tasks.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    make_interval,
    sequence,
    session_window,
    sqrt,
    stddev_pop,
    substring_index,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from facetide.functions.numbers import sum_or_zero
from facetide.functions.reshape import inline_rows
from facetide.functions.times import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    UTC,
    add_seconds,
    floor_time,
    format_hour,
    micros_between,
)
from facetide.operators.windows import (
    combine_per_window,
    count_hits,
    compute_window_totals,
    with_window,
)
from facetide.schemas import EMOTIONS, WINDOW_KEY
from facetide.settings import REPORT_OFFSET, Windowing
from facetide.sources.scratch import materialize


def explode_rollup_periods(hour: Column) -> Column:
    """Explode an hour such as ``2025-03-10 18`` into a ``grain`` and ``period`` per rollup level: hour, day and all."""
    periods = {"hour": hour, "day": substring_index(hour, " ", 1), "all": "all"}
    return inline_rows(
        {"grain": grain, "period": period} for grain, period in periods.items()
    )


def roll_up_panes(panes: DataFrame, offset: str = REPORT_OFFSET) -> DataFrame:
    """Count each emotion's faces, panes and windows per local hour, per local day and overall."""
    hourly_counts = panes.groupBy(
        format_hour(col("window_start"), offset).alias("hour"), "emotion"
    ).agg(
        F.sum("count").alias("faces"),
        F.count("*").alias("panes"),
        count_distinct("window_start", "window_end").alias("windows"),
    )
    sums = (F.sum(name).alias(name) for name in ("faces", "panes", "windows"))
    return (
        hourly_counts.select("*", explode_rollup_periods(col("hour")))
        .groupBy("grain", "period", "emotion")
        .agg(*sums)
    )


def count_hits_by_window_size(
    hits: DataFrame, windowings: Sequence[Windowing]
) -> DataFrame:
    """Count hits for several window configurations, reusing a single per-second aggregation."""
    counts_per_second = materialize(
        hits.groupBy(col("ts_seconds").alias("upload_ts"), "emotion").count()
    )
    windowed_dfs = (
        with_window(counts_per_second, w).withColumn(
            "size_seconds", lit(w.size_seconds)
        )
        for w in windowings
    )
    return (
        reduce(DataFrame.union, windowed_dfs)
        .groupBy("size_seconds", *WINDOW_KEY)
        .agg(F.sum("count").alias("count"))
    )


def find_dominant_emotions(panes: DataFrame) -> DataFrame:
    """Pivot each window's emotion totals and add the ``leader`` and its share. Ties are broken by ``EMOTIONS`` order."""
    emotion_totals = (
        sum_or_zero(when(col("emotion") == name, col("count"))).alias(name)
        for name in EMOTIONS
    )
    max_count = greatest(*EMOTIONS)
    total_count = sum(col(name) for name in EMOTIONS)
    leader = coalesce(*(when(col(name) == max_count, name) for name in EMOTIONS))
    return (
        panes.filter(col("emotion").isin(*EMOTIONS))
        .groupBy("window_start", "window_end")
        .agg(*emotion_totals)
        .withColumns(
            {
                "leader": when(total_count > 0, leader),
                "leader_share": when(total_count > 0, max_count / total_count),
            }
        )
    )


def build_dense_timeline(panes: DataFrame, moving_mean_minutes: int = 15) -> DataFrame:
    """Zero-fill counts per minute and emotion for each UTC day with panes, with a moving mean and daily running total."""
    minute_counts = materialize(
        panes.filter(col("emotion").isin(*EMOTIONS))
        .groupBy(
            floor_time(col("window_start"), MINUTE).alias("minute_start"), "emotion"
        )
        .agg(F.sum("count").alias("faces"))
    )
    # Pad each day with the previous day's last minutes (negative offsets) so its first moving means have a full frame.
    grid = (
        minute_counts.select(floor_time(col("minute_start"), DAY).alias("day"))
        .distinct()
        .withColumn("emotion", explode(lit(list(EMOTIONS))))
        .withColumn(
            "minute",
            explode(sequence(lit(1 - moving_mean_minutes), lit(DAY // MINUTE - 1))),
        )
        .withColumn("minute_start", add_seconds(col("day"), col("minute") * MINUTE))
    )
    day_window = Window.partitionBy("day", "emotion").orderBy("minute")
    is_within_day = col("minute") >= 0
    running_metrics = {
        "moving_mean": F.sum("faces").over(
            day_window.rowsBetween(1 - moving_mean_minutes, 0)
        )
        / moving_mean_minutes,
        "day_total": F.sum(when(is_within_day, col("faces"))).over(day_window),
    }
    filled_df = grid.join(minute_counts, ["minute_start", "emotion"], "left").fillna(
        {"faces": 0}
    )
    return (
        filled_df.withColumns(running_metrics)
        .filter(is_within_day)
        .select("minute_start", "emotion", "faces", *running_metrics)
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals using a session window with each row's duration as its gap."""
    duration_seconds = (
        micros_between(col("episode_start"), col("episode_end")).cast("decimal(19,0)")
        / MICROS
    )
    merged_df = intervals.groupBy(
        *keys,
        session_window("episode_start", make_interval(secs=duration_seconds)).alias(
            "span"
        ),
    ).agg(
        F.sum("windows").alias("windows"),
        F.sum("faces").alias("faces"),
        F.max("peak").alias("peak"),
    )
    bounds = (
        col("span.start").alias("episode_start"),
        col("span.end").alias("episode_end"),
    )
    return merged_df.select(*keys, *bounds, "windows", "faces", "peak")


def sessionize_emotions(panes: DataFrame) -> DataFrame:
    """Merge windows into episodes during which an emotion was detected continuously.

    Windows are first merged within their start day. Only episodes that may touch another day's are merged across days.
    """
    active_windows = compute_window_totals(panes).filter(
        (col("count") > 0) & (col("window_end") > col("window_start"))
    )
    intervals = materialize(active_windows).select(
        "emotion",
        floor_time(col("window_start"), DAY).alias("day"),
        col("window_start").alias("episode_start"),
        col("window_end").alias("episode_end"),
        lit(1).alias("windows"),
        col("count").alias("faces"),
        col("count").alias("peak"),
    )
    prior_days_window = (
        Window.partitionBy("emotion")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_ends = (
        intervals.groupBy("emotion", "day")
        .agg(F.max("episode_end").alias("latest_end"))
        .select(
            "emotion", "day", F.max("latest_end").over(prior_days_window).alias("reach")
        )
    )
    touches_other_day = (col("episode_start") <= col("reach")) | (
        col("episode_end") >= add_seconds(col("day"), DAY)
    )
    daily_episodes = _merge_intervals(intervals, ["emotion", "day"]).join(
        prior_max_ends, ["emotion", "day"]
    )
    rekeyed_episodes = daily_episodes.withColumn(
        "day", when(touches_other_day, None).otherwise(col("day"))
    )
    return _merge_intervals(rekeyed_episodes, ["emotion", "day"]).drop("day")


def detect_spikes(
    hits: DataFrame,
    windowing: Windowing = Windowing(),
    baseline_windows: int = 120,
    z_threshold: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return the windows whose count exceeds the trailing mean by more than ``z_threshold`` standard deviations.

    Windows without hits count as 0. The comparison uses integer arithmetic, so a count at the threshold is not a spike.
    """
    lookback_seconds = baseline_windows * windowing.step_seconds
    start = unix_seconds("window_start")
    dependent_days = sequence(
        floor(start / DAY), floor((start + lookback_seconds) / DAY)
    )
    baseline_frame = (
        Window.partitionBy("emotion", "day")
        .orderBy(start)
        .rangeBetween(-lookback_seconds, -1)
    )
    count = col("count").cast("decimal(18,0)")
    total = coalesce(F.sum(count).over(baseline_frame), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_frame), lit(0))

    # With n baseline windows, the deviation from the mean is scaled by n and the variance by n squared.
    scaled_deviation = count * baseline_windows - col("total")
    scaled_variance = col("squares") * baseline_windows - col("total") * col("total")
    return (
        count_hits(hits, windowing)
        .withColumn("day", explode(dependent_days))
        .withColumns({"total": total, "squares": sum_of_squares})
        .filter(col("day") == floor(start / DAY))
        .filter(
            (col("count") >= min_count)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "window_start",
            "emotion",
            "count",
            (col("total").cast("double") / baseline_windows).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_windows).alias("baseline_stddev"),
        )
    )


def correlate_emotion_counts(
    hits: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compute the pairwise covariance and correlation of emotion counts over windows with at least one hit."""
    counts = combine_per_window(
        hits, {name: count_if(col("emotion") == name) for name in EMOTIONS}, windowing
    )
    pairs = list(combinations(sorted(EMOTIONS), 2))
    summary = counts.agg(
        F.count("*").alias("windows"),
        *(stddev_pop(name).alias(name) for name in EMOTIONS),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    return summary.select(
        inline_rows(
            {
                "emotion_a": a,
                "emotion_b": b,
                "windows": col("windows"),
                "covariance": col(f"{a}_{b}"),
                "correlation": try_divide(col(f"{a}_{b}"), col(a) * col(b)),
            }
            for a, b in pairs
        )
    )


def build_hourly_path_sketches(hits: DataFrame, precision: int = 14) -> DataFrame:
    """Count ``hits`` and build a HyperLogLog ``sketch`` of their paths for each UTC hour and emotion.

    At the default precision, a sketch takes at most 8 KB and has a standard error of 0.8%.
    """
    hour_start = floor_time(timestamp_seconds("ts_seconds"), HOUR).alias("hour_start")
    sketch = hll_sketch_agg(xxhash64("file_path"), precision)
    return hits.groupBy(hour_start, "emotion").agg(
        F.count("*").alias("hits"), sketch.alias("sketch")
    )


def estimate_distinct_paths(sketches: DataFrame) -> DataFrame:
    """Estimate distinct path counts per hour, per day and overall using only the hourly sketches."""
    return (
        sketches.select(
            "*", explode_rollup_periods(format_hour(col("hour_start"), UTC))
        )
        .groupBy("grain", "period", "emotion")
        .agg(
            F.sum("hits").alias("hits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("paths"),
        )
    )
