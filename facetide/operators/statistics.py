"""Descriptive statistics for grouped numeric data. All are population statistics over finite values only.

Spark's built-in ``stddev_pop`` and ``kurtosis`` lose precision when values are large relative to their spread, and its
``median`` holds a whole group in one task. This module computes partial aggregates, each relative to its own minimum,
and merges them with Pebay's formulas (Sandia report 2008-6212). A single value is also a valid partial aggregate,
so the same merge step combines individual rows, a group's partial aggregates and streaming micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from facetide.functions.numbers import finite_or_null, is_finite
from facetide.functions.reshape import inline_rows
from facetide.operators.ordering import (
    SLICE,
    WEIGHT,
    median_contribution,
    rank_within_groups,
)
from facetide.schemas import struct_type, required

# Mergeable moments. The mean is lowest + excess; m2, m3 and m4 are sums of powers of the deviations from the mean.
MOMENTS_SCHEMA = struct_type(
    required("n", LongType()),
    *(
        required(name, DoubleType())
        for name in ("lowest", "highest", "excess", "m2", "m3", "m4")
    ),
)

# The reciprocal of the maximum relative rank error of an approximate quantile.
QUANTILE_ACCURACY = 10_000


def _with_mean_delta(
    partials: DataFrame,
    keys: Sequence[str],
    min_col: str,
    offset_col: str,
    delta_col: str,
) -> DataFrame:
    """Rebase each partial's mean offset on the group minimum, and add its mean minus the group mean as ``delta_col``."""
    group_window = Window.partitionBy(*keys)
    rebased_df = partials.withColumn(
        offset_col, (col(min_col) - F.min(min_col).over(group_window)) + col(offset_col)
    )
    group_offset = try_divide(
        F.sum(col("n") * col(offset_col)).over(group_window),
        F.sum("n").over(group_window),
    )
    return rebased_df.withColumn(delta_col, col(offset_col) - group_offset)


def _merged_mean(min_col: str, offset_col: str) -> list[Column]:
    return [
        F.min(min_col).alias(min_col),
        try_divide(F.sum(col("n") * col(offset_col)), F.sum("n")).alias(offset_col),
    ]


def with_initial_moments(
    df: DataFrame, value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Initialize the ``MOMENTS_SCHEMA`` columns from each row's value, counted ``weight`` times."""
    zeros = {name: lit(0.0) for name in ("excess", "m2", "m3", "m4")}
    return df.withColumns(
        {
            "n": lit(weight).cast("long"),
            "lowest": col(value_col),
            "highest": col(value_col),
        }
        | zeros
    )


def merge_moments(
    partials: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's ``MOMENTS_SCHEMA`` rows into one, and sum the columns in ``sum_cols``.

    Each group is merged in a single task, so pre-aggregate rows by subgroup first.
    """
    n, delta, m2, m3, m4 = (col(name) for name in ("n", "gap", "m2", "m3", "m4"))
    delta_sq = delta * delta
    return (
        _with_mean_delta(partials, keys, "lowest", "excess", "gap")
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            *_merged_mean("lowest", "excess"),
            F.max("highest").alias("highest"),
            F.sum(m2 + n * delta_sq).alias("m2"),
            F.sum(m3 + 3 * m2 * delta + n * delta_sq * delta).alias("m3"),
            F.sum(
                m4 + 4 * m3 * delta + 6 * m2 * delta_sq + n * delta_sq * delta_sq
            ).alias("m4"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


def with_statistics(moments: DataFrame) -> DataFrame:
    """Add ``mean``, ``stddev`` and ``kurtosis``. Kurtosis is 3 for a normal distribution and null for constant data."""
    variance = try_divide("m2", "n")
    return moments.withColumns(
        {
            "mean": col("lowest") + col("excess"),
            "stddev": sqrt(variance),
            "kurtosis": try_divide(try_divide("m4", "n"), variance * variance),
        }
    )


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute each group's ``n``, ``total``, ``mean``, exact ``median``, ``stddev`` and ``kurtosis``.

    Rows in a group must be unique on ``value_col`` plus ``tie_breakers``. If no column can break ties, count equal
    values first and pass the count as ``weight``. A group with no finite values has ``n`` = 0 and null statistics.
    """
    finite_df = df.withColumn(value_col, finite_or_null(col(value_col)))
    ranked_df = rank_within_groups(
        finite_df,
        keys,
        [value_col, *tie_breakers],
        when(col(value_col).isNotNull(), weight).otherwise(0),
    )
    sum_terms = {
        "total": col(value_col) * col(WEIGHT),
        "median": median_contribution(value_col),
    }
    slice_moments = merge_moments(
        with_initial_moments(ranked_df.withColumns(sum_terms), value_col, col(WEIGHT)),
        [*keys, SLICE],
        list(sum_terms),
    )
    group_stats = with_statistics(merge_moments(slice_moments, keys, list(sum_terms)))
    return group_stats.select(
        *keys, "n", "total", "mean", "median", "stddev", "kurtosis"
    )


def _merge_comoments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    mean_deltas = _with_mean_delta(
        _with_mean_delta(partials, keys, "x", "x_excess", "x_gap"),
        keys,
        "y",
        "y_excess",
        "y_gap",
    )
    comoments = (
        F.sum(col(a + b) + col("n") * col(f"{a}_gap") * col(f"{b}_gap")).alias(a + b)
        for a, b in ("xx", "yy", "xy")
    )
    means = (*_merged_mean("x", "x_excess"), *_merged_mean("y", "y_excess"))
    return mean_deltas.groupBy(*keys).agg(F.sum("n").alias("n"), *means, *comoments)


def correlate(pairs: DataFrame, keys: Sequence[str], shard_col: str) -> DataFrame:
    """Compute each group's means, standard deviations, ``covariance`` and Pearson ``correlation`` of ``x`` and ``y``.

    ``shard_col`` splits large groups for partial aggregation. The correlation is null if either side is constant.
    """
    zeros = {name: lit(0.0) for name in ("x_excess", "y_excess", "xx", "yy", "xy")}
    initial_comoments = pairs.filter(
        is_finite(col("x")) & is_finite(col("y"))
    ).withColumns({"n": lit(1)} | zeros)
    return _merge_comoments(
        _merge_comoments(initial_comoments, [*keys, shard_col]), keys
    ).select(
        *keys,
        col("n").alias("pairs"),
        (col("x") + col("x_excess")).alias("mean_first"),
        (col("y") + col("y_excess")).alias("mean_second"),
        sqrt(col("xx") / col("n")).alias("stddev_first"),
        sqrt(col("yy") / col("n")).alias("stddev_second"),
        (col("xy") / col("n")).alias("covariance"),
        try_divide("xy", sqrt("xx") * sqrt("yy")).alias("correlation"),
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``percent``, with the exact ``n`` and an ``estimate`` taken from the input values.

    Shuffles mergeable sketches of bounded size instead of sorting. Also supports streaming DataFrames.
    """
    quantiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    finite_df = df.filter(is_finite(col(value_col)))
    group_stats = finite_df.groupBy(*keys).agg(
        count("*").alias("size"), quantiles.alias("found")
    )
    quantile_rows = inline_rows(
        {"percent": percent, "n": col("size"), "estimate": col("found")[index]}
        for index, percent in enumerate(percents)
    )
    return group_stats.select(*keys, quantile_rows)
