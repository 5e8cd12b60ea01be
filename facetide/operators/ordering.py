"""Per-group ranking, lag/lead, exact quantiles and top-N, without sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from facetide.operators.skew import HeavyKeys, broadcast_left_join
from facetide.sources.scratch import materialize

SLICE = "_slice"
WEIGHT = "_weight"
PRECEDING_WEIGHT = "_before"
TOTAL_WEIGHT = "_total"
PREVIOUS = "_previous"
NEXT = "_next"

_SLICES_PER_SHUFFLE_PARTITION = 4


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column | int = 1,
    carry: Sequence[str] = (),
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Rank rows within each group by ``order_by``, ascending. Only exact duplicates may tie.

    Adds ``WEIGHT``; ``PRECEDING_WEIGHT``, the weight of the group's preceding rows; ``TOTAL_WEIGHT``, the weight of
    the group; and ``PREVIOUS`` and ``NEXT``, the adjacent rows' ``order_by`` and ``carry`` columns. Spark prunes any
    that are unused.

    Skewed groups are range-partitioned into slices, numbered in ``SLICE``. Each slice is ranked independently and then
    corrected from a summary with one row per slice and group, whose row count never exceeds the number of slices plus
    the number of heavy keys.
    """
    df = df.withColumn(WEIGHT, lit(weight).cast("long"))
    entry = struct(*order_by, *carry)
    if heavy is None:
        heavy = HeavyKeys.find(df, keys)
    if not heavy:
        return _add_rank_columns(df, keys, order_by, entry, entry).withColumn(
            SLICE, lit(0)
        )

    non_skewed, skewed = heavy.split(df)
    sliced = _slice(skewed, [*keys, *order_by], math.ceil(heavy.total / heavy.limit))
    ranked = _add_rank_columns(
        sliced.unionByName(non_skewed.withColumn(SLICE, lit(0))),
        [*keys, SLICE],
        order_by,
        entry,
        entry,
    )

    slice_summaries = sliced.groupBy(*keys, SLICE).agg(
        F.sum(WEIGHT).alias(WEIGHT),
        F.min(entry).alias("first"),
        F.max(entry).alias("last"),
    )
    slice_aliases = {
        name: f"_slice{name}"
        for name in (PRECEDING_WEIGHT, TOTAL_WEIGHT, PREVIOUS, NEXT)
    }
    ranked_slices = _add_rank_columns(
        slice_summaries, keys, [SLICE], col("first"), col("last")
    )
    corrections = ranked_slices.select(*keys, SLICE, *slice_aliases).withColumnsRenamed(
        slice_aliases
    )
    corrected_columns = {
        PRECEDING_WEIGHT: col(PRECEDING_WEIGHT)
        + coalesce(slice_aliases[PRECEDING_WEIGHT], lit(0)),
        TOTAL_WEIGHT: coalesce(slice_aliases[TOTAL_WEIGHT], TOTAL_WEIGHT),
        PREVIOUS: coalesce(PREVIOUS, slice_aliases[PREVIOUS]),
        NEXT: coalesce(NEXT, slice_aliases[NEXT]),
    }
    return (
        broadcast_left_join(ranked, corrections, [*keys, SLICE])
        .withColumns(corrected_columns)
        .drop(*slice_aliases.values())
    )


def _slice(df: DataFrame, order_by: Sequence[str], target_slices: int) -> DataFrame:
    """Range-partition the rows and store the partition ID in ``SLICE``. The input partition ID breaks ties."""
    max_slices = _SLICES_PER_SHUFFLE_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = df.withColumn(SLICE, spark_partition_id()).repartitionByRange(
        min(target_slices, max_slices), *order_by, SLICE
    )
    return materialize(repartitioned.withColumn(SLICE, spark_partition_id()))


def _add_rank_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first_entry: Column,
    last_entry: Column,
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            PRECEDING_WEIGHT: F.sum(WEIGHT).over(cumulative_frame) - col(WEIGHT),
            TOTAL_WEIGHT: F.sum(WEIGHT).over(full_frame),
            PREVIOUS: lag(last_entry).over(window_spec),
            NEXT: lead(first_entry).over(window_spec),
        }
    )


def _covers_position(position: Column) -> Column:
    """Return whether a ranked row's cumulative weight range contains the 1-based ``position`` in its group."""
    return (col(PRECEDING_WEIGHT) < position) & (
        position <= col(PRECEDING_WEIGHT) + col(WEIGHT)
    )


def exact_percentile(value_column: str, percentile: int) -> Column:
    """Aggregate ranked rows to the nearest-rank percentile: the value at position ``ceil(n * percentile / 100)``."""
    return F.max(
        when(
            _covers_position(ceil(col(TOTAL_WEIGHT) * percentile / 100)),
            col(value_column),
        )
    )


def median_contribution(value_column: str) -> Column:
    """Return a ranked row's contribution to the group median: half its value per middle position (of two) it covers."""
    midpoint = (col(TOTAL_WEIGHT) + 1) / 2
    num_covered = _covers_position(floor(midpoint)).cast("int") + _covers_position(
        ceil(midpoint)
    ).cast("int")
    return when(num_covered > 0, col(value_column) * (num_covered / 2))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
