"""Numeric series as rows of ``series_id``, ``side``, ``pos`` and ``reading``. Each has a first and a second side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    isnan,
    lit,
    pmod,
    sequence,
    try_subtract,
    when,
)

from facetide.functions.numbers import is_finite
from facetide.operators.ordering import PRECEDING_WEIGHT, rank_within_groups
from facetide.operators.statistics import (
    with_initial_moments,
    correlate,
    describe_groups,
    merge_moments,
)

SIDE_KEY = ("series_id", "side")
FIRST, SECOND = "first", "second"

_POSITIONS_PER_RUN = 4_096
_MAX_SHARDS = 16_384


def _shard_id(pos: Column) -> Column:
    """Assign runs of consecutive positions to shards round-robin: one shard for a short series, many for a long one."""
    run_id = call_function("div", pos, lit(_POSITIONS_PER_RUN))
    return pmod(run_id, lit(_MAX_SHARDS))


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Return the points with a finite reading."""
    return points.filter(is_finite(col("reading")))


def zip_sides(points: DataFrame) -> DataFrame:
    """Inner-join the two sides of each series on position, dropping positions present on only one side."""

    def select_side(side: str) -> DataFrame:
        return points.filter(col("side") == side).select(
            "series_id", "pos", col("reading").alias(f"{side}_reading")
        )

    return select_side(FIRST).join(select_side(SECOND), ["series_id", "pos"])


def sort_readings(points: DataFrame) -> DataFrame:
    """Rank each side's readings in ascending order as a zero-based ``sorted_pos``. Nulls and NaNs are dropped."""
    valid_points = points.filter(col("reading").isNotNull() & ~isnan("reading"))
    ranked_points = rank_within_groups(valid_points, SIDE_KEY, ["reading", "pos"])
    return ranked_points.select(
        *SIDE_KEY, col(PRECEDING_WEIGHT).alias("sorted_pos"), "pos", "reading"
    )


def summarize_sides(points: DataFrame) -> DataFrame:
    """Compute each side's count, sum, mean, exact median, standard deviation and kurtosis."""
    return describe_groups(points, SIDE_KEY, "reading", tie_breakers=["pos"])


def compute_side_moments(points: DataFrame) -> DataFrame:
    """Compute mergeable moments of each side's finite readings, with one row per side and shard."""
    initial_moments = with_initial_moments(
        filter_finite_points(points).withColumn("shard", _shard_id(col("pos"))),
        "reading",
    )
    return merge_moments(initial_moments, [*SIDE_KEY, "shard"]).drop("shard")


def build_lagged_pairs(points: DataFrame, max_shift: int = 0) -> DataFrame:
    """Pair each finite first-side reading ``x`` with the finite second-side reading ``y``, ``shift`` positions later.

    Points are shuffled once, by shard, before being exploded over the shifts from ``-max_shift`` to ``max_shift``.
    Second-side readings near a run boundary are also replicated to the adjacent shard.
    """
    if not 0 <= 2 * max_shift < _POSITIONS_PER_RUN:
        raise ValueError(f"shifts must stay below {_POSITIONS_PER_RUN // 2}")
    reading = col("reading")
    is_second = col("side") == SECOND

    def align_pos(shift: Column | int) -> Column:
        return try_subtract("pos", when(is_second, shift).otherwise(0))

    shards = array(
        *(_shard_id(align_pos(shift)) for shift in sorted({-max_shift, 0, max_shift}))
    )
    return (
        filter_finite_points(points)
        .filter(col("side").isin(FIRST, SECOND))
        .withColumn("shard", explode(array_distinct(shards)))
        .repartition("series_id", "shard")
        .withColumn("shift", explode(sequence(lit(-max_shift), lit(max_shift))))
        .groupBy("series_id", "shard", "shift", align_pos(col("shift")).alias("pos"))
        .agg(
            F.max(when(~is_second, reading)).alias("x"),
            F.max(when(is_second, reading)).alias("y"),
        )
        .dropna(subset=["x", "y"])
    )


def correlate_sides(points: DataFrame, max_shift: int = 0) -> DataFrame:
    """Cross-correlate each series' two sides at every shift up to ``max_shift``, using the pairs available at each."""
    return correlate(
        build_lagged_pairs(points, max_shift), ["series_id", "shift"], "shard"
    )
