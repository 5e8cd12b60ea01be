"""Sigma clipping: compute the mean and standard deviation of each series side after iteratively removing outliers.

A side that is known to be short is clipped in memory within one task. Longer sides stay distributed: the retained
readings always form a range of values, so each pass is one aggregation and only that range has to be tracked.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    stddev_pop,
    when,
)

from facetide.operators.series import SIDE_KEY, filter_finite_points
from facetide.operators.skew import HeavyKeys, join_lookup, split_by_group_size
from facetide.sources.scratch import materialize

# Readings within this relative tolerance of the threshold are kept, so floating-point error cannot clip them.
_LIMIT_TOLERANCE = 1e-9

_RESULT_TYPES = {
    "rounds": "int",
    "kept": "long",
    "removed": "long",
    "mean": "double",
    "stddev": "double",
}


def sigma_clip(
    points: DataFrame, num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Iteratively remove readings more than ``num_stddevs`` standard deviations from the mean.

    Stops when no outliers remain or after ``max_passes``. Returns, per side, the number of passes that removed readings
    (``rounds``), the ``kept`` and ``removed`` counts, and the ``mean`` and ``stddev`` of the kept readings.
    """
    if num_stddevs < 1:
        raise ValueError("less than one deviation could remove every reading")
    max_z_score = num_stddevs * (1 + _LIMIT_TOLERANCE)
    readings = filter_finite_points(points).select(*SIDE_KEY, "reading")
    heavy_keys = HeavyKeys.find(readings, SIDE_KEY)
    if not heavy_keys:
        return _clip_short_sides(readings, max_z_score, max_passes)
    short_sides, long_sides = split_by_group_size(readings, heavy_keys)
    long_side_stats = _clip_long_sides(
        materialize(long_sides), heavy_keys, max_z_score, max_passes
    )
    return _clip_short_sides(short_sides, max_z_score, max_passes).unionByName(
        long_side_stats
    )


def _clip_values(values: np.ndarray, max_z_score: float, max_passes: int) -> tuple:
    inliers = np.sort(values)
    for passes in range(max_passes + 1):
        pivot = inliers[inliers.size // 2]
        offsets = inliers - pivot
        mean, stddev = offsets.mean(), offsets.std()
        is_outlier = np.abs(offsets - mean) > max_z_score * stddev
        if passes == max_passes or not stddev > 0 or not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
    return passes, inliers.size, values.size - inliers.size, pivot + mean, stddev


def _clip_short_sides(
    readings: DataFrame, max_z_score: float, max_passes: int
) -> DataFrame:
    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def clip(sides: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_values(values, max_z_score, max_passes) for values in sides],
            columns=list(_RESULT_TYPES),
        )

    sides = readings.groupBy(*SIDE_KEY).agg(collect_list("reading").alias("values"))
    return sides.select(*SIDE_KEY, clip("values").alias("result")).select(
        *SIDE_KEY, "result.*"
    )


def _clip_long_sides(
    readings: DataFrame, heavy_keys: HeavyKeys, max_z_score: float, max_passes: int
) -> DataFrame:
    """Clip long sides with one distributed aggregation per pass.

    Each side's state is the range of its inliers and their statistics, computed as offsets from a nearby ``pivot``.
    """
    reading = col("reading")
    mean = col("pivot") + col("excess")
    is_within_threshold = F.abs(
        (reading - col("pivot")) - col("excess")
    ) <= max_z_score * col("stddev")
    is_inlier = reading.between(col("lowest"), col("highest")) & (
        is_within_threshold | (col("stddev") == 0)
    )

    # An infinite standard deviation clips nothing, so the first pass only computes statistics.
    initial_state = readings.groupBy(*SIDE_KEY).agg(
        count("*").alias("size"),
        lit(None).cast("long").alias("kept"),
        F.min(reading).alias("lowest"),
        F.max(reading).alias("highest"),
        avg(reading).alias("pivot"),
        lit(0.0).alias("excess"),
        lit(math.inf).alias("stddev"),
    )
    # A retried task could round an average differently, so materialize every state before using it.
    unconverged = materialize(initial_state)
    results = None
    for passes in range(max_passes + 1):
        state = materialize(
            join_lookup(readings, unconverged, SIDE_KEY, heavy=heavy_keys)
            .where(is_inlier)
            .groupBy(
                *SIDE_KEY, "size", col("kept").alias("kept_before"), mean.alias("pivot")
            )
            .agg(
                count("*").alias("kept"),
                F.min(reading).alias("lowest"),
                F.max(reading).alias("highest"),
                avg(reading - mean).alias("excess"),
                stddev_pop(reading - mean).alias("stddev"),
            )
        )
        has_changed = ~col("kept").eqNullSafe(col("kept_before"))
        finished = state.where(~has_changed | lit(passes == max_passes)).select(
            *SIDE_KEY,
            when(has_changed, passes).otherwise(passes - 1).alias("rounds"),
            "kept",
            (col("size") - col("kept")).alias("removed"),
            mean.alias("mean"),
            "stddev",
        )
        results = finished if results is None else results.union(finished)
        unconverged = state.where(has_changed).drop("kept_before")
        if unconverged.isEmpty():
            break
    return results
