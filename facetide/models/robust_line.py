"""Least absolute deviations (LAD) regression per series, which is more robust to outliers than least squares.

Series of any length stay distributed and are solved by aggregation and disaggregation (Park and Klabjan, Machine
Learning 105, 2016). Points are grouped into cells, and the error of the best line through the cell centroids is a
lower bound on the error of any line on the original points. Each iteration splits the cells along the latest line,
until that line's true error is close to this bound.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lit,
    pandas_udf,
    stddev_pop,
    struct,
    try_divide,
)

from facetide.operators.series import build_lagged_pairs
from facetide.operators.skew import HeavyKeys, join_lookup
from facetide.sources.scratch import materialize, materialize_with_metrics

# A series has converged once its error exceeds the lower bound by at most this relative plus absolute tolerance.
_RELATIVE_GAP = 0.002
_ABSOLUTE_GAP = 1e-5

_CELLS_PER_DEVIATION = 8

# Each line tried takes one bit of a 64-bit mask that records which side of the line a point is on.
_MAX_PASSES = 62


class _Tangent(NamedTuple):
    """A lower bound on the total error at every slope: ``height - slope * fall``."""

    height: float
    fall: float

    def at(self, slope: float) -> float:
        return self.height - slope * self.fall


def least_absolute_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a weighted LAD line and return its slope, intercept and mean absolute error. ``x`` must not be constant.

    For a given slope, the best intercept is the weighted median of the residuals, and the error is convex in the slope.
    Any split of the points into halves of equal weight gives a tangent to the error curve, so intersecting tangents
    from the left and right converges to the minimum.
    """
    x_median, y_median = np.median(x), np.median(y)
    dx = x - x_median
    dy = y - y_median
    half_weight = weights.sum() / 2

    def split_at_median(residuals: np.ndarray) -> tuple[_Tangent, float]:
        order = residuals.argsort()
        sorted_weights = weights[order]
        cum_weights = sorted_weights.cumsum()
        signed_weights = (
            2 * (cum_weights - half_weight).clip(0, sorted_weights) - sorted_weights
        )
        return (
            _Tangent(signed_weights @ dy[order], signed_weights @ dx[order]),
            residuals[order[cum_weights.searchsorted(half_weight)]],
        )

    left = split_at_median(dx)[0]
    right = split_at_median(-dx)[0]
    seen_slopes = set()
    while True:
        slope = (left.height - right.height) / (left.fall - right.fall)
        tangent, median_residual = split_at_median(dy - slope * dx)
        # A slope repeats only when the curve and its tangents differ there by rounding error alone.
        if (
            slope in seen_slopes
            or tangent.fall == 0
            or tangent.at(slope) <= max(left.at(slope), right.at(slope))
        ):
            break
        seen_slopes.add(slope)
        left, right = (tangent, right) if tangent.fall > 0 else (left, tangent)
    intercept = y_median + median_residual - slope * x_median
    return (
        slope,
        intercept,
        np.average(np.abs(y - (intercept + slope * x)), weights=weights),
    )


def _fit_line(points: Column) -> Column:
    """Apply ``least_absolute_line`` to an array of structs with ``x``, ``y`` and ``weight`` fields."""

    @pandas_udf("slope double, intercept double, mean_abs_error double")
    def solve(xs: pd.Series, ys: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(least_absolute_line, xs, ys, weights),
            columns=["slope", "intercept", "mean_abs_error"],
        )

    return solve(points["x"], points["y"], points["weight"])


def fit_robust_lines(points: DataFrame) -> DataFrame:
    """Regress each series' second side on its first side.

    Returns ``pairs``, ``slope``, ``intercept`` and ``mean_abs_error`` per series. A series needs at least two distinct
    readings on its first side. Only provably near-optimal fits are returned; the job fails if any does not converge.
    """
    pairs = materialize(build_lagged_pairs(points).select("series_id", "x", "y"))
    heavy_keys = HeavyKeys.find(pairs, ["series_id"])

    # Per-series state: the mean and scale of each axis, and the lines tried so far (mean-centered, newest first).
    axis_stats = struct(
        *(avg(axis).alias(axis) for axis in "xy"),
        *(stddev_pop(axis).alias(f"{axis}_scale") for axis in "xy"),
    )
    unconverged = (
        pairs.groupBy("series_id")
        .agg(axis_stats.alias("frame"), (F.min("x") < F.max("x")).alias("has_slope"))
        .where("has_slope")
        .select(
            "series_id",
            "frame",
            array().cast("array<struct<slope:double,intercept:double>>").alias("lines"),
        )
    )
    latest_line = get("lines", 0)
    is_within_tolerance = (
        col("error")
        <= col("proposal.mean_abs_error") * (1 + _RELATIVE_GAP) + _ABSOLUTE_GAP
    )
    has_converged = coalesce(is_within_tolerance, lit(False))
    results = None
    for _ in range(_MAX_PASSES):
        pairs_with_state = join_lookup(
            pairs, unconverged, ["series_id"], heavy=heavy_keys
        )
        state, metrics = materialize_with_metrics(
            _evaluate_lines(pairs_with_state), series=count_if(~has_converged)
        )
        converged = state.where(has_converged).select(
            "series_id",
            "pairs",
            latest_line["slope"].alias("slope"),
            (
                col("frame.y")
                + latest_line["intercept"]
                - latest_line["slope"] * col("frame.x")
            ).alias("intercept"),
            col("error").alias("mean_abs_error"),
        )
        results = converged if results is None else results.union(converged)
        if not metrics["series"]:
            return results
        lines = array_prepend("lines", struct("proposal.slope", "proposal.intercept"))
        unconverged = state.where(~has_converged).select(
            "series_id", "frame", lines.alias("lines")
        )
    raise ArithmeticError(
        f"the lines of {metrics['series']} series are not settled after {_MAX_PASSES} passes"
    )


def _evaluate_lines(pairs_with_state: DataFrame) -> DataFrame:
    """Compute the true ``error`` of each series' latest line, and fit the next ``proposal`` to its cell centroids."""

    def residual(line: Column) -> Column:
        return col("y") - line["intercept"] - line["slope"] * col("x")

    def bin_axis(axis: str) -> Column:
        """Return the cell index. Cells widen away from the mean, so even extreme values need only a few hundred."""
        return floor(
            asinh(try_divide(axis, f"frame.{axis}_scale")) * _CELLS_PER_DEVIATION
        ).alias(f"{axis}_cell")

    sign_mask = aggregate(
        "lines",
        lit(0).cast("long"),
        lambda acc, line: acc * 2 + (residual(line) > 0).cast("long"),
    )
    centroid = struct(
        avg("x").alias("x"),
        avg("y").alias("y"),
        count("*").cast("double").alias("weight"),
    )
    group_keys = ["series_id", "frame", "lines"]
    cells = (
        pairs_with_state.withColumns(
            {axis: col(axis) - col("frame")[axis] for axis in "xy"}
        )
        .groupBy(*group_keys, bin_axis("x"), bin_axis("y"), sign_mask.alias("sides"))
        .agg(
            count("*").alias("pairs"),
            centroid.alias("centre"),
            F.sum(F.abs(residual(get("lines", 0)))).alias("error"),
        )
    )
    summary = cells.groupBy(*group_keys).agg(
        F.sum("pairs").alias("pairs"),
        (F.sum("error") / F.sum("pairs")).alias("error"),
        collect_list("centre").alias("centres"),
    )
    return summary.withColumn("proposal", _fit_line(col("centres"))).drop("centres")
