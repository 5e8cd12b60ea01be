"""Test series statistics against exact arithmetic and exhaustive search."""

import statistics
from random import Random

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from facetide.models import robust_line
from facetide.models.robust_line import fit_robust_lines, least_absolute_line
from facetide.operators.clipping import sigma_clip
from facetide.operators.series import correlate_sides, summarize_sides
from facetide.queries import series
from facetide.schemas import SERIES_POINT_SCHEMA
from tests.brute_force import finite_readings_by_side, min_mean_absolute_error, table
from tests.made_up import frame, side
from tests.support import assert_same_rows


@pytest.mark.parametrize("constant", [0, 1e12])
def test_statistics_are_numerically_stable_with_large_offset(spark, constant):
    first_points = side(
        1, "first", [constant + value for value in (2, 4, 4, 4, 5, 5, 7, 9)]
    )
    second_points = side(1, "second", [1, 1, 1, 1, 3, 3, 3, 3, 99])
    expected_summary = (
        1,
        "first",
        8,
        8 * constant + 40.0,
        constant + 5.0,
        constant + 4.5,
        2.0,
        2.78125,
    )
    assert_same_rows(
        summarize_sides(frame(spark, first_points, SERIES_POINT_SCHEMA)),
        [expected_summary],
    )
    expected_correlation = (1, 0, 8, constant + 5.0, 2.0, 2.0, 1.0, 1.5, 0.75)
    assert_same_rows(
        correlate_sides(
            frame(spark, first_points + second_points, SERIES_POINT_SCHEMA)
        ),
        [expected_correlation],
    )


def _reference_sigma_clip(points):
    for key, readings in finite_readings_by_side(points).items():
        values, iterations = list(readings.values()), 0
        while True:
            mean, stddev = float(statistics.mean(values)), statistics.pstdev(values)
            inliers = [
                value
                for value in values
                if abs(value - mean) <= 3 * stddev * (1 + 1e-9)
            ]
            if iterations == 10 or len(inliers) == len(values):
                break
            values, iterations = inliers, iterations + 1
        yield *key, iterations, len(values), len(readings) - len(values), mean, stddev


@pytest.mark.usefixtures("any_skew")
def test_sigma_clipping_on_edge_cases(spark, odd_data):
    points = table(odd_data, "series_points")
    points += side(20, "right on the limit", [0.3] * 9 + [1.3]) + side(
        20, "constant in the end", [0.1] * 20 + [9.0]
    )
    points += side(
        20, "never settling", [0.0, 1.0] * 10 + [5.0**power for power in range(2, 15)]
    )
    assert_same_rows(
        sigma_clip(frame(spark, points, SERIES_POINT_SCHEMA)),
        list(_reference_sigma_clip(points)),
    )


def test_sigma_clipping_on_sample_data(spark, larger_data):
    expected = list(_reference_sigma_clip(table(larger_data, "series_points")))
    assert_same_rows(series.series_sigma_clipping(spark, larger_data), expected)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(-6, 6), st.integers(-6, 6), st.integers(1, 3)),
        min_size=2,
        max_size=12,
    )
)
def test_weighted_line_fit_minimizes_mae(points):
    x, y, weights = np.array(points, float).T
    assume(np.ptp(x) > 0)
    repeats = weights.astype(int)
    min_mae = min_mean_absolute_error(x.repeat(repeats), y.repeat(repeats))
    assert least_absolute_line(x + 1e7, y, weights)[2] == pytest.approx(
        min_mae, abs=1e-6
    )


def _assert_near_optimal_fit(fits_df, points):
    sides = finite_readings_by_side(points)
    fits_by_series = {row["series_id"]: row for row in fits_df.collect()}
    for series_id in {series_id for series_id, _ in sides}:
        first, second = (
            sides.get((series_id, name), {}) for name in ("first", "second")
        )
        x, y = (
            np.array([readings[pos] for pos in first if pos in second])
            for readings in (first, second)
        )
        if len(set(x)) > 1:
            fit = fits_by_series.pop(series_id)
            mae = np.abs(y - (fit["intercept"] + fit["slope"] * x)).mean()
            assert (fit["pairs"], fit["mean_abs_error"]) == (
                len(x),
                pytest.approx(mae, abs=1e-6),
            )
            assert mae <= 1.01 * min_mean_absolute_error(x, y) + 1e-4
    assert not fits_by_series


@pytest.mark.usefixtures("any_skew")
def test_robust_line_fit_on_edge_cases(spark, odd_data):
    rng = Random(4)
    points = table(odd_data, "series_points")
    x = [rng.lognormvariate(0, 2) for _ in range(3_000)]
    points += side(30, "first", x) + side(
        30, "second", [-3 * value + rng.paretovariate(0.8) for value in x]
    )
    points += side(31, "first", range(50)) + side(31, "second", range(100, 0, -2))
    points += side(32, "first", [0, 1] * 25) + side(32, "second", [4] * 50)
    _assert_near_optimal_fit(
        fit_robust_lines(frame(spark, points, SERIES_POINT_SCHEMA)), points
    )


def test_robust_line_fit_on_sample_data(spark, larger_data):
    _assert_near_optimal_fit(
        series.series_robust_line_fit(spark, larger_data),
        table(larger_data, "series_points"),
    )


def test_robust_line_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(robust_line, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="1 series are not settled"):
        fit_robust_lines(
            frame(
                spark,
                side(1, "first", [1, 2, 3]) + side(1, "second", [5, 1, 4]),
                SERIES_POINT_SCHEMA,
            )
        )
