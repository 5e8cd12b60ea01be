"""Statistics queries over the numeric series."""

from pyspark.sql import DataFrame, SparkSession

from facetide.models.robust_line import fit_robust_lines
from facetide.operators import series
from facetide.operators.clipping import sigma_clip
from facetide.operators.statistics import estimate_quantiles
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.streaming.job import Mode, StreamRun
from facetide.streaming.totals import read_series_statistics, start_series_statistics

# x is the finite reading and d its deviation from the side's mean. Subtracting the minimum first avoids precision loss.
_DEVIATIONS_CTE = """shifted AS (
    SELECT series_id, side, CASE WHEN isfinite(reading) THEN reading END AS x,
        x - min(x) OVER (PARTITION BY series_id, side) AS excess
    FROM series_points),
deviations AS (SELECT *, excess - avg(excess) OVER (PARTITION BY series_id, side) AS d FROM shifted)"""

_LAGGED_PAIRS_CTE = """pairs AS (
    SELECT a.series_id, shift::INT AS shift, a.reading AS x, b.reading AS y,
        x - min(x) OVER (PARTITION BY a.series_id, shift) AS u, y - min(y) OVER (PARTITION BY a.series_id, shift) AS v
    FROM series_points a CROSS JOIN range(-3, 4) AS s(shift)
    JOIN series_points b ON b.series_id = a.series_id AND b.pos = a.pos::HUGEINT + shift
    WHERE a.side = 'first' AND b.side = 'second' AND isfinite(a.reading) AND isfinite(b.reading))"""


def series_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, exact median, standard deviation and kurtosis per series and side."""
    return series.summarize_sides(load(spark, data_dir, "series_points"))


SIDE_SUMMARIES_SQL = f"""
WITH {_DEVIATIONS_CTE}
SELECT series_id, side, count(x) AS n, sum(x) AS total, avg(x) AS mean, median(x) AS median, sqrt(avg(d ^ 2)) AS stddev,
    avg(d ^ 4) / nullif(avg(d ^ 2) ^ 2, 0) AS kurtosis
FROM deviations GROUP BY ALL
"""


def series_running_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and maintain running statistics per series and side."""
    scratch_dir = create_scratch_folder(spark, "moments")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    output_path = f"{scratch_dir}/table"
    start_series_statistics(
        spark, run, table_path(data_dir, "series_points"), output_path
    ).wait()
    return read_series_statistics(spark, output_path)


RUNNING_STATISTICS_SQL = f"""
WITH {_DEVIATIONS_CTE}
SELECT series_id, side, count(x) AS n, min(x) AS lowest, max(x) AS highest, avg(x) AS mean, sqrt(avg(d ^ 2)) AS stddev,
    avg(d ^ 4) / nullif(avg(d ^ 2) ^ 2, 0) AS kurtosis
FROM deviations WHERE x IS NOT NULL GROUP BY ALL
"""


def series_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the two sides of each series, aligned by position."""
    return series.correlate_sides(load(spark, data_dir, "series_points")).drop("shift")


PAIR_CORRELATIONS_SQL = f"""
WITH {_LAGGED_PAIRS_CTE}
SELECT series_id, count(*) AS pairs, avg(x) AS mean_first, avg(y) AS mean_second, stddev_pop(u) AS stddev_first,
    stddev_pop(v) AS stddev_second, covar_pop(u, v) AS covariance,
    covariance / nullif(stddev_first * stddev_second, 0) AS correlation
FROM pairs WHERE shift = 0 GROUP BY series_id
"""


def series_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate the two sides of each series at lags -3 to 3 to show whether one lags the other."""
    correlations_df = series.correlate_sides(
        load(spark, data_dir, "series_points"), max_shift=3
    )
    return correlations_df.select("series_id", "shift", "pairs", "correlation")


LAGGED_CORRELATIONS_SQL = f"""
WITH {_LAGGED_PAIRS_CTE}
SELECT series_id, shift, count(*) AS pairs, covar_pop(u, v) / nullif(stddev_pop(u) * stddev_pop(v), 0) AS correlation
FROM pairs GROUP BY ALL
"""


def zip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two sides of each series on position."""
    return series.zip_sides(load(spark, data_dir, "series_points"))


ZIPPED_SIDES_SQL = """
SELECT series_id, pos, a.reading AS first_reading, b.reading AS second_reading
FROM series_points a JOIN series_points b USING (series_id, pos) WHERE a.side = 'first' AND b.side = 'second'
"""


def sort_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the readings in ascending order per series and side, for series of any length."""
    return series.sort_readings(load(spark, data_dir, "series_points"))


SORTED_READINGS_SQL = """
SELECT series_id, side, row_number() OVER (PARTITION BY series_id, side ORDER BY reading, pos) - 1 AS sorted_pos,
    pos, reading
FROM series_points WHERE NOT isnan(reading)
"""


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles per series and side without sorting."""
    return estimate_quantiles(
        load(spark, data_dir, "series_points"),
        series.SIDE_KEY,
        "reading",
        (5, 25, 50, 75, 95),
    )


def series_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation per series and side after sigma-clipping outliers."""
    return sigma_clip(load(spark, data_dir, "series_points"))


def series_robust_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations line per series that predicts the second side from the first."""
    return fit_robust_lines(load(spark, data_dir, "series_points"))
