"""Forecast a day's hourly emotion counts from the preceding days.

The seasonal naive forecast repeats the previous day. The smoothed forecast distributes that day's total hits using a
weighted average of two estimates from the last week: the observed share of each hour and emotion, and the hourly
profile of all emotions times the emotion's overall share. This dampens one-off spikes but flattens sharp daily peaks.
If the smoothed forecast had the lower error over the last week, the two are averaged, in case a spike does recur.
Otherwise the naive forecast is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from facetide.functions.times import DAY, HOUR, truncate_epoch
from facetide.operators.emotions import filter_valid_upload_times, image_hits
from facetide.schemas import EMOTIONS
from facetide.settings import Thresholds

_HOURS_PER_DAY = DAY // HOUR
_WEIGHT_OF_OWN_SHARE = 0.3


def _hourly_counts(hits: DataFrame, history_days: int) -> DataFrame:
    """Count hits per epoch hour and emotion (``actual``), and for the same hour ``yesterday`` and over ``history``."""
    lag_days = col("age")
    periods = {
        "actual": lag_days == 0,
        "yesterday": lag_days == 1,
        "history": lag_days > 0,
    }
    return (
        hits.groupBy(floor(col("ts_seconds") / HOUR).alias("hour"), "emotion")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(history_days))))
        .groupBy((col("hour") + lag_days * _HOURS_PER_DAY).alias("hour"), "emotion")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in periods.items()
            )
        )
    )


def _smooth_forecast() -> Column:
    day_window = Window.partitionBy("target", "day")
    hour_window = day_window.orderBy("hour")
    history_total = F.sum("history").over(day_window)
    profile = (
        sum(
            avg("history").over(hour_window.rangeBetween(-radius, radius))
            for radius in (0, 1)
        )
        / 2
        * len(EMOTIONS)
    )
    pooled = profile * try_divide(
        F.sum("history").over(Window.partitionBy("target", "day", "emotion")),
        history_total,
    )
    blended = (
        _WEIGHT_OF_OWN_SHARE * col("history") + (1 - _WEIGHT_OF_OWN_SHARE) * pooled
    )
    return coalesce(
        F.sum("yesterday").over(day_window) * try_divide(blended, history_total),
        lit(0.0),
    )


def _past_error(forecast_column: str) -> Column:
    error = when(
        col("day") < col("target"), F.abs(col(forecast_column) - col("actual"))
    )
    return F.sum(error).over(Window.partitionBy("target"))


def forecast_days(hits: DataFrame, days: DataFrame, history_days: int = 7) -> DataFrame:
    """Return ``forecast`` and ``actual`` hit counts per UTC hour and emotion for each ``day`` (days since epoch)."""
    first_hour = col("day") * _HOURS_PER_DAY
    grid = (
        days.select(col("day").alias("target"))
        .withColumn("day", explode(sequence(col("target") - history_days, "target")))
        .withColumn(
            "hour", explode(sequence(first_hour, first_hour + _HOURS_PER_DAY - 1))
        )
        .withColumn("emotion", explode(lit(list(EMOTIONS))))
    )
    averaged = (col("smooth") + col("yesterday")) / 2
    forecast = when(
        _past_error("smooth") < _past_error("yesterday"), averaged
    ).otherwise(col("yesterday"))
    return (
        grid.join(_hourly_counts(hits, history_days), ["hour", "emotion"], "left")
        .fillna(0)
        .repartition("target")
        .withColumn("smooth", _smooth_forecast())
        .withColumn("forecast", forecast)
        .filter(col("day") == col("target"))
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "emotion",
            "actual",
            "forecast",
        )
    )


def backtest_last_day(
    images: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Forecast the image table's last day from the earlier days, and return the forecast with the actual counts."""
    last_day = filter_valid_upload_times(images).agg(
        floor(truncate_epoch(F.max("upload_ts")) / DAY).alias("day")
    )
    return forecast_days(image_hits(images, thresholds), last_day)
