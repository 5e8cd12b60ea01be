"""Edge-case tests for column expressions."""

from datetime import UTC, datetime, timedelta, timezone
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from facetide.functions import times
from facetide.functions.faces import round_confidence
from facetide.functions.text import words
from facetide.settings import TriggerPolicy, Windowing
from tests.made_up import at, frame

INSTANTS = [at(hours * 3_600 + 0.5) for hours in range(-4, 30)]
INSTANTS += [
    datetime(1969, 12, 31, 23, 59, 59, 250, UTC),
    datetime(2024, 2, 29, 22, tzinfo=UTC),
]


def evaluate(spark, column_func, data_type, values):
    df = frame(
        spark,
        [{"value": value} for value in values],
        StructType.fromDDL(f"value {data_type}"),
    )
    return df.select(column_func(col("value"))).toArrow().column(0).to_pylist()


def test_round_confidence_uses_exact_half_even_rounding(spark):
    boundaries = np.concatenate(
        [np.arange(20_001) / 20_000, np.arange(33) / 32]
    ).astype(np.float32)
    scores = np.concatenate(
        [boundaries, np.nextafter(boundaries, 2), np.nextafter(boundaries, -1)]
    ).tolist()
    assert evaluate(spark, round_confidence, "float", scores) == [
        round(score, 4) for score in scores
    ]


def test_epoch_is_truncated_for_windows_and_rounded_for_reports(spark):
    seconds = [0.0, 28.5, 29.4999, 29.5, 29.9, -0.1, 1e10, nan, None]
    assert evaluate(spark, times.truncate_epoch, "double", seconds) == [
        0,
        28,
        29,
        29,
        29,
        *[None] * 4,
    ]
    assert evaluate(spark, times.round_epoch, "double", seconds) == [
        0,
        29,
        29,
        30,
        30,
        *[None] * 4,
    ]


@pytest.mark.parametrize(
    ("offset", "minutes", "suffix"), [("+03:00", 180, "+03"), ("-00:30", -30, "-00:30")]
)
def test_formats_timestamps_in_local_time(spark, offset, minutes, suffix):
    local_times = [
        instant.astimezone(timezone(timedelta(minutes=minutes))) for instant in INSTANTS
    ]
    offset_strings = evaluate(
        spark,
        lambda value: times.format_with_offset(value, offset),
        "timestamp",
        INSTANTS,
    )
    assert offset_strings == [
        f"{local_time:%Y-%m-%d %H:%M:%S}{suffix}" for local_time in local_times
    ]
    ctime_strings = evaluate(
        spark,
        lambda value: times.format_ctime(value, offset),
        "timestamp",
        [*INSTANTS, None],
    )
    assert ctime_strings == [*(local_time.ctime() for local_time in local_times), None]


def test_utc_format_and_parse_round_trip(spark):
    formatted = evaluate(spark, times.format_utc_micros, "timestamp", INSTANTS)
    assert formatted == [f"{instant:%Y-%m-%d %H:%M:%S.%f} UTC" for instant in INSTANTS]
    round_trip = evaluate(
        spark,
        lambda value: times.parse_utc(times.format_utc(value)),
        "timestamp",
        INSTANTS,
    )
    assert round_trip == [instant.replace(microsecond=0) for instant in INSTANTS]


def test_tokenizer_matches_ascii_letters_and_apostrophes(spark):
    tokens = evaluate(
        spark, words, "string", ["Don't STOP 'tis café x2y a_b '' it’s", "", None]
    )
    assert tokens == [
        ["Don't", "STOP", "'tis", "caf", "x", "y", "a", "b", "''", "it", "s"],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Windowing(size_seconds=0),
        lambda: Windowing(slide_seconds=31),
        lambda: Windowing(lateness_seconds=-1),
        lambda: TriggerPolicy(early_count=0),
        lambda: times.offset_seconds("Europe/Kyiv"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
