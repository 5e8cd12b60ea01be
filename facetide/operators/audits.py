"""Data quality checks for stored rows. A null value violates only the ``null_field`` rule."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from facetide.functions.faces import array_length
from facetide.functions.numbers import at_least
from facetide.functions.times import MICROS, is_plausible_epoch, micros_between
from facetide.schemas import (
    CONFIDENCE_COLUMN,
    FACE_SCHEMA,
    HIT_SCHEMA,
    LIKELIHOOD_NAMES,
    LIKELIHOOD_COLUMNS,
    WINDOW_KEY,
)
from facetide.settings import Thresholds, Windowing


def _has_null(array_column: str, schema: StructType) -> Column:
    return exists(
        array_column,
        lambda entry: reduce(or_, (entry[name].isNull() for name in schema.names)),
    )


def audit_images(images: DataFrame) -> DataFrame:
    """Count the ``bad_rows`` per image (keyed by path and upload time) and violated ``rule``."""

    def has_unknown_code(face: Column) -> Column:
        return reduce(
            or_,
            (
                ~face[name].between(0, len(LIKELIHOOD_NAMES) - 1)
                for name in LIKELIHOOD_COLUMNS
            ),
        )

    rules = {
        "wrong_count": col("faces_number") != array_length(col("faces_info")),
        "bad_time": ~is_plausible_epoch(col("upload_ts")),
        "null_field": _has_null("faces_info", FACE_SCHEMA),
        "bad_confidence": exists(
            "faces_info", lambda face: ~face[CONFIDENCE_COLUMN].between(0, 1)
        ),
        "bad_likelihood": exists("faces_info", has_unknown_code),
    }
    keys = ["file_path", "upload_ts"]
    counts = images.groupBy(*keys).agg(
        when(count("*") > 1, count("*")).alias("repeated"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    return counts.unpivot(keys, ["repeated", *rules], "rule", "bad_rows").filter(
        col("bad_rows") > 0
    )


def audit_panes(
    panes: DataFrame,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Count the ``bad_panes`` per window, emotion and violated ``rule``."""
    start = col("window_start")
    end = col("window_end")
    phase = pmod(
        unix_micros(start) - windowing.offset_seconds * MICROS,
        lit(windowing.step_seconds * MICROS),
    )

    def is_outside_window(face: Column) -> Column:
        micros = face["ts_seconds"].cast("decimal(19,0)") * MICROS
        return (micros < unix_micros(start)) | (micros >= unix_micros(end))

    def is_below_threshold(face: Column) -> Column:
        return ~at_least(face[CONFIDENCE_COLUMN], thresholds.min_confidence) | (
            face["likelihood"] < thresholds.min_likelihood
        )

    rules = {
        "bad_window": (phase != 0)
        | (micros_between(start, end) != windowing.size_seconds * MICROS),
        "wrong_count": col("count") != array_length(col("faces")),
        "empty": array_length(col("faces")) == 0,
        "null_field": _has_null("faces", HIT_SCHEMA),
        "outside_window": exists("faces", is_outside_window),
        "other_emotion": exists(
            "faces", lambda face: face["emotion"] != col("emotion")
        ),
        "below_threshold": exists("faces", is_below_threshold),
    }
    violated_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    violations = panes.select(*WINDOW_KEY, explode(violated_rules).alias("rule"))
    return violations.groupBy(*WINDOW_KEY, "rule").agg(count("*").alias("bad_panes"))
