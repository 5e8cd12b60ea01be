"""Predict detection latency from an upload's size and content type.

Latencies are long-tailed, and the median minimizes absolute error. The model is a table of medians for increasingly
coarse buckets of uploads (``cell``). Each upload gets the median of its most specific bucket with enough examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    percentile_approx,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from facetide.functions.reshape import inline_rows
from facetide.functions.times import MICROS, micros_between
from facetide.operators.detection import get_first_deliveries
from facetide.operators.skew import join_side_table
from facetide.operators.statistics import QUANTILE_ACCURACY
from facetide.schemas import struct_type, required

LATENCY_MODEL_SCHEMA = struct_type(
    required("cell", StringType()),
    required("examples", LongType()),
    required("seconds", DoubleType()),
)

# The second quantile is just above 0.5, so both middle values are returned for an even number of examples.
_MEDIAN_QUANTILES = [0.5, 0.5 + 1e-12]


def _cell_hierarchy() -> list[tuple[Column, int]]:
    """Return the bucket keys from finest to coarsest, each with the minimum number of examples its median needs."""

    def size_bucket(width: int) -> Column:
        return format_string(f"size %s x {width}", floor(col("size_bytes") / width))

    return [
        (concat_ws(", type ", size_bucket(250_000), "content_type"), 50),
        (size_bucket(1_000_000), 1),
        (lit("any"), 1),
    ]


def build_latency_examples(uploads: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each detected event's first delivery, with the ``actual_seconds`` until its first successful response."""
    successes = (
        responses.filter(col("error_code").isNull())
        .groupBy("event_id")
        .agg(F.min("responded_at").alias("at"))
    )
    seconds = micros_between(col("received_at"), col("at")) / MICROS
    examples = get_first_deliveries(uploads, ["size_bytes", "content_type"]).join(
        successes, "event_id"
    )
    return examples.select(
        "event_id",
        "received_at",
        "size_bytes",
        "content_type",
        seconds.alias("actual_seconds"),
    )


def fit_latency_model(examples: DataFrame) -> DataFrame:
    """Compute every bucket's median latency in a single aggregation, using mergeable quantile sketches."""
    quantiles = percentile_approx(
        "actual_seconds", _MEDIAN_QUANTILES, QUANTILE_ACCURACY
    )
    return (
        examples.select(
            "actual_seconds",
            inline_rows(
                {"cell": bucket, "needed": min_count}
                for bucket, min_count in _cell_hierarchy()
            ),
        )
        .groupBy("cell", "needed")
        .agg(
            count("*").alias("examples"),
            ((quantiles[0] + quantiles[1]) / 2).alias("seconds"),
        )
        .filter(col("examples") >= col("needed"))
        .select(*LATENCY_MODEL_SCHEMA.names)
    )


def predict_latency(uploads: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to rows with a size and content type. An empty model predicts 0."""
    scored, median_columns = uploads, []
    for level, (bucket, _) in enumerate(_cell_hierarchy()):
        median_columns.append(f"_median_{level}")
        lookup = model.select(
            col("cell").alias("_cell"), col("seconds").alias(median_columns[-1])
        )
        scored = join_side_table(scored.withColumn("_cell", bucket), lookup, ["_cell"])
    return scored.select(
        *uploads.columns, coalesce(*median_columns, lit(0.0)).alias("predicted_seconds")
    )
