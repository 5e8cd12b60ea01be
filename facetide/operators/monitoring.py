"""Service health metrics: filter drop-off, late data, detector performance and upload gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lag, when

from facetide.functions.faces import is_confident, has_emotion
from facetide.functions.numbers import sum_or_zero
from facetide.functions.reshape import inline_rows
from facetide.functions.times import DAY, HOUR, MICROS, floor_time, micros_between
from facetide.operators.emotions import all_emotions, face_hits
from facetide.operators.messages import validate_messages, parse_messages
from facetide.operators.ordering import exact_percentile, rank_within_groups
from facetide.operators.skew import join_lookup
from facetide.operators.windows import is_within_allowed_lateness, with_window
from facetide.schemas import EMOTIONS
from facetide.settings import Thresholds, Windowing
from facetide.sources.scratch import materialize


def compute_filter_funnel(
    messages: DataFrame,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Count the messages and hits that pass each stage of the window job, per UTC hour of publish time."""
    windowing.require_tumbling()
    # Invalid messages have no timestamp. A placeholder window is safe because they produce no hits.
    validated = with_window(
        validate_messages(messages).fillna({"upload_ts": 0.0}), windowing
    )
    hit_count = col("hits")
    return (
        validated.withColumn(
            "hits",
            sum(has_emotion(emotion, thresholds).cast("long") for emotion in EMOTIONS),
        )
        .groupBy(floor_time(col("publish_time"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(col("reason").isNull()).alias("valid"),
            count_if(is_confident(thresholds)).alias("confident"),
            count_if(hit_count > 0).alias("with_emotion"),
            F.sum(hit_count).alias("hits"),
            sum_or_zero(
                when(is_within_allowed_lateness(windowing.lateness_seconds), hit_count)
            ).alias("hits_in_time"),
        )
    )


def sweep_allowed_lateness(
    messages: DataFrame,
    candidates: Sequence[int] = (0, 10, 30, 60, 120, 600, 3600),
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Count dropped hits and windows that lose some or all hits, per candidate allowed lateness and emotion."""
    hits = with_window(face_hits(parse_messages(messages), thresholds), windowing)
    drop_counts = array(
        *(count_if(~is_within_allowed_lateness(seconds)) for seconds in candidates)
    )
    window_counts = hits.groupBy("window_start", "emotion").agg(
        count("*").alias("hits"), drop_counts.alias("drops")
    )
    candidate_rows = inline_rows(
        {"lateness_seconds": seconds, "dropped": col("drops")[index]}
        for index, seconds in enumerate(candidates)
    )
    return (
        window_counts.unionByName(
            all_emotions(messages.sparkSession), allowMissingColumns=True
        )
        .select("emotion", "hits", candidate_rows)
        .groupBy("lateness_seconds", "emotion")
        .agg(
            sum_or_zero("hits").alias("hits"),
            sum_or_zero("dropped").alias("dropped"),
            count_if(col("dropped") > 0).alias("windows_hurt"),
            count_if(col("dropped") == col("hits")).alias("windows_lost"),
        )
    )


def compute_detector_health(
    responses: DataFrame, uploads: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute the detector's total, failed and unmatched response counts and exact latency percentiles per UTC hour.

    Latency is measured from an event's first delivery to a successful response.
    """
    first_received = uploads.groupBy("event_id").agg(
        F.min("received_at").alias("received_at")
    )
    outcomes = responses.select("event_id", "responded_at", "error_code")
    joined = join_lookup(outcomes, first_received, ["event_id"], "left")
    hour_start = floor_time(col("responded_at"), HOUR)
    latency = when(
        col("error_code").isNull(),
        micros_between(col("received_at"), col("responded_at")),
    )
    metrics = {
        "responses": count("*"),
        "failures": count("error_code"),
        "unmatched": count_if(col("received_at").isNull()),
    }
    latency_counts = joined.groupBy(
        hour_start.alias("hour_start"), latency.alias("latency")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    latency_weight = when(col("latency").isNotNull(), col("responses")).otherwise(0)
    return (
        rank_within_groups(
            materialize(latency_counts),
            ["hour_start"],
            ["latency"],
            weight=latency_weight,
        )
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            *(
                exact_percentile("latency", percentile).alias(f"p{percentile}_micros")
                for percentile in percentiles
            ),
        )
    )


def upload_gaps(uploads: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Find the periods longer than ``min_seconds`` with no uploads at all.

    Such a gap cannot fit inside an interval of that length, so only each interval's first and last upload are needed.
    Intervals are compared within each day, and gaps between days are found from one summary row per day.
    """

    def find_gaps(spans: DataFrame, *partition_columns: str) -> DataFrame:
        previous_end = lag("last").over(
            Window.partitionBy(*partition_columns).orderBy("first")
        )
        return spans.select(
            previous_end.alias("gap_start"), col("first").alias("gap_end")
        )

    created_at = col("time_created")
    interval_spans = uploads.groupBy(
        floor_time(created_at, DAY).alias("day"),
        floor_time(created_at, min_seconds).alias("step"),
    ).agg(F.min(created_at).alias("first"), F.max(created_at).alias("last"))
    daily_spans = interval_spans.groupBy("day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return (
        find_gaps(interval_spans, "day")
        .union(find_gaps(daily_spans))
        .withColumn("gap_micros", micros_between(col("gap_start"), col("gap_end")))
        .filter(col("gap_micros") > min_seconds * MICROS)
    )
