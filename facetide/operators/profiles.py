"""Data profiling for the image table: distributions, rankings and samples of its faces."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from facetide.functions.faces import bucket_of, is_confident, has_emotion
from facetide.functions.numbers import at_least, sum_or_zero
from facetide.functions.reshape import inline_rows
from facetide.functions.times import date_at, event_time
from facetide.operators.emotions import (
    all_emotions,
    confident_faces,
    filter_valid_upload_times,
    explode_faces,
    face_hits,
    unpivot_emotions,
)
from facetide.operators.joins import with_likelihood_name
from facetide.operators.ordering import top_n_per_group
from facetide.operators.statistics import describe_groups
from facetide.schemas import (
    CONFIDENCE_COLUMN,
    EMOTIONS,
    LIKELIHOOD_NAMES,
    LIKELIHOOD_COLUMN_BY_EMOTION,
)
from facetide.settings import Thresholds
from facetide.sources.scratch import materialize


def compute_cooccurrence(
    images: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """For each pair of emotions, count the confident faces that show both and compute ``lift`` over independence."""
    pairs = list(combinations(sorted(EMOTIONS), 2))
    counts = confident_faces(explode_faces(images), thresholds).agg(
        count("*").cast("double").alias("confident"),
        *(count_if(has_emotion(name, thresholds)).alias(name) for name in EMOTIONS),
        *(
            count_if(has_emotion(a, thresholds) & has_emotion(b, thresholds)).alias(
                f"{a}_{b}"
            )
            for a, b in pairs
        ),
    )
    return counts.select(
        inline_rows(
            {
                "emotion_a": a,
                "emotion_b": b,
                "faces_a": col(a),
                "faces_b": col(b),
                "faces_both": col(f"{a}_{b}"),
                "lift": try_divide(
                    col(f"{a}_{b}") * col("confident"), col(a).cast("double") * col(b)
                ),
            }
            for a, b in pairs
        )
    )


def profile_buckets(
    images: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute image and face counts per bucket, and the share of its confident faces that show each emotion."""
    bucket_images = images.select(
        bucket_of(col("file_path")).alias("bucket"), "faces_info"
    )
    exploded = bucket_images.select(
        "bucket", posexplode_outer("faces_info").alias("index", "face")
    )
    confident_count = count_if(is_confident(thresholds))
    return (
        exploded.select("bucket", "index", "face.*")
        .groupBy("bucket")
        .agg(
            count_if(coalesce("index", lit(0)) == 0).alias("images"),
            count_if(col("index").isNull()).alias("images_without_faces"),
            count("index").alias("faces"),
            confident_count.alias("confident_faces"),
            *(
                try_divide(
                    count_if(has_emotion(name, thresholds)), confident_count
                ).alias(f"{name}_share")
                for name in EMOTIONS
            ),
        )
    )


def get_top_images(
    images: DataFrame, thresholds: Thresholds = Thresholds(), n: int = 10
) -> DataFrame:
    """Return the top ``n`` paths per UTC day and emotion, ranked by their maximum hit count in a single image."""

    def count_hits(emotion: str) -> Column:
        return array_size(
            F.filter(
                col("confident")[LIKELIHOOD_COLUMN_BY_EMOTION[emotion]],
                lambda code: code >= min_likelihood,
            )
        )

    min_likelihood = thresholds.min_likelihood
    keys = ["upload_day", "file_path"]
    filtered_images = filter_valid_upload_times(images).select(
        date_at(event_time(col("upload_ts"))).alias("upload_day"),
        "file_path",
        F.filter(
            "faces_info",
            lambda face: at_least(face[CONFIDENCE_COLUMN], thresholds.min_confidence),
        ).alias("confident"),
    )
    max_hits_per_path = (
        filtered_images.select(
            *keys, *(count_hits(emotion).alias(emotion) for emotion in EMOTIONS)
        )
        .unpivot(keys, list(EMOTIONS), "emotion", "hits")
        .filter(col("hits") > 0)
        .groupBy(*keys, "emotion")
        .agg(F.max("hits").cast("long").alias("hits"))
    )
    ranked = top_n_per_group(
        max_hits_per_path, ["upload_day", "emotion"], [desc("hits"), "file_path"], n
    )
    return ranked.select("upload_day", "emotion", "place", "file_path", "hits")


def sweep_thresholds(
    images: DataFrame,
    confidence_percents: Sequence[int] = (50, 60, 70, 80, 90),
    min_likelihoods: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Count the faces and distinct paths that pass each combination of thresholds, per emotion.

    The combinations a face passes are encoded as a bitmask, and a path's mask is the bitwise OR of its faces' masks.
    This shuffles one row per path instead of one per face, emotion and combination. The same aggregation counts the
    faces per bit pattern, so the table is scanned only once.
    """
    threshold_grid = list(product(confidence_percents, min_likelihoods))
    if len(threshold_grid) > 63:
        raise ValueError("at most 63 combinations of thresholds can be swept at once")

    def build_bitmask(conditions: Sequence[Column], stride: int) -> Column:
        return sum(
            when(condition, 1 << (index * stride)).otherwise(0).cast("long")
            for index, condition in enumerate(conditions)
        )

    confidence_mask = build_bitmask(
        [col(CONFIDENCE_COLUMN) >= percent / 100 for percent in confidence_percents],
        len(min_likelihoods),
    )
    emotion_masks = (
        (
            confidence_mask
            * build_bitmask([col(column) >= code for code in min_likelihoods], 1)
        ).alias(emotion)
        for emotion, column in LIKELIHOOD_COLUMN_BY_EMOTION.items()
    )
    candidates = explode_faces(images).filter(
        at_least(col(CONFIDENCE_COLUMN), min(confidence_percents) / 100)
    )
    is_path_group = grouping("file_path") == 0
    paths_and_patterns = (
        candidates.select("file_path", *emotion_masks)
        .groupingSets([["file_path"], list(EMOTIONS)], "file_path", *EMOTIONS)
        .agg(
            when(~is_path_group, count("*")).alias("faces"),
            when(is_path_group, 1).alias("paths"),
            struct(*(bit_or(emotion).alias(emotion) for emotion in EMOTIONS)).alias(
                "passed"
            ),
        )
    )
    threshold_rows = inline_rows(
        {"confidence_percent": percent, "min_likelihood": code, "bit": bit}
        for bit, (percent, code) in enumerate(threshold_grid)
    )
    meets_thresholds = bit_get("bits", "bit") == 1
    return (
        paths_and_patterns.select("faces", "paths", "passed.*")
        .unpivot(["faces", "paths"], list(EMOTIONS), "emotion", "bits")
        .groupBy("emotion", "bits")
        .agg(F.sum("faces").alias("faces"), F.sum("paths").alias("paths"))
        .unionByName(all_emotions(images.sparkSession), allowMissingColumns=True)
        .select("*", threshold_rows)
        .groupBy("confidence_percent", "min_likelihood", "emotion")
        .agg(
            *(
                sum_or_zero(when(meets_thresholds, col(name))).alias(name)
                for name in ("faces", "paths")
            )
        )
    )


def compute_likelihood_distribution(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the distribution of likelihood codes per emotion, with their names. Null codes count as 0 (unrated)."""
    codes = unpivot_emotions(explode_faces(images)).fillna({"likelihood": 0})
    counts = codes.groupBy("emotion", "likelihood").agg(count("*").alias("faces"))
    shares = counts.withColumn(
        "share", col("faces") / F.sum("faces").over(Window.partitionBy("emotion"))
    )
    return with_likelihood_name(shares, labels).select(
        "emotion", "likelihood", "likelihood_name", "faces", "share"
    )


def compute_confidence_statistics(images: DataFrame) -> DataFrame:
    """Compute exact detection confidence statistics per emotion and standard likelihood code.

    There are a few very large groups, but confidences are rounded, so equal values are pre-aggregated before sorting.
    """
    keys = ["emotion", "likelihood"]
    likelihoods = unpivot_emotions(
        explode_faces(images).filter(col(CONFIDENCE_COLUMN).between(0, 1))
    )
    counts = (
        likelihoods.filter(col("likelihood").between(0, len(LIKELIHOOD_NAMES) - 1))
        .groupBy(*keys, CONFIDENCE_COLUMN)
        .count()
    )
    return describe_groups(
        materialize(counts), keys, CONFIDENCE_COLUMN, weight=col("count")
    ).drop("total")


def sample_hits(
    images: DataFrame,
    thresholds: Thresholds = Thresholds(),
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample hits per emotion uniformly without replacement. The result depends only on the input rows and the seed.

    Each hit gets an exponentially distributed waiting time from a hash of its content, and the earliest are selected.
    Duplicate hits have the same hash, so they are counted instead: of n duplicates, the k-th follows the previous one
    after an exponential time of rate n - k + 1. Times are generated for at most ``sample_size`` duplicates of a hit.

    Each emotion's total is computed in the same pass and is ranked as an extra row ahead of all its hits.
    """
    hit_columns = ["emotion", "file_path", "upload_ts", "face_index", "likelihood"]
    exploded = filter_valid_upload_times(images).select(
        "file_path", "upload_ts", posexplode("faces_info").alias("face_index", "face")
    )
    hits = face_hits(
        exploded.select("file_path", "upload_ts", "face_index", "face.*"), thresholds
    )

    def add_waiting_time(elapsed: Column, copy_number: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), *hit_columns, copy_number), 12) + 0.5
        ) / 2.0**52
        return elapsed - log(uniform) / (col("copies") - copy_number + 1)

    num_candidates = when(col("is_total"), 1).otherwise(
        least("copies", lit(sample_size))
    )
    candidates = (
        hits.groupingSets([hit_columns, ["emotion"]], *hit_columns)
        .agg(count("*").alias("copies"), (grouping("file_path") == 1).alias("is_total"))
        .withColumn("copy", explode(sequence(lit(1), num_candidates)))
        .withColumn(
            "wait", aggregate(sequence(lit(1), "copy"), lit(0.0), add_waiting_time)
        )
    )
    ranked = top_n_per_group(
        candidates,
        ["emotion"],
        [desc("is_total"), "wait", *hit_columns[1:]],
        sample_size + 1,
    )
    population = F.max("copies").over(Window.partitionBy("emotion"))
    sampled = ranked.select(
        "emotion",
        (col("place") - 1).alias("draw"),
        population.alias("population"),
        *hit_columns[1:],
    )
    return sampled.filter(col("draw") > 0)
