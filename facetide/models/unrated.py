"""Estimate the probability that a face shows an emotion the detector left unrated, given its other three grades.

The model is a table with one probability per emotion and each of the 125 combinations of the other grades: the observed
rate among rated faces, smoothed slightly towards a naive Bayes prior that also covers unseen combinations.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    split,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from facetide.functions.reshape import inline_rows
from facetide.operators.emotions import all_emotions, explode_faces
from facetide.operators.skew import join_side_table
from facetide.schemas import (
    EMOTIONS,
    GRADES,
    LIKELIHOOD_COLUMN_BY_EMOTION,
    LIKELIHOOD_COLUMNS,
    struct_type,
    required,
)
from facetide.settings import Thresholds

EMOTION_MODEL_SCHEMA = struct_type(
    required("emotion", StringType()),
    required("others", StringType()),
    *(required(name, LongType()) for name in ("rated", "unrated", "likely")),
    required("probability", DoubleType()),
)

# Weight of the naive Bayes prior, as a pseudo-count of faces.
_PRIOR_FACES = 0.1

# Log odds are clamped to this magnitude so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 30.0

_OTHER_GRADES = len(EMOTIONS) - 1


def _others(emotion: str) -> Column:
    """Build a join key from the likelihood codes of the other three emotions, such as ``1,4,2``."""
    return concat_ws(
        ",",
        *(
            column
            for name, column in LIKELIHOOD_COLUMN_BY_EMOTION.items()
            if name != emotion
        ),
    )


def fit_emotion_model(
    images: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Fit the model in a single aggregation over all faces, regardless of detection confidence."""
    grades = (
        when(col(name).isin(*GRADES), col(name)).otherwise(0).alias(name)
        for name in LIKELIHOOD_COLUMNS
    )
    combinations = explode_faces(images).groupBy(*grades).count()
    emotion_rows = inline_rows(
        {"emotion": emotion, "others": _others(emotion), "own": col(column)}
        for emotion, column in LIKELIHOOD_COLUMN_BY_EMOTION.items()
    )
    grade = col("own")
    outcomes = {
        "rated": grade > 0,
        "unrated": grade == 0,
        "likely": (grade > 0) & (grade >= thresholds.min_likelihood),
    }
    counts = (
        combinations.select("count", emotion_rows)
        .groupBy("emotion", "others")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
    grade_keys = [
        ",".join(map(str, other_grades))
        for other_grades in product(GRADES, repeat=_OTHER_GRADES)
    ]
    grid = all_emotions(images.sparkSession).withColumn(
        "others", explode(lit(grade_keys))
    )
    return (
        grid.join(counts, ["emotion", "others"], "left")
        .fillna(0)
        .withColumn("probability", _probability())
    )


def _probability() -> Column:
    positives = col("likely")
    negatives = col("rated") - col("likely")

    def log_odds_given(*features: Column) -> Column:
        window = Window.partitionBy("emotion", *features)
        return log(
            (F.sum(positives).over(window) + 1) / (F.sum(negatives).over(window) + 1)
        )

    def sigmoid(log_odds: Column) -> Column:
        return 1 / (
            1 + exp(-greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)))
        )

    baseline = log_odds_given()
    prior = baseline + sum(
        log_odds_given(split("others", ",")[index]) - baseline
        for index in range(_OTHER_GRADES)
    )
    return sigmoid(
        log(
            (positives + _PRIOR_FACES * sigmoid(prior))
            / (negatives + _PRIOR_FACES * sigmoid(-prior))
        )
    )


def score_faces(faces: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``<emotion>_probability`` for each emotion; null where one of the other three grades is missing."""
    for emotion in EMOTIONS:
        lookup = model.filter(col("emotion") == emotion).select(
            col("others").alias("_others"),
            col("probability").alias(f"{emotion}_probability"),
        )
        faces = join_side_table(
            faces.withColumn("_others", _others(emotion)), lookup, ["_others"]
        ).drop("_others")
    return faces
