"""Train and save models. Each model is a small versioned table, so scoring jobs never read a partial write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_seconds
from pyspark.sql.types import StructType

from facetide.functions.times import HOUR
from facetide.models.latency import (
    LATENCY_MODEL_SCHEMA,
    fit_latency_model,
    build_latency_examples,
    predict_latency,
)
from facetide.models.moods import (
    MOOD_CENTROIDS_SCHEMA,
    assign_moods,
    fit_centroids,
    count_grade_combinations,
)
from facetide.models.unrated import EMOTION_MODEL_SCHEMA, fit_emotion_model
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
)
from facetide.settings import Thresholds
from facetide.sources.scratch import materialize
from facetide.sources.tables import read_table
from facetide.sources.versioned import VersionedTable


def save_model(model: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Save a model, replacing the previous version, and return the saved model."""
    table = VersionedTable(model.sparkSession, path, schema)
    table.replace(model)
    return table.read()


def load_model(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load the latest saved version of a model."""
    table = VersionedTable(spark, path, schema)
    if not table.exists():
        raise FileNotFoundError(f"no model is stored at {path}")
    return table.read()


def train_moods(
    spark: SparkSession,
    image_table: str,
    model: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Fit and save six mood centroids. Returns each grade combination with its face count and assigned mood."""
    combinations = materialize(
        count_grade_combinations(
            read_table(spark, image_table, IMAGE_TABLE_SCHEMA), thresholds
        )
    )
    return assign_moods(
        combinations,
        save_model(fit_centroids(combinations), model, MOOD_CENTROIDS_SCHEMA),
    )


def train_emotion_model(
    spark: SparkSession,
    image_table: str,
    model: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Train and save the model for unrated emotions. Returns the model rows for combinations observed in the data."""
    fitted_model = fit_emotion_model(
        read_table(spark, image_table, IMAGE_TABLE_SCHEMA), thresholds
    )
    return save_model(fitted_model, model, EMOTION_MODEL_SCHEMA).filter(
        col("rated") + col("unrated") > 0
    )


def train_latency_model(
    spark: SparkSession,
    uploads: str,
    responses: str,
    model: str,
    hold_out_every_hours: int = 4,
) -> DataFrame:
    """Train and save the latency model. Returns predictions for the holdout: one hour per ``hold_out_every_hours``."""
    examples = materialize(
        build_latency_examples(
            read_table(spark, uploads, UPLOAD_EVENT_SCHEMA),
            read_table(spark, responses, DETECTOR_RESPONSE_SCHEMA),
        )
    )
    is_held_out = (
        pmod(unix_seconds("received_at"), lit(hold_out_every_hours * HOUR)) < HOUR
    )
    saved_model = save_model(
        fit_latency_model(examples.filter(~is_held_out)), model, LATENCY_MODEL_SCHEMA
    )
    predictions = predict_latency(examples.filter(is_held_out), saved_model)
    return predictions.select("event_id", "actual_seconds", "predicted_seconds")
