"""Queries that train models on the tables and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from facetide.models.forecast import backtest_last_day
from facetide.plans.training import (
    train_emotion_model,
    train_latency_model,
    train_moods,
)
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder


def cluster_face_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observed combination of likelihood grades to one of six mood clusters."""
    return train_moods(
        spark,
        table_path(data_dir, "stored_images"),
        create_scratch_folder(spark, "model"),
    )


def predict_unrated_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each emotion's probability for every observed combination of the other three likelihood grades."""
    return train_emotion_model(
        spark,
        table_path(data_dir, "stored_images"),
        create_scratch_folder(spark, "model"),
    )


def predict_detector_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual detection latency for the holdout set: uploads from every fourth hour."""
    input_paths = table_path(data_dir, "upload_events"), table_path(
        data_dir, "detector_responses"
    )
    return train_latency_model(
        spark, *input_paths, create_scratch_folder(spark, "model")
    )


def forecast_emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly emotion counts for the last day in the image table."""
    return backtest_last_day(load(spark, data_dir, "stored_images"))
