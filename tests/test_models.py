"""Test that models roughly match or beat simple baselines and can be reloaded for scoring."""

from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from facetide.models.forecast import backtest_last_day
from facetide.models.moods import MOOD_CENTROIDS_SCHEMA, assign_moods
from facetide.models.unrated import EMOTION_MODEL_SCHEMA, score_faces
from facetide.plans import training
from facetide.queries import models
from facetide.schemas import FACE_SCHEMA, IMAGE_TABLE_SCHEMA
from facetide.sources.dataset import table_path
from tests.brute_force import CONFIDENCE, EMOTIONS, LIKELIHOODS, image_hits, table
from tests.made_up import DAY, face, frame, image
from tests.support import to_sorted_rows


def _stored_faces(data_dir):
    return [
        entry
        for row in table(data_dir, "stored_images")
        for entry in row["faces_info"]
        if entry
    ]


def _within_cluster_sum_of_squares(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def test_mood_clustering_cost_is_within_tolerance_of_k_means(spark, any_data):
    confident_faces = [
        entry for entry in _stored_faces(any_data) if (entry[CONFIDENCE] or 0) >= 0.7
    ]
    codes = [tuple(entry[name] for name in LIKELIHOODS) for entry in confident_faces]
    grades = [
        combination for combination in codes if set(combination) <= {1, 2, 3, 4, 5}
    ]
    points = np.array(grades)
    centroids = np.vstack([np.ones(4), 1 + 4 * np.eye(4), [5, 5, 1, 1]])
    for _ in range(50):
        labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)

    rows = to_sorted_rows(models.cluster_face_moods(spark, any_data))
    assert {row[:4]: row[4] for row in rows} == Counter(grades)
    moods = {row[:4]: row[5] for row in rows}
    assert _within_cluster_sum_of_squares(
        points, np.array([moods[combination] for combination in grades])
    ) <= 1.001 * _within_cluster_sum_of_squares(points, labels)


def test_unrated_emotion_predictions_are_close_to_observed_rates(spark, any_data):
    codes = defaultdict(list)
    for entry in _stored_faces(any_data):
        for emotion, target_column in zip(EMOTIONS, LIKELIHOODS, strict=True):
            features = [entry[name] for name in LIKELIHOODS if name != target_column]
            if set(features) <= {1, 2, 3, 4, 5}:
                codes[emotion, ",".join(map(str, features))].append(
                    entry[target_column]
                )

    excess_error, rated_counts = Counter(), Counter()
    for emotion, features, rated, unrated, likely, probability in to_sorted_rows(
        models.predict_unrated_emotions(spark, any_data)
    ):
        target_codes = codes.pop((emotion, features))
        grades = [code for code in target_codes if code in range(1, 6)]
        assert (rated, unrated, likely) == (
            len(grades),
            len(target_codes) - len(grades),
            sum(code >= 3 for code in grades),
        )
        assert 0 < probability < 1
        excess_error[emotion] += rated * (probability - likely / max(rated, 1)) ** 2
        rated_counts[emotion] += rated
    assert not codes and all(
        excess_error[emotion] <= 0.01 * rated_counts[emotion] for emotion in EMOTIONS
    )


def test_saved_models_score_new_faces(spark, tmp_path, sample_data):
    images_path = table_path(sample_data, "stored_images")
    mood_model_path = f"{tmp_path}/moods"
    emotion_model_path = f"{tmp_path}/emotions"
    with pytest.raises(FileNotFoundError):
        training.load_model(spark, mood_model_path, MOOD_CENTROIDS_SCHEMA)
    training.train_moods(spark, images_path, mood_model_path)
    training.train_emotion_model(spark, images_path, emotion_model_path)

    faces_df = frame(
        spark, [face(joy=5), face(joy=None, surprise=5, anger=5, sorrow=5)], FACE_SCHEMA
    )
    assigned_df = assign_moods(
        faces_df, training.load_model(spark, mood_model_path, MOOD_CENTROIDS_SCHEMA)
    )
    scored_df = score_faces(
        assigned_df,
        training.load_model(spark, emotion_model_path, EMOTION_MODEL_SCHEMA),
    )
    unrated_face, joy_face = scored_df.orderBy("joy_likelihood").collect()
    assert (
        joy_face["mood"],
        unrated_face["mood"],
        unrated_face["anger_probability"],
    ) == (1, None, None)
    assert 0 < unrated_face["joy_probability"] < 1


def test_holdout_latency_mae_is_within_tolerance_of_size_bucket_baseline(
    spark, any_data
):
    response_times, examples = defaultdict(list), {}
    for response in table(any_data, "detector_responses"):
        if response["error_code"] is None:
            response_times[response["event_id"]].append(response["responded_at"])
    for upload in sorted(
        table(any_data, "upload_events"),
        key=lambda row: row["received_at"],
        reverse=True,
    ):
        if times := response_times[upload["event_id"]]:
            size_bucket = upload["size_bytes"] and upload["size_bytes"] // 1_000_000
            seconds = (min(times) - upload["received_at"]).total_seconds()
            examples[upload["event_id"]] = (
                upload["received_at"].hour % 4 == 0,
                size_bucket,
                seconds,
            )
    train_latencies = defaultdict(list)
    for is_holdout, size_bucket, seconds in examples.values():
        for group in [] if is_holdout else [size_bucket, "any"]:
            train_latencies[group].append(seconds)
    medians = {group: median(latencies) for group, latencies in train_latencies.items()}
    holdout = {
        event_id: example[1:] for event_id, example in examples.items() if example[0]
    }
    baseline_mae = mean(
        abs(medians.get(size_bucket, medians["any"]) - seconds)
        for size_bucket, seconds in holdout.values()
    )

    rows = to_sorted_rows(models.predict_detector_latency(spark, any_data))
    assert sorted(row[:2] for row in rows) == sorted(
        (event_id, seconds) for event_id, (_, seconds) in holdout.items()
    )
    assert (
        mean(abs(predicted - actual) for _, actual, predicted in rows)
        <= 1.05 * baseline_mae
    )


@pytest.mark.parametrize("data", ["sample_data", "larger_data", "odd_data"])
def test_forecast_mae_is_within_tolerance_of_seasonal_naive_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    counts = Counter(
        (int(upload_ts) // 3_600, emotion)
        for emotion, _, upload_ts, *_ in image_hits(data_dir)
    )
    rows = models.forecast_emotion_counts(spark, data_dir).toArrow().to_pylist()

    errors, baseline_errors = [], []
    for row in rows:
        hour = int(row["hour_start"].timestamp()) // 3_600
        assert row["actual"] == counts[hour, row["emotion"]] and row["forecast"] >= 0
        errors.append(abs(row["forecast"] - row["actual"]))
        baseline_errors.append(abs(counts[hour - 24, row["emotion"]] - row["actual"]))
    assert len(rows) == 96 and mean(errors) <= 1.05 * mean(baseline_errors)


def test_forecast_preserves_seasonal_peak_without_data_leakage(spark):
    noon_images = [image(day * DAY + DAY / 2, [face()] * 9) for day in range(3)]
    holdout_images = [image(3 * DAY, [face(anger=5)] * 50)]
    forecasts_df = backtest_last_day(
        frame(spark, noon_images + holdout_images, IMAGE_TABLE_SCHEMA)
    ).filter("forecast > 0")
    assert [(start.hour, *rest) for start, *rest in to_sorted_rows(forecasts_df)] == [
        (12, "joy", 0, 9.0)
    ]
