"""Sketches and samples stay within their stated error bounds relative to exact results."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from facetide.operators.profiles import sample_hits
from facetide.queries import monitoring, profiles, series, trends, words
from facetide.schemas import IMAGE_TABLE_SCHEMA
from facetide.session import temporary_settings
from tests.brute_force import (
    EMOTIONS,
    finite_readings_by_side,
    image_hits,
    is_near_quantile,
    judge_payload,
    table,
)
from tests.made_up import face, frame, image
from tests.support import to_sorted_rows


def test_approx_distinct_images_within_error_bounds(spark, any_data):
    paths_by_group = defaultdict(list)
    for emotion, path, upload_ts, *_ in image_hits(any_data):
        hour = f"{datetime.fromtimestamp(int(upload_ts), UTC):%Y-%m-%d %H}"
        for grain, period in (("hour", hour), ("day", hour[:10]), ("all", "all")):
            paths_by_group[grain, period, emotion].append(path)

    for *key, hit_count, estimate in to_sorted_rows(
        trends.approx_distinct_images(spark, any_data)
    ):
        paths = paths_by_group.pop(tuple(key))
        assert (hit_count, estimate) == (
            len(paths),
            pytest.approx(len(set(paths)), rel=0.05, abs=2),
        )
    assert not paths_by_group


def _assert_quantiles(result_df, groups, percentiles):
    rows = to_sorted_rows(result_df)
    assert Counter(row[:-2] for row in rows) == {
        (*key, percentile): 1 for key in groups for percentile in percentiles
    }
    for *key, percentile, count, estimate in rows:
        assert count == len(groups[*key]) and is_near_quantile(
            groups[*key], percentile, estimate
        )


def test_approx_series_quantiles_within_error_bounds(spark, any_data):
    groups = {
        key: list(readings.values())
        for key, readings in finite_readings_by_side(
            table(any_data, "series_points")
        ).items()
    }
    _assert_quantiles(
        series.approx_series_quantiles(spark, any_data), groups, (5, 25, 50, 75, 95)
    )


def test_approx_publish_delay_within_error_bounds(spark, any_data):
    delays_by_hour = defaultdict(list)
    for message in table(any_data, "face_messages"):
        if event := judge_payload(message["payload"])[0]:
            hour = message["publish_time"].replace(
                minute=0, second=0, microsecond=0, tzinfo=None
            )
            delays_by_hour[(hour,)].append(
                int(message["publish_time"].timestamp()) - int(event["upload_ts"])
            )
    _assert_quantiles(
        monitoring.approx_publish_delay(spark, any_data), delays_by_hour, (50, 90, 99)
    )


def test_approx_frequent_words_within_error_bounds(spark, any_data):
    texts = (row["text"] or "" for row in table(any_data, "documents"))
    counts = Counter(word for text in texts for word in re.findall("[A-Za-z']+", text))
    total = counts.total()
    estimates = to_sorted_rows(words.approx_frequent_words(spark, any_data))

    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for word, estimate, total_words in estimates:
        assert total_words == total and counts[word] >= 0.001 * total >= abs(
            estimate - counts[word]
        )


def test_approx_frequent_words_handles_empty_partitions_and_empty_input(
    spark, odd_data, empty_data
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert ("la", 901) in to_sorted_rows(
            words.approx_frequent_words(spark, odd_data).drop("total_words")
        )
    assert to_sorted_rows(words.approx_frequent_words(spark, empty_data)) == []


def test_sample_is_subset_of_hits_with_similar_time_distribution(spark, any_data):
    hits = image_hits(any_data)
    sample = to_sorted_rows(profiles.sample_faces_for_review(spark, any_data))
    for emotion in EMOTIONS:
        population = [hit[1:] for hit in hits if hit[0] == emotion]
        sampled_rows = sorted(row[1:] for row in sample if row[0] == emotion)
        assert [row[:2] for row in sampled_rows] == [
            (n + 1, len(population)) for n in range(min(200, len(population)))
        ]
        assert Counter(row[2:] for row in sampled_rows) <= Counter(population)
        all_times, sampled_times = np.sort([hit[1] for hit in population]), np.sort(
            [row[3] for row in sampled_rows]
        )
        cdfs = [
            times.searchsorted(all_times) / len(times)
            for times in (all_times, sampled_times)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.2


def test_sample_represents_duplicates_proportionally_and_ignores_row_order(spark):
    rows = [image(0, [face()], "copied")] * 1_000 + [
        image(n, [face()], "single") for n in range(2_000)
    ]
    images_df = frame(spark, rows, IMAGE_TABLE_SCHEMA)
    sample = to_sorted_rows(sample_hits(images_df))
    assert sum("copied" in row for row in sample) == pytest.approx(200 / 3, abs=20)
    assert (
        to_sorted_rows(sample_hits(images_df.repartition(5)))
        == sample
        != to_sorted_rows(sample_hits(images_df, seed=1))
    )
