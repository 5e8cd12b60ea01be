"""Check physical plans for the optimizations that keep queries efficient on large tables."""

import re

import pytest

from facetide.operators.joins import cogroup
from facetide.queries import (
    messages,
    monitoring,
    profiles,
    reports,
    series,
    trends,
    upkeep,
    words,
)
from facetide.session import temporary_settings
from facetide.sources.dataset import load
from tests.support import physical_plan

MAX_SHUFFLES = {
    messages.parse_face_messages: 0,
    profiles.emotion_faces: 0,
    reports.join_likelihood_names: 0,
    monitoring.face_filter_funnel: 1,
    profiles.bucket_emotion_profile: 1,
    profiles.emotion_cooccurrence: 1,
    reports.report_window_details: 1,
    series.approx_series_quantiles: 1,
    series.series_summary_stats: 1,
    upkeep.audit_image_table: 1,
    monitoring.allowed_lateness_sweep: 2,
    profiles.top_images_per_emotion: 2,
    series.series_lagged_correlation: 2,
    trends.emotion_spikes: 2,
    upkeep.reconcile_images_with_messages: 2,
    words.approx_frequent_words: 2,
    words.composite_word_count: 2,
}


@pytest.fixture
def plan_of(spark, sample_data):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda query: physical_plan(query(spark, sample_data))


def _count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("query", MAX_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(plan_of, query):
    plan = plan_of(query)
    assert _count_shuffles(plan) <= MAX_SHUFFLES[query]
    assert not re.search("CartesianProduct|NestedLoop", plan)
    # The only Python UDF allowed is the fallback for payloads that Spark's parser rejects.
    assert len(
        re.findall(r"^\(\d+\) \w*(?:Python|Pandas|Arrow)", plan, re.MULTILINE)
    ) == plan.count("second_opinion")


def test_filters_do_not_duplicate_payload_parsing(plan_of):
    plan = plan_of(monitoring.allowed_lateness_sweep)
    assert (
        plan.count("parseJson(concat")
        == plan.count("regexp_replace")
        == plan.count("second_opinion")
        == 1
    )
    assert "ReadSchema: struct<publish_time:timestamp,payload:binary>" in plan


def test_time_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(upload_ts,0.0\)",
        plan_of(profiles.emotion_faces),
    )


@pytest.mark.parametrize(
    "query", [profiles.top_images_per_emotion, profiles.sample_faces_for_review]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        profiles.sample_faces_for_review,
        profiles.threshold_sweep,
        trends.emotion_counts_by_window_size,
        trends.emotion_episodes,
        trends.emotion_timeline_filled,
    ],
)
def test_shared_aggregate_does_not_rescan_table(spark, plan_of, query):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(re.findall(r"Location: .*/stored_\w+\.parquet", plan_of(query))) <= 1


def test_cogroup_uses_one_shuffle(spark, sample_data):
    inputs = {
        name: load(spark, sample_data, name)
        for name in ("contact_emails", "contact_phones")
    }
    assert _count_shuffles(physical_plan(cogroup(inputs, "name"))) == 1
