"""Test that every query with a SQL equivalent returns the same result as its reference SQL."""

import pytest

from facetide.queries import (
    contacts,
    hooks,
    ingestion,
    messages,
    monitoring,
    profiles,
    repairs,
    reports,
    series,
    trends,
    upkeep,
    windows,
    words,
)
from tests.support import assert_same_table, run_sql

QUERIES = {
    ingestion.ingest_images: ingestion.INGESTED_IMAGES_SQL,
    ingestion.ingest_images_stream: ingestion.PUBLISHED_FACES_SQL,
    ingestion.uploads_to_emotion_report: ingestion.UPLOAD_REPORT_SQL,
    ingestion.uploads_to_emotion_windows_stream: ingestion.UPLOAD_WINDOWS_SQL,
    ingestion.annotate_faces: ingestion.BRIGHTNESS_ANNOTATIONS_SQL,
    ingestion.load_image_rows: ingestion.IMAGE_VALIDATION_SQL,
    ingestion.load_window_rows: ingestion.WINDOW_VALIDATION_SQL,
    messages.parse_face_messages: messages.FACE_EVENTS_SQL,
    messages.quarantine_bad_messages: messages.REJECTED_MESSAGES_SQL,
    messages.message_schema_drift: messages.PAYLOAD_FIELDS_SQL,
    messages.drop_redeliveries_stream: messages.DISTINCT_MESSAGES_SQL,
    windows.faces_by_emotion_window: windows.EMOTION_WINDOWS_SQL,
    windows.faces_by_emotion_window_stream: windows.CLOSED_WINDOWS_SQL,
    windows.sliding_emotion_counts_stream: windows.SLIDING_COUNTS_SQL,
    windows.emotion_alerts_stream: windows.ALERTS_SQL,
    windows.expired_faces_stream: windows.EXPIRED_HITS_SQL,
    windows.upsert_window_totals_stream: windows.RUNNING_TOTALS_SQL,
    windows.named_likelihood_counts_stream: windows.GRADE_COUNTS_SQL,
    windows.window_totals_text: windows.WINDOW_TOTAL_LINES_SQL,
    reports.report_recent_images: reports.RECENT_IMAGES_SQL,
    reports.report_window_times: reports.WINDOW_TIMES_SQL,
    reports.report_window_details: reports.WINDOW_DETAILS_SQL,
    reports.insert_likelihood_names: reports.EXTENDED_LABELS_SQL,
    reports.collect_likelihood_names: reports.LABEL_LIST_SQL,
    reports.join_likelihood_names: reports.NAMED_FACES_SQL,
    contacts.cogroup_contacts: contacts.CONTACT_LISTS_SQL,
    contacts.contact_identity_groups: contacts.IDENTITY_GROUPS_SQL,
    upkeep.audit_image_table: upkeep.IMAGE_VIOLATIONS_SQL,
    upkeep.audit_window_table: upkeep.PANE_VIOLATIONS_SQL,
    upkeep.reconcile_images_with_messages: upkeep.FACE_COUNT_MISMATCHES_SQL,
    upkeep.republish_missing_messages: upkeep.UNPUBLISHED_FACES_SQL,
    upkeep.recover_images_from_messages: upkeep.MISSING_IMAGES_SQL,
    upkeep.uploads_to_retry: upkeep.UNDETECTED_UPLOADS_SQL,
    upkeep.compact_panes: upkeep.MERGED_PANES_SQL,
    upkeep.backfill_window_table: upkeep.BACKFILLED_WINDOWS_SQL,
    upkeep.upsert_latest_images: upkeep.CURRENT_IMAGES_SQL,
    upkeep.export_images_by_day: upkeep.EXPORT_MANIFEST_SQL,
    upkeep.image_version_history: upkeep.IMAGE_VERSIONS_SQL,
    trends.emotion_rollup_local_time: trends.LOCAL_ROLLUP_SQL,
    trends.emotion_counts_by_window_size: trends.COUNTS_BY_WINDOW_SIZE_SQL,
    trends.leading_emotion_per_window: trends.DOMINANT_EMOTIONS_SQL,
    trends.emotion_timeline_filled: trends.DENSE_TIMELINE_SQL,
    trends.emotion_episodes: trends.EPISODES_SQL,
    trends.emotion_spikes: trends.SPIKES_SQL,
    trends.emotion_count_correlation: trends.COUNT_CORRELATIONS_SQL,
    profiles.emotion_faces: profiles.IMAGE_HITS_SQL,
    profiles.emotion_cooccurrence: profiles.COOCCURRENCE_SQL,
    profiles.bucket_emotion_profile: profiles.BUCKET_PROFILES_SQL,
    profiles.top_images_per_emotion: profiles.TOP_IMAGES_SQL,
    profiles.threshold_sweep: profiles.THRESHOLD_SWEEP_SQL,
    profiles.likelihood_distribution: profiles.LIKELIHOOD_DISTRIBUTION_SQL,
    profiles.confidence_stats_by_emotion: profiles.CONFIDENCE_STATISTICS_SQL,
    monitoring.face_filter_funnel: monitoring.FILTER_FUNNEL_SQL,
    monitoring.allowed_lateness_sweep: monitoring.LATENESS_SWEEP_SQL,
    monitoring.detector_health_by_hour: monitoring.DETECTOR_HEALTH_SQL,
    monitoring.upload_gaps: monitoring.UPLOAD_GAPS_SQL,
    monitoring.match_uploads_responses_stream: monitoring.MATCHED_DELIVERIES_SQL,
    monitoring.upload_sessions_stream: monitoring.UPLOAD_SESSIONS_SQL,
    words.composite_word_count: words.CORPUS_WORD_COUNTS_SQL,
    words.top_words_per_file: words.TOP_WORDS_SQL,
    series.series_summary_stats: series.SIDE_SUMMARIES_SQL,
    series.series_running_stats_stream: series.RUNNING_STATISTICS_SQL,
    series.series_pair_correlation: series.PAIR_CORRELATIONS_SQL,
    series.series_lagged_correlation: series.LAGGED_CORRELATIONS_SQL,
    series.zip_series: series.ZIPPED_SIDES_SQL,
    series.sort_series_values: series.SORTED_READINGS_SQL,
    hooks.map_rows_split_path: hooks.PATH_PARTS_SQL,
    hooks.flat_map_rows_folders: hooks.FOLDER_TOTALS_SQL,
    hooks.process_rows_with_window: hooks.PLACED_FACES_SQL,
    hooks.combine_per_window: hooks.WEIGHTED_JOY_SQL,
    hooks.fold_per_window: hooks.GRADE_PATTERNS_SQL,
    ingestion.ingest_uploads_by_uri_stream: ingestion.DIGEST_DETECTIONS_SQL,
    windows.emotion_counts_and_hits: windows.COUNTED_HITS_SQL,
    repairs.erase_object_faces: repairs.ERASURE_COUNTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


def _assert_query_matches_sql(spark, query, data_dir):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(QUERIES[query], data_dir)
    )


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_data, query):
    _assert_query_matches_sql(spark, query, sample_data)


@parametrize_queries
@pytest.mark.usefixtures("heavy_keys")
def test_matches_sql_on_edge_cases_with_skewed_keys(spark, odd_data, query):
    _assert_query_matches_sql(spark, query, odd_data)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.uploads_to_emotion_windows_stream,
        monitoring.allowed_lateness_sweep,
        profiles.emotion_cooccurrence,
        profiles.threshold_sweep,
        reports.collect_likelihood_names,
        trends.emotion_count_correlation,
        upkeep.backfill_window_table,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_on_empty_tables(spark, empty_data, query):
    _assert_query_matches_sql(spark, query, empty_data)
