"""Queries that monitor the health of uploads, the detector and the topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from facetide.operators import monitoring
from facetide.queries import shared_sql as sql
from facetide.schemas import DETECTOR_RESPONSE_SCHEMA, UPLOAD_EVENT_SCHEMA
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import read_table
from facetide.sources.topics import read_topic
from facetide.streaming.deliveries import (
    DELIVERY_MATCH_SCHEMA,
    UPLOAD_SESSION_SCHEMA,
    start_response_matching,
    start_upload_sessions,
)
from facetide.streaming.job import Mode, StreamRun
from facetide.streaming.replay import Archive, replay
from facetide.streaming.totals import delay_quantiles_table, start_delay_quantiles


def _upload_archive(data_dir: str) -> Archive:
    return Archive(
        table_path(data_dir, "upload_events"), UPLOAD_EVENT_SCHEMA, "received_at"
    )


def face_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass each stage of the window job, by hour."""
    return monitoring.compute_filter_funnel(
        read_topic(spark, table_path(data_dir, "face_messages"))
    )


FILTER_FUNNEL_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE},
stages AS (
    SELECT publish_time, 1 AS stage FROM messages
    UNION ALL SELECT publish_time, 2 FROM faces
    UNION ALL SELECT publish_time, 3 FROM faces WHERE {sql.IS_CONFIDENT}
    UNION ALL SELECT publish_time, 4 FROM faces
        WHERE {sql.IS_CONFIDENT}
            AND greatest(joy_likelihood, surprise_likelihood, anger_likelihood, sorrow_likelihood) >= 3
    UNION ALL SELECT publish_time, 5 FROM hits
    UNION ALL SELECT publish_time, 6 FROM hits WHERE publish_time < window_end + INTERVAL 60 SECOND)
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) FILTER (stage = 1) AS messages,
    count(*) FILTER (stage = 2) AS valid, count(*) FILTER (stage = 3) AS confident,
    count(*) FILTER (stage = 4) AS with_emotion, count(*) FILTER (stage = 5) AS hits,
    count(*) FILTER (stage = 6) AS hits_in_time
FROM stages GROUP BY ALL
"""


def allowed_lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and windows that would be dropped under each candidate allowed lateness."""
    return monitoring.sweep_allowed_lateness(
        read_topic(spark, table_path(data_dir, "face_messages"))
    )


LATENESS_SWEEP_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}, {sql.EMOTIONS_CTE},
candidates AS (SELECT unnest([0, 10, 30, 60, 120, 600, 3600]) AS lateness_seconds),
windows AS (
    SELECT lateness_seconds, emotion, window_start, count(*) AS n,
        count(*) FILTER (publish_time >= window_end + to_seconds(lateness_seconds)) AS lost
    FROM hits, candidates GROUP BY ALL)
SELECT lateness_seconds, emotion, coalesce(sum(n), 0)::BIGINT AS hits, coalesce(sum(lost), 0)::BIGINT AS dropped,
    count(*) FILTER (lost > 0) AS windows_hurt, count(*) FILTER (lost = n) AS windows_lost
FROM candidates CROSS JOIN emotions LEFT JOIN windows USING (lateness_seconds, emotion) GROUP BY ALL
"""


def approx_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly quantiles of the upload-to-publish delay with a streaming query."""
    scratch_dir = create_scratch_folder(spark, "delays")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    output_path = f"{scratch_dir}/table"
    start_delay_quantiles(
        spark, run, table_path(data_dir, "face_messages"), output_path
    ).wait()
    return delay_quantiles_table(spark, output_path).read()


def detector_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detector's failure counts and latency percentiles per hour."""
    responses = load(spark, data_dir, "detector_responses")
    uploads = load(spark, data_dir, "upload_events")
    return monitoring.compute_detector_health(responses, uploads)


DETECTOR_HEALTH_SQL = f"""
WITH {sql.UPLOADS_CTE},
timed AS (
    SELECT *, CASE WHEN error_code IS NULL THEN epoch_us(responded_at) - epoch_us(received_at) END AS latency
    FROM responses
    LEFT JOIN (SELECT event_id, min(received_at) AS received_at FROM uploads GROUP BY ALL) USING (event_id)),
hours AS (
    SELECT date_trunc('hour', responded_at) AS hour_start, count(*) AS responses, count(error_code) AS failures,
        count(*) - count(received_at) AS unmatched,
        list(latency ORDER BY latency) FILTER (latency IS NOT NULL) AS sorted
    FROM timed GROUP BY ALL)
SELECT * EXCLUDE (sorted), sorted[(50 * len(sorted) + 99) // 100] AS p50_micros,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_micros
FROM hours
"""


def upload_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps of more than one minute between uploads."""
    return monitoring.upload_gaps(load(spark, data_dir, "upload_events"))


UPLOAD_GAPS_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT lag(time_created) OVER (ORDER BY time_created) AS gap_start, time_created AS gap_end,
    epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
FROM uploads QUALIFY gap_micros > 60000000
"""


def match_uploads_responses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each delivery to the responses that arrived within one minute, with nulls if there are none."""
    scratch_dir = create_scratch_folder(spark, "matches")
    output_path = f"{scratch_dir}/table"
    replay(
        spark,
        scratch_dir,
        partial(start_response_matching, spark, table=output_path),
        _upload_archive(data_dir),
        Archive(
            table_path(data_dir, "detector_responses"),
            DETECTOR_RESPONSE_SCHEMA,
            "responded_at",
        ),
    )
    return read_table(spark, output_path, DELIVERY_MATCH_SCHEMA)


MATCHED_DELIVERIES_SQL = f"""
WITH {sql.UPLOADS_CTE}
SELECT d.event_id, received_at, response_id, error_code, epoch_us(responded_at) - epoch_us(received_at) AS wait_micros
FROM (SELECT DISTINCT event_id, received_at FROM uploads) d
LEFT JOIN responses r ON r.event_id = d.event_id
    AND responded_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND
"""


def upload_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bucket's uploads into session windows with a five-minute inactivity gap."""
    scratch_dir = create_scratch_folder(spark, "sessions")
    output_path = f"{scratch_dir}/table"
    replay(
        spark,
        scratch_dir,
        partial(start_upload_sessions, spark, table=output_path),
        _upload_archive(data_dir),
    )
    return read_table(spark, output_path, UPLOAD_SESSION_SCHEMA)


UPLOAD_SESSIONS_SQL = f"""
WITH {sql.UPLOADS_CTE},
marked AS (
    SELECT *, (received_at <= lag(received_at) OVER (PARTITION BY bucket ORDER BY received_at) + INTERVAL 300 SECOND)
        IS NOT TRUE AS opens
    FROM uploads),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY bucket ORDER BY received_at) AS session FROM marked)
SELECT bucket, min(received_at) AS first_upload, max(received_at) AS last_upload, count(*) AS deliveries,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM numbered GROUP BY bucket, session
"""
