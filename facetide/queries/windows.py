"""Batch and streaming queries for windowed emotion counts over the topic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from facetide.functions.times import DAY
from facetide.operators.skew import join_lookup
from facetide.plans.emotion_windows import (
    WindowOutputs,
    count_and_list_hits,
    count_emotions,
    rebuild_panes,
    write_window_totals,
)
from facetide.queries import shared_sql as sql
from facetide.schemas import (
    MESSAGE_SCHEMA,
    PANE_TABLE_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
)
from facetide.settings import TriggerPolicy
from facetide.sources.dataset import table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import read_table
from facetide.streaming import totals
from facetide.streaming.alerts import ALERT_SCHEMA, start_alerts
from facetide.streaming.job import Mode, StreamJob, StreamRun
from facetide.streaming.panes import start_emotion_panes
from facetide.streaming.replay import Archive, replay
from facetide.streaming.windows import (
    EXPIRED_HIT,
    SLIDING_COUNTS,
    start_emotion_windows,
    start_expired_hits,
    start_sliding_counts,
)


def _topic_path(data_dir: str) -> str:
    return table_path(data_dir, "face_messages")


def _replay_topic(
    spark: SparkSession, data_dir: str, start_job: Callable[[StreamRun, str], StreamJob]
) -> None:
    """Replay the topic through a streaming job in publish-time order."""
    replay(
        spark,
        create_scratch_folder(spark, "replay"),
        start_job,
        Archive(_topic_path(data_dir), MESSAGE_SCHEMA, "publish_time"),
    )


def faces_by_emotion_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the high-confidence faces per emotion and 30-second window."""
    return count_emotions(
        spark,
        _topic_path(data_dir),
        WindowOutputs.under(create_scratch_folder(spark, "windows")),
    )


EMOTION_WINDOWS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}
SELECT window_start, window_end, emotion, count(*) AS count, {sql.HIT_LIST_AGG} AS faces FROM hits GROUP BY ALL
"""


def emotion_counts_and_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the windowed emotion counts and a flat hit table, then return each hit joined to its count."""
    scratch_dir = create_scratch_folder(spark, "hits")
    output_paths = (
        f"{scratch_dir}/{name}" for name in ("counts", "hits", "quarantine")
    )
    counts_df, hits_df = count_and_list_hits(
        spark, _topic_path(data_dir), *output_paths
    )
    return join_lookup(hits_df, counts_df, WINDOW_KEY).select(
        *counts_df.columns, *hits_df.drop(*WINDOW_KEY).columns
    )


COUNTED_HITS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}
SELECT window_start, window_end, emotion, count(*) OVER (PARTITION BY window_start, emotion) AS count, message_id,
    face_detection_confidence, likelihood, file_path, ts_seconds
FROM hits
"""


def faces_by_emotion_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list faces in a streaming job, dropping those published 60 seconds or more after their window ends."""
    outputs = WindowOutputs.under(create_scratch_folder(spark, "windows"), logged=True)
    _replay_topic(
        spark, data_dir, partial(start_emotion_windows, spark, outputs=outputs)
    )
    return read_table(spark, outputs.window_table, WINDOW_TABLE_SCHEMA)


CLOSED_WINDOWS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}
SELECT window_start, window_end, emotion, count(*) AS count, {sql.HIT_LIST_AGG} AS faces
FROM hits WHERE publish_time < window_end + INTERVAL 60 SECOND GROUP BY ALL
"""


def _read_pane_counts(spark: SparkSession, outputs: WindowOutputs) -> DataFrame:
    return read_table(spark, outputs.window_table, PANE_TABLE_SCHEMA).select(
        *WINDOW_KEY, "pane_index", "timing", "count"
    )


def emotion_panes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early, on-time and late panes emitted by the default trigger policy, driven by publish time."""
    outputs = WindowOutputs.under(create_scratch_folder(spark, "panes"))
    _replay_topic(spark, data_dir, partial(start_emotion_panes, spark, outputs=outputs))
    return _read_pane_counts(spark, outputs)


def emotion_panes_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panes of a live job with processing-time triggers. Pane sizes vary by run; window totals do not.

    The job consumes the topic, keeping the last day's windows open. It then idles with no new input until those
    windows' 10- and 20-second trigger delays have elapsed. A final run flushes the remaining hits.
    """
    scratch_dir = create_scratch_folder(spark, "panes")
    policy = TriggerPolicy()
    outputs = WindowOutputs.under(scratch_dir)
    checkpoint_dir = f"{scratch_dir}/checkpoint"
    start_job = partial(
        start_emotion_panes,
        spark,
        topic=_topic_path(data_dir),
        outputs=outputs,
        policy=policy,
        wall_clock=True,
    )
    with start_job(StreamRun(checkpoint_dir, Mode.LIVE, disorder_seconds=DAY)) as job:
        job.run_on(max(policy.early_delay_seconds, policy.late_delay_seconds))
        job.stop_between_batches()
    start_job(StreamRun(checkpoint_dir, Mode.FINAL)).wait()
    return _read_pane_counts(spark, outputs)


def rebuild_emotion_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the panes of ``emotion_panes_stream``, including their faces, from the whole topic in one batch."""
    return rebuild_panes(
        spark,
        _topic_path(data_dir),
        WindowOutputs.under(create_scratch_folder(spark, "panes")),
    )


def sliding_emotion_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per emotion in two-minute windows that slide every 30 seconds."""
    output_path = create_scratch_folder(spark, "sliding")
    _replay_topic(
        spark, data_dir, partial(start_sliding_counts, spark, table=output_path)
    )
    return read_table(spark, output_path, SLIDING_COUNTS)


SLIDING_COUNTS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE},
slid AS (
    SELECT window_start - to_seconds(unnest([0, 30, 60, 90])) AS window_start,
        emotion, publish_time, face_detection_confidence
    FROM hits)
SELECT window_start, window_start + INTERVAL 120 SECOND AS window_end, emotion, count(*) AS count,
    avg(face_detection_confidence) AS mean_confidence
FROM slid WHERE publish_time < window_start + INTERVAL 180 SECOND GROUP BY ALL
"""


def emotion_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit anger and sorrow alerts, throttled to one per bucket and emotion every ten minutes."""
    output_path = create_scratch_folder(spark, "alerts")
    _replay_topic(spark, data_dir, partial(start_alerts, spark, table=output_path))
    return read_table(spark, output_path, ALERT_SCHEMA)


ALERTS_SQL = f"""
WITH RECURSIVE {sql.MESSAGE_HITS_CTE},
signals AS MATERIALIZED (
    SELECT ordering_key, emotion, publish_time AS alert_time, min(message_id) AS message_id,
        arg_min(file_path, message_id) AS file_path
    FROM hits WHERE ordering_key IS NOT NULL AND emotion IN ('anger', 'sorrow') GROUP BY ALL),
alerts AS (
    SELECT ordering_key, emotion, min(alert_time) AS alert_time FROM signals GROUP BY ALL
    UNION ALL
    SELECT s.ordering_key, s.emotion, min(s.alert_time)
    FROM alerts a JOIN signals s USING (ordering_key, emotion)
    WHERE s.alert_time >= a.alert_time + INTERVAL 600 SECOND GROUP BY ALL)
SELECT * FROM alerts JOIN signals USING (ordering_key, emotion, alert_time)
"""


def expired_faces_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits that arrived after their window's allowed lateness expired."""
    scratch_dir = create_scratch_folder(spark, "expired")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    output_path = f"{scratch_dir}/table"
    start_expired_hits(spark, run, _topic_path(data_dir), output_path).wait()
    return read_table(spark, output_path, EXPIRED_HIT)


EXPIRED_HITS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}
SELECT message_id, file_path, window_start, emotion,
    epoch_us(publish_time) - epoch_us(window_end) - 60000000 AS overdue_micros
FROM hits WHERE overdue_micros >= 0
"""


def upsert_window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the window totals from the stored panes and update them incrementally with every hit in the topic."""
    scratch_dir = create_scratch_folder(spark, "totals")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    output_path = f"{scratch_dir}/table"
    totals.start_window_totals(
        spark,
        run,
        _topic_path(data_dir),
        output_path,
        table_path(data_dir, "stored_panes"),
    ).wait()
    return totals.window_totals_table(spark, output_path).read()


RUNNING_TOTALS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}, {sql.PANES_CTE}
SELECT window_start, window_end, emotion, sum(count)::BIGINT AS count
FROM (SELECT window_start, window_end, emotion, count FROM panes
    UNION ALL SELECT window_start, window_end, emotion, 1 FROM hits)
GROUP BY ALL
"""


def named_likelihood_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming hourly counts per emotion and likelihood, enriched with the likelihood name."""
    scratch_dir = create_scratch_folder(spark, "grades")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    output_path = f"{scratch_dir}/table"
    totals.start_grade_counts(
        spark,
        run,
        _topic_path(data_dir),
        table_path(data_dir, "likelihood_labels"),
        output_path,
    ).wait()
    return totals.grade_counts_table(spark, output_path).read()


GRADE_COUNTS_SQL = f"""
WITH {sql.MESSAGE_HITS_CTE}, {sql.LIKELIHOOD_NAMES_CTE}
SELECT date_trunc('hour', window_start) AS hour_start, emotion, likelihood, likelihood_name, count(*) AS count
FROM hits LEFT JOIN names USING (likelihood) GROUP BY ALL
"""


def window_totals_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the number of high-confidence faces per 30-second window as lines of text."""
    return write_window_totals(
        spark, _topic_path(data_dir), f"{create_scratch_folder(spark, 'totals')}/lines"
    )


WINDOW_TOTAL_LINES_SQL = f"""
WITH {sql.MESSAGE_FACES_CTE},
totals AS (
    SELECT make_timestamp(floor(upload_ts)::BIGINT // 30 * 30000000) AS start, count(*) AS n
    FROM faces WHERE {sql.IS_CONFIDENT} GROUP BY ALL)
SELECT 'count = ' || n || strftime(start, '; window_start = %Y-%m-%d %H:%M:%S.%f UTC')
    || strftime(start + INTERVAL 30 SECOND, '; window_end = %Y-%m-%d %H:%M:%S.%f UTC') AS line
FROM totals
"""
