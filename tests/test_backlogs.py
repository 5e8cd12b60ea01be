"""Large backlogs are processed in bounded micro-batches, each with a cost roughly proportional to its input size."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, timestamp_millis

from facetide.operators.timelines import scan_by_second
from facetide.plans.emotion_windows import WindowOutputs
from facetide.queries import ingestion, monitoring, windows
from facetide.schemas import (
    PANE_TABLE_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
    WORD_COUNT_SCHEMA,
)
from facetide.session import BATCH_BYTES_PER_CORE, temporary_settings
from facetide.sources import files
from facetide.sources.dataset import TABLE_SCHEMAS, table_path
from facetide.sources.tables import read_table
from facetide.sources.versioned import VersionedTable
from facetide.streaming import ingestion as live_ingestion
from facetide.streaming.alerts import ALERT_SCHEMA, start_alerts
from facetide.streaming.deliveries import UPLOAD_SESSION_SCHEMA, start_upload_sessions
from facetide.streaming.job import Mode, StreamRun
from facetide.streaming.panes import start_emotion_panes
from facetide.streaming.totals import read_word_counts, start_word_counts
from facetide.streaming.windows import start_emotion_windows
from tests.brute_force import expected_panes, table
from tests.made_up import START, write_rows
from tests.support import assert_same_rows, assert_same_table, to_sorted_rows, run_sql


@pytest.fixture
def work_off(spark, tmp_path, odd_data):
    """Run a job over four files, one per micro-batch. Files are time-ordered, with overlapping ranges within each pair."""

    def run_job(start_job, table_name, time_column):
        rows = sorted(table(odd_data, table_name), key=lambda row: row[time_column])
        midpoint = len(rows) // 2
        for batch in (
            rows[:midpoint:2],
            rows[1:midpoint:2],
            rows[midpoint::2],
            rows[midpoint + 1 :: 2],
        ):
            input_dir = write_rows(tmp_path / "inbox", batch, TABLE_SCHEMAS[table_name])
        for index, file in enumerate(sorted(Path(input_dir).iterdir())):
            os.utime(file, (START + index, START + index))
        with temporary_settings(spark, {BATCH_BYTES_PER_CORE.key: "1"}):
            start_job(
                spark, StreamRun(f"{tmp_path}/checkpoint", Mode.FINAL), input_dir
            ).wait()
        assert len(list(tmp_path.glob("checkpoint/*/commits/[0-9]*"))) > 4

    return run_job


def test_backlog_windows_match_reference(spark, tmp_path, odd_data, work_off):
    outputs = WindowOutputs.under(tmp_path)
    work_off(
        partial(start_emotion_windows, outputs=outputs), "face_messages", "publish_time"
    )
    windows_df = read_table(spark, outputs.window_table, WINDOW_TABLE_SCHEMA)
    assert_same_table(
        windows_df.toArrow(), run_sql(windows.CLOSED_WINDOWS_SQL, odd_data)
    )


def test_backlog_panes_match_reference(spark, tmp_path, odd_data, work_off):
    outputs = WindowOutputs.under(tmp_path)
    work_off(
        partial(start_emotion_panes, outputs=outputs), "face_messages", "publish_time"
    )
    panes_df = read_table(spark, outputs.window_table, PANE_TABLE_SCHEMA).select(
        *WINDOW_KEY, "pane_index", "timing", "count"
    )
    assert_same_rows(panes_df, expected_panes(table(odd_data, "face_messages")))


def test_backlog_alerts_match_reference(spark, tmp_path, odd_data, work_off):
    work_off(
        partial(start_alerts, table=f"{tmp_path}/alerts"),
        "face_messages",
        "publish_time",
    )
    assert_same_table(
        read_table(spark, f"{tmp_path}/alerts", ALERT_SCHEMA).toArrow(),
        run_sql(windows.ALERTS_SQL, odd_data),
    )


def test_backlog_sessions_match_reference(spark, tmp_path, odd_data, work_off):
    work_off(
        partial(start_upload_sessions, table=f"{tmp_path}/sessions"),
        "upload_events",
        "received_at",
    )
    sessions_df = read_table(spark, f"{tmp_path}/sessions", UPLOAD_SESSION_SCHEMA)
    assert_same_table(
        sessions_df.toArrow(), run_sql(monitoring.UPLOAD_SESSIONS_SQL, odd_data)
    )


def test_ingestion_does_not_recompute_first_successes_every_batch(
    spark, sample_data, monkeypatch
):
    calls = []
    for name in ("first_successes", "store_and_publish"):
        func = getattr(live_ingestion, name)
        monkeypatch.setattr(
            live_ingestion,
            name,
            lambda *args, func=func: calls.append(func.__name__) or func(*args),
        )
    input_bytes = files.total_bytes(spark, table_path(sample_data, "upload_events"))
    with temporary_settings(spark, {BATCH_BYTES_PER_CORE.key: str(input_bytes // 20)}):
        published_df = ingestion.ingest_images_stream(spark, sample_data)
    assert calls.count("first_successes") == 3 and calls.count("store_and_publish") >= 5
    assert_same_table(
        published_df.toArrow(), run_sql(ingestion.PUBLISHED_FACES_SQL, sample_data)
    )


def test_running_word_counts_do_not_rewrite_table_every_batch(spark, tmp_path):
    letters = "abcdefghij"
    counts_path = f"{tmp_path}/counts"
    (tmp_path / "texts").mkdir()
    for letter in letters:
        (tmp_path / "texts" / letter).write_text(f"all {letter}")
    with temporary_settings(spark, {BATCH_BYTES_PER_CORE.key: "1"}):
        start_word_counts(
            spark,
            StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP),
            f"{tmp_path}/texts",
            counts_path,
        ).wait()

    assert dict(to_sorted_rows(read_word_counts(spark, counts_path))) == {
        "all": 10
    } | dict.fromkeys(letters, 1)
    assert len(VersionedTable(spark, counts_path, WORD_COUNT_SCHEMA).folders()) == 3
    total_rows_written = read_table(spark, counts_path, WORD_COUNT_SCHEMA).count()
    assert total_rows_written == 9 * 2 + 9


@pytest.mark.usefixtures("heavy_keys")
def test_scan_by_second_loads_all_timestamps_only_for_required_seconds(spark):
    def scan(key, buckets, required_seconds):
        required_seconds.add(7)
        return [
            (bucket.second, len(bucket.instants), int(sum(bucket.counts)))
            for bucket in buckets
        ]

    events_df = spark.range(10_000).select(
        lit(1).alias("key"), timestamp_millis("id").alias("instant")
    )
    result_df, _ = scan_by_second(
        events_df.withColumn("phase", lit(True)),
        ["key"],
        scan,
        "instants long, events long",
    )
    assert_same_rows(
        result_df,
        [(1, second, 1_000 if second == 7 else 2, 1_000) for second in range(10)],
    )
