"""Streaming jobs match the reference SQL over the full input, regardless of micro-batch boundaries and restarts."""

import time
from functools import partial

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from facetide.operators.messages import decode_messages
from facetide.plans.emotion_windows import WindowOutputs
from facetide.plans.ingestion import IngestionOutputs
from facetide.queries import ingestion, messages, monitoring, series, windows, words
from facetide.plans.repair import merge_stragglers
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    HIT_TABLE_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    WINDOW_TABLE_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
)
from facetide.session import BATCH_BYTES_PER_CORE, temporary_settings
from facetide.sources import files
from facetide.sources.dataset import table_path
from facetide.sources.tables import read_table
from facetide.sources.text import read_lines
from facetide.streaming import totals
from facetide.streaming.alerts import ALERT_SCHEMA, start_alerts
from facetide.streaming.deliveries import (
    DELIVERY_MATCH_SCHEMA,
    UPLOAD_SESSION_SCHEMA,
    start_deduplication,
    start_response_matching,
    start_upload_sessions,
)
from facetide.streaming.job import Mode, StreamJob, StreamRun, advance_clock
from facetide.streaming.replay import Archive, replay
from facetide.streaming.windows import (
    EXPIRED_HIT,
    SLIDING_COUNTS,
    start_emotion_windows,
    start_expired_hits,
    start_sliding_counts,
    start_uploads_to_windows,
    pending_hits_table,
)
from tests.made_up import (
    START,
    annotation,
    at,
    make_message,
    response,
    make_upload_event,
    write_rows,
)
from tests.restarts import (
    deliveries,
    delete_last_commit,
    count_state_rows,
    run_with_restarts,
    wait_until,
)
from tests.support import assert_same_rows, assert_same_table, to_sorted_rows, run_sql


@pytest.fixture
def topic(odd_data):
    return deliveries(odd_data, "face_messages", "publish_time")


@pytest.fixture
def shuffled_topic(odd_data):
    return deliveries(odd_data, "face_messages")


@pytest.fixture
def uploads(odd_data):
    return deliveries(odd_data, "upload_events", "received_at")


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/table"


@pytest.fixture
def expect(odd_data):
    return lambda result_df, sql: assert_same_table(
        result_df.toArrow(), run_sql(sql, odd_data)
    )


def test_final_windows_are_written_with_log_and_quarantine(
    spark, tmp_path, topic, expect
):
    outputs = WindowOutputs.under(tmp_path, logged=True)
    job = run_with_restarts(
        tmp_path, partial(start_emotion_windows, spark, outputs=outputs), topic
    )

    windows_df = read_table(spark, outputs.window_table, WINDOW_TABLE_SCHEMA)
    expect(windows_df, windows.CLOSED_WINDOWS_SQL)
    quarantined_df = read_table(
        spark, outputs.quarantine, QUARANTINED_MESSAGE_SCHEMA
    ).select("message_id", "reason")
    expect(
        quarantined_df,
        f"SELECT message_id, reason FROM ({messages.REJECTED_MESSAGES_SQL})",
    )
    log_lines = [line for (line,) in to_sorted_rows(read_lines(spark, outputs.log))]
    assert len(log_lines) == windows_df.count()
    assert any(
        line.startswith('window_table = {"window_start":"2025-03-09 00:00:30 UTC"')
        for line in log_lines
    )
    assert (
        len(job.queries) == 1
        and pending_hits_table(spark, job.run.checkpoint).read().isEmpty()
    )


def test_sliding_counts(spark, tmp_path, topic, table, expect):
    job = run_with_restarts(
        tmp_path, partial(start_sliding_counts, spark, table=table), topic
    )
    expect(read_table(spark, table, SLIDING_COUNTS), windows.SLIDING_COUNTS_SQL)
    assert count_state_rows(job) == 0


def test_expired_hits(spark, tmp_path, topic, table, expect):
    run_with_restarts(tmp_path, partial(start_expired_hits, spark, table=table), topic)
    expect(read_table(spark, table, EXPIRED_HIT), windows.EXPIRED_HITS_SQL)


def test_alerts_respect_cooldown(spark, tmp_path, topic, table, expect):
    run_with_restarts(tmp_path, partial(start_alerts, spark, table=table), topic)
    expect(read_table(spark, table, ALERT_SCHEMA), windows.ALERTS_SQL)


def test_redeliveries_are_deduplicated_across_restarts(
    spark, tmp_path, shuffled_topic, table, expect
):
    run_with_restarts(
        tmp_path,
        partial(start_deduplication, spark, cleaned_topic=table),
        shuffled_topic,
    )
    expect(
        read_table(spark, table, MESSAGE_SCHEMA), "SELECT DISTINCT * FROM face_messages"
    )


def test_response_matching(spark, tmp_path, odd_data, uploads, table, expect):
    responses = deliveries(odd_data, "detector_responses", "responded_at")
    job = run_with_restarts(
        tmp_path,
        partial(start_response_matching, spark, table=table),
        uploads,
        responses,
    )
    expect(
        read_table(spark, table, DELIVERY_MATCH_SCHEMA),
        monitoring.MATCHED_DELIVERIES_SQL,
    )
    assert count_state_rows(job) == 0


def test_upload_sessions(spark, tmp_path, uploads, table, expect):
    job = run_with_restarts(
        tmp_path, partial(start_upload_sessions, spark, table=table), uploads
    )
    expect(
        read_table(spark, table, UPLOAD_SESSION_SCHEMA), monitoring.UPLOAD_SESSIONS_SQL
    )
    assert count_state_rows(job) == 0


def test_ingestion_feeds_windows_through_topic(
    spark, tmp_path, odd_data, uploads, expect
):
    responses_path = table_path(odd_data, "detector_responses")
    run_with_restarts(
        tmp_path,
        partial(
            start_uploads_to_windows, spark, responses=responses_path, folder=tmp_path
        ),
        uploads,
    )

    ingestion_outputs = IngestionOutputs.under(tmp_path)
    expect(
        read_table(spark, ingestion_outputs.image_table, IMAGE_TABLE_SCHEMA),
        ingestion.INGESTED_IMAGES_SQL,
    )
    expect(
        decode_messages(read_table(spark, ingestion_outputs.topic, MESSAGE_SCHEMA)),
        ingestion.PUBLISHED_FACES_SQL,
    )
    expect(
        read_table(
            spark, WindowOutputs.under(tmp_path).window_table, WINDOW_TOTALS_SCHEMA
        ),
        ingestion.UPLOAD_WINDOWS_SQL,
    )


def test_live_pipeline_closes_windows_as_later_uploads_arrive(spark, tmp_path):
    responses = [
        response(event_id, event_id, responded_at, [annotation()])
        for event_id, responded_at in ((1, 2), (2, 95), (3, 99))
    ]
    responses_path = write_rows(
        tmp_path / "responses", responses, DETECTOR_RESPONSE_SCHEMA
    )
    input_path = write_rows(
        tmp_path / "uploads",
        [make_upload_event(1, 1), make_upload_event(2, 2, "slow.jpg")],
        UPLOAD_EVENT_SCHEMA,
    )

    def read_closed_windows():
        return to_sorted_rows(
            read_table(
                spark, WindowOutputs.under(tmp_path).window_table, WINDOW_TOTALS_SCHEMA
            )
        )

    with start_uploads_to_windows(
        spark, StreamRun(f"{tmp_path}/checkpoint"), input_path, responses_path, tmp_path
    ) as job:
        write_rows(input_path, [make_upload_event(3, 98)], UPLOAD_EVENT_SCHEMA)
        wait_until(read_closed_windows, job)
    assert [row[2:] for row in read_closed_windows()] == [("joy", 1)]
    assert not spark.streams.active


def test_window_totals(spark, tmp_path, odd_data, shuffled_topic, table, expect):
    start_job = partial(
        totals.start_window_totals,
        spark,
        table=table,
        earlier_panes=table_path(odd_data, "stored_panes"),
    )
    run_with_restarts(tmp_path, start_job, shuffled_topic)
    expect(totals.window_totals_table(spark, table).read(), windows.RUNNING_TOTALS_SQL)


def test_grade_counts(spark, tmp_path, odd_data, shuffled_topic, table, expect):
    labels_path = table_path(odd_data, "likelihood_labels")
    start_job = partial(
        totals.start_grade_counts, spark, lookup_table=labels_path, table=table
    )
    run_with_restarts(tmp_path, start_job, shuffled_topic)
    expect(totals.grade_counts_table(spark, table).read(), windows.GRADE_COUNTS_SQL)


def test_delay_quantiles_count_each_message_once(
    spark, tmp_path, shuffled_topic, table, expect
):
    run_with_restarts(
        tmp_path,
        partial(totals.start_delay_quantiles, spark, table=table),
        shuffled_topic,
    )
    expect(
        totals.delay_quantiles_table(spark, table).read().drop("delay_seconds"),
        f"""SELECT hour_start, unnest([50, 90, 99]) AS percent, valid AS n
        FROM ({monitoring.FILTER_FUNNEL_SQL}) WHERE valid > 0""",
    )


def test_series_statistics(spark, tmp_path, odd_data, table, expect):
    points = deliveries(odd_data, "series_points")
    run_with_restarts(
        tmp_path, partial(totals.start_series_statistics, spark, table=table), points
    )
    expect(totals.read_series_statistics(spark, table), series.RUNNING_STATISTICS_SQL)


def test_word_counts(spark, tmp_path, odd_data, table, expect):
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    for batch_index, batch in enumerate(deliveries(odd_data, "changelog_lines")[1]):
        delete_last_commit(run.checkpoint)
        (input_dir / f"{batch_index}.txt").write_text(
            "\n".join(row["line"] for row in batch), encoding="utf-8"
        )
        totals.start_word_counts(spark, run, str(input_dir), table).wait()
    counts_df = totals.read_word_counts(spark, table)
    expect(
        counts_df,
        f"SELECT word, count FROM ({words.CORPUS_WORD_COUNTS_SQL}) WHERE corpus = 'changelog'",
    )


def test_large_archive_replays_in_batches_and_resumes_after_interrupt(
    spark, tmp_path, odd_data, table, expect
):
    archive = Archive(
        table_path(odd_data, "face_messages"), MESSAGE_SCHEMA, "publish_time"
    )
    modes = []

    def start_job(run, input_path):
        modes.append(run.mode)
        if len(modes) == 2:
            raise KeyboardInterrupt
        return start_sliding_counts(spark, run, input_path, table)

    bytes_per_core = (
        files.total_bytes(spark, archive.path)
        // (4 * spark.sparkContext.defaultParallelism)
        + 1
    )
    with temporary_settings(
        spark, {BATCH_BYTES_PER_CORE.key: str(bytes_per_core)}
    ), pytest.raises(KeyboardInterrupt):
        replay(spark, str(tmp_path), start_job, archive)
    replay(spark, str(tmp_path), start_job, archive)

    assert modes == [Mode.CATCH_UP] * 3 + [Mode.FINAL]
    expect(read_table(spark, table, SLIDING_COUNTS), windows.SLIDING_COUNTS_SQL)


def test_window_stays_open_until_clock_passes_expiry(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    future_dated_message = make_message(3, 2, uploaded=9_000)
    input_path = write_rows(
        tmp_path / "topic", [make_message(1, 1), future_dated_message], MESSAGE_SCHEMA
    )

    def catch_up_and_read_closed_windows():
        start_emotion_windows(spark, run, input_path, outputs).wait()
        return read_table(spark, outputs.window_table, WINDOW_TOTALS_SCHEMA)

    assert catch_up_and_read_closed_windows().isEmpty()
    write_rows(input_path, [make_message(2, 89, uploaded=2)], MESSAGE_SCHEMA)
    advance_clock(spark, run.checkpoint, at(91))
    assert_same_rows(catch_up_and_read_closed_windows(), [(at(0), at(30), "joy", 2)])


def test_max_lag_closes_windows_on_idle_topic(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint", max_lag_seconds=600)
    now = time.time() - START
    input_path = write_rows(
        tmp_path / "topic",
        [make_message(1, now - 700), make_message(2, now - 699, uploaded=now)],
        MESSAGE_SCHEMA,
    )

    def read_closed_windows():
        return to_sorted_rows(
            read_table(spark, outputs.window_table, WINDOW_TOTALS_SCHEMA).select(
                "count"
            )
        )

    with start_emotion_windows(spark, run, input_path, outputs) as job:
        wait_until(read_closed_windows, job)
    assert read_closed_windows() == [(1,)]


@pytest.mark.usefixtures("heavy_keys")
def test_skewed_window_produces_one_row(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    for file_index in range(3):
        hot_window_messages = [make_message(20 * file_index + n, 1) for n in range(20)]
        input_path = write_rows(
            tmp_path / "topic",
            [*hot_window_messages, make_message(100 + file_index, 31)],
            MESSAGE_SCHEMA,
        )
    start_emotion_windows(
        spark, StreamRun(f"{tmp_path}/checkpoint", Mode.FINAL), input_path, outputs
    ).wait()

    *hot_window_counts, small_window_count = [
        len(row[-1])
        for row in to_sorted_rows(
            read_table(spark, outputs.window_table, WINDOW_TABLE_SCHEMA)
        )
    ]
    assert (len(hot_window_counts), sum(hot_window_counts), small_window_count) == (
        1,
        60,
        3,
    )
    with pytest.raises(RuntimeError, match="final run"):
        start_emotion_windows(
            spark, StreamRun(f"{tmp_path}/checkpoint"), input_path, outputs
        )


def test_message_without_hits_closes_windows_and_late_hits_are_retained(
    spark, tmp_path, table
):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    input_path = write_rows(
        tmp_path / "topic",
        [make_message(1, 1), make_message(2, 5_000, uploaded=3, joy=1)],
        MESSAGE_SCHEMA,
    )
    start_sliding_counts(spark, run.stage("sliding"), input_path, table).wait()
    assert read_table(spark, table, SLIDING_COUNTS).count() == 4

    start_emotion_windows(spark, run, input_path, outputs).wait()
    write_rows(input_path, [make_message(3, 2)], MESSAGE_SCHEMA)
    start_emotion_windows(spark, run, input_path, outputs).wait()
    assert_same_rows(
        read_table(spark, outputs.window_table, WINDOW_TOTALS_SCHEMA),
        [(at(0), at(30), "joy", 1)],
    )
    assert to_sorted_rows(
        read_table(spark, outputs.stragglers, HIT_TABLE_SCHEMA).select("message_id")
    ) == [(3,)]


def test_merging_late_hits_into_window_table_is_idempotent(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    counts = []
    for batch in (
        [make_message(1, 1), make_message(2, 5_000, joy=1)],
        [make_message(3, 2), make_message(4, 3)],
    ):
        start_emotion_windows(
            spark, run, write_rows(tmp_path / "topic", batch, MESSAGE_SCHEMA), outputs
        ).wait()
        for _ in range(2):
            counts.append(
                sorted(
                    row["count"]
                    for row in merge_stragglers(spark, outputs.window_table).collect()
                )
            )
    assert counts == [[1], [1], [1, 2], [1, 2]]


def test_rows_at_and_before_epoch_are_not_dropped(spark, tmp_path):
    times = [-START - 1_000, -START, 0]
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.FINAL)
    input_path = write_rows(
        tmp_path / "uploads",
        [make_upload_event(n, time) for n, time in enumerate(times)],
        UPLOAD_EVENT_SCHEMA,
    )
    responses_path = write_rows(
        tmp_path / "responses", [response(7, 0, times[0] + 1)], DETECTOR_RESPONSE_SCHEMA
    )
    start_upload_sessions(spark, run, input_path, f"{tmp_path}/sessions").wait()
    start_response_matching(
        spark, run, input_path, responses_path, f"{tmp_path}/matches"
    ).wait()

    expected_sessions = [("b", at(time), at(time), 1, 1_000) for time in times]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/sessions", UPLOAD_SESSION_SCHEMA),
        expected_sessions,
    )
    expected_matches = [
        (0, at(times[0]), 7, None, 1_000_000),
        *((n, at(times[n]), None, None, None) for n in (1, 2)),
    ]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/matches", DELIVERY_MATCH_SCHEMA),
        expected_matches,
    )


@pytest.mark.usefixtures("heavy_keys")
def test_alert_cooldown_expires_with_subsecond_precision_under_skew(
    spark, tmp_path, table
):
    messages = [make_message(n, n * 0.173, anger=5) for n in range(200)]
    input_path = write_rows(tmp_path / "topic", messages, MESSAGE_SCHEMA)
    start_alerts(
        spark,
        StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP),
        input_path,
        table,
        pause_seconds=3,
    ).wait()
    assert sorted(
        row["message_id"] for row in read_table(spark, table, ALERT_SCHEMA).collect()
    ) == list(range(0, 200, 18))


def test_missing_input_path_raises_and_is_not_created(spark, tmp_path, table):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        start_deduplication(
            spark, StreamRun(f"{tmp_path}/checkpoint"), f"{tmp_path}/mistyped", table
        )
    assert not (tmp_path / "mistyped").exists()


def test_query_failure_stops_all_queries_in_job(spark, tmp_path):
    job = StreamJob(spark, StreamRun(f"{tmp_path}/checkpoint"))
    stream_df = job.topic(
        write_rows(tmp_path / "topic", [make_message(1, 1)], MESSAGE_SCHEMA)
    )
    job.start("sound", stream_df, lambda batch_df, load_id: None).start(
        "broken", stream_df, lambda batch_df, load_id: 1 / 0
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.wait()
    assert not any(query.isActive for query in job.queries)
