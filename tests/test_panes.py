"""Test early, on-time and late panes against an event-by-event reference implementation."""

from dataclasses import astuple
from functools import partial
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from facetide.functions.times import MICROS
from facetide.operators.firing import Arrivals, split_early_panes, split_late_panes
from facetide.operators.windows import merge_panes, compute_window_totals
from facetide.plans.emotion_windows import WindowOutputs, rebuild_panes
from facetide.queries import windows
from facetide.schemas import (
    HIT_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    PANE_TABLE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    WINDOW_KEY,
)
from facetide.settings import TriggerPolicy, Windowing
from facetide.sources.tables import read_table
from facetide.streaming.job import Mode, StreamRun, advance_clock
from facetide.streaming.panes import open_windows_table, start_emotion_panes
from tests.brute_force import (
    simulate_pane_firings,
    judge_payload,
    expected_panes,
    table,
)
from tests.made_up import at, make_message, write_rows
from tests.restarts import deliveries, delete_last_commit, run_with_restarts, wait_until
from tests.support import assert_same_rows, assert_same_table, to_sorted_rows, run_sql

SUMMARY_COLUMNS = (*WINDOW_KEY, "pane_index", "timing", "count")

policies = st.builds(
    TriggerPolicy,
    st.integers(1, 6),
    st.integers(1, 12),
    st.integers(1, 4),
    st.integers(1, 25),
)


def _make_arrivals(seconds):
    return Arrivals(*np.unique(np.array(seconds) * MICROS, return_counts=True))


def _read_fired_panes(spark, outputs):
    return to_sorted_rows(
        read_table(spark, outputs.window_table, PANE_TABLE_SCHEMA).select(
            "pane_index", "timing", "count"
        )
    )


@settings(max_examples=1_000)
@given(st.lists(st.integers(-25, 89), max_size=50), policies, st.integers(-25, 95))
def test_pane_splits_match_simulated_firings(seconds, policy, now):
    splits = []
    if early := [second for second in seconds if second < 30]:
        splits += split_early_panes(
            _make_arrivals(early),
            policy,
            min(now * MICROS, 30 * MICROS - 1),
            has_ended=now >= 30,
        )
    if late := [second for second in seconds if second >= 30]:
        splits += split_late_panes(
            _make_arrivals(late), policy, now * MICROS, has_expired=now >= 90
        )

    expected = [
        pane[1:]
        for pane in simulate_pane_firings(seconds, 30, 90, *astuple(policy))
        if pane[0] <= now
    ]
    assert [
        (split.timing, split.size)
        for split in splits
        if split.timing
        for _ in range(split.panes)
    ] == expected
    assert sum(split.size * split.panes for split in splits) == len(seconds)


def test_split_count_is_bounded_for_a_billion_hits():
    dense_arrivals = Arrivals(np.arange(30_000) * 1_000, np.full(30_000, 33_334))
    assert (
        len(
            list(
                split_early_panes(
                    dense_arrivals, TriggerPolicy(), 30 * MICROS - 1, has_ended=True
                )
            )
        )
        <= 5
    )


@pytest.mark.usefixtures("any_skew")
def test_batch_panes_match_reference(spark, odd_data):
    panes_df = windows.rebuild_emotion_panes(spark, odd_data)
    assert_same_rows(
        panes_df.select(*SUMMARY_COLUMNS),
        expected_panes(table(odd_data, "face_messages")),
    )
    assert_same_table(
        merge_panes(panes_df).drop("panes").toArrow(),
        run_sql(windows.CLOSED_WINDOWS_SQL, odd_data),
    )


@pytest.mark.usefixtures("heavy_keys")
def test_skewed_late_pane_produces_one_row(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    topic = write_rows(
        tmp_path / "topic",
        [make_message(n, 40 + n % 3, uploaded=1) for n in range(45)],
        MESSAGE_SCHEMA,
    )
    rebuild_panes(spark, topic, outputs)
    assert _read_fired_panes(spark, outputs) == [(0, "LATE", 45)]


@pytest.mark.usefixtures("heavy_keys")
def test_delay_triggers_fire_between_arrivals_in_the_same_second(spark, tmp_path):
    rng, messages = Random(0), []
    for window_start in range(0, 600, 30):
        for second in rng.sample(range(90), rng.choice([5, 20, 90])):
            for _ in range(rng.randrange(1, 8)):
                messages.append(
                    make_message(
                        len(messages),
                        window_start + second + rng.random(),
                        uploaded=window_start,
                    )
                )
    panes_df = rebuild_panes(
        spark,
        write_rows(tmp_path / "topic", messages, MESSAGE_SCHEMA),
        WindowOutputs.under(tmp_path),
    )
    assert_same_rows(panes_df.select(*SUMMARY_COLUMNS), expected_panes(messages))


def test_out_of_order_file_does_not_duplicate_pane(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    for batch in (
        [make_message(1, 1), make_message(2, 5_000, joy=1)],
        [make_message(3, 2), make_message(4, 5_001, joy=1)],
    ):
        start_emotion_panes(
            spark, run, write_rows(tmp_path / "topic", batch, MESSAGE_SCHEMA), outputs
        ).wait()
    assert _read_fired_panes(spark, outputs) == [(0, "EARLY", 1)]
    assert to_sorted_rows(
        read_table(spark, outputs.stragglers, HIT_TABLE_SCHEMA).select("message_id")
    ) == [(3,)]


def test_streaming_panes_match_reference(spark, larger_data):
    expected = expected_panes(table(larger_data, "face_messages"))
    assert_same_rows(windows.emotion_panes_stream(spark, larger_data), expected)


def test_buffered_hits_survive_restarts_and_expired_windows_are_evicted(
    spark, tmp_path, odd_data
):
    outputs = WindowOutputs.under(tmp_path)
    messages = table(odd_data, "face_messages")
    topic = deliveries(odd_data, "face_messages", "publish_time")
    job = run_with_restarts(
        tmp_path, partial(start_emotion_panes, spark, outputs=outputs), topic
    )

    panes_df = read_table(spark, outputs.window_table, PANE_TABLE_SCHEMA)
    assert_same_rows(panes_df.select(*SUMMARY_COLUMNS), expected_panes(messages))
    assert_same_table(
        merge_panes(panes_df).drop("panes").toArrow(),
        run_sql(windows.CLOSED_WINDOWS_SQL, odd_data),
    )
    invalid_ids = [
        (row["message_id"],) for row in messages if judge_payload(row["payload"])[1]
    ]
    assert_same_rows(
        read_table(spark, outputs.quarantine, QUARANTINED_MESSAGE_SCHEMA).select(
            "message_id"
        ),
        invalid_ids,
    )
    assert open_windows_table(spark, job.run.checkpoint).read().isEmpty()


def test_replayed_batch_without_firings_does_not_duplicate_buffered_hits(
    spark, tmp_path
):
    outputs = WindowOutputs.under(tmp_path)
    checkpoint = f"{tmp_path}/checkpoint"
    topic = write_rows(
        tmp_path / "topic", [make_message(n, n) for n in range(3)], MESSAGE_SCHEMA
    )
    start_emotion_panes(
        spark, StreamRun(checkpoint, Mode.CATCH_UP), topic, outputs
    ).wait()
    delete_last_commit(checkpoint)
    start_emotion_panes(spark, StreamRun(checkpoint, Mode.FINAL), topic, outputs).wait()
    assert _read_fired_panes(spark, outputs) == [(0, "EARLY", 3)]


def test_firing_is_delayed_for_out_of_order_messages(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP, disorder_seconds=15)
    topic = write_rows(
        tmp_path / "topic",
        [make_message(1, 21), make_message(2, 33, uploaded=22)],
        MESSAGE_SCHEMA,
    )
    start_emotion_panes(spark, run, topic, outputs).wait()
    assert _read_fired_panes(spark, outputs) == []

    write_rows(topic, [make_message(3, 25)], MESSAGE_SCHEMA)
    advance_clock(spark, run.checkpoint, at(105))
    start_emotion_panes(spark, run, topic, outputs).wait()
    assert _read_fired_panes(spark, outputs) == [(0, "ON_TIME", 2), (1, "LATE", 1)]


def test_wall_clock_delay_triggers_fire_on_idle_topic(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint")
    policy = TriggerPolicy(early_delay_seconds=2, late_delay_seconds=2)
    late_messages = [make_message(1, 40, uploaded=1), make_message(2, 40, uploaded=2)]
    topic = write_rows(
        tmp_path / "topic", [*late_messages, make_message(3, 41)], MESSAGE_SCHEMA
    )

    with start_emotion_panes(
        spark, run, topic, outputs, policy=policy, wall_clock=True
    ) as job:
        wait_until(lambda: _read_fired_panes(spark, outputs), job)
    assert _read_fired_panes(spark, outputs) == [(0, "EARLY", 1), (0, "LATE", 2)]


def test_wall_clock_window_expires_on_idle_topic(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    run = StreamRun(f"{tmp_path}/checkpoint")
    topic = write_rows(
        tmp_path / "topic", [make_message(1, 31, uploaded=1)], MESSAGE_SCHEMA
    )
    short_lateness = Windowing(lateness_seconds=3)
    with start_emotion_panes(
        spark, run, topic, outputs, windowing=short_lateness, wall_clock=True
    ) as job:
        wait_until(lambda: _read_fired_panes(spark, outputs), job)
    assert _read_fired_panes(spark, outputs) == [(0, "LATE", 1)]


def _assert_panes_consistent(panes_df, data_dir):
    final_counts_sql = f"SELECT * EXCLUDE (faces) FROM ({windows.CLOSED_WINDOWS_SQL})"
    assert_same_table(
        compute_window_totals(panes_df).toArrow(), run_sql(final_counts_sql, data_dir)
    )
    assert (
        panes_df.select(*WINDOW_KEY, "pane_index").distinct().count()
        == panes_df.count()
    )


def test_wall_clock_panes_fire_on_delay_and_sum_to_window_totals(spark, sample_data):
    panes_df = windows.emotion_panes_wall_clock(spark, sample_data)
    _assert_panes_consistent(panes_df, sample_data)
    assert not panes_df.filter(
        f"timing = 'EARLY' AND count < {TriggerPolicy().early_count}"
    ).isEmpty()


def test_wall_clock_panes_survive_restarts(spark, tmp_path, odd_data):
    outputs = WindowOutputs.under(tmp_path)
    start_job = partial(start_emotion_panes, spark, outputs=outputs, wall_clock=True)
    run_with_restarts(
        tmp_path, start_job, deliveries(odd_data, "face_messages", "publish_time")
    )
    _assert_panes_consistent(
        read_table(spark, outputs.window_table, PANE_TABLE_SCHEMA), odd_data
    )
