"""Test erasure, replay and compaction against hand-written expected results. The corrupted payloads are synthetic."""

from datetime import date
from math import nan
from pathlib import Path

import pytest

from facetide.plans import emotion_windows, topic_compaction
from facetide.plans.erasure import PATH_LIST_SCHEMA, erase_objects
from facetide.plans.repair import replay_quarantine
from facetide.queries import repairs, windows
from facetide.schemas import (
    IMAGE_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    PANE_TABLE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
)
from facetide.sources import files
from facetide.sources.dataset import table_path
from facetide.sources.tables import append_rows, read_table
from tests.brute_force import judge_payload, table
from tests.made_up import (
    DAY,
    START,
    face,
    frame,
    make_hit,
    image,
    make_message,
    pane,
    payload,
    write_rows,
)
from tests.support import assert_same_rows, physical_plan, to_sorted_rows

DELETED_PATH = "gs://b/é.jpg"


def test_flat_counts_match_window_table_without_collect_list(
    spark, tmp_path, odd_data, monkeypatch
):
    expected = to_sorted_rows(
        windows.faces_by_emotion_window(spark, odd_data).drop("faces")
    )
    plans = []

    def capture_plan_and_append(df, *args):
        plans.append(physical_plan(df))
        return append_rows(df, *args)

    monkeypatch.setattr(emotion_windows, "append_rows", capture_plan_and_append)
    output_paths = (f"{tmp_path}/{name}" for name in ("counts", "hits", "quarantine"))
    counts_df, hits_df = emotion_windows.count_and_list_hits(
        spark, table_path(odd_data, "face_messages"), *output_paths
    )
    assert_same_rows(counts_df, expected)
    assert hits_df.count() == sum(row[-1] for row in expected)
    assert len(plans) == 3 and not any("collect_list" in plan for plan in plans)


def test_erasure_adjusts_counts_idempotently_and_preserves_other_data(spark, tmp_path):
    pane_metadata = {"pane_index": 0, "timing": "LATE"}
    images = [
        image(0, [face()] * 2, DELETED_PATH),
        image(0, [face()], DELETED_PATH.upper()),
        image(nan, [], DELETED_PATH),
    ]
    mixed_pane = (
        pane(
            0,
            [
                make_hit(9),
                make_hit(path=DELETED_PATH),
                None,
                make_hit(1),
                make_hit(path=DELETED_PATH),
            ],
            count=7,
        )
        | pane_metadata
    )
    panes = [
        mixed_pane,
        pane(0, [make_hit(path=DELETED_PATH)], count=3) | pane_metadata,
        pane(0) | pane_metadata,
    ]
    bodies = [
        payload(path=DELETED_PATH),
        b'{"file_path": "x", "file_path": "gs://b/\\u00e9.jpg"}',
    ]
    bodies += [payload(), b"{", None, b"{}"]
    messages = [
        make_message(message_id, 0, body) for message_id, body in enumerate(bodies)
    ]
    table_paths = [
        write_rows(tmp_path / name, rows, schema)
        for name, rows, schema in (
            ("i", images, IMAGE_TABLE_SCHEMA),
            ("p", panes, PANE_TABLE_SCHEMA),
            ("m", messages, MESSAGE_SCHEMA),
        )
    ]

    for _ in range(2):
        report = erase_objects(
            frame(spark, [{"file_path": DELETED_PATH}] * 2, PATH_LIST_SCHEMA),
            *table_paths,
            f"{tmp_path}/clean",
        )
    day = date(2025, 3, 9)
    expected_counts = [
        ("images", day, 2, 1, 3, 1),
        ("images", None, 1, 0, 0, 0),
        ("panes", day, 3, 2, 10, 5),
    ]
    assert_same_rows(report.days, [*expected_counts, ("messages", day, 6, 4, 6, 4)])
    assert report.unreadable_payloads == 2
    expected_pane = mixed_pane | {"count": 5, "faces": [make_hit(9), None, make_hit(1)]}
    assert_same_rows(
        read_table(spark, f"{tmp_path}/clean/panes", PANE_TABLE_SCHEMA),
        [expected_pane, panes[2]],
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/clean/messages", MESSAGE_SCHEMA), messages[2:]
    )


def test_repaired_messages_are_published_once(spark, tmp_path):
    epoch_millis_payload = payload(uploaded=START * 999 + 250, joy=4.0)
    bodies = [
        b"[" + epoch_millis_payload + b"]",
        payload(joy=4.5),
        payload().replace(b"5,", b"5.00,"),
    ]
    bodies += [b"[{},{}]", b"\xff", None]
    quarantined_rows = [
        make_message(message_id, 0, body) | {"reason": "any"}
        for message_id, body in enumerate(bodies)
    ]
    quarantine_path = write_rows(
        tmp_path / "quarantine", quarantined_rows * 2, QUARANTINED_MESSAGE_SCHEMA
    )
    topic_path = f"{tmp_path}/topic"

    expected = [(0, "republished", 0.9, 4, 1, 1, 1, "gs://b/a.jpg", START + 0.25)]
    expected += [(message_id, "refused", *[None] * 7) for message_id in range(1, 6)]
    for _ in range(2):
        assert_same_rows(
            replay_quarantine(
                spark, repairs.mend_common_slips, quarantine_path, topic_path
            ),
            expected,
        )
    (published_message,) = read_table(spark, topic_path, MESSAGE_SCHEMA).collect()
    assert published_message["attributes"] == {"source": "storage", "replay_of": "0"}


def test_replay_assigns_status_to_every_invalid_message(spark, larger_data):
    invalid_ids = {
        row["message_id"]
        for row in table(larger_data, "face_messages")
        if judge_payload(row["payload"])[1]
    }
    outcomes = to_sorted_rows(repairs.replay_quarantined_messages(spark, larger_data))
    assert sorted(row[0] for row in outcomes) == sorted(invalid_ids)
    assert {row[1] for row in outcomes} == {"republished", "refused"}


@pytest.mark.parametrize("moves_before_stop", [0, 2, 5])
def test_interrupted_compaction_resumes_and_preserves_concurrent_writes(
    spark, tmp_path, moves_before_stop
):
    batches = [
        [make_message(1, 0)] * 2,
        [make_message(2, 1, None), make_message(3, DAY)],
        [make_message(4, 2)],
        [make_message(5, 2 * DAY)],
    ]
    for batch in batches:
        topic_path = write_rows(tmp_path / "topic", batch, MESSAGE_SCHEMA)
    concurrent_message = make_message(6, 3)
    remaining_moves = iter(range(moves_before_stop))
    original_rename = files.rename

    def rename_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            write_rows(
                f"{topic_path}/load=meanwhile", [concurrent_message], MESSAGE_SCHEMA
            )
            raise KeyboardInterrupt
        original_rename(*args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(KeyboardInterrupt):
        monkeypatch.setattr(files, "rename", rename_or_interrupt)
        topic_compaction.compact_topic(spark, topic_path)
    daily_stats_df = topic_compaction.compact_topic(spark, topic_path)

    assert to_sorted_rows(
        daily_stats_df.select("messages", "message_ids", "files")
    ) == [(1, 1, 1), (1, 1, 1), (5, 4, 1)]
    assert_same_rows(
        read_table(spark, topic_path, MESSAGE_SCHEMA),
        [concurrent_message, *(row for batch in batches for row in batch)],
    )
    assert Path(topic_path, "part-0004.parquet").exists()
