"""Test the batch window job against hand-computed results, and check the sort order of reports."""

from math import nan

from facetide.operators import reports
from facetide.plans.emotion_windows import (
    WindowOutputs,
    count_emotions,
    screen_messages,
)
from facetide.schemas import (
    IMAGE_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    PARSED_MESSAGE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    WINDOW_TABLE_SCHEMA,
)
from facetide.settings import Thresholds, Windowing
from facetide.sources.tables import read_table
from tests.made_up import (
    DAY,
    START,
    at,
    frame,
    make_hit,
    image,
    make_message,
    pane,
    write_rows,
)
from tests.support import assert_same_rows

BOUNDARY_CASES = [
    make_message(1, 0.2, confidence=0.7, joy=3),
    make_message(2, 0.2, confidence=0.6999),
    make_message(3, 29.9, confidence=0.95, surprise=4, anger=2, sorrow=0),
    make_message(4, 12, confidence=0.99, joy=2),
    make_message(5, 30),
    make_message(5, 30),
    make_message(6, 1, confidence=nan),
]


def test_thresholds_are_inclusive_and_windows_half_open(spark, tmp_path):
    outputs = WindowOutputs.under(tmp_path)
    count_emotions(
        spark, write_rows(tmp_path / "topic", BOUNDARY_CASES, MESSAGE_SCHEMA), outputs
    )
    assert_same_rows(
        read_table(spark, outputs.window_table, WINDOW_TABLE_SCHEMA),
        [
            pane(0, [make_hit(0, "joy", 0.7, 3), make_hit(29, "joy", 0.95, 5)]),
            pane(0, [make_hit(29, "surprise", 0.95, 4)], "surprise"),
            pane(30, [make_hit(30), make_hit(30)]),
        ],
    )
    quarantined_row = BOUNDARY_CASES[-1] | {"reason": "not_object", "field": None}
    assert_same_rows(
        read_table(spark, outputs.quarantine, QUARANTINED_MESSAGE_SCHEMA),
        [quarantined_row],
    )


def test_thresholds_and_windows_are_configurable(spark, tmp_path):
    topic_path = write_rows(tmp_path / "topic", BOUNDARY_CASES, MESSAGE_SCHEMA)
    counts_df = count_emotions(
        spark,
        topic_path,
        WindowOutputs.under(tmp_path),
        Thresholds(0.5, 5),
        Windowing(20, 5),
    )
    assert_same_rows(
        counts_df.drop("faces"),
        [(at(-15), at(5), "joy", 1), (at(25), at(45), "joy", 3)],
    )


def test_validation_routes_each_message_to_events_or_quarantine(spark, tmp_path):
    topic_path = write_rows(tmp_path / "topic", BOUNDARY_CASES[4:], MESSAGE_SCHEMA)
    events_path = f"{tmp_path}/events"
    assert_same_rows(
        screen_messages(
            spark, topic_path, events_path, f"{tmp_path}/quarantine"
        ).select("message_id"),
        [(6,)],
    )
    parsed_row = (5, "storage", 0.9, 5, 1, 1, 1, "gs://b/a.jpg", START + 30.0)
    assert_same_rows(
        read_table(spark, events_path, PARSED_MESSAGE_SCHEMA), [parsed_row, parsed_row]
    )


def test_images_are_sorted_newest_first_with_nan_last(spark):
    images_df = frame(
        spark,
        [image(time) for time in (29.5, nan, DAY, -START - 1, 0, START * 999)],
        IMAGE_TABLE_SCHEMA,
    )
    upload_times = [
        row["upload_time"]
        for row in reports.format_recent_images(images_df, "+05:30").collect()
    ]
    valid_times = [
        "2025-03-10 05:30:00+05:30",
        "2025-03-09 05:30:30+05:30",
        "2025-03-09 05:30:00+05:30",
    ]
    assert upload_times == [None, *valid_times, None, None]
    assert reports.format_recent_images(images_df).collect()[-2]["upload_ts"] == -1


def test_panes_are_sorted_by_timestamp_not_formatted_string(spark):
    panes_df = frame(
        spark,
        [pane(day * DAY, [make_hit(day * DAY + 1)]) for day in (1, 3, 0, 2)],
        WINDOW_TABLE_SCHEMA,
    )
    window_starts = [
        row["window_start_local"]
        for row in reports.format_window_details(panes_df).collect()
    ]
    assert window_starts == [
        f"{day} 03:00:00 2025"
        for day in ("Wed Mar 12", "Tue Mar 11", "Mon Mar 10", "Sun Mar  9")
    ]
    face_times = [
        row["faces_formatted"]
        for row in reports.format_window_times(panes_df, "-01:00").collect()
    ]
    assert face_times == [[f"2025-03-{day:02d} 23:00:01-01"] for day in (11, 10, 9, 8)]
