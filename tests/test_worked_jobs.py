"""Test ingestion, repairs, reports, series and hooks on small synthetic datasets against hand-computed results."""

from datetime import date
from math import inf, nan, sqrt

from facetide.queries import (
    contacts,
    hooks,
    ingestion,
    messages,
    profiles,
    repairs,
    reports,
    series,
    upkeep,
    windows,
    words,
)
from tests.made_up import (
    START,
    annotation,
    at,
    face,
    make_hit,
    image,
    make_message,
    pane,
    make_pgm_image,
    response,
    side,
    make_upload_event,
)
from tests.support import assert_same_rows

A, B = "gs://a/1.jpg", "gs://b/2.jpg"
NOW, TODAY = float(START), date(2025, 3, 9)

IMAGES = [
    image(29.9, [face(0.6), face(0.7, joy=3, anger=4), face(0.9)], A),
    image(30, [face(1.0, joy=2)], B),
]
MESSAGES = [
    make_message(1, 5, path=A),
    make_message(1, 5, path=A),
    make_message(2, 200, uploaded=30, path=B, joy=2, sorrow=3),
]
CONTACTS = {
    "contact_emails": [
        {"name": name, "email": email}
        for name, email in [("b", "x"), ("b", None), ("c", "x")]
    ],
    "contact_phones": [
        {"name": name, "phone": phone}
        for name, phone in [("c", "1"), ("a", "1"), ("B", "x")]
    ],
}
LABELS = [
    {"likelihood_value": code, "likelihood_name": name}
    for code, name in [(5, "very"), (5, "VERY"), (None, "?")]
]
POINTS = side(1, "first", [3.0, 1.0, 2.0, nan, 6.0]) + side(
    1, "second", [2.0, 6.0, 4.0, inf]
)


def test_ingestion_uses_earliest_successful_response_per_upload(run):
    responses = [
        response(1, 1, 2, error=4),
        response(3, 1, 3),
        response(2, 1, 3, [annotation(0.78125), annotation(1)]),
    ]
    responses += [response(4, 2, 9, None), response(5, 3, 9, error=13)]
    uploads = [
        make_upload_event(1, 0.5, "x y.jpg"),
        make_upload_event(2, 7),
        make_upload_event(3, 8),
    ]
    assert_same_rows(
        run(
            ingestion.ingest_images, upload_events=uploads, detector_responses=responses
        ),
        [
            ("gs://b/x y.jpg", 2, NOW + 0.5, [face(0.7812), face(1.0)]),
            ("gs://b/a.jpg", 0, NOW + 7, []),
        ],
    )


def test_annotation_distinguishes_failure_from_no_faces(run):
    contents = [
        make_pgm_image(3, 1, [128, 144, 224]),
        make_pgm_image(1, 1, [127]),
        make_pgm_image(2, 2, [255]),
        None,
    ]
    objects = [
        {"object_id": object_id, "modified_at": at(0), "content": content}
        for object_id, content in enumerate(contents)
    ]
    assert_same_rows(
        run(ingestion.annotate_faces, image_objects=objects),
        [(0, "ok", 2, [(0.5625, 0, 1, 2, 3), (0.875, 2, 3, 4, 5)]), (1, "ok", 0, [])]
        + [(object_id, "failed", None, None) for object_id in (2, 3)],
    )


def test_each_message_is_parsed_or_quarantined(run):
    malformed_messages = [
        make_message(message_id, 0, body)
        for message_id, body in enumerate([None, b"\xff", b"[{}]", b"{}"], 3)
    ]
    assert_same_rows(
        run(
            messages.parse_face_messages,
            face_messages=[
                *MESSAGES,
                *malformed_messages,
                make_message(7, 0, anger=3.0),
            ],
        ),
        [(1, "storage", 0.9, 5, 1, 1, 1, A, NOW + 5)] * 2
        + [(2, "storage", 0.9, 2, 1, 1, 3, B, NOW + 30)],
    )
    assert_same_rows(
        run(messages.quarantine_bad_messages).drop("payload_bytes"),
        [(3, "empty", None), (4, "bad_utf8", None), (5, "not_object", None)]
        + [
            (6, "missing_field", "face_detection_confidence"),
            (7, "bad_value", "anger_likelihood"),
        ],
    )


def test_schema_drift_deduplicates_redeliveries(run):
    message_specs = [
        (1, 1, b'{"a":1}'),
        (1, 1, b'{"a":1}'),
        (2, 9, b'{"a":"1","a":2.5,"A":null}'),
        (3, 4, b"[1]"),
    ]
    assert_same_rows(
        run(
            messages.message_schema_drift,
            face_messages=[make_message(*spec) for spec in message_specs],
        ),
        [
            (TODAY, "a", "number", 2, at(1), at(9)),
            (TODAY, "A", "null", 1, at(9), at(9)),
        ],
    )


def test_window_totals_and_flat_hits(run):
    format_line = "count = {}; window_start = 2025-03-09 00:{}.000000 UTC; window_end = 2025-03-09 00:{}.000000 UTC".format
    assert_same_rows(
        run(windows.window_totals_text, face_messages=MESSAGES),
        [(format_line(2, "00:00", "00:30"),), (format_line(1, "00:30", "01:00"),)],
    )
    assert_same_rows(
        run(windows.emotion_counts_and_hits),
        [(at(0), at(30), "joy", 2, 1, 0.9, 5, A, START + 5)] * 2
        + [(at(30), at(60), "sorrow", 1, 2, 0.9, 3, B, START + 30)],
    )


def test_recent_images_are_sorted_newest_first_with_rounded_local_times(run):
    report_df = run(
        reports.report_recent_images,
        stored_images=[image(28.5), image(nan), image(61.4)],
    )
    assert [row.upload_time for row in report_df.collect()] == [
        "2025-03-09 03:01:01+03",
        "2025-03-09 03:00:29+03",
        None,
    ]


def test_duplicate_label_keys_do_not_fan_out_join(run):
    panes = [
        pane(0, [make_hit(1), make_hit(2, likelihood=4), make_hit(3, likelihood=None)]),
        pane(30),
    ]
    labeled_df = run(
        reports.join_likelihood_names, stored_panes=panes, likelihood_labels=LABELS
    )
    assert_same_rows(
        labeled_df.select("ts_seconds", "likelihood"),
        [(START + 1, "VERY"), (START + 2, None), (START + 3, None)],
    )
    assert_same_rows(
        run(reports.collect_likelihood_names),
        [([(None, "?"), (5, "VERY"), (5, "very")],)],
    )


def test_contacts_link_transitively_without_matching_emails_to_phones(run):
    assert_same_rows(
        run(contacts.cogroup_contacts, **CONTACTS),
        [
            ("a", [], ["1"]),
            ("b", [None, "x"], []),
            ("c", ["x"], ["1"]),
            ("B", [], ["x"]),
        ],
    )
    assert_same_rows(
        run(contacts.contact_identity_groups),
        [("B", "B", 1), *((name, "a", 3) for name in "abc")],
    )


def test_topic_and_image_table_are_backfilled_from_each_other(run):
    stored_images = [image(5, [face(), face(), face(joy=None)], A)] * 2
    assert_same_rows(
        run(
            upkeep.republish_missing_messages,
            stored_images=stored_images,
            face_messages=MESSAGES,
        ),
        [(0.9, 5, 1, 1, 1, A, NOW + 5)],
    )
    assert_same_rows(
        run(upkeep.recover_images_from_messages),
        [(B, 1, NOW + 30, [face(joy=2, sorrow=3)])],
    )


def test_erasure_decrements_counts_and_drops_emptied_panes(run):
    panes = [
        pane(0, [make_hit(1, path=A), make_hit(2, path=B)], count=5),
        pane(30, [make_hit(31, path=A)]),
    ]
    tables = {"stored_images": IMAGES, "stored_panes": panes, "face_messages": MESSAGES}
    assert_same_rows(
        run(
            repairs.erase_object_faces,
            upload_events=[make_upload_event(1, 0, "1.jpg", "a")],
            **tables,
        ),
        [
            ("images", TODAY, 2, 1, 4, 1),
            ("panes", TODAY, 2, 1, 6, 4),
            ("messages", TODAY, 3, 1, 3, 1),
        ],
    )


def test_compaction_sums_stored_counts(run):
    assert_same_rows(
        run(
            upkeep.compact_panes,
            stored_panes=[
                pane(0, [make_hit(9)], count=4),
                pane(0, [make_hit(2)]),
                pane(0, length=20),
            ],
        ),
        [
            (at(0), at(30), "joy", 2, 5, [make_hit(2), make_hit(9)]),
            (at(0), at(20), "joy", 1, 0, []),
        ],
    )


def test_faces_explode_to_one_row_per_likely_emotion(run):
    assert_same_rows(
        run(profiles.emotion_faces, stored_images=IMAGES),
        [
            (0.7, "joy", 3, A, START + 29),
            (0.7, "anger", 4, A, START + 29),
            (0.9, "joy", 5, A, START + 29),
        ],
    )


def test_top_words_break_ties_by_code_point(run):
    lines = [("f", "it's a2a"), ("f", "Zé"), ("g", "42")]
    rows = [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in enumerate(lines)
    ]
    assert_same_rows(
        run(words.top_words_per_file, changelog_lines=rows),
        [("f", 1, "a", 2, 0.5), ("f", 2, "Z", 1, 0.25), ("f", 3, "it's", 1, 0.25)],
    )


def test_series_statistics_use_finite_values_only(run):
    assert_same_rows(
        run(series.series_summary_stats, series_points=POINTS),
        [
            (1, "first", 4, 12.0, 3.0, 2.5, sqrt(3.5), 2.0),
            (1, "second", 3, 12.0, 4.0, 4.0, sqrt(8 / 3), 1.5),
        ],
    )
    assert_same_rows(
        run(series.series_pair_correlation),
        [(1, 3, 2.0, 4.0, sqrt(2 / 3), sqrt(8 / 3), -4 / 3, -1.0)],
    )


def test_zip_truncates_to_shorter_series_and_sort_excludes_nan(run):
    assert_same_rows(
        run(series.zip_series, series_points=POINTS),
        [(1, 0, 3.0, 2.0), (1, 1, 1.0, 6.0), (1, 2, 2.0, 4.0), (1, 3, nan, inf)],
    )
    sorted_df = run(series.sort_series_values).filter("side = 'first'")
    assert_same_rows(
        sorted_df.select("sorted_pos", "pos"), [(0, 1), (1, 2), (2, 0), (3, 4)]
    )


def test_paths_are_split_and_aggregated_by_folder(run):
    images = [
        image(0, path=path) for path in ("gs://a/x/y.tar.GZ", "gs:///z.", "gs://a")
    ]
    assert_same_rows(
        run(hooks.map_rows_split_path, stored_images=images).drop(
            "file_path", "upload_ts"
        ),
        [("a", "x/y.tar.GZ", "gz"), ("", "z.", None), (None, None, None)],
    )
    uploads = [
        make_upload_event(1, 0, "x//y", size=5),
        make_upload_event(2, 0, "x/", size=None),
        make_upload_event(3, 0, "x\\y"),
    ]
    assert_same_rows(
        run(hooks.flat_map_rows_folders, upload_events=uploads),
        [("b", "x/", 1, 2, 5), ("b", "x//", 2, 1, 5)],
    )


def test_hooks_receive_window_bounds_for_each_row(run):
    first, second, third = (
        f"2025-03-09 00:{time} UTC" for time in ("00:00", "00:30", "01:00")
    )
    assert_same_rows(
        run(hooks.process_rows_with_window, stored_images=IMAGES),
        [
            (first, second, A, 1, 29),
            (first, second, A, 2, 29),
            (second, third, B, 0, 0),
        ],
    )
    assert_same_rows(
        run(hooks.combine_per_window),
        [(at(0), at(30), 2, 4.125), (at(30), at(60), 1, 2.0)],
    )
