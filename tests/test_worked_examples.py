"""Test trends, profiles, audits and monitoring on small synthetic datasets against hand-computed results."""

from datetime import date
from math import nan, sqrt

from facetide.queries import hooks, monitoring, profiles, trends, upkeep
from tests.made_up import (
    START,
    at,
    face,
    make_hit,
    image,
    make_message,
    pane,
    response,
    make_upload_event,
)
from tests.support import assert_same_rows

A, B = "gs://a/1.jpg", "gs://b/2.jpg"
NOW = float(START)
TODAY = date(2025, 3, 9)
LOCAL_MIDNIGHT = 21 * 3_600

# Five faces meet the confidence threshold. Hits: 3 joy and 1 anger in the first window, 1 joy and 1 sorrow in the second.
IMAGES = [
    image(1, [face(0.9), face(0.7, anger=3), face(0.6)], A),
    image(29.9, [face(0.8)], B),
    image(30, [face(1.0, joy=3), face(0.8, joy=None, sorrow=4)], A),
    image(31, [], B),
]

PANES = [
    pane(0, count=2),
    pane(0, count=1),
    pane(30, count=4),
    pane(30, emotion="anger", count=4),
    pane(90, count=8),
    pane(LOCAL_MIDNIGHT, count=0),
]

MESSAGES = [
    make_message(1, 5),
    make_message(2, 40, uploaded=6, anger=4),
    make_message(3, 120, uploaded=31),
    make_message(4, 7, joy=2),
    make_message(5, 8, confidence=0.5),
    make_message(6, 9, b"cut off"),
]


def test_rollup_uses_local_midnight_as_day_boundary(run):
    assert_same_rows(
        run(trends.emotion_rollup_local_time, stored_panes=PANES)
        .filter("emotion = 'joy'")
        .drop("emotion"),
        [
            ("hour", "2025-03-09 03", 15, 4, 3),
            ("hour", "2025-03-10 00", 0, 1, 1),
            ("day", "2025-03-09", 15, 4, 3),
            ("day", "2025-03-10", 0, 1, 1),
            ("all", "all", 15, 5, 4),
        ],
    )


def test_counts_by_window_size(run):
    assert_same_rows(
        run(trends.emotion_counts_by_window_size, stored_images=IMAGES)
        .filter("emotion = 'joy'")
        .drop("emotion"),
        [
            (20, at(0), at(20), 2),
            (20, at(20), at(40), 2),
            (300, at(0), at(300), 4),
            (86_400, at(LOCAL_MIDNIGHT - 86_400), at(LOCAL_MIDNIGHT), 4),
        ],
    )


def test_leading_emotion_handles_tie_and_empty_window(run):
    assert_same_rows(
        run(trends.leading_emotion_per_window, stored_panes=PANES).drop("window_end"),
        [
            (at(0), 3, 0, 0, 0, "joy", 1.0),
            (at(30), 4, 0, 4, 0, "joy", 0.5),
            (at(90), 8, 0, 0, 0, "joy", 1.0),
            (at(LOCAL_MIDNIGHT), 0, 0, 0, 0, None, None),
        ],
    )


def test_timeline_moving_average_covers_last_15_minutes(run):
    timeline_df = run(trends.emotion_timeline_filled, stored_panes=PANES)
    assert timeline_df.count() == 5_760
    assert_same_rows(
        timeline_df.filter("emotion = 'joy'").filter(
            timeline_df.minute_start.isin(*map(at, (0, 60, 900, 960)))
        ),
        [
            (at(0), "joy", 7, 7 / 15, 7),
            (at(60), "joy", 8, 1.0, 15),
            (at(900), "joy", 0, 8 / 15, 15),
            (at(960), "joy", 0, 0.0, 15),
        ],
    )


def test_only_contiguous_windows_form_an_episode(run):
    assert_same_rows(
        run(trends.emotion_episodes, stored_panes=PANES),
        [
            ("joy", at(0), at(60), 2, 7, 4),
            ("joy", at(90), at(120), 1, 8, 8),
            ("anger", at(30), at(60), 1, 4, 4),
        ],
    )


def test_spikes_are_detected_against_trailing_hour_baseline(run):
    images = [
        image(0, [face()] * 120),
        image(30, [face()] * 12),
        image(3_630, [face()] * 5),
    ]
    assert_same_rows(
        run(trends.emotion_spikes, stored_images=images),
        [(at(0), "joy", 120, 0.0, 0.0), (at(3_630), "joy", 5, 0.1, sqrt(1.19))],
    )


def test_count_correlation(run):
    assert_same_rows(
        run(trends.emotion_count_correlation, stored_images=IMAGES),
        [
            ("anger", "joy", 2, 0.5, 1.0),
            ("anger", "sorrow", 2, -0.25, -1.0),
            ("joy", "sorrow", 2, -0.5, -1.0),
        ]
        + [
            (emotion, "surprise", 2, 0.0, None)
            for emotion in ("anger", "joy", "sorrow")
        ],
    )


def test_cooccurrence(run):
    assert_same_rows(
        run(profiles.emotion_cooccurrence, stored_images=IMAGES).filter(
            "emotion_a = 'anger'"
        ),
        [
            ("anger", "joy", 1, 4, 1, 1.25),
            ("anger", "sorrow", 1, 1, 0, 0.0),
            ("anger", "surprise", 1, 0, 0, None),
        ],
    )


def test_bucket_profile(run):
    assert_same_rows(
        run(profiles.bucket_emotion_profile, stored_images=IMAGES),
        [
            ("a", 2, 0, 5, 4, 0.75, 0.0, 0.25, 0.25),
            ("b", 2, 1, 1, 1, 1.0, 0.0, 0.0, 0.0),
        ],
    )


def test_top_images_do_not_sum_across_uploads_of_same_path(run):
    assert_same_rows(
        run(profiles.top_images_per_emotion, stored_images=IMAGES),
        [
            (TODAY, "joy", 1, A, 2),
            (TODAY, "joy", 2, B, 1),
            (TODAY, "anger", 1, A, 1),
            (TODAY, "sorrow", 1, A, 1),
        ],
    )


def test_threshold_sweep(run):
    sweep_df = run(profiles.threshold_sweep, stored_images=IMAGES).filter(
        "emotion = 'joy' AND min_likelihood = 4"
    )
    assert_same_rows(
        sweep_df.select("confidence_percent", "faces", "paths"),
        [(50, 4, 2), (60, 4, 2), (70, 3, 2), (80, 2, 2), (90, 1, 1)],
    )


def test_likelihood_distribution_counts_null_as_unrated(run):
    labels = [
        {"likelihood_value": 5, "likelihood_name": name}
        for name in ("very", "VERY", None)
    ]
    assert_same_rows(
        run(
            profiles.likelihood_distribution,
            stored_images=IMAGES,
            likelihood_labels=labels,
        ).filter("emotion = 'joy'"),
        [
            ("joy", 0, None, 1, 1 / 6),
            ("joy", 3, None, 1, 1 / 6),
            ("joy", 5, "VERY", 4, 4 / 6),
        ],
    )


def test_confidence_statistics(run):
    assert_same_rows(
        run(profiles.confidence_stats_by_emotion, stored_images=IMAGES).filter(
            "emotion = 'joy'"
        ),
        [
            ("joy", 3, 1, 1.0, 1.0, 0.0, None),
            ("joy", 5, 4, 0.75, 0.75, sqrt(0.0125), 1.64),
        ],
    )


def test_grade_patterns(run):
    assert_same_rows(
        run(hooks.fold_per_window, stored_images=[*IMAGES, image(59, [face(joy=10)])]),
        [
            (at(0), at(30), 3, 2, "5,1,1,1", 0.9182958340544896),
            (at(30), at(60), 2, 2, "3,1,1,1", 1.0),
        ],
    )


def test_image_audit(run):
    images = [
        image(0, [face()], A),
        image(0, [face(nan), face(2.0)], A, number=1),
        image(-NOW - 1, [None], B),
    ]
    assert_same_rows(
        run(
            upkeep.audit_image_table,
            stored_images=[*images, image(5, [face(joy=6)], B), image(6, [face()], B)],
        ),
        [
            (A, NOW, "repeated", 2),
            (A, NOW, "wrong_count", 1),
            (A, NOW, "bad_confidence", 1),
        ]
        + [
            (B, -1.0, "bad_time", 1),
            (B, -1.0, "null_field", 1),
            (B, NOW + 5, "bad_likelihood", 1),
        ],
    )


def test_window_audit(run):
    panes = [
        pane(0, [make_hit(29)]),
        pane(30, length=20),
        pane(60, [make_hit(90), make_hit(60, "anger", likelihood=2)], count=3),
    ]
    audit_df = run(
        upkeep.audit_window_table, stored_panes=panes + [pane(90, [make_hit(None)])] * 2
    )
    assert_same_rows(
        audit_df.select("window_start", "rule", "bad_panes"),
        [(at(30), "bad_window", 1), (at(30), "empty", 1), (at(90), "null_field", 2)]
        + [
            (at(60), rule, 1)
            for rule in (
                "wrong_count",
                "outside_window",
                "other_emotion",
                "below_threshold",
            )
        ],
    )


def test_reconciliation(run):
    message_specs = [(1, 1, A), (1, 1, A), (2, 29.9, B), (3, 31, B), (4, 50, B)]
    messages = [
        make_message(message_id, 60, uploaded=time, path=path)
        for message_id, time, path in message_specs
    ]
    assert_same_rows(
        run(
            upkeep.reconcile_images_with_messages,
            stored_images=IMAGES,
            face_messages=messages,
        ),
        [
            (A, NOW + 1, 3, 1, "missing_messages"),
            (A, NOW + 30, 2, 0, "missing_messages"),
            (B, NOW + 31, 0, 1, "extra_messages"),
            (B, NOW + 50, None, 1, "no_row"),
        ],
    )


def test_version_history(run):
    assert_same_rows(
        run(upkeep.image_version_history, stored_images=IMAGES[:3]),
        [
            (A, 1, NOW + 1, NOW + 30, 3, None),
            (A, 2, NOW + 30, None, 2, -1),
            (B, 1, NOW + 29.9, None, 1, None),
        ],
    )


def test_filter_funnel(run):
    assert_same_rows(
        run(monitoring.face_filter_funnel, face_messages=MESSAGES),
        [(at(0), 6, 5, 4, 3, 4, 3)],
    )


def test_lateness_sweep(run):
    assert_same_rows(
        run(monitoring.allowed_lateness_sweep, face_messages=MESSAGES)
        .filter("emotion = 'joy'")
        .drop("emotion"),
        [(0, 3, 2, 2, 1), (10, 3, 2, 2, 1), (30, 3, 1, 1, 1), (60, 3, 1, 1, 1)]
        + [(lateness, 3, 0, 0, 0) for lateness in (120, 600, 3_600)],
    )


def test_detector_health_and_retries(run):
    uploads = [
        make_upload_event(1, 10),
        make_upload_event(1, 20),
        make_upload_event(2, 30, "x.jpg"),
        make_upload_event(2, 35, "x.jpg"),
    ]
    responses = [response(1, 1, 11), response(2, 1, 24), response(3, 9, 40)]
    responses += [response(4, 2, 50, error=4), response(5, 2, 50, error=13)]
    health_df = run(
        monitoring.detector_health_by_hour,
        upload_events=uploads,
        detector_responses=responses,
    )
    assert_same_rows(health_df, [(at(0), 5, 2, 1, 1_000_000, 14_000_000)])
    assert_same_rows(
        run(upkeep.uploads_to_retry), [(2, "gs://b/x.jpg", at(30), 2, 2, 13)]
    )


def test_upload_gaps_exclude_intervals_of_exactly_one_minute(run):
    uploads = [
        make_upload_event(event_id, time)
        for event_id, time in enumerate([0, 60, 60, 120.5, 200_000])
    ]
    assert_same_rows(
        run(monitoring.upload_gaps, upload_events=uploads),
        [(at(60), at(120.5), 60_500_000), (at(120.5), at(200_000), 199_879_500_000)],
    )
