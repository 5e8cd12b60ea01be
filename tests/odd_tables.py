"""Small edge-case tables covering nulls, NaN, duplicates, ties, window and day boundaries, and malformed text.

All data is synthetic, including the contact details and corrupt payloads.
"""

import json
from math import inf, nan
from random import Random

from tests.made_up import (
    DAY,
    START,
    annotation,
    at,
    face,
    make_hit,
    image,
    make_message,
    pane,
    payload,
    make_pgm_image,
    response,
    side,
    make_upload_event,
)

MAX_LONG = 2**63 - 1
DUPLICATE_COUNT = 30

NAMES = [
    "a.jpg",
    "A.JPG",
    "é.png",
    "é.png",
    "x//y/",
    'q"\\.gif',
    "😀/￿.1",
    "a\nb/c.jpg\n",
    "",
    "no.é",
]
PATHS = [f"gs://b/{name}" for name in NAMES] + [
    "gs://B/a.jpg",
    "gs:///x",
    "gs://bare",
    "s3://b/a.jpg",
    "",
]

FACES = [
    face(0.7, 3, 3, 3, 3),
    face(0.6999, 5, 5, 5, 5),
    face(0.99, 2, 2, 2, 2),
    face(1.0, 0, 4, 1, 5),
    face(1.5, 9, -1, MAX_LONG, 1),
    face(0.8, None, 4, 4, None),
    face(0.5, 1, 1, 4, 1),
    face(nan),
    face(inf),
    face(-0.0),
    face(None),
    None,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xffA",
    payload().replace(b"a.jpg", b"\xed\xa0\x80"),
    b"{oops",
    b"{}",
    b"null",
    b'"ping"',
    b"[" + payload() + b"]",
    payload()[:-1],
    payload() + b"x",
    payload() + payload(),
    payload() + b"," + payload(),
    payload().replace(b"}", b",}"),
    payload().replace(b'"', b"'"),
    payload().replace(b"a.jpg", b"a\tb"),
    payload().replace(b": 5", b": 05"),
    payload().replace(b": 5", b": 5e0"),
    payload().replace(b"joy", b"Joy"),
    payload(confidence=nan),
    payload(confidence="0.9"),
    payload(confidence=True),
    payload(joy=3.0),
    payload(joy=None, confidence="mistyped, but a field is missing as well"),
    payload(anger=MAX_LONG + 1),
    payload(sorrow=[3]),
    payload(path=83),
    payload(uploaded=-START - 0.5),
    payload(uploaded=1e10 - START),
]

EDGE_CASE_PAYLOADS = [
    payload(confidence=1),
    payload(confidence=1e300, joy=MAX_LONG, anger=-MAX_LONG - 1),
    payload(uploaded=-START),
    payload(uploaded=1e10 - START - 0.5),
    payload().replace(b"0.9", b"9.0E-1"),
    payload().replace(b", ", b",").replace(b": ", b":"),
    payload().replace(b"joy", b"\\u006aoy"),
    payload().replace(
        b"{", b'\n {"box": {"joy_likelihood": 1}, "tags": [], "ok": true, "": null,\t'
    ),
    payload(path="gs://b/, }: {"),
    json.dumps(
        json.loads(payload(path="gs://b/é😀")), sort_keys=True, ensure_ascii=False
    ).encode(),
]


def _make_messages(rng):
    rows = [
        make_message(n, 1, body)
        for n, body in enumerate(MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS)
    ]
    lateness_boundaries = [29.999999, 30, 89.999999, 90, 150, 180, 630, 3630]
    rows += [
        make_message(100 + n, published, uploaded=29.9, anger=3)
        for n, published in enumerate(lateness_boundaries)
    ]
    session_offsets = [0, 0, 599.999999, 600, 1199, 1800]
    rows += [
        make_message(200 - n, DAY + published, key="paused", sorrow=4)
        for n, published in enumerate(session_offsets)
    ]
    for message_id in range(300, 500):
        uploaded = rng.choice([0, DAY - 60]) + rng.randrange(240) / 2
        delay = rng.choice([0, 0, 1, 10, 20, 40, 70, -15])
        likelihoods = {
            emotion: rng.randrange(7)
            for emotion in ("joy", "surprise", "anger", "sorrow")
        }
        body = payload(
            uploaded,
            rng.choice(PATHS),
            confidence=rng.choice([0.6999, 0.7, 0.95]),
            **likelihoods,
        )
        attributes = rng.choice(
            [None, [], [("source", None)], [("source", "storage"), ("try", "2")]]
        )
        rows.append(
            make_message(
                message_id,
                uploaded + delay,
                body,
                rng.choice(["b", "B", "", None]),
                attributes,
            )
        )
    rows += [
        make_message(600 + n, 7, uploaded=5, path="gs://b/crowd.jpg")
        for n in range(DUPLICATE_COUNT)
    ]
    return (
        rows + rows[:10] + [make_message(-MAX_LONG, 12, uploaded=11)] * DUPLICATE_COUNT
    )


def _make_uploads_and_responses(rng):
    edge_case_annotations = [
        annotation(score)
        for score in (0.7, 0.69996, 0.69994, 0.78125, 0.84375, nan, inf, None, 3e38)
    ]
    uploads = [
        make_upload_event(1, 29.999999),
        make_upload_event(1, 3_600, "again.jpg"),
        make_upload_event(2, 60),
        make_upload_event(3, 360),
    ]
    uploads += [make_upload_event(5, 120)] * DUPLICATE_COUNT + [
        make_upload_event(4, 660.000001),
        make_upload_event(MAX_LONG, 3 * DAY, created=-40 * DAY),
    ]
    responses = [
        response(2, 1, 31, [annotation(0.2)]),
        response(1, 1, 31, [*edge_case_annotations, None, annotation(joy=None)]),
        response(3, 1, 30, error=0),
        response(4, 2, 120, None),
        response(5, 2, 120.000001, [annotation()]),
        response(7, 3, 361, error=8),
        response(6, 3, 361, [annotation()], error=4),
        response(8, 5, 100, [annotation(anger=4)]),
        response(9, 99, 0, [annotation()]),
    ]
    responses += [
        response(10 + n, 5, 120 + 3 * n, error=14) for n in range(DUPLICATE_COUNT)
    ]
    for event_id in range(100, 220):
        received = rng.choice([1_000, 3_570, DAY - 30]) + rng.randrange(120)
        size = rng.choice([None, 0, -5, 999_999, 4_000_000])
        content_type = rng.choice([None, "", "image/png"])
        uploads.append(
            make_upload_event(
                event_id,
                received,
                rng.choice(NAMES),
                rng.choice(["b", "B", ""]),
                size,
                content_type,
            )
        )
        faces = [
            annotation(rng.random(), *rng.choices(range(6), k=4))
            for _ in range(rng.randrange(4))
        ]
        delay = rng.choice([0, 0.25, 1, 60, 61, 90])
        responses.append(
            response(
                event_id,
                event_id,
                received + delay,
                faces,
                rng.choice([None] * 5 + [13]),
            )
        )
    return uploads, responses


def _make_images(rng):
    rows = [
        image(time, FACES)
        for time in (0, 29.5, 29.9, 30, nan, nan, inf, -START - 1, START * 999)
    ]
    rows += [
        image(5 * DAY, [], "gs://b/empty.jpg", number=3),
        image(-2 * DAY),
        image(-START, [face()]),
    ]
    rows += [image(11, [face()])] * DUPLICATE_COUNT + [
        image(n, [face()] * (n % 4), "gs://cam/now.jpg") for n in range(DUPLICATE_COUNT)
    ]
    for _ in range(150):
        uploaded = rng.choice([0, 3_500, DAY - 100, 75_500]) + rng.randrange(200)
        valid_face = face(rng.choice([0.7, 0.8, 0.9]), *rng.choices(range(1, 6), k=4))
        rows.append(
            image(
                uploaded,
                [valid_face, *rng.choices(FACES, k=rng.randrange(3))],
                rng.choice(PATHS),
            )
        )
    return rows


def _make_panes(rng):
    faces = [
        make_hit(30),
        make_hit(-1),
        make_hit(None),
        make_hit(MAX_LONG - START),
        make_hit(-START - 1),
        make_hit(emotion="Joy"),
        make_hit(emotion=None),
    ]
    faces += (
        [make_hit(confidence=c) for c in (nan, None, 0.5)]
        + [make_hit(likelihood=n) for n in (None, 2, 9)]
        + [None]
    )
    faces += [make_hit(path=path) for path in [*PATHS, None]]
    rows = [
        pane(0, faces),
        pane(0, [], count=4),
        pane(0, [make_hit()], length=20),
        pane(0.5, [make_hit(1)], "Joy"),
    ]
    rows += [
        pane(900, count=-2),
        pane(900, count=2, emotion="anger"),
        pane(1_200, count=1, length=0),
    ]
    rows += [
        pane(-2 * DAY, count=1),
        pane(-DAY - 30, count=7, emotion="sorrow", length=2 * DAY + 300),
    ]
    rows += [pane(60, [make_hit(61)], "")] * DUPLICATE_COUNT
    for _ in range(120):
        start = rng.choice([0, DAY, 75_600, 2 * DAY]) + 30 * rng.randrange(-12, 12)
        emotion = rng.choice(["joy", "surprise", "anger", "sorrow"])
        rows.append(
            pane(start, [make_hit(start, emotion)] * rng.randrange(1, 4), emotion)
        )
    return rows


def _make_requests():
    row = {"file_path": "gs://b/é.jpg", "faces_number": 1, "upload_ts": 1}
    bounds = {
        "window_start": "2024-02-29 23:59:30 UTC",
        "window_end": "2024-03-01 00:00:00 UTC",
    }
    window = bounds | {"emotion": "", "count": -1}
    array_cases = [
        None,
        [],
        {},
        "[]",
        [None],
        [1],
        [[]],
        [{}],
        [{"face_detection_confidence": "1"}],
    ]
    images = [
        row,
        row | {"faces_number": 1.0},
        row | {"file_path": None},
        row | {"upload_ts": nan},
        [row],
    ]
    images += [
        row | {"faces_info": faces}
        for faces in [
            *array_cases,
            [face(1), face(joy=None) | {"x": 1}],
            [face(joy=1.5)],
        ]
    ]
    timestamps = [
        "2025-02-29 00:00:00 UTC",
        "2025-03-01 24:00:00 UTC",
        "2025-03-01 09:00:60 UTC",
        "2025-3-1 9:00:30 UTC",
    ]
    timestamps += [
        "2025-03-01T09:00:30Z",
        "2025-03-01 09:00:30 UTC\n",
        "0000-01-01 00:00:00 UTC",
        1_740_819_630,
    ]
    timestamps += [
        "0001-01-01 00:00:00 UTC",
        "1582-10-10 00:00:00 UTC",
        "9999-12-31 23:59:59 UTC",
    ]
    windows = [
        window,
        bounds,
        *(window | {"window_end": timestamp} for timestamp in timestamps),
    ]
    windows += [
        window | {"faces": faces}
        for faces in [*array_cases, [make_hit(), make_hit(None)], [make_hit(emotion=3)]]
    ]
    bodies = [("images", json.dumps(body)) for body in images] + [
        ("windows", json.dumps(body)) for body in windows
    ]
    bodies += [
        (target, body)
        for target in ("images", "windows", "Images")
        for body in (None, "", '{"a": ')
    ]
    return [
        {"request_id": n, "target_table": target, "body": body}
        for n, (target, body) in enumerate(bodies)
    ]


def _make_contacts():
    emails = [
        ("amy", "amy@example.com"),
        ("Amy", "amy@example.com"),
        ("amy ", None),
        (None, "x"),
        ("", "x"),
    ]
    emails += [
        ("bo", "x"),
        ("cy", ""),
        ("di", ""),
        ("😀", "555"),
        ("￿", "555"),
        (None, None),
    ]
    emails += [("busy", f"{n % 7}@example.com") for n in range(DUPLICATE_COUNT)]
    emails += [(f"link{n * 7 % 40:02d}", f"chain{n // 2}") for n in range(40)]
    phones = [
        ("ed", "555"),
        ("bo", None),
        (None, "555"),
        *((f"desk{n}", "555-0100") for n in range(DUPLICATE_COUNT)),
    ]
    phones += [(f"link{n * 7 % 40:02d}", f"chain{(n + 1) // 2}") for n in range(40)]
    return [{"name": n, "email": value} for n, value in emails], [
        {"name": n, "phone": value} for n, value in phones
    ]


def _make_points(rng):
    low_variance = [1e7 + rng.randrange(100) / 64 for _ in range(60)]
    with_outliers = [
        2 * (x - 1e7) + rng.gauss(0, 0.1) + 500 * (n % 29 == 0) * n
        for n, x in enumerate(low_variance)
    ]
    series = [
        side(1, "first", [34, 1, 23, 4, 3, 3, 12, 4, 3, 1])
        + side(1, "second", [7, None, nan, inf, 5, -inf, 7]),
        side(2, "first", [0.1] * 12)
        + side(2, "second", [0.0, -0.0, 0.0, 1, 2])
        + side(2, "First", [1, 2]),
        side(3, "first", [None, nan]) + side(4, "second", [5]),
        side(5, "first", low_variance, first_pos=4_070)
        + side(5, "second", with_outliers, first_pos=4_071),
        side(6, "first", [1, 2, 4], MAX_LONG - 2)
        + side(6, "second", [3, 1, 2], MAX_LONG - 2),
        side(-7, "first", [1, 5, 2, 8, 3], -2) + side(-7, "second", [2, 2, 9], -1),
    ]
    return [point for points in series for point in points]


def make_edge_case_tables():
    rng = Random(0)
    uploads, responses = _make_uploads_and_responses(rng)
    emails, phones = _make_contacts()
    texts = [
        "Don't stop, don't STOP 'tis café über x2y a_b ''",
        "",
        "it’s\t123",
        "la " * 900,
        "a b c d e f g h i j k",
    ]
    files = [
        None,
        b"",
        b"hello",
        make_pgm_image(2, 2, [0, 127, 5, 9]),
        make_pgm_image(3, 2, [128, 159, 160, 200, 232, 255]),
    ]
    files += [
        make_pgm_image(0, 0, []),
        make_pgm_image(2, 2, [200] * 3),
        make_pgm_image(1, 1, [200, 10]),
        make_pgm_image(1, 1, [10]),
    ]
    labels = [
        (3, "POSSIBLE"),
        (3, " possible"),
        (4, None),
        (None, "NONE"),
        (5, "VERY_LIKELY"),
        (77, "UNUSED"),
    ] * 2
    return {
        "face_messages": _make_messages(rng),
        "upload_events": uploads,
        "detector_responses": responses,
        "stored_images": _make_images(rng),
        "stored_panes": _make_panes(rng),
        "insert_requests": _make_requests(),
        "contact_emails": emails,
        "contact_phones": phones,
        "series_points": _make_points(rng),
        "changelog_lines": [
            {"line_id": n, "file_name": f"{n % 3}.txt", "line": t}
            for n, t in enumerate(texts * 2)
        ],
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in enumerate([*texts, None, "one\ntwo\r\nla"])
        ],
        "image_objects": [
            {"object_id": n, "modified_at": at(n - 0.5), "content": c}
            for n, c in enumerate(files * 2)
        ],
        "likelihood_labels": [
            {"likelihood_value": code, "likelihood_name": name} for code, name in labels
        ],
    }
