"""Naive Python reference implementations for results that SQL cannot express. They share no code with the library."""

import json
import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

EMOTIONS = ("joy", "surprise", "anger", "sorrow")
CONFIDENCE = "face_detection_confidence"
LIKELIHOODS = [f"{emotion}_likelihood" for emotion in EMOTIONS]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _reject_json_constant(constant):
    raise ValueError(constant)


def judge_payload(payload):
    """Validate a payload and return its seven parsed fields (or None), the rejection reason and the invalid field."""
    if not payload:
        return None, "empty", None
    try:
        document = json.loads(payload.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return None, "bad_utf8", None
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return None, "not_object", None
    validators = {
        CONFIDENCE: lambda value: type(value) in (int, float) and math.isfinite(value),
        **dict.fromkeys(
            LIKELIHOODS, lambda value: type(value) is int and -(2**63) <= value < 2**63
        ),
        "file_path": lambda value: type(value) is str,
        "upload_ts": lambda value: type(value) in (int, float) and 0 <= value < 1e10,
    }
    for name in validators:
        if document.get(name) is None:
            return None, "missing_field", name
    for name, is_valid in validators.items():
        if not is_valid(document[name]):
            return None, "bad_value", name
    float_fields = {name: float(document[name]) for name in (CONFIDENCE, "upload_ts")}
    return {name: document[name] for name in validators} | float_fields, None, None


def detected_emotions(face):
    is_confident = face and (face[CONFIDENCE] or 0) >= 0.7
    return [
        emotion
        for emotion in EMOTIONS
        if is_confident and (face[f"{emotion}_likelihood"] or 0) >= 3
    ]


def image_hits(data_dir):
    """Return (emotion, path, upload time, face index, likelihood) for each hit in the image table."""
    return [
        (
            emotion,
            image["file_path"],
            image["upload_ts"],
            index,
            face[f"{emotion}_likelihood"],
        )
        for image in table(data_dir, "stored_images")
        if 0 <= image["upload_ts"] < 1e10
        for index, face in enumerate(image["faces_info"])
        for emotion in detected_emotions(face)
    ]


def simulate_pane_firings(
    arrivals, window_end, expiry, early_count, early_delay, late_count, late_delay
):
    """Simulate one window's triggers event by event and return (firing time, timing, size) for each pane."""
    panes, pending = [], []

    def fire_pane(time, timing):
        if pending:
            panes.append((time, timing, len(pending)))
            pending.clear()

    def evaluate_triggers(time):
        if (
            pending
            and time < window_end
            and (len(pending) >= early_count or time >= pending[0] + early_delay)
        ):
            fire_pane(time, "EARLY")
        if (
            pending
            and time >= window_end
            and len(pending) >= late_count
            and time >= pending[0] + late_delay
        ):
            fire_pane(time, "LATE")

    timers = {
        window_end,
        expiry,
        *(time + delay for time in arrivals for delay in (early_delay, late_delay)),
    }
    for time, is_arrival in sorted(
        [(time, False) for time in timers] + [(time, True) for time in arrivals]
    ):
        if is_arrival and time < expiry:
            pending.append(time)
        elif time in (window_end, expiry):
            fire_pane(time, "ON_TIME" if time == window_end else "LATE")
        evaluate_triggers(time)
    return panes


def expected_panes(messages):
    """Return the window bounds, emotion, index, timing and size of every pane the messages should produce."""
    second = timedelta(seconds=1)
    arrivals = defaultdict(list)
    for message in messages:
        event = judge_payload(message["payload"])[0]
        for emotion in detected_emotions(event):
            start = datetime.fromtimestamp(event["upload_ts"] // 30 * 30, UTC)
            arrivals[start, emotion].append(message["publish_time"])
    return [
        (start, start + 30 * second, emotion, index, timing, size)
        for (start, emotion), times in arrivals.items()
        for index, (_, timing, size) in enumerate(
            simulate_pane_firings(
                times,
                start + 30 * second,
                start + 90 * second,
                5,
                10 * second,
                2,
                20 * second,
            )
        )
    ]


def finite_readings_by_side(points):
    """Group finite readings by series and side, keyed by position within each group."""
    readings_by_side = defaultdict(dict)
    for point in points:
        if point["reading"] is not None and math.isfinite(point["reading"]):
            readings_by_side[point["series_id"], point["side"]][point["pos"]] = point[
                "reading"
            ]
    return dict(readings_by_side)


def min_mean_absolute_error(x, y):
    """Return the minimum mean absolute error of a linear fit. It is convex in the slope, so ternary search finds it."""
    x, y = np.array(x) - x[0], np.array(y) - y[0]

    def compute_mae(slope):
        residuals = y - slope * x
        return np.abs(residuals - np.median(residuals)).mean()

    high = np.ptp(y) / np.diff(np.unique(x)).min()
    low = -high
    for _ in range(150):
        third = (high - low) / 3
        low, high = (
            (low, high - third)
            if compute_mae(low + third) < compute_mae(high - third)
            else (low + third, high)
        )
    return compute_mae(low)


def is_near_quantile(values, percentile, estimate):
    """Return whether the estimate occurs in ``values`` with a rank error of at most ``len(values) / 1000 + 1``."""
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    return any(
        abs(rank - len(values) * percentile / 100) <= len(values) / 1000 + 1
        for rank in ranks
    )
