"""Row factories for synthetic test data. Time arguments are offsets in seconds from ``START``."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from facetide.schemas import ANNOTATION_SCHEMA, FACE_SCHEMA, HIT_SCHEMA

# 2025-03-09 00:00:00 UTC
START = 1_741_478_400
DAY = 86_400


def at(seconds):
    return datetime.fromtimestamp(START, UTC) + timedelta(seconds=seconds)


def face(confidence=0.9, joy=5, surprise=1, anger=1, sorrow=1):
    return dict(
        zip(FACE_SCHEMA.names, (confidence, joy, surprise, anger, sorrow), strict=True)
    )


def annotation(*args, **kwargs):
    return dict(
        zip(ANNOTATION_SCHEMA.names, face(*args, **kwargs).values(), strict=True)
    )


def payload(uploaded=0, path="gs://b/a.jpg", **face_kwargs):
    return json.dumps(
        face(**face_kwargs) | {"file_path": path, "upload_ts": START + uploaded}
    ).encode()


def make_message(
    message_id,
    published,
    body=...,
    key="b",
    attributes=(("source", "storage"),),
    uploaded=None,
    **face_kwargs,
):
    """Build a message row. The default payload is a joyful face with upload time equal to publish time."""
    return {
        "message_id": message_id,
        "publish_time": at(published),
        "ordering_key": key,
        "attributes": attributes,
        "payload": (
            payload(published if uploaded is None else uploaded, **face_kwargs)
            if body is ...
            else body
        ),
    }


def make_upload_event(
    event_id,
    received,
    name="a.jpg",
    bucket="b",
    size=1_000,
    content_type="image/jpeg",
    created=None,
):
    return {
        "event_id": event_id,
        "bucket": bucket,
        "name": name,
        "content_type": content_type,
        "size_bytes": size,
        "time_created": at(received if created is None else created),
        "received_at": at(received),
    }


def response(response_id, event_id, responded, faces=(), error=None):
    return {
        "response_id": response_id,
        "event_id": event_id,
        "responded_at": at(responded),
        "error_code": error,
        "face_annotations": faces,
    }


def image(uploaded, faces=(), path="gs://b/a.jpg", number=None):
    declared_count = len(faces) if number is None else number
    return {
        "file_path": path,
        "faces_number": declared_count,
        "upload_ts": START + uploaded,
        "faces_info": faces,
    }


def make_hit(
    uploaded=0, emotion="joy", confidence=0.9, likelihood=5, path="gs://b/a.jpg"
):
    upload_ts = None if uploaded is None else START + uploaded
    return dict(
        zip(
            HIT_SCHEMA.names,
            (confidence, emotion, likelihood, path, upload_ts),
            strict=True,
        )
    )


def pane(start, faces=(), emotion="joy", count=None, length=30):
    return {
        "window_start": at(start),
        "window_end": at(start + length),
        "emotion": emotion,
        "count": len(faces) if count is None else count,
        "faces": faces,
    }


def side(series_id, name, readings, first_pos=0):
    indexed_readings = enumerate(readings, first_pos)
    return [
        {"series_id": series_id, "side": name, "pos": pos, "reading": reading}
        for pos, reading in indexed_readings
    ]


def make_pgm_image(width, height, pixels):
    return f"P5\n{width} {height}\n255\n".encode() + bytes(pixels)


def frame(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_rows(folder, rows, schema):
    """Add a Parquet file to ``folder`` and return the directory path. The write is atomic as a stream may be reading."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    staging_path = folder / "_draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), staging_path
    )
    staging_path.rename(folder / f"part-{len(list(folder.iterdir())):04d}.parquet")
    return str(folder)
