"""Queries that ingest images and load JSON rows into the tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetide.operators.detection import FAILED, OK, run_detector, with_stored_faces
from facetide.operators.messages import decode_messages
from facetide.operators.pictures import BrightnessDetector, DigestDetector
from facetide.plans.emotion_windows import WindowOutputs
from facetide.plans.end_to_end import uploads_to_report
from facetide.plans.ingestion import IngestionOutputs, ingest_uploads
from facetide.plans.loading import load_requests
from facetide.queries import shared_sql as sql
from facetide.schemas import (
    IMAGE_TABLE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
)
from facetide.sources.dataset import load_repartitioned, table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import read_table
from facetide.sources.topics import read_topic
from facetide.streaming.ingestion import start_ingestion, start_uri_ingestion
from facetide.streaming.job import Mode, StreamRun
from facetide.streaming.replay import Archive, prepare_replay_source, replay
from facetide.streaming.windows import start_uploads_to_windows


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "upload_events"), table_path(
        data_dir, "detector_responses"
    )


def ingest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads, publish their faces, and return the new image table."""
    return ingest_uploads(
        spark,
        *_input_paths(data_dir),
        IngestionOutputs.under(create_scratch_folder(spark, "ingest")),
    )


INGESTED_IMAGES_SQL = f"WITH {sql.INGESTED_CTE} SELECT file_path, faces_number, upload_ts, faces_info FROM ingested"


def ingest_images_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads as a stream and return the faces published to the topic."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    outputs = IngestionOutputs.under(scratch_dir)
    uploads_path, responses_path = _input_paths(data_dir)
    replay_source = prepare_replay_source(
        spark,
        Archive(uploads_path, UPLOAD_EVENT_SCHEMA, "received_at"),
        f"{scratch_dir}/uploads",
    )
    start_ingestion(
        spark,
        StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP),
        replay_source,
        responses_path,
        outputs,
    ).wait()
    return decode_messages(read_topic(spark, outputs.topic))


PUBLISHED_FACES_SQL = f"WITH {sql.INGESTED_CTE} SELECT * EXCLUDE (publish_time), 'storage' AS source FROM published"


def ingest_uploads_by_uri_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads through a URI-based stub detector and return the ingested images and failed uploads."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    outputs = IngestionOutputs.under(scratch_dir)
    uploads_path = table_path(data_dir, "upload_events")
    start_uri_ingestion(
        spark, run, uploads_path, DigestDetector, f"{scratch_dir}/detections", outputs
    ).wait()
    images, failed_uploads = (
        read_table(spark, path, IMAGE_TABLE_SCHEMA).withColumn("status", lit(status))
        for path, status in (
            (outputs.image_table, OK),
            (outputs.failed_uploads, FAILED),
        )
    )
    return images.union(failed_uploads).select(
        "file_path", "upload_ts", "status", "faces_number", "faces_info"
    )


DIGEST_DETECTIONS_SQL = """
WITH hashed AS (
    SELECT 'gs://' || bucket || '/' || name AS file_path, epoch_us(received_at) / 1e6 AS upload_ts,
        list_transform(regexp_extract_all(sha256(file_path), '..'), lambda h: ('0x' || h)::BIGINT) AS b
    FROM upload_events)
SELECT file_path, upload_ts, CASE WHEN b[1] < 8 THEN 'failed' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN b[2] % 5 END AS faces_number,
    list_transform(range(faces_number), lambda i: struct_pack(
        face_detection_confidence := round_even((256 + b[5 * i + 3]) / 512 * 10000, 0) / 10000,
        joy_likelihood := b[5 * i + 4] % 6, surprise_likelihood := b[5 * i + 5] % 6,
        anger_likelihood := b[5 * i + 6] % 6, sorrow_likelihood := b[5 * i + 7] % 6)) AS faces_info
FROM hashed
"""


def uploads_to_emotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline in batch mode and return its detailed local-time report."""
    return uploads_to_report(
        spark,
        *_input_paths(data_dir),
        create_scratch_folder(spark, "system"),
        load="all",
    )


UPLOAD_REPORT_SQL = f"""
WITH {sql.INGESTED_HITS_CTE}
SELECT {sql.local_ctime("window_start")} AS window_start_local, {sql.local_ctime("window_end")} AS window_end_local,
    emotion, count(*) AS count,
    list(struct_pack(upload_time := {sql.local_time("ts_seconds")}, face_confidence := face_detection_confidence,
            emotion_likelihood := likelihood, file_path := file_path)
        ORDER BY ts_seconds, face_detection_confidence, likelihood, file_path) AS faces
FROM hits GROUP BY window_start, window_end, emotion ORDER BY window_start DESC
"""


def uploads_to_emotion_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline as two streams, so slow detections arrive late, and return the window counts."""
    scratch_dir = create_scratch_folder(spark, "system")
    uploads_path, responses_path = _input_paths(data_dir)
    replay(
        spark,
        scratch_dir,
        lambda run, input_dir: start_uploads_to_windows(
            spark, run, input_dir, responses_path, scratch_dir
        ),
        Archive(uploads_path, UPLOAD_EVENT_SCHEMA, "received_at"),
    )
    return read_table(
        spark, WindowOutputs.under(scratch_dir).window_table, WINDOW_TOTALS_SCHEMA
    )


UPLOAD_WINDOWS_SQL = f"""
WITH {sql.INGESTED_HITS_CTE}
SELECT window_start, window_end, emotion, count(*) AS count
FROM hits WHERE publish_time < window_end + INTERVAL 60 SECOND GROUP BY ALL
"""


def annotate_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stub detector on the binary content of every image."""
    detections = run_detector(
        load_repartitioned(spark, data_dir, "image_objects"),
        BrightnessDetector,
        keep=["object_id"],
    )
    return with_stored_faces(detections).select(
        "object_id", "status", "faces_number", "faces_info"
    )


BRIGHTNESS_ANNOTATIONS_SQL = """
WITH parts AS (
    SELECT object_id,
        regexp_extract(hex(content), '^50350A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A(.*)$', ['w', 'h', 'pixels']) AS p
    FROM image_objects),
pictures AS (
    SELECT object_id, list_transform(regexp_extract_all(p.pixels, '..'), lambda h: ('0x' || h)::BIGINT) AS pixels,
        len(pixels) > 0
            AND TRY_CAST(decode(unhex(p.w)) AS DOUBLE) * TRY_CAST(decode(unhex(p.h)) AS DOUBLE) = len(pixels) AS ok
    FROM parts),
peaks AS (
    SELECT object_id, ok, CASE WHEN ok THEN list_filter(
        list_transform([4, 5, 6, 7], lambda band: list_max(list_filter(pixels, lambda v: v // 32 = band))),
        lambda v: v IS NOT NULL) END AS peaks
    FROM pictures)
SELECT object_id, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status, len(peaks) AS faces_number,
    list_transform(peaks, lambda v: struct_pack(
        face_detection_confidence := round_even(v / 256 * 10000, 0) / 10000, joy_likelihood := v % 6,
        surprise_likelihood := (v + 1) % 6, anger_likelihood := (v + 2) % 6,
        sorrow_likelihood := (v + 3) % 6)) AS faces_info
FROM peaks
"""


def _load_insert_requests(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    requests_path = table_path(data_dir, "insert_requests")
    scratch_dir = create_scratch_folder(spark, "load")
    return load_requests(
        spark,
        requests_path,
        target,
        f"{scratch_dir}/{target}",
        f"{scratch_dir}/rejects",
    )


_FieldReaders = Mapping[str, Callable[[str, str], str]]


def _json_timestamp_sql(document: str, key: str) -> str:
    text = sql.json_string(document, key)
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S UTC')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S UTC') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def _build_validation_sql(
    target: str,
    column_readers: _FieldReaders,
    array_column: str,
    entry_readers: _FieldReaders,
) -> str:
    entry_is_valid = " AND ".join(
        f"((e ->> '$.{key}') IS NULL OR {read('e', key)} IS NOT NULL)"
        for key, read in entry_readers.items()
    )
    typed_entry = ", ".join(
        f"{key} := {read('e', key)}" for key, read in entry_readers.items()
    )
    return f"""
    WITH bodies AS MATERIALIZED (
        SELECT request_id, {sql.strict_json_object("body")} AS doc FROM insert_requests WHERE target_table = '{target}'),
    typed AS (
        SELECT request_id, {", ".join(f'{read("doc", key)} AS "{key}"' for key, read in column_readers.items())},
            json_extract(doc, '$.{array_column}[*]') AS entries, coalesce(json_type(doc, '$.{array_column}'), 'NULL') AS kind
        FROM bodies),
    judged AS (
        SELECT *, coalesce({" AND ".join(f'"{key}" IS NOT NULL' for key in column_readers)} AND kind IN ('NULL', 'ARRAY')
            AND len(list_filter(entries, lambda e: json_type(e) = 'OBJECT' AND {entry_is_valid}))
                = len(entries), false) AS accepted
        FROM typed)
    SELECT request_id, accepted, {", ".join(f'CASE WHEN accepted THEN "{key}" END AS "{key}"' for key in column_readers)},
        CASE WHEN accepted THEN list_transform(entries, lambda e: struct_pack({typed_entry})) END AS {array_column}
    FROM judged
    """


def load_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON insert requests for the image table and return the validation result for each."""
    return _load_insert_requests(spark, data_dir, "images")


IMAGE_VALIDATION_SQL = _build_validation_sql(
    "images",
    {
        "file_path": sql.json_string,
        "faces_number": sql.json_integer,
        "upload_ts": sql.json_number,
    },
    "faces_info",
    {
        "face_detection_confidence": sql.json_number,
        "joy_likelihood": sql.json_integer,
        "surprise_likelihood": sql.json_integer,
        "anger_likelihood": sql.json_integer,
        "sorrow_likelihood": sql.json_integer,
    },
)


def load_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON insert requests for the window table and return the validation result for each."""
    return _load_insert_requests(spark, data_dir, "windows")


WINDOW_VALIDATION_SQL = _build_validation_sql(
    "windows",
    {
        "window_start": _json_timestamp_sql,
        "window_end": _json_timestamp_sql,
        "emotion": sql.json_string,
        "count": sql.json_integer,
    },
    "faces",
    {
        "face_detection_confidence": sql.json_number,
        "emotion": sql.json_string,
        "likelihood": sql.json_integer,
        "file_path": sql.json_string,
        "ts_seconds": sql.json_integer,
    },
)
