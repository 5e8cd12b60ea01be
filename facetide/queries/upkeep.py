"""Audits, repairs and maintenance of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetide.operators.audits import audit_images, audit_panes
from facetide.operators.messages import decode_messages
from facetide.operators.repairs import reconcile_face_counts
from facetide.operators.versions import build_version_history
from facetide.plans import maintenance, repair
from facetide.queries import shared_sql as sql
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.topics import read_topic


def _table_paths(data_dir: str, *table_names: str) -> list[str]:
    return [table_path(data_dir, name) for name in table_names]


def audit_image_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored images that violate an ingestion rule."""
    return audit_images(load(spark, data_dir, "stored_images"))


IMAGE_VIOLATIONS_SQL = f"""
WITH {sql.IMAGE_FACES_CTE}, {sql.EMOTION_RATINGS_CTE},
breaches AS (
    (SELECT file_path, upload_ts, 'repeated' AS rule FROM stored_images
        QUALIFY count(*) OVER (PARTITION BY file_path, upload_ts) > 1)
    UNION ALL SELECT file_path, upload_ts, 'wrong_count' FROM stored_images WHERE faces_number <> len(faces_info)
    UNION ALL SELECT file_path, upload_ts, 'bad_time' FROM stored_images WHERE NOT ({sql.HAS_VALID_UPLOAD_TS})
    UNION ALL SELECT file_path, upload_ts, rule FROM (
        SELECT DISTINCT image, file_path, upload_ts, unnest([
            CASE WHEN face_detection_confidence IS NULL OR likelihood IS NULL THEN 'null_field' END,
            CASE WHEN face_detection_confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence' END,
            CASE WHEN likelihood NOT BETWEEN 0 AND 5 THEN 'bad_likelihood' END]) AS rule
        FROM rated))
SELECT *, count(*) AS bad_rows FROM breaches WHERE rule IS NOT NULL GROUP BY ALL
"""


def audit_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored panes that violate an invariant of the window job."""
    return audit_panes(load(spark, data_dir, "stored_panes"))


PANE_VIOLATIONS_SQL = f"""
WITH {sql.PANES_CTE},
breaches AS (
    SELECT window_start, window_end, emotion, unnest(list_distinct(
        [CASE WHEN epoch_us(window_start) % 30000000 <> 0 OR window_end <> window_start + INTERVAL 30 SECOND
            THEN 'bad_window' END,
        CASE WHEN count <> len(faces) THEN 'wrong_count' END,
        CASE WHEN len(faces) = 0 THEN 'empty' END]
        || flatten(list_transform(faces, lambda f: [
            CASE WHEN f.face_detection_confidence IS NULL OR f.emotion IS NULL OR f.likelihood IS NULL
                OR f.file_path IS NULL OR f.ts_seconds IS NULL THEN 'null_field' END,
            CASE WHEN f.ts_seconds::HUGEINT * 1000000 NOT BETWEEN epoch_us(window_start) AND epoch_us(window_end) - 1
                THEN 'outside_window' END,
            CASE WHEN f.emotion <> emotion THEN 'other_emotion' END,
            CASE WHEN isnan(f.face_detection_confidence) OR f.face_detection_confidence < 0.7 OR f.likelihood < 3
                THEN 'below_threshold' END])))) AS rule
    FROM panes)
SELECT *, count(*) AS bad_panes FROM breaches WHERE rule IS NOT NULL GROUP BY ALL
"""


def reconcile_images_with_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images whose face counts differ between the image table and the topic."""
    return reconcile_face_counts(
        load(spark, data_dir, "stored_images"),
        read_topic(spark, table_path(data_dir, "face_messages")),
    )


FACE_COUNT_MISMATCHES_SQL = f"""
WITH {sql.MESSAGE_FACES_CTE},
stored AS (
    SELECT file_path, upload_ts, max(len(faces_info)) AS table_faces
    FROM stored_images WHERE {sql.HAS_VALID_UPLOAD_TS} GROUP BY ALL),
sent AS (SELECT file_path, upload_ts, count(DISTINCT message_id) AS n FROM faces GROUP BY ALL)
SELECT file_path, upload_ts, table_faces, coalesce(n, 0) AS messages,
    CASE WHEN table_faces IS NULL THEN 'no_row' WHEN n > table_faces THEN 'extra_messages'
        ELSE 'missing_messages' END AS status
FROM stored FULL JOIN sent USING (file_path, upload_ts) WHERE table_faces IS DISTINCT FROM coalesce(n, 0)
"""


def republish_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored faces missing from the topic and return the decoded messages."""
    input_paths = _table_paths(data_dir, "stored_images", "face_messages")
    return decode_messages(
        repair.republish_faces(
            spark, *input_paths, create_scratch_folder(spark, "topic")
        )
    ).drop("source")


UNPUBLISHED_FACES_SQL = f"""
WITH {sql.MESSAGE_FACES_CTE}
SELECT * FROM (
    SELECT unnest(faces_info, recursive := true), file_path, upload_ts FROM (SELECT DISTINCT * FROM stored_images))
WHERE {sql.IS_VALID_FACE}
EXCEPT ALL SELECT * EXCLUDE (message_id)
FROM (SELECT DISTINCT message_id, {sql.FACE_FIELDS}, file_path, upload_ts FROM faces)
"""


def recover_images_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing image rows from their messages and store them."""
    input_paths = _table_paths(data_dir, "stored_images", "face_messages")
    return repair.recover_images(
        spark, *input_paths, create_scratch_folder(spark, "images")
    )


MISSING_IMAGES_SQL = f"""
WITH {sql.MESSAGE_FACES_CTE}
SELECT file_path, count(*) AS faces_number, upload_ts,
    list(struct_pack({sql.FACE_FIELDS}) ORDER BY {sql.FACE_FIELDS}) AS faces_info
FROM (SELECT DISTINCT message_id, {sql.FACE_FIELDS}, file_path, upload_ts FROM faces)
ANTI JOIN stored_images USING (file_path, upload_ts) GROUP BY ALL
"""


def uploads_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploads with no successful detector response."""
    input_paths = _table_paths(data_dir, "upload_events", "detector_responses")
    retries_df = repair.list_retries(
        spark, *input_paths, create_scratch_folder(spark, "retry")
    )
    first_received = col("received_at").alias("first_received")
    return retries_df.select(
        "event_id",
        "file_path",
        first_received,
        "deliveries",
        "attempts",
        "last_error_code",
    )


UNDETECTED_UPLOADS_SQL = f"""
WITH {sql.UPLOADS_CTE},
attempted AS (
    SELECT event_id, count(*) AS n, first(error_code ORDER BY responded_at DESC, response_id DESC) AS last_error_code
    FROM responses GROUP BY ALL)
SELECT event_id, arg_min('gs://' || bucket || '/' || name, received_at) AS file_path,
    min(received_at) AS first_received,
    count(DISTINCT received_at) AS deliveries, coalesce(n, 0) AS attempts, last_error_code
FROM uploads LEFT JOIN attempted USING (event_id)
WHERE event_id NOT IN (SELECT event_id FROM responses WHERE error_code IS NULL) GROUP BY ALL
"""


def compact_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the window table by merging panes into one row per window and emotion."""
    window_table_path = table_path(data_dir, "stored_panes")
    return maintenance.compact_window_table(
        spark, window_table_path, create_scratch_folder(spark, "compact")
    )


MERGED_PANES_SQL = f"""
WITH {sql.PANES_CTE},
merged AS (
    SELECT window_start, window_end, emotion, count(*) AS panes, sum(count)::BIGINT AS count FROM panes GROUP BY ALL),
listed AS (
    SELECT window_start, window_end, emotion,
        list(f ORDER BY f IS NOT NULL, f.face_detection_confidence NULLS FIRST, f.emotion NULLS FIRST,
            f.likelihood NULLS FIRST, f.file_path NULLS FIRST, f.ts_seconds NULLS FIRST) AS entries
    FROM (SELECT window_start, window_end, emotion, unnest(faces) AS f FROM panes) GROUP BY ALL)
SELECT merged.*, coalesce(entries, []) AS faces FROM merged LEFT JOIN listed USING (window_start, window_end, emotion)
"""


def backfill_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window table after recomputing the days covered by the image table."""
    input_paths = _table_paths(data_dir, "stored_images", "stored_panes")
    return maintenance.backfill_windows(
        spark, *input_paths, create_scratch_folder(spark, "backfill")
    ).drop("faces")


BACKFILLED_WINDOWS_SQL = f"""
WITH {sql.IMAGE_HITS_CTE}, {sql.PANES_CTE}
SELECT window_start, window_end, emotion, count(*) AS count, 'rebuilt' AS origin FROM hits GROUP BY ALL
UNION ALL
SELECT window_start, window_end, emotion, count, 'kept' FROM panes
WHERE window_start::DATE - DATE '1970-01-01' NOT IN (
    SELECT floor(floor(upload_ts) / 86400) FROM stored_images WHERE {sql.HAS_VALID_UPLOAD_TS})
"""


def upsert_latest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new uploads and return the latest image per path with its change type."""
    input_paths = _table_paths(
        data_dir, "stored_images", "upload_events", "detector_responses"
    )
    latest_df = maintenance.upsert_images(
        spark, *input_paths, create_scratch_folder(spark, "current")
    )
    return latest_df.select("file_path", "upload_ts", "faces_number", "change")


CURRENT_IMAGES_SQL = f"""
WITH {sql.INGESTED_CTE},
candidates AS (
    SELECT file_path, upload_ts, faces_number, false AS is_new FROM stored_images WHERE {sql.HAS_VALID_UPLOAD_TS}
    UNION ALL SELECT file_path, upload_ts, faces_number, true FROM ingested)
SELECT file_path, upload_ts, faces_number,
    CASE WHEN bool_and(is_new) OVER (PARTITION BY file_path) THEN 'inserted' WHEN is_new THEN 'updated'
        ELSE 'kept' END AS change
FROM candidates
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY upload_ts DESC, is_new, faces_number DESC) = 1
"""


def export_images_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the image table as JSON Lines partitioned by day and return the manifest."""
    return maintenance.export_images(
        spark,
        table_path(data_dir, "stored_images"),
        create_scratch_folder(spark, "export"),
    )


EXPORT_MANIFEST_SQL = f"""
SELECT CASE WHEN {sql.HAS_VALID_UPLOAD_TS} THEN strftime(make_timestamp(floor(upload_ts)::BIGINT * 1000000), '%Y-%m-%d')
        ELSE 'unknown' END AS upload_day,
    count(*) AS images, count(DISTINCT file_path) AS paths, sum(len(faces_info))::BIGINT AS faces,
    count(*) FILTER (len(faces_info) = 0) AS images_without_faces
FROM stored_images GROUP BY ALL
"""


def image_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's uploads as numbered versions."""
    return build_version_history(load(spark, data_dir, "stored_images"))


IMAGE_VERSIONS_SQL = f"""
SELECT file_path, row_number() OVER history AS version, upload_ts, lead(upload_ts) OVER history AS replaced_ts,
    faces_number, faces_number - lag(faces_number) OVER history AS faces_change
FROM (SELECT file_path, upload_ts, max(faces_number) AS faces_number
    FROM stored_images WHERE {sql.HAS_VALID_UPLOAD_TS} GROUP BY ALL)
WINDOW history AS (PARTITION BY file_path ORDER BY upload_ts)
"""
