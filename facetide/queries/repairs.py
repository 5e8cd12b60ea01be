"""Queries that replay quarantined messages with a repair rule and erase object data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetide.functions.faces import object_uri
from facetide.functions.json_text import Number, read_json, write_json
from facetide.operators.messages import validate_messages
from facetide.operators.validation import refused
from facetide.plans.erasure import erase_objects
from facetide.plans.repair import replay_quarantine
from facetide.queries import shared_sql as sql
from facetide.schemas import LIKELIHOOD_COLUMNS, QUARANTINED_MESSAGE_SCHEMA
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import append_rows
from facetide.sources.topics import read_topic


def mend_common_slips(payload: bytes) -> bytes | None:
    """Repair a face payload that is wrapped in an array, has likelihoods like ``3.0``, or a millisecond timestamp."""
    try:
        document = read_json(payload.decode())
        match document:
            case [dict() as face] | (dict() as face):
                for name in LIKELIHOOD_COLUMNS:
                    if isinstance(face.get(name), Number):
                        face[name] = Number(face[name].removesuffix(".0"))
                if (
                    isinstance(upload_ts := face.get("upload_ts"), Number)
                    and 1e12 <= float(upload_ts) < 1e13
                ):
                    face["upload_ts"] = Number(Decimal(upload_ts).scaleb(-3))
                return write_json(face).encode()
    except (ValueError, RecursionError):
        pass
    return None


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages, repair common errors, and return the replay outcome for each."""
    quarantine_path = create_scratch_folder(spark, "quarantine")
    topic_path = create_scratch_folder(spark, "topic")
    validated = validate_messages(
        read_topic(spark, table_path(data_dir, "face_messages"))
    )
    append_rows(refused(validated), quarantine_path, QUARANTINED_MESSAGE_SCHEMA)
    return replay_quarantine(spark, mend_common_slips, quarantine_path, topic_path)


def erase_object_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase data for objects overwritten by new uploads and return before and after counts per store and day."""
    object_paths = load(spark, data_dir, "upload_events").select(
        object_uri(col("bucket"), col("name")).alias("file_path")
    )
    store_paths = (
        table_path(data_dir, name)
        for name in ("stored_images", "stored_panes", "face_messages")
    )
    return erase_objects(
        object_paths, *store_paths, create_scratch_folder(spark, "erased")
    ).days


ERASURE_COUNTS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.PANES_CTE},
listed AS (SELECT DISTINCT 'gs://' || bucket || '/' || name AS file_path FROM upload_events),
counted_panes AS (
    SELECT *, (SELECT count(*) FROM unnest(faces) AS entries(face) WHERE face.file_path IN (FROM listed)) AS erased
    FROM panes),
outcomes AS (
    SELECT 'images' AS store,
        CASE WHEN {sql.HAS_VALID_UPLOAD_TS} THEN make_timestamp(floor(upload_ts)::BIGINT * 1000000)::DATE END AS day,
        file_path NOT IN (FROM listed) AS stays, len(faces_info) AS faces, 0 AS erased
    FROM stored_images
    UNION ALL SELECT 'panes', window_start::DATE, erased = 0 OR erased < len(faces), count, erased FROM counted_panes
    UNION ALL SELECT 'messages', publish_time::DATE, (file_path IN (FROM listed)) IS NOT TRUE, 1, 0 FROM typed)
SELECT store, day, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after, sum(faces)::BIGINT AS faces_before,
    coalesce(sum(faces - erased) FILTER (stays), 0)::BIGINT AS faces_after
FROM outcomes GROUP BY ALL
"""
