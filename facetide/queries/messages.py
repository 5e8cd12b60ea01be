"""Queries that parse, quarantine, profile and deduplicate topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from facetide.operators.messages import (
    message_source,
    parse_messages,
    payload_bytes,
    compute_schema_drift,
)
from facetide.plans.emotion_windows import screen_messages
from facetide.queries import shared_sql as sql
from facetide.schemas import FACE_EVENT_SCHEMA, MESSAGE_SCHEMA
from facetide.sources.dataset import table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import read_table
from facetide.sources.topics import read_topic
from facetide.streaming.deliveries import start_deduplication
from facetide.streaming.job import Mode, StreamRun


def parse_face_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid message into a typed face event."""
    events = parse_messages(read_topic(spark, table_path(data_dir, "face_messages")))
    return events.select("message_id", message_source(), *FACE_EVENT_SCHEMA.names)


FACE_EVENTS_SQL = f"""
WITH {sql.MESSAGE_FACES_CTE}
SELECT message_id, map_extract(attributes, 'source')[1] AS source, {sql.FACE_FIELDS}, file_path, upload_ts FROM faces
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid messages to separate tables and return each invalid message's rejection reason."""
    scratch_dir = create_scratch_folder(spark, "screen")
    rejected = screen_messages(
        spark,
        table_path(data_dir, "face_messages"),
        f"{scratch_dir}/events",
        f"{scratch_dir}/quarantine",
    )
    return rejected.select(
        "message_id",
        "reason",
        "field",
        coalesce(payload_bytes(), lit(0)).alias("payload_bytes"),
    )


REJECTED_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE},
checked AS (
    SELECT *, string_split('{sql.FACE_FIELDS}, file_path, upload_ts', ', ') AS fields,
        list_filter(fields, lambda f: (doc ->> ('$.' || f)) IS NULL)[1] AS missing,
        fields[list_position([face_detection_confidence IS NULL, joy_likelihood IS NULL, surprise_likelihood IS NULL,
            anger_likelihood IS NULL, sorrow_likelihood IS NULL, file_path IS NULL,
            ({sql.HAS_VALID_UPLOAD_TS}) IS NOT TRUE], true)] AS bad,
        coalesce(octet_length(payload), 0) AS payload_bytes
    FROM typed)
SELECT message_id,
    CASE WHEN payload_bytes = 0 THEN 'empty' WHEN text IS NULL THEN 'bad_utf8' WHEN doc IS NULL THEN 'not_object'
        WHEN missing IS NOT NULL THEN 'missing_field' ELSE 'bad_value' END AS reason,
    CASE WHEN doc IS NOT NULL THEN coalesce(missing, bad) END AS field, payload_bytes
FROM checked WHERE bad IS NOT NULL
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types by day to detect producer schema drift."""
    return compute_schema_drift(
        read_topic(spark, table_path(data_dir, "face_messages"))
    )


PAYLOAD_FIELDS_SQL = f"""
WITH {sql.MESSAGES_CTE},
fields AS (
    SELECT message_id, publish_time, e.key AS field, arg_max(e.type, e.id) AS kind
    FROM (SELECT DISTINCT message_id, publish_time, doc FROM objects WHERE doc IS NOT NULL), json_each(doc) AS e
    GROUP BY ALL)
SELECT publish_time::DATE AS publish_day, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM fields GROUP BY ALL
"""


def drop_redeliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream into a new topic and return that topic's messages."""
    scratch_dir = create_scratch_folder(spark, "clean")
    run = StreamRun(f"{scratch_dir}/checkpoint", Mode.CATCH_UP)
    start_deduplication(
        spark, run, table_path(data_dir, "face_messages"), f"{scratch_dir}/topic"
    ).wait()
    deduplicated = read_table(spark, f"{scratch_dir}/topic", MESSAGE_SCHEMA)
    return deduplicated.select(
        "message_id",
        "publish_time",
        "ordering_key",
        payload_bytes().alias("payload_bytes"),
    )


DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, ordering_key,
    octet_length(payload) AS payload_bytes
FROM face_messages
"""
