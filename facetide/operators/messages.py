"""Encoding, decoding and validation of face events as topic messages."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    map_entries,
    octet_length,
    raise_error,
    struct,
    to_json,
    transform_values,
    when,
)

from facetide.functions import strict_json
from facetide.functions.faces import bucket_of
from facetide.functions.times import date_at, is_plausible_epoch
from facetide.operators.validation import JsonValidator, accepted
from facetide.schemas import FACE_EVENT_SCHEMA

# Value of the "source" attribute on messages about stored uploads.
STORAGE_SOURCE = "storage"


def _payload_text() -> Column:
    """Cast the payload to a string without checking that it is valid UTF-8."""
    return col("payload").cast("string")


@lru_cache(maxsize=1)
def _get_payload_validator(application_id: str) -> JsonValidator:
    """Return the validator, cached per application because its expressions are bound to that application's JVM."""
    return JsonValidator(FACE_EVENT_SCHEMA, {"upload_ts": is_plausible_epoch})


def message_source() -> Column:
    """Return the message's ``source`` attribute, or null if it is missing."""
    return col("attributes")["source"].alias("source")


def payload_bytes() -> Column:
    """Return the payload size in bytes, or null for a null payload."""
    return octet_length("payload").cast("long")


def encode_messages(events: DataFrame, source: str = STORAGE_SOURCE) -> DataFrame:
    """Encode face events as messages with a UTF-8 JSON payload, keyed by bucket. Other columns are preserved."""
    payload = to_json(struct(*FACE_EVENT_SCHEMA.names), {"ignoreNullFields": "false"})
    message_columns = {
        "ordering_key": bucket_of(col("file_path")),
        "attributes": create_map(lit("source"), lit(source)),
        "payload": payload.cast("binary"),
    }
    return events.withColumns(message_columns).drop(*FACE_EVENT_SCHEMA.names)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the output of ``encode_messages`` losslessly, including nulls and NaN, without validation."""
    event = from_json(_payload_text(), FACE_EVENT_SCHEMA)
    return messages.select(inline(array(event)), message_source())


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the seven face event fields to each message, or the ``reason`` and ``field`` of its validation error.

    Reasons are checked in this order: ``empty``, ``bad_utf8``, ``not_object``, ``missing_field``, ``bad_value``.
    """
    validator = _get_payload_validator(messages.sparkSession.sparkContext.applicationId)
    validated = validator.judge(messages, _payload_text())
    parse_failure_reason = (
        when(coalesce(payload_bytes(), lit(0)) == 0, "empty")
        .when(~is_valid_utf8(_payload_text()), "bad_utf8")
        .otherwise("not_object")
    )
    reason = col("reason")
    return validated.withColumn(
        "reason", when(reason == "not_object", parse_failure_reason).otherwise(reason)
    )


def clear_raw_fields_if_valid(validated: DataFrame) -> DataFrame:
    """Null out the raw columns of valid messages, so the rows are cheap to persist between two writes."""
    raw_columns = ("ordering_key", "attributes", "payload")
    return validated.withColumns(
        {name: when(col("reason").isNotNull(), col(name)) for name in raw_columns}
    )


def parse_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid messages with their face event fields. If ``strict``, an invalid message fails the job."""
    validated = validate_messages(messages)
    if not strict:
        return accepted(validated)
    error_message = concat_ws(
        " ", lit("invalid message"), "message_id", "reason", "field"
    )
    valid_messages = validated.filter(
        when(col("reason").isNull(), True).otherwise(raise_error(error_message))
    )
    return valid_messages.drop("reason", "field")


def deduplicate_face_events(messages: DataFrame) -> DataFrame:
    """Return one face event per valid message, dropping redeliveries. Identical events with different IDs are kept."""
    return (
        parse_messages(messages)
        .select("message_id", *FACE_EVENT_SCHEMA.names)
        .distinct()
        .drop("message_id")
    )


def compute_schema_drift(messages: DataFrame) -> DataFrame:
    """Count distinct messages per UTC day, top-level payload key and JSON type.

    Payloads that pass ``is_plain`` match the declared schema, so only the others are parsed and have their field
    layout shuffled.
    """
    parsed = messages.withColumn(
        "is_plain", strict_json.is_plain(_payload_text(), FACE_EVENT_SCHEMA)
    )
    for step in strict_json.parsing_steps(
        _payload_text(), ~col("is_plain"), "map<string,variant>"
    ):
        parsed = parsed.select("*", step)
    layout = map_entries(
        transform_values("_document", lambda _, node: strict_json.json_type(node))
    )
    layout_counts = (
        parsed.select("message_id", "publish_time", "is_plain", layout.alias("layout"))
        .distinct()
        .groupBy(
            date_at(col("publish_time")).alias("publish_day"), "is_plain", "layout"
        )
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first"),
            F.max("publish_time").alias("last"),
        )
    )
    fields = when(
        col("is_plain"), strict_json.plain_layout(FACE_EVENT_SCHEMA)
    ).otherwise(col("layout"))
    return (
        layout_counts.select("*", inline(fields).alias("field", "json_type"))
        .groupBy("publish_day", "field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
