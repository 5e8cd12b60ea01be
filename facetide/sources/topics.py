"""Topics: append-only tables of messages, each a JSON payload with its attributes and publish time."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from facetide.schemas import MESSAGE_SCHEMA
from facetide.sources.tables import append_rows, read_table, repartition_small_scan


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in a topic."""
    return repartition_small_scan(read_table(spark, topic, MESSAGE_SCHEMA), topic)


def publish(messages: DataFrame, topic: str, load: str | None = None) -> DataFrame:
    """Append messages to a topic and return them as published.

    Each message is assigned an ID, and a missing ``publish_time`` column defaults to the current time. Identical
    messages get distinct IDs: a row ID that is unique within the load, XORed with a random 64-bit per-load mask.
    """
    if "publish_time" not in messages.columns:
        messages = messages.withColumn("publish_time", current_timestamp())
    message_id = monotonically_increasing_id().bitwiseXOR(xxhash64(lit(uuid4().hex)))
    return append_rows(
        messages.withColumn("message_id", message_id), topic, MESSAGE_SCHEMA, load
    )
