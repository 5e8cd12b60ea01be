"""Import and export jobs between Kafka topics and topic folders. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    map_entries,
    map_from_entries,
    reverse,
    shiftleft,
    transform_values,
)

from facetide.schemas import MESSAGE_SCHEMA
from facetide.streaming.job import StreamJob, StreamRun

# A message ID packs the Kafka partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 47


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Headers become attributes, keeping the last value for duplicate keys."""
    headers = reverse("headers")
    unique_headers = F.filter(
        headers,
        lambda header, i: array_position(headers["key"], header["key"]) == i + 1,
    )
    attributes = transform_values(
        map_from_entries(unique_headers), lambda _, value: value.cast("string")
    )
    return records_df.select(
        (shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        col("key").cast("string").alias("ordering_key"),
        attributes.alias("attributes"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka assigns new offsets and timestamps."""
    headers = map_entries(
        transform_values("attributes", lambda _, value: value.cast("binary"))
    )
    key = col("ordering_key").cast("binary")
    return messages_df.select(
        key.alias("key"), col("payload").alias("value"), headers.alias("headers")
    )


def start_kafka_import(
    spark: SparkSession, run: StreamRun, servers: str, kafka_topic: str, topic: str
) -> StreamJob:
    """Copy each record of a Kafka topic exactly once into a topic folder for downstream jobs to consume."""
    options = {
        "subscribe": kafka_topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    records_df = spark.readStream.option("kafka.bootstrap.servers", servers).load(
        format="kafka", **options
    )
    return StreamJob(spark, run).append(
        "kafka-import", from_kafka_records(records_df), topic, MESSAGE_SCHEMA
    )


def start_kafka_export(
    spark: SparkSession, run: StreamRun, topic: str, servers: str, kafka_topic: str
) -> StreamJob:
    """Publish a topic folder's messages to Kafka. Delivery is at-least-once, so a failure may cause duplicates."""

    def publish_batch(batch_df: DataFrame, _: str) -> None:
        batch_df.write.option("kafka.bootstrap.servers", servers).save(
            format="kafka", topic=kafka_topic
        )

    job = StreamJob(spark, run)
    return job.start(
        "kafka-export",
        to_kafka_records(job.source(topic, MESSAGE_SCHEMA)),
        publish_batch,
    )
