"""Recovery jobs for partial failures. Each is idempotent when its output is written back to the table it repairs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, map_concat, map_filter
from pyspark.sql.types import IntegerType, LongType, StringType

from facetide.operators.hooks import map_rows
from facetide.operators.messages import encode_messages, parse_messages
from facetide.operators.repairs import (
    find_undetected_uploads,
    find_unpublished_faces,
    rebuild_missing_images,
)
from facetide.operators.windows import pane_aggregates
from facetide.plans.emotion_windows import late_hits_table_path
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    FACE_EVENT_SCHEMA,
    HIT_TABLE_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
    optional,
    struct_type,
    required,
)
from facetide.sources import files
from facetide.sources.tables import append_rows, list_loads, get_load_path, read_table
from facetide.sources.topics import publish, read_topic

# Attribute of a replayed message that holds the ID of the original, quarantined message.
REPLAY_OF = "replay_of"

# Upload event columns, so that ingestion can read the list directly, followed by the delivery and attempt history.
RETRY_LIST_SCHEMA = struct_type(
    *UPLOAD_EVENT_SCHEMA,
    required("file_path", StringType()),
    required("deliveries", LongType()),
    required("attempts", LongType()),
    optional("last_error_code", IntegerType()),
)


def list_retries(
    spark: SparkSession, uploads: str, responses: str, retry_list: str
) -> DataFrame:
    """Append uploads with no successful detection to a retry list that ingestion can read, and return them."""
    events = read_table(spark, uploads, UPLOAD_EVENT_SCHEMA)
    detector_responses = read_table(spark, responses, DETECTOR_RESPONSE_SCHEMA)
    return append_rows(
        find_undetected_uploads(events, detector_responses),
        retry_list,
        RETRY_LIST_SCHEMA,
    )


def republish_faces(
    spark: SparkSession, image_table: str, topic: str, output: str | None = None
) -> DataFrame:
    """Publish stored faces that have no message to ``output`` (default: ``topic``). Returns the messages."""
    unpublished_faces = find_unpublished_faces(
        read_table(spark, image_table, IMAGE_TABLE_SCHEMA), read_topic(spark, topic)
    )
    return publish(encode_messages(unpublished_faces), output or topic)


def recover_images(
    spark: SparkSession, image_table: str, topic: str, output: str | None = None
) -> DataFrame:
    """Rebuild missing images from the topic, append them to ``output`` (default: ``image_table``) and return them."""
    recovered_images = rebuild_missing_images(
        read_table(spark, image_table, IMAGE_TABLE_SCHEMA), read_topic(spark, topic)
    )
    return append_rows(recovered_images, output or image_table, IMAGE_TABLE_SCHEMA)


def merge_stragglers(spark: SparkSession, window_table: str) -> DataFrame:
    """Append late hits, which reached the window stream after their window closed, and return the window table.

    Each load of late hits adds rows for its windows, which ``compact`` can merge with the existing ones. A load is
    appended exactly once, even if this job is interrupted or runs alongside the stream, and is skipped on later runs.
    """
    late_hits_table = late_hits_table_path(window_table)
    existing_loads = set(list_loads(spark, window_table))
    for load in list_loads(spark, late_hits_table):
        if (target_load := f"stragglers-{load}") not in existing_loads:
            hits = read_table(
                spark, get_load_path(late_hits_table, load), HIT_TABLE_SCHEMA
            )
            append_rows(
                hits.groupBy(*WINDOW_KEY).agg(*pane_aggregates()),
                window_table,
                WINDOW_TABLE_SCHEMA,
                target_load,
            )
    return read_table(spark, window_table, WINDOW_TABLE_SCHEMA)


def replay_quarantine(
    spark: SparkSession,
    mend: Callable[[bytes], bytes | None],
    quarantine: str,
    topic: str,
) -> DataFrame:
    """Repair quarantined payloads with ``mend`` and republish those that become valid, once per message ID.

    ``mend`` returns None for a payload it cannot repair. Each new message stores the original ID in its ``replay_of``
    attribute so that later runs skip it. The quarantine table is not modified. Returns each quarantined ID with its
    ``status`` and its published face, if any.
    """

    def read_replayed_messages() -> DataFrame:
        original_id = col("attributes")[REPLAY_OF].try_cast("long")
        return (
            read_topic(spark, topic)
            .filter(original_id.isNotNull())
            .withColumn("message_id", original_id)
        )

    files.make_folder(spark, topic)
    quarantined = read_table(spark, quarantine, QUARANTINED_MESSAGE_SCHEMA)
    deduplicated = quarantined.filter(col("payload").isNotNull()).dropDuplicates(
        ["message_id"]
    )
    pending = deduplicated.join(read_replayed_messages(), "message_id", "left_anti")
    keep_columns = ["message_id", "ordering_key", "attributes"]
    repaired = parse_messages(
        map_rows(
            pending,
            lambda payload: (mend(payload),),
            ["payload"],
            "payload binary",
            keep_columns,
        )
    )
    replay_attribute = create_map(lit(REPLAY_OF), col("message_id").cast("string"))
    other_attributes = map_filter("attributes", lambda key, _: key != REPLAY_OF)
    publish(
        repaired.withColumn(
            "attributes",
            coalesce(map_concat(other_attributes, replay_attribute), replay_attribute),
        ),
        topic,
    )

    faces = parse_messages(read_replayed_messages()).select(
        "message_id", lit("republished").alias("status"), *FACE_EVENT_SCHEMA.names
    )
    return (
        quarantined.select("message_id")
        .distinct()
        .join(faces, "message_id", "left")
        .fillna({"status": "refused"})
    )
