"""Test conversion between Kafka records and messages. No broker is required."""

from facetide.schemas import MESSAGE_SCHEMA
from facetide.streaming.kafka import from_kafka_records, to_kafka_records
from tests.made_up import at, frame, make_message, payload
from tests.support import assert_same_rows

RECORD_CONTENT_SCHEMA = (
    "key:binary,value:binary,headers:array<struct<key:string,value:binary>>"
)


def test_from_kafka_records_derives_message_id_from_partition_and_offset(spark):
    records = [
        (b"b", payload(), [("source", b"stale"), ("source", b"storage")], 0, 7, at(0)),
        (None, None, None, 1, 7, at(1)),
    ]
    schema = f"{RECORD_CONTENT_SCHEMA},partition:int,offset:long,timestamp:timestamp"
    messages_df = from_kafka_records(spark.createDataFrame(records, schema))
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert_same_rows(
        messages_df, [make_message(7, 0), make_message(2**47 + 7, 1, None, None, None)]
    )


def test_converts_messages_to_kafka_records(spark):
    records_df = to_kafka_records(
        frame(
            spark,
            [make_message(1, 0), make_message(2, 1, None, None, None)],
            MESSAGE_SCHEMA,
        )
    )
    assert records_df.schema.simpleString() == f"struct<{RECORD_CONTENT_SCHEMA}>"
    assert_same_rows(
        records_df, [(b"b", payload(), [("source", b"storage")]), (None, None, None)]
    )
