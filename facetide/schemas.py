"""Explicit schemas for every record that is read or written. Schema inference is never used.

Non-nullable fields are *required*. Spark does not enforce nullability, so the table writers validate it.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EMOTIONS = ("joy", "surprise", "anger", "sorrow")
CONFIDENCE_COLUMN = "face_detection_confidence"
LIKELIHOOD_COLUMN_BY_EMOTION = {
    emotion: f"{emotion}_likelihood" for emotion in EMOTIONS
}
LIKELIHOOD_COLUMNS = tuple(LIKELIHOOD_COLUMN_BY_EMOTION.values())

# The standard names of the likelihood codes 0 to 5.
LIKELIHOOD_NAMES = (
    "UNKNOWN",
    "VERY_UNLIKELY",
    "UNLIKELY",
    "POSSIBLE",
    "LIKELY",
    "VERY_LIKELY",
)

# Likelihood codes excluding 0 (UNKNOWN), which means the detector returned no rating.
GRADES = (1, 2, 3, 4, 5)


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def struct_type(*fields: StructField) -> StructType:
    return StructType(list(fields))


_LIKELIHOOD_FIELDS = [optional(name, LongType()) for name in LIKELIHOOD_COLUMNS]

# A face as returned by the detector, with an unrounded 32-bit confidence score.
ANNOTATION_SCHEMA = struct_type(
    optional("detection_confidence", FloatType()), *_LIKELIHOOD_FIELDS
)

# A face as stored in the image table.
FACE_SCHEMA = struct_type(
    optional(CONFIDENCE_COLUMN, DoubleType()), *_LIKELIHOOD_FIELDS
)

# Message payload: one face plus the path and upload time of its source image.
FACE_EVENT_SCHEMA = struct_type(
    *(required(field.name, field.dataType) for field in FACE_SCHEMA),
    required("file_path", StringType()),
    required("upload_ts", DoubleType()),
)

# A hit is one high-confidence face showing one emotion.
HIT_SCHEMA = struct_type(
    optional(CONFIDENCE_COLUMN, DoubleType()),
    optional("emotion", StringType()),
    optional("likelihood", LongType()),
    optional("file_path", StringType()),
    optional("ts_seconds", LongType()),
)

IMAGE_TABLE_SCHEMA = struct_type(
    required("file_path", StringType()),
    required("faces_number", LongType()),
    required("upload_ts", DoubleType()),
    optional("faces_info", ArrayType(FACE_SCHEMA)),
)

WINDOW_KEY = ("window_start", "window_end", "emotion")

WINDOW_TOTALS_SCHEMA = struct_type(
    required("window_start", TimestampType()),
    required("window_end", TimestampType()),
    required("emotion", StringType()),
    required("count", LongType()),
)

# One row per pane. A (window, emotion) key may have several panes; sum their counts to get its total.
WINDOW_TABLE_SCHEMA = struct_type(
    *WINDOW_TOTALS_SCHEMA, optional("faces", ArrayType(HIT_SCHEMA))
)

# The window table as written by the pane job. Reading it with WINDOW_TABLE_SCHEMA omits the two extra columns.
PANE_TABLE_SCHEMA = struct_type(
    *WINDOW_TABLE_SCHEMA,
    required("pane_index", IntegerType()),
    required("timing", StringType()),
)

# One row per hit, for windows with too many faces to fit in a single row.
HIT_TABLE_SCHEMA = struct_type(
    *(WINDOW_TOTALS_SCHEMA[name] for name in WINDOW_KEY),
    required("message_id", LongType()),
    *(
        required(field.name, field.dataType)
        for field in HIT_SCHEMA
        if field.name != "emotion"
    ),
)

MESSAGE_SCHEMA = struct_type(
    required("message_id", LongType()),
    required("publish_time", TimestampType()),
    optional("ordering_key", StringType()),
    optional("attributes", MapType(StringType(), StringType())),
    optional("payload", BinaryType()),
)

QUARANTINED_MESSAGE_SCHEMA = struct_type(
    *MESSAGE_SCHEMA, required("reason", StringType()), optional("field", StringType())
)

PARSED_MESSAGE_SCHEMA = struct_type(
    required("message_id", LongType()),
    optional("source", StringType()),
    *FACE_EVENT_SCHEMA,
)

UPLOAD_EVENT_SCHEMA = struct_type(
    required("event_id", LongType()),
    required("bucket", StringType()),
    required("name", StringType()),
    optional("content_type", StringType()),
    optional("size_bytes", LongType()),
    required("time_created", TimestampType()),
    required("received_at", TimestampType()),
)

DETECTOR_RESPONSE_SCHEMA = struct_type(
    required("response_id", LongType()),
    required("event_id", LongType()),
    required("responded_at", TimestampType()),
    optional("error_code", IntegerType()),
    optional("error_message", StringType()),
    optional("face_annotations", ArrayType(ANNOTATION_SCHEMA)),
)

IMAGE_OBJECT_SCHEMA = struct_type(
    required("object_id", LongType()),
    required("modified_at", TimestampType()),
    optional("content", BinaryType()),
)

INSERT_REQUEST_SCHEMA = struct_type(
    required("request_id", LongType()),
    required("target_table", StringType()),
    optional("body", StringType()),
)

LIKELIHOOD_LABEL_SCHEMA = struct_type(
    optional("likelihood_value", LongType()), optional("likelihood_name", StringType())
)

TEXT_LINE_SCHEMA = struct_type(
    required("line_id", LongType()),
    required("file_name", StringType()),
    required("line", StringType()),
)

DOCUMENT_SCHEMA = struct_type(
    required("doc_id", LongType()), optional("text", StringType())
)

WORD_COUNT_SCHEMA = struct_type(
    required("word", StringType()), required("count", LongType())
)

CONTACT_EMAIL_SCHEMA = struct_type(
    optional("name", StringType()), optional("email", StringType())
)

CONTACT_PHONE_SCHEMA = struct_type(
    optional("name", StringType()), optional("phone", StringType())
)

SERIES_POINT_SCHEMA = struct_type(
    required("series_id", LongType()),
    required("side", StringType()),
    required("pos", LongType()),
    optional("reading", DoubleType()),
)
