"""CTEs and expressions shared by the SQL queries. Timestamps are returned as timezone-naive UTC."""


def strict_json_object(text: str) -> str:
    """Build SQL returning ``text`` if it is a strict JSON object. DuckDB alone also accepts NaN and trailing commas."""
    masked_text = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]') THEN {text} END"""


def json_integer(document: str, key: str) -> str:
    """Build SQL returning a JSON field if it is a 64-bit integer, otherwise NULL."""
    cast_expr = f"TRY_CAST({document} ->> '$.{key}' AS BIGINT)"
    return f"CASE WHEN json_type({document}, '$.{key}') LIKE '%BIGINT' THEN {cast_expr} END"


def json_number(document: str, key: str) -> str:
    """Build SQL returning a JSON field if it is a finite number, otherwise NULL."""
    cast_expr = f"TRY_CAST({document} ->> '$.{key}' AS DOUBLE)"
    is_number = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND isfinite({cast_expr}) THEN {cast_expr} END"


def json_string(document: str, key: str) -> str:
    """Build SQL returning a JSON field if it is a string, otherwise NULL."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document} ->> '$.{key}' END"


def local_time(epoch_seconds: str) -> str:
    """Build SQL formatting whole epoch seconds as local time, e.g. ``2025-03-10 21:00:30+03``."""
    return f"strftime(make_timestamp((({epoch_seconds})::BIGINT + 10800) * 1000000), '%Y-%m-%d %H:%M:%S+03')"


def local_ctime(timestamp: str) -> str:
    """Build SQL formatting a UTC timestamp as a local ctime string, e.g. ``Sun Mar  9 21:00:30 2025``."""
    local_ts = f"{timestamp} + INTERVAL 3 HOUR"
    return f"strftime({local_ts}, '%a %b ') || lpad(day({local_ts})::VARCHAR, 2, ' ') || strftime({local_ts}, ' %H:%M:%S %Y')"


EMOTIONS_CTE = (
    "emotions AS (SELECT unnest(['joy', 'surprise', 'anger', 'sorrow']) AS emotion)"
)

UPLOADS_CTE = """uploads AS (
    SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at, time_created AT TIME ZONE 'UTC' AS time_created)
    FROM upload_events),
responses AS (SELECT * REPLACE (responded_at AT TIME ZONE 'UTC' AS responded_at) FROM detector_responses)"""

PANES_CTE = """panes AS (
    SELECT * REPLACE (window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end)
    FROM stored_panes)"""

LIKELIHOOD_NAMES_CTE = """names AS (
    SELECT likelihood_value AS likelihood, min(likelihood_name) AS likelihood_name FROM likelihood_labels GROUP BY 1)"""

MESSAGES_CTE = f"""messages AS (
    SELECT * REPLACE (publish_time AT TIME ZONE 'UTC' AS publish_time), try(decode(payload)) AS text
    FROM face_messages),
objects AS MATERIALIZED (SELECT *, {strict_json_object("text")} AS doc FROM messages),
typed AS MATERIALIZED (
    SELECT *,
        {json_number("doc", "face_detection_confidence")} AS face_detection_confidence,
        {json_integer("doc", "joy_likelihood")} AS joy_likelihood,
        {json_integer("doc", "surprise_likelihood")} AS surprise_likelihood,
        {json_integer("doc", "anger_likelihood")} AS anger_likelihood,
        {json_integer("doc", "sorrow_likelihood")} AS sorrow_likelihood,
        {json_string("doc", "file_path")} AS file_path,
        {json_number("doc", "upload_ts")} AS upload_ts
    FROM objects)"""

FACE_FIELDS = "face_detection_confidence, joy_likelihood, surprise_likelihood, anger_likelihood, sorrow_likelihood"

HAS_VALID_UPLOAD_TS = "upload_ts >= 0 AND upload_ts < 1e10"

IS_VALID_FACE = f"""isfinite(face_detection_confidence) AND joy_likelihood IS NOT NULL
    AND surprise_likelihood IS NOT NULL AND anger_likelihood IS NOT NULL AND sorrow_likelihood IS NOT NULL
    AND file_path IS NOT NULL AND {HAS_VALID_UPLOAD_TS}"""

IS_CONFIDENT = (
    "face_detection_confidence >= 0.7::DOUBLE AND NOT isnan(face_detection_confidence)"
)

# The next two fragments require a preceding CTE named ``faces``.
EMOTION_RATINGS_CTE = """rated AS (
    SELECT *, unnest(['joy', 'surprise', 'anger', 'sorrow']) AS emotion,
        unnest([joy_likelihood, surprise_likelihood, anger_likelihood, sorrow_likelihood]) AS likelihood
    FROM faces)"""

_HITS_CTE = f"""{EMOTION_RATINGS_CTE},
hits AS (
    SELECT *, floor(upload_ts)::BIGINT AS ts_seconds, make_timestamp(ts_seconds // 30 * 30000000) AS window_start,
        window_start + INTERVAL 30 SECOND AS window_end
    FROM rated WHERE {IS_CONFIDENT} AND likelihood >= 3)"""

HIT_LIST_AGG = """list(struct_pack(face_detection_confidence, emotion, likelihood, file_path, ts_seconds)
    ORDER BY face_detection_confidence, likelihood, file_path, ts_seconds)"""

MESSAGE_FACES_CTE = (
    f"{MESSAGES_CTE}, faces AS MATERIALIZED (SELECT * FROM typed WHERE {IS_VALID_FACE})"
)
MESSAGE_HITS_CTE = f"{MESSAGE_FACES_CTE}, {_HITS_CTE}"

ALL_IMAGE_FACES_CTE = """entries AS (
    SELECT image, file_path, upload_ts, generate_subscripts(faces_info, 1)::INT - 1 AS face_index,
        unnest(faces_info) AS face
    FROM (SELECT *, row_number() OVER () AS image FROM stored_images)),
all_faces AS (SELECT image, file_path, upload_ts, face_index, face.* FROM entries)"""
IMAGE_FACES_CTE = f"{ALL_IMAGE_FACES_CTE}, faces AS (SELECT * FROM all_faces)"
IMAGE_HITS_CTE = f"{ALL_IMAGE_FACES_CTE}, faces AS MATERIALIZED (SELECT * FROM all_faces WHERE {HAS_VALID_UPLOAD_TS}), {_HITS_CTE}"

INGESTED_CTE = f"""{UPLOADS_CTE},
answers AS (
    SELECT * FROM responses WHERE error_code IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY responded_at, response_id) = 1),
ingested AS (
    SELECT 'gs://' || bucket || '/' || name AS file_path,
        coalesce(len(face_annotations), 0) AS faces_number,
        epoch_us(received_at) / 1e6 AS upload_ts,
        list_transform(coalesce(face_annotations, []), lambda a: struct_pack(
            face_detection_confidence := round_even(a.detection_confidence::DOUBLE * 10000, 0) / 10000,
            joy_likelihood := a.joy_likelihood, surprise_likelihood := a.surprise_likelihood,
            anger_likelihood := a.anger_likelihood, sorrow_likelihood := a.sorrow_likelihood)) AS faces_info,
        greatest(received_at, responded_at) AS publish_time
    FROM uploads JOIN answers USING (event_id)),
published AS (SELECT unnest(faces_info, recursive := true), file_path, upload_ts, publish_time FROM ingested)"""
INGESTED_HITS_CTE = f"{INGESTED_CTE}, faces AS MATERIALIZED (SELECT * FROM published WHERE {IS_VALID_FACE}), {_HITS_CTE}"
