"""Examples of user-defined functions run through the hook operators."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from facetide.functions.faces import OBJECT_SCHEME
from facetide.functions.numbers import sum_or_zero
from facetide.operators import hooks, windows
from facetide.operators.emotions import confident_faces, explode_faces
from facetide.operators.hooks import WindowBounds, flat_map_rows, map_rows, process_rows
from facetide.queries import shared_sql as sql
from facetide.schemas import CONFIDENCE_COLUMN, GRADES, LIKELIHOOD_COLUMNS
from facetide.settings import Thresholds
from facetide.sources.dataset import load, load_repartitioned

_OBJECT_URI_PATTERN = re.compile(rf"{OBJECT_SCHEME}([^/]*)/(.*)", re.DOTALL)


def split_path(file_path: str) -> tuple[str | None, str | None, str | None]:
    """Split an object URI into its bucket, object name and lowercase extension."""
    match = _OBJECT_URI_PATTERN.match(file_path)
    if not match:
        return None, None, None
    bucket, name = match.groups()
    _, dot, extension = name.rpartition(".")
    return (
        bucket,
        name,
        (
            extension.lower()
            if dot and extension.isascii() and extension.isalnum()
            else None
        ),
    )


def map_rows_split_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored image with its parsed path components."""
    schema = "bucket string, object_name string, extension string"
    images = load_repartitioned(spark, data_dir, "stored_images")
    return map_rows(
        images, split_path, ["file_path"], schema, keep=["file_path", "upload_ts"]
    )


PATH_PARTS_SQL = r"""
SELECT file_path, upload_ts, CASE WHEN file_path LIKE 'gs://%/%' THEN split_part(file_path, '/', 3) END AS bucket,
    substr(file_path, length(bucket) + 7) AS object_name,
    nullif(lower(regexp_extract(object_name, '\.([A-Za-z0-9]+)$', 1)), '') AS extension
FROM stored_images
"""


def enclosing_folders(name: str) -> Iterator[tuple[str, int]]:
    """Yield each folder prefix of an object name with its depth."""
    for depth, slash in enumerate(re.finditer("/", name), start=1):
        yield name[: slash.end()], depth


def flat_map_rows_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and total bytes per folder, including subfolders."""
    uploads = load_repartitioned(spark, data_dir, "upload_events")
    schema = "folder string, depth int"
    folders = flat_map_rows(
        uploads, enclosing_folders, ["name"], schema, keep=["bucket", "size_bytes"]
    )
    return folders.groupBy("bucket", "folder", "depth").agg(
        F.count("*").alias("deliveries"), sum_or_zero("size_bytes").alias("total_bytes")
    )


FOLDER_TOTALS_SQL = """
WITH levels AS (
    SELECT bucket, size_bytes, string_split(name, '/') AS parts, unnest(range(1, len(parts))) AS level
    FROM upload_events)
SELECT bucket, array_to_string(parts[:level], '/') || '/' AS folder, level::INT AS depth, count(*) AS deliveries,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM levels GROUP BY ALL
"""


@dataclass(frozen=True)
class FaceWindowPositionProcessor:
    """Row processor that emits the window bounds and offset in seconds for each high-confidence face in an image."""

    min_confidence: float

    def process(self, row: dict[str, Any], window: WindowBounds) -> Iterator[tuple]:
        start, end = (f"{bound.date()} {bound.time()} UTC" for bound in window)
        offset_seconds = int(row["upload_ts"]) - int(window.start.timestamp())
        for index, confidence in enumerate(row["confidences"]):
            if confidence is not None and confidence >= self.min_confidence:
                yield start, end, row["file_path"], index, offset_seconds


def process_rows_with_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored high-confidence face with its window and its offset in seconds from the window start."""
    confidences = col("faces_info")[CONFIDENCE_COLUMN].alias("confidences")
    images = load_repartitioned(spark, data_dir, "stored_images").select(
        "file_path", "upload_ts", confidences
    )
    schema = "window_start string, window_end string, file_path string, face_index int, second_in_window int"
    return process_rows(
        images, FaceWindowPositionProcessor(Thresholds().min_confidence), schema
    )


PLACED_FACES_SQL = f"""
WITH {sql.IMAGE_HITS_CTE},
timed AS (SELECT *, floor(upload_ts)::BIGINT AS second, make_timestamp(second // 30 * 30000000) AS start FROM faces)
SELECT start::VARCHAR || ' UTC' AS window_start, (start + INTERVAL 30 SECOND)::VARCHAR || ' UTC' AS window_end,
    file_path, face_index, (second % 30)::INT AS second_in_window
FROM timed WHERE {sql.IS_CONFIDENT}
"""


def combine_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confidence-weighted mean joy likelihood of the rated, high-confidence faces in each window."""
    confidence = col(CONFIDENCE_COLUMN)
    joy = col("joy_likelihood")
    faces = explode_faces(load(spark, data_dir, "stored_images"))
    rated_faces = faces.filter(
        confidence.between(Thresholds().min_confidence, 1) & joy.isin(*GRADES)
    )
    aggregations = {
        "faces": F.count("*"),
        "weighted_joy": F.sum(confidence * joy) / F.sum(confidence),
    }
    return windows.combine_per_window(rated_faces, aggregations)


WEIGHTED_JOY_SQL = f"""
WITH {sql.IMAGE_HITS_CTE}
SELECT start AS window_start, start + INTERVAL 30 SECOND AS window_end, count(*) AS faces,
    sum(face_detection_confidence * joy_likelihood) / sum(face_detection_confidence) AS weighted_joy
FROM (SELECT *, make_timestamp(floor(upload_ts)::BIGINT // 30 * 30000000) AS start FROM faces)
WHERE face_detection_confidence BETWEEN 0.7 AND 1 AND joy_likelihood BETWEEN 1 AND 5 GROUP BY start
"""


class GradePatternAccumulator:
    """Accumulator that counts faces per pattern of four likelihood grades and reports the mode and entropy."""

    RESULT = "faces long, patterns long, top_pattern string, entropy_bits double"

    def start(self) -> Counter:
        return Counter()

    def add(self, counts: Counter, face: dict[str, Any]) -> Counter:
        counts[tuple(face[name] for name in LIKELIHOOD_COLUMNS)] += 1
        return counts

    def merge(self, left: Counter, right: Counter) -> Counter:
        left.update(right)
        return left

    def finish(self, counts: Counter) -> tuple:
        face_count = counts.total()
        top_pattern = min(counts, key=lambda pattern: (-counts[pattern], pattern))
        entropy = math.fsum(
            count / face_count * math.log2(face_count / count)
            for count in counts.values()
        )
        return face_count, len(counts), ",".join(map(str, top_pattern)), entropy


def fold_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the likelihood grade patterns of high-confidence faces per window, including their entropy."""
    faces = confident_faces(
        explode_faces(load_repartitioned(spark, data_dir, "stored_images"))
    )
    return hooks.aggregate_per_window(
        faces.select("upload_ts", *LIKELIHOOD_COLUMNS).dropna(),
        GradePatternAccumulator(),
        GradePatternAccumulator.RESULT,
    )


GRADE_PATTERNS_SQL = f"""
WITH {sql.IMAGE_HITS_CTE},
tallies AS (
    SELECT make_timestamp(floor(upload_ts)::BIGINT // 30 * 30000000) AS start,
        [joy_likelihood, surprise_likelihood, anger_likelihood, sorrow_likelihood] AS pattern, count(*) AS n
    FROM faces WHERE {sql.IS_CONFIDENT} AND list_count(pattern) = 4 GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY start) AS share FROM tallies)
SELECT start AS window_start, start + INTERVAL 30 SECOND AS window_end, sum(n)::BIGINT AS faces, count(*) AS patterns,
    array_to_string(first(pattern ORDER BY n DESC, pattern), ',') AS top_pattern,
    sum(share * log2(1 / share)) AS entropy_bits
FROM shares GROUP BY start
"""
