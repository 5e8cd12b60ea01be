"""Queries for local-time reports and likelihood label lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from facetide.operators import reports
from facetide.operators.joins import collect_side_input, replace_likelihood_codes
from facetide.plans.loading import insert_standard_names, query_labels
from facetide.queries import shared_sql as sql
from facetide.schemas import LIKELIHOOD_LABEL_SCHEMA
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder
from facetide.sources.tables import append_rows

_FACE_TIME_SQL = sql.local_time(
    "CASE WHEN f.ts_seconds BETWEEN 0 AND 9999999999 THEN f.ts_seconds END"
)


def report_recent_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored images with their local upload time, newest first."""
    return reports.format_recent_images(load(spark, data_dir, "stored_images"))


RECENT_IMAGES_SQL = f"""
SELECT {sql.local_time(f"CASE WHEN {sql.HAS_VALID_UPLOAD_TS} THEN round(upload_ts) END")} AS upload_time, *
FROM stored_images ORDER BY isnan(upload_ts), upload_ts DESC
"""


def report_window_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored panes with the local upload times of their faces, newest first."""
    return reports.format_window_times(load(spark, data_dir, "stored_panes"))


WINDOW_TIMES_SQL = f"""
WITH {sql.PANES_CTE}
SELECT window_start, window_end, emotion, count, list_transform(faces, lambda f: {_FACE_TIME_SQL}) AS faces_formatted
FROM panes ORDER BY window_start DESC
"""


def report_window_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored panes with face details and window bounds formatted in local time, newest first."""
    return reports.format_window_details(load(spark, data_dir, "stored_panes"))


WINDOW_DETAILS_SQL = f"""
WITH {sql.PANES_CTE}
SELECT {sql.local_ctime("window_start")} AS window_start_local, {sql.local_ctime("window_end")} AS window_end_local,
    emotion, count,
    list_transform(faces, lambda f: struct_pack(upload_time := {_FACE_TIME_SQL},
        face_confidence := f.face_detection_confidence, emotion_likelihood := f.likelihood,
        file_path := f.file_path)) AS faces
FROM panes ORDER BY window_start DESC
"""


def insert_likelihood_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the six standard likelihood labels into a copy of the lookup table and return it."""
    lookup_path = f"{create_scratch_folder(spark, 'lookup')}/table"
    append_rows(
        load(spark, data_dir, "likelihood_labels"), lookup_path, LIKELIHOOD_LABEL_SCHEMA
    )
    return insert_standard_names(spark, lookup_path)


EXTENDED_LABELS_SQL = """
SELECT likelihood_value, likelihood_name FROM likelihood_labels
UNION ALL VALUES (0, 'UNKNOWN'), (1, 'VERY_UNLIKELY'), (2, 'UNLIKELY'),
    (3, 'POSSIBLE'), (4, 'LIKELY'), (5, 'VERY_LIKELY')
"""


def collect_likelihood_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lookup table into a single array."""
    return collect_side_input(
        query_labels(spark, table_path(data_dir, "likelihood_labels")), "names"
    )


LABEL_LIST_SQL = """
SELECT coalesce(list(struct_pack(likelihood_value, likelihood_name)
    ORDER BY likelihood_value NULLS FIRST, likelihood_name NULLS FIRST), []) AS names
FROM likelihood_labels
"""


def join_likelihood_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every face in the window table with its likelihood code replaced by the matching label."""
    faces = load(spark, data_dir, "stored_panes").select(inline("faces"))
    return replace_likelihood_codes(faces, load(spark, data_dir, "likelihood_labels"))


NAMED_FACES_SQL = f"""
WITH {sql.LIKELIHOOD_NAMES_CTE}
SELECT face_detection_confidence, emotion, likelihood_name AS likelihood, file_path, ts_seconds
FROM (SELECT unnest(faces, recursive := true) FROM stored_panes) LEFT JOIN names USING (likelihood)
"""
