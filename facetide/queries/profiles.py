"""Queries that profile the faces in the image table."""

from pyspark.sql import DataFrame, SparkSession

from facetide.operators import profiles
from facetide.operators.emotions import image_hits
from facetide.queries import shared_sql as sql
from facetide.schemas import HIT_SCHEMA
from facetide.sources.dataset import load


def emotion_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per high-confidence face and likely emotion, as a base for ad hoc analysis."""
    return image_hits(load(spark, data_dir, "stored_images")).select(*HIT_SCHEMA.names)


IMAGE_HITS_SQL = f"""
WITH {sql.IMAGE_HITS_CTE} SELECT face_detection_confidence, emotion, likelihood, file_path, ts_seconds FROM hits
"""


def emotion_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of emotions on the same face."""
    return profiles.compute_cooccurrence(load(spark, data_dir, "stored_images"))


COOCCURRENCE_SQL = f"""
WITH {sql.IMAGE_FACES_CTE}, {sql.EMOTION_RATINGS_CTE}, {sql.EMOTIONS_CTE},
shown AS (SELECT list(emotion) FILTER (likelihood >= 3) AS seen
    FROM rated WHERE {sql.IS_CONFIDENT} GROUP BY image, face_index)
SELECT a.emotion AS emotion_a, b.emotion AS emotion_b,
    count(*) FILTER (list_contains(seen, a.emotion)) AS faces_a,
    count(*) FILTER (list_contains(seen, b.emotion)) AS faces_b,
    count(*) FILTER (list_has_all(seen, [a.emotion, b.emotion])) AS faces_both,
    faces_both * count(*) / nullif(faces_a * faces_b, 0) AS lift
FROM emotions a JOIN emotions b ON a.emotion < b.emotion LEFT JOIN shown ON true GROUP BY a.emotion, b.emotion
"""


def bucket_emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image counts, face counts and emotion shares per bucket."""
    return profiles.profile_buckets(load(spark, data_dir, "stored_images"))


BUCKET_PROFILES_SQL = """
WITH images AS (
    SELECT CASE WHEN file_path LIKE 'gs://%/%' THEN split_part(file_path, '/', 3) ELSE '' END AS bucket, faces_info,
        list_filter(faces_info, lambda f: f.face_detection_confidence >= 0.7
            AND NOT isnan(f.face_detection_confidence)) AS sure
    FROM stored_images)
SELECT bucket, count(*) AS images, count(*) FILTER (len(faces_info) = 0) AS images_without_faces,
    sum(len(faces_info))::BIGINT AS faces, sum(len(sure))::BIGINT AS confident_faces,
    sum(len(list_filter(sure, lambda f: f.joy_likelihood >= 3))) / nullif(confident_faces, 0) AS joy_share,
    sum(len(list_filter(sure, lambda f: f.surprise_likelihood >= 3))) / nullif(confident_faces, 0) AS surprise_share,
    sum(len(list_filter(sure, lambda f: f.anger_likelihood >= 3))) / nullif(confident_faces, 0) AS anger_share,
    sum(len(list_filter(sure, lambda f: f.sorrow_likelihood >= 3))) / nullif(confident_faces, 0) AS sorrow_share
FROM images GROUP BY bucket
"""


def top_images_per_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten images per day and emotion, ranked by the number of faces showing that emotion."""
    return profiles.get_top_images(load(spark, data_dir, "stored_images"))


TOP_IMAGES_SQL = f"""
WITH {sql.IMAGE_HITS_CTE},
per_image AS (SELECT window_start::DATE AS upload_day, emotion, file_path, image, count(*) AS n FROM hits GROUP BY ALL),
per_path AS (SELECT upload_day, emotion, file_path, max(n) AS hits FROM per_image GROUP BY ALL)
SELECT upload_day, emotion,
    (row_number() OVER (PARTITION BY upload_day, emotion ORDER BY hits DESC, file_path))::INT AS place,
    file_path, hits
FROM per_path QUALIFY place <= 10
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the faces and distinct paths per emotion that pass each pair of confidence and likelihood thresholds."""
    return profiles.sweep_thresholds(load(spark, data_dir, "stored_images"))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.IMAGE_FACES_CTE}, {sql.EMOTION_RATINGS_CTE}, {sql.EMOTIONS_CTE}
SELECT percent::INT AS confidence_percent, code::INT AS min_likelihood, e.emotion, count(file_path) AS faces,
    count(DISTINCT file_path) AS paths
FROM range(50, 100, 10) AS p(percent) CROSS JOIN range(2, 6) AS c(code) CROSS JOIN emotions e
LEFT JOIN (SELECT * FROM rated WHERE NOT isnan(face_detection_confidence)) r
    ON r.emotion = e.emotion AND likelihood >= code AND face_detection_confidence >= percent / 100
GROUP BY ALL
"""


def likelihood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each likelihood code per emotion."""
    images = load(spark, data_dir, "stored_images")
    labels = load(spark, data_dir, "likelihood_labels")
    return profiles.compute_likelihood_distribution(images, labels)


LIKELIHOOD_DISTRIBUTION_SQL = f"""
WITH {sql.IMAGE_FACES_CTE}, {sql.EMOTION_RATINGS_CTE}, {sql.LIKELIHOOD_NAMES_CTE}
SELECT emotion, likelihood, likelihood_name, n AS faces, n / (SELECT count(*) FROM faces) AS share
FROM (SELECT emotion, coalesce(likelihood, 0) AS likelihood, count(*) AS n FROM rated GROUP BY 1, 2)
LEFT JOIN names USING (likelihood)
"""


def confidence_stats_by_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact detection confidence statistics per emotion and likelihood grade."""
    return profiles.compute_confidence_statistics(
        load(spark, data_dir, "stored_images")
    )


CONFIDENCE_STATISTICS_SQL = f"""
WITH {sql.IMAGE_FACES_CTE}, {sql.EMOTION_RATINGS_CTE},
centred AS (
    SELECT emotion, likelihood, face_detection_confidence AS x, x - avg(x) OVER (PARTITION BY emotion, likelihood) AS d
    FROM rated WHERE face_detection_confidence BETWEEN 0 AND 1 AND likelihood BETWEEN 0 AND 5)
SELECT emotion, likelihood, count(*) AS n, avg(x) AS mean, median(x) AS median, stddev_pop(x) AS stddev,
    CASE WHEN min(x) < max(x) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 END AS kurtosis
FROM centred GROUP BY ALL
"""


def sample_faces_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 hits per emotion for manual review of the detector's ratings."""
    return profiles.sample_hits(load(spark, data_dir, "stored_images"))
