"""Time-series queries over emotion counts."""

from pyspark.sql import DataFrame, SparkSession

from facetide.functions.times import DAY, offset_seconds
from facetide.operators import trends
from facetide.operators.emotions import image_hits
from facetide.plans.maintenance import sketch_paths
from facetide.queries import shared_sql as sql
from facetide.settings import REPORT_OFFSET, Windowing
from facetide.sources.dataset import load, table_path
from facetide.sources.scratch import create_scratch_folder


def emotion_rollup_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the window table to local hours, local days and a grand total."""
    return trends.roll_up_panes(load(spark, data_dir, "stored_panes"))


LOCAL_ROLLUP_SQL = f"""
WITH {sql.PANES_CTE},
periods AS (
    SELECT *, window_start + INTERVAL 3 HOUR AS local, unnest(['hour', 'day', 'all']) AS grain,
        unnest([strftime(local, '%Y-%m-%d %H'), strftime(local, '%Y-%m-%d'), 'all']) AS period
    FROM panes)
SELECT grain, period, emotion, sum(count)::BIGINT AS faces, count(*) AS panes,
    count(DISTINCT (window_start, window_end)) AS windows
FROM periods GROUP BY ALL
"""


def emotion_counts_by_window_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per emotion in tumbling windows of 20 seconds, five minutes and one local day."""
    window_configs = [
        Windowing(20),
        Windowing(300),
        Windowing(DAY, offset_seconds=-offset_seconds(REPORT_OFFSET)),
    ]
    return trends.count_hits_by_window_size(
        image_hits(load(spark, data_dir, "stored_images")), window_configs
    )


COUNTS_BY_WINDOW_SIZE_SQL = f"""
WITH {sql.IMAGE_HITS_CTE},
sized AS (
    SELECT emotion, ts_seconds, unnest([20, 300, 86400]) AS size_seconds, unnest([0, 0, 75600]) AS shift FROM hits),
placed AS (SELECT *, floor((ts_seconds - shift) / size_seconds)::BIGINT * size_seconds + shift AS start FROM sized)
SELECT size_seconds, make_timestamp(start * 1000000) AS window_start,
    make_timestamp((start + size_seconds) * 1000000) AS window_end, emotion, count(*) AS count
FROM placed GROUP BY ALL
"""


def leading_emotion_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four emotion totals and the dominant emotion for each stored window."""
    return trends.find_dominant_emotions(load(spark, data_dir, "stored_panes"))


DOMINANT_EMOTIONS_SQL = f"""
WITH {sql.PANES_CTE}, {sql.EMOTIONS_CTE},
totals AS (
    SELECT window_start, window_end,
        sum(if(emotion = 'joy', count, 0))::BIGINT AS joy, sum(if(emotion = 'surprise', count, 0))::BIGINT AS surprise,
        sum(if(emotion = 'anger', count, 0))::BIGINT AS anger, sum(if(emotion = 'sorrow', count, 0))::BIGINT AS sorrow,
        sum(count) AS total, CASE WHEN total > 0 THEN greatest(joy, surprise, anger, sorrow) END AS most
    FROM panes JOIN emotions USING (emotion) GROUP BY window_start, window_end)
SELECT * EXCLUDE (total, most),
    CASE most WHEN joy THEN 'joy' WHEN surprise THEN 'surprise'
        WHEN anger THEN 'anger' WHEN sorrow THEN 'sorrow' END AS leader,
    most / total AS leader_share
FROM totals
"""


def emotion_timeline_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled per-minute timeline from the window table."""
    return trends.build_dense_timeline(load(spark, data_dir, "stored_panes"))


DENSE_TIMELINE_SQL = f"""
WITH {sql.PANES_CTE}, {sql.EMOTIONS_CTE},
minutes AS (
    SELECT date_trunc('minute', window_start) AS minute_start, emotion, sum(count)::BIGINT AS n
    FROM panes JOIN emotions USING (emotion) GROUP BY ALL),
grid AS (
    SELECT day, day + to_minutes(minute) AS minute_start, emotion
    FROM (SELECT DISTINCT minute_start::DATE AS day FROM minutes), range(1440) AS r(minute), emotions)
SELECT minute_start, emotion, coalesce(n, 0) AS faces,
    sum(faces) OVER (PARTITION BY emotion ORDER BY minute_start RANGE INTERVAL 14 MINUTE PRECEDING) / 15 AS moving_mean,
    (sum(faces) OVER (PARTITION BY emotion, day ORDER BY minute_start))::BIGINT AS day_total
FROM grid LEFT JOIN minutes USING (minute_start, emotion)
"""


def emotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each emotion's adjacent or overlapping non-empty windows into episodes."""
    return trends.sessionize_emotions(load(spark, data_dir, "stored_panes"))


EPISODES_SQL = f"""
WITH {sql.PANES_CTE},
seen AS (
    SELECT window_start, window_end, emotion, sum(count)::BIGINT AS n FROM panes
    WHERE window_end > window_start GROUP BY ALL HAVING n > 0),
marked AS (
    SELECT *, coalesce(window_start > max(window_end) OVER (PARTITION BY emotion ORDER BY window_start, window_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM seen),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY emotion ORDER BY window_start, window_end) AS episode FROM marked)
SELECT emotion, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
    sum(n)::BIGINT AS faces, max(n) AS peak
FROM numbered GROUP BY emotion, episode
"""


def emotion_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows where an emotion's count is far above its baseline over the preceding hour."""
    return trends.detect_spikes(image_hits(load(spark, data_dir, "stored_images")))


SPIKES_SQL = f"""
WITH {sql.IMAGE_HITS_CTE},
counts AS (SELECT window_start, emotion, count(*) AS n FROM hits GROUP BY ALL),
based AS (
    SELECT *, coalesce(sum(n) OVER hour_before, 0) AS total,
        coalesce(sum(n * n) OVER hour_before, 0) AS squares FROM counts
    WINDOW hour_before AS (PARTITION BY emotion ORDER BY window_start
        RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND INTERVAL 30 SECOND PRECEDING))
SELECT window_start, emotion, n AS count, total / 120 AS baseline_mean,
    sqrt(120 * squares - total * total) / 120 AS baseline_stddev
FROM based
WHERE n >= 5 AND 120 * n > total AND (120 * n - total) * (120 * n - total) > 9 * (120 * squares - total * total)
"""


def emotion_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of window counts for each pair of emotions."""
    return trends.correlate_emotion_counts(
        image_hits(load(spark, data_dir, "stored_images"))
    )


COUNT_CORRELATIONS_SQL = f"""
WITH {sql.IMAGE_HITS_CTE}, {sql.EMOTIONS_CTE},
pairs AS (
    SELECT a.emotion AS emotion_a, b.emotion AS emotion_b FROM emotions a JOIN emotions b ON a.emotion < b.emotion),
counts AS (
    SELECT emotion_a, emotion_b, window_start, count(*) FILTER (emotion = emotion_a) AS x,
        count(*) FILTER (emotion = emotion_b) AS y
    FROM hits, pairs GROUP BY ALL)
SELECT emotion_a, emotion_b, count(x) AS windows, covar_pop(x, y) AS covariance,
    covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS correlation
FROM pairs LEFT JOIN counts USING (emotion_a, emotion_b) GROUP BY ALL
"""


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of image paths for each emotion per hour, per day and overall."""
    return sketch_paths(
        spark,
        table_path(data_dir, "stored_images"),
        create_scratch_folder(spark, "sketches"),
    )
