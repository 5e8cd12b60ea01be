"""Cluster faces into moods with k-means over their four emotion grades.

There are only 625 grade combinations, regardless of the number of faces. Spark counts them in one pass, and
clustering these weighted points is equivalent to clustering the faces, without a full scan per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, count, lit, struct, when
from pyspark.sql.types import DoubleType, IntegerType

from facetide.operators.emotions import confident_faces, explode_faces
from facetide.schemas import GRADES, LIKELIHOOD_COLUMNS, struct_type, required
from facetide.settings import Thresholds
from facetide.sources.tables import create_literal_df

MOOD_CENTROIDS_SCHEMA = struct_type(
    required("mood", IntegerType()),
    *(required(name, DoubleType()) for name in LIKELIHOOD_COLUMNS)
)

# Grades as (joy, surprise, anger, sorrow) for the moods calm, glad, surprised, angry, sad and delighted.
INITIAL_CENTROIDS = (
    (1, 1, 1, 1),
    (5, 1, 1, 1),
    (1, 5, 1, 1),
    (1, 1, 5, 1),
    (1, 1, 1, 5),
    (5, 5, 1, 1),
)


def count_grade_combinations(
    images: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count the high-confidence, fully rated ``faces`` per grade combination."""
    faces = confident_faces(explode_faces(images), thresholds)
    for name in LIKELIHOOD_COLUMNS:
        faces = faces.filter(col(name).isin(*GRADES))
    return faces.groupBy(*LIKELIHOOD_COLUMNS).agg(count("*").alias("faces"))


def fit_centroids(
    combinations: DataFrame,
    initial_centroids: Sequence[Sequence[float]] = INITIAL_CENTROIDS,
) -> DataFrame:
    """Run weighted k-means until convergence. An empty cluster keeps its previous centroid."""
    table = np.array(
        sorted(combinations.select(*LIKELIHOOD_COLUMNS, "faces").collect()), float
    )
    points, weights = np.hsplit(
        table.reshape(-1, len(LIKELIHOOD_COLUMNS) + 1), [len(LIKELIHOOD_COLUMNS)]
    )
    centroids = np.array(initial_centroids, float)
    while True:
        labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        member_weights = (np.eye(len(centroids))[labels] * weights).T
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        new_centroids = np.divide(
            member_weights @ points,
            cluster_sizes,
            out=centroids.copy(),
            where=cluster_sizes > 0,
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    rows = [(mood, *centroid) for mood, centroid in enumerate(centroids.tolist())]
    return create_literal_df(combinations.sparkSession, rows, MOOD_CENTROIDS_SCHEMA)


def assign_moods(faces: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``mood`` of the centroid nearest to each row's grades, or null if any grade is null."""
    candidates = array(
        *(
            struct(
                sum(
                    (col(name) - centroid[name]) ** 2 for name in LIKELIHOOD_COLUMNS
                ).alias("distance"),
                lit(centroid["mood"]).alias("mood"),
            )
            for centroid in centroids.collect()
        )
    )
    nearest = array_min(candidates)
    return faces.withColumn(
        "mood", when(nearest["distance"].isNotNull(), nearest["mood"])
    )
