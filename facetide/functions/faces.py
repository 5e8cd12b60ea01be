"""Column expressions for detected faces and image paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    rint,
    struct,
    transform,
)

from facetide.functions.numbers import at_least
from facetide.schemas import (
    CONFIDENCE_COLUMN,
    EMOTIONS,
    LIKELIHOOD_COLUMN_BY_EMOTION,
    LIKELIHOOD_COLUMNS,
)
from facetide.settings import Thresholds

OBJECT_SCHEME = "gs://"
CONFIDENCE_DECIMALS = 4


def object_uri(bucket: Column, name: Column) -> Column:
    """Build a ``gs://<bucket>/<name>`` URI without escaping or trimming."""
    return concat(lit(OBJECT_SCHEME), bucket, lit("/"), name)


def bucket_of(file_path: Column) -> Column:
    """Extract the bucket from an object URI, or return an empty string if the path does not match."""
    return regexp_extract(file_path, rf"\A{OBJECT_SCHEME}([^/]*)/", 1)


def round_confidence(score: Column) -> Column:
    """Round a detector's 32-bit score to four decimals, ties to even.

    A 32-bit float times 10,000 is exact in 64 bits, so scaling creates no false ties and no decimal type is needed.
    """
    scale = float(10**CONFIDENCE_DECIMALS)
    return rint(score.cast("double") * scale) / scale


def to_stored_faces(annotations: Column) -> Column:
    """Convert detector annotations to the image table's face schema, preserving order and rounding confidence."""
    return transform(
        annotations,
        lambda face: struct(
            round_confidence(face["detection_confidence"]).alias(CONFIDENCE_COLUMN),
            *(face[name].alias(name) for name in LIKELIHOOD_COLUMNS),
        ),
    )


def array_length(array: Column) -> Column:
    """Return the array size as a long, or null for a null array."""
    return array_size(array).cast("long")


def is_confident(thresholds: Thresholds) -> Column:
    """Check whether the face meets the detection confidence threshold. Null and NaN never pass."""
    return at_least(col(CONFIDENCE_COLUMN), thresholds.min_confidence)


def has_emotion(emotion: str, thresholds: Thresholds) -> Column:
    """Check whether the face meets the confidence and likelihood thresholds for ``emotion``. Never null."""
    is_likely = col(LIKELIHOOD_COLUMN_BY_EMOTION[emotion]) >= thresholds.min_likelihood
    return coalesce(is_confident(thresholds) & is_likely, lit(False))


def has_any_emotion(thresholds: Thresholds) -> Column:
    """Check whether the face meets the thresholds for at least one emotion. Never null."""
    return greatest(*(has_emotion(emotion, thresholds) for emotion in EMOTIONS))
