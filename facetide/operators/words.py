"""Word count transformations."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from facetide.functions.text import words
from facetide.operators.ordering import top_n_per_group

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_SKETCH_MERGE_GROUPS = 512


def extract_words(
    texts: DataFrame, column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Tokenize a text column into one row per ``word`` occurrence."""
    return texts.select(*keep_columns, explode(words(col(column))).alias("word"))


def count_words(texts: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word in a text column, e.g. ``texts.transform(count_words, "line")``."""
    return extract_words(texts, column, by).groupBy(*by, "word").count()


def get_top_words(texts: DataFrame, column: str, by: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent words per group, with their ``share`` of the group's total word count."""
    counts = count_words(texts, column, [by])
    totals = counts.groupBy(by).agg(F.sum("count").alias("total"))
    top_words = top_n_per_group(counts, [by], [desc("count"), "word"], n)
    return top_words.join(totals, by).select(
        by, "place", "word", "count", (col("count") / col("total")).alias("share")
    )


def estimate_frequent_words(
    texts: DataFrame, column: str, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Estimate the words that make up at least ``min_share`` of all words, in one pass and in bounded memory.

    Every such word is returned, and no word below ``min_share - max_error`` is. Each ``estimate`` is within
    ``max_error * total_words`` of the true count. Only frequent-items sketches are shuffled, not the vocabulary.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and below the share")
    # A sketch tracking k items has an error bound of 3.5 / k of the total; this keeps it below max_error / 2.
    max_items_tracked = math.ceil(8 / max_error)
    cutoff = min_share - max_error / 2
    sketches = (
        extract_words(texts, column)
        .withColumn("merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by a constant key: a global aggregation would also merge empty partitions, which fails in Spark.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    top_words = inline(
        expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
    ).alias("word", "estimate")
    return merged.select(top_words, "total_words").filter(
        col("estimate") >= cutoff * col("total_words")
    )
