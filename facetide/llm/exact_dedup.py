"""Exact deduplication: group documents by a 128-bit hash, then compare bytes within each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from facetide.llm.frames import doc_id, filter_by_keep_flags, row_key, store, text_bytes

# Matches runs of ASCII whitespace, except single spaces, which need no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))"


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_duplicates(
    docs: DataFrame, hash_func: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    Returns, for every row, ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text) and ``row_key``.

    Rows are first grouped by hash alone. Texts that share a hash are then grouped by their bytes, so a collision
    cannot merge different texts. Both steps aggregate map-side, so even a huge group shuffles only one row per input
    partition.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are all counted, and are all ``kept``
    if their id is the smallest. A null id is kept only if its group has no non-null id. Empty input produces empty
    output.
    """
    hashed = store(_hash_contents(docs, hash_func).drop("content")).rows
    dup_hashes = store(
        hashed.groupBy("hash").count().filter(col("count") > 1).drop("count")
    )

    # Wrap the id in a struct to make the join key null-safe. Joining on id avoids normalising every text again.
    dup_ids = store(
        dup_hashes.joined_to(hashed, "hash")
        .select(struct("row_key.doc_id").alias("id"))
        .distinct()
    )
    texts = docs.select(struct(doc_id()).alias("id"), "doc_id", "text")
    candidates = _hash_contents(dup_ids.joined_to(texts, "id"), hash_func)

    content_groups = candidates.groupBy("hash", "content").agg(
        F.min("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    hash_groups = content_groups.groupBy("hash").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        (count("*") > 1).alias("collided"),
    )
    verified = store(hash_groups, collisions=count_if("collided"))

    result = _to_dedup_results(
        verified.joined_to(hashed, "hash", "left").filter(
            ~col("collided").eqNullSafe(True)
        )
    )
    if verified.totals["collisions"]:
        collision_rows = (
            verified.joined_to(candidates, "hash")
            .filter("collided")
            .select(*candidates.columns)
        )
        result = result.union(
            _to_dedup_results(
                collision_rows.join(store(content_groups).rows, ["hash", "content"])
            )
        )
    return result


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all columns and one row per distinct id and text."""
    return filter_by_keep_flags(docs, find_duplicates(docs))


def _hash_contents(docs: DataFrame, hash_func: Callable[[Column], Column]) -> DataFrame:
    content = regexp_replace(
        text_bytes().cast("string"), _IRREGULAR_WHITESPACE, " "
    ).cast("binary")
    return docs.select(row_key(), content.alias("content")).withColumns(
        {"hash": hash_func(col("content")), "text_sha256": sha2("content", 256)}
    )


def _to_dedup_results(df: DataFrame) -> DataFrame:
    """Project rows to the output schema. Input rows without duplicates have null ``keep_id`` and ``group_size``."""
    doc_id_col = col("row_key.doc_id")
    keep_id = coalesce("keep_id", doc_id_col)
    return df.select(
        doc_id_col.alias("doc_id"),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        doc_id_col.eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        "row_key",
    )
