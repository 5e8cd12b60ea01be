"""Shared DataFrame helpers for materialized intermediate tables, lookup joins and row keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from facetide.operators.ordering import top_n_per_group
from facetide.operators.skew import join_lookup
from facetide.session import ConfigurableLimit, temporary_settings
from facetide.sources import files
from facetide.sources.scratch import materialize, scratch_scope

# Row limit for broadcasting a materialized table of fixed-width rows. Larger tables use a shuffle join.
BROADCAST_ROWS = ConfigurableLimit("spark.facetide.llm.broadcastRows", 500_000)

# Once a result is materialized, retries no longer need its upstream shuffle files.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class MaterializedTable:
    """A table in the shared scratch directory, with its row count and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    totals: Mapping[str, int | None]

    def joined_to(
        self, facts: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this table, handling key skew. This table must have one fixed-width row per key."""
        if self.count <= BROADCAST_ROWS.of(facts.sparkSession):
            return facts.join(broadcast(self.rows), join_key, how)
        return join_lookup(facts, self.rows, [join_key], how)


def store(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``df`` so it survives executor loss, collect aggregate ``metrics`` and clean up shuffle files."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    with temporary_settings(df.sparkSession, _RELEASE_SHUFFLES):
        materialized = materialize(
            df.observe(observation, F.count("*").alias("count"), *aggregates)
        )
    return MaterializedTable(materialized, observation.get["count"], observation.get)


def read_or_materialize(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, first computing and writing it atomically if it is missing.

    Intermediate tables and shuffle files are cleaned up as soon as the write completes.
    """

    def write(staging_path: str) -> None:
        df = compute()
        with temporary_settings(spark, _RELEASE_SHUFFLES):
            df.write.parquet(staging_path)

    with scratch_scope():
        files.write_atomically(spark, path, write)
    return spark.read.parquet(path)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null join key that distinguishes documents with the same id but different texts."""
    return struct(doc_id(), xxhash64(text_bytes()).alias("text_hash")).alias("row_key")


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows flagged as kept, deduplicated by row key.

    ``keep_flags`` has a ``row_key`` and ``kept`` for each row of ``docs``. Only dropped or duplicate keys are joined,
    so the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    exceptions = store(
        key_stats.filter(~col("kept") | (col("rows") > 1)).drop("rows"),
        repeated=count_if("kept"),
    )
    flagged = exceptions.joined_to(
        docs.select(struct("*").alias("row"), row_key()), "row_key", "left"
    )
    result = flagged.filter(col("kept").isNull()).select("row")
    if exceptions.totals["repeated"]:
        result = result.union(
            top_n_per_group(
                flagged.filter("kept"), ["row_key"], [to_json("row")], 1
            ).select("row")
        )
    return result.select("row.*")
