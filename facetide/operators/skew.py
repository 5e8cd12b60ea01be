"""Mitigate data skew by spreading heavy keys across tasks.

Adaptive query execution splits a skewed join only if neither side was just aggregated on the join key and nothing
downstream needs the partitioning. Lookup joins rarely qualify, so they measure key sizes first and salt the heavy keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from facetide.session import HEAVY_KEY_ROWS
from facetide.sources.scratch import materialize

# Only the heaviest keys are tracked. Any other key holds less than 1/10,000 of the rows and gets no skew handling.
_MAX_LISTED_KEYS = 10_000
_MAX_SALTS = 4_096

# Target sample size for a key right at the threshold, enough to estimate its row count to within a few percent.
_SAMPLED_ROWS_AT_LIMIT = 2_000

_MAX_BROADCAST_ROWS = 10_000
_MAX_BROADCAST_BYTES = 8 << 20

_SIZE = "_key_size"
_SALT = "_salt"
_GROUP_SIZE = "_group_size"


def _left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )


def broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe broadcast left join. The caller must ensure that ``small_df`` is bounded in size."""
    return _left_join_null_safe(df, broadcast(small_df), keys)


def _find_heavy_keys(
    df: DataFrame, keys: Sequence[str], limit: int, weight: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(weight).alias(_SIZE)).filter(col(_SIZE) > limit)


@dataclass(frozen=True)
class HeavyKeys:
    """The keys with more than ``limit`` rows. Falsy if there are none, which is the common fast path."""

    keys: Sequence[str]
    limit: int
    sizes: DataFrame | None = None
    total: int = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        limit: int | None = None,
        weight: Column | None = None,
    ) -> Self:
        """Detect heavy keys with one Spark job over the key columns.

        Unweighted counts are estimated from a sample to avoid shuffling every key. The sizes only affect how work
        is partitioned, so misclassifying a key close to the limit is harmless.
        """
        spark = df.sparkSession
        limit = limit or HEAVY_KEY_ROWS.of(spark)
        if weight is None:
            sample_weight = math.ceil(limit / _SAMPLED_ROWS_AT_LIMIT)
            df = df.sample(1 / sample_weight, seed=0)
            weight = lit(sample_weight)
        key_sizes = (
            _find_heavy_keys(df, keys, limit, weight)
            .orderBy(desc(_SIZE))
            .limit(_MAX_LISTED_KEYS)
            .toArrow()
        )
        if not key_sizes.num_rows:
            return cls(keys, limit)
        return cls(
            keys,
            limit,
            spark.createDataFrame(key_sizes),
            sum(key_sizes[_SIZE].to_pylist()),
        )

    def __bool__(self) -> bool:
        return self.sizes is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of ordinary keys, and the rows of heavy keys."""
        sized_df = broadcast_left_join(df, self.sizes, self.keys)
        is_heavy = col(_SIZE).isNotNull()
        return sized_df.filter(~is_heavy).drop(_SIZE), sized_df.filter(is_heavy).drop(
            _SIZE
        )

    def salt(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add a salt column that splits each heavy key into buckets of about ``limit`` rows. Other keys get salt 0.

        The salt is stable across task retries. The hash includes the source partition ID to spread duplicate rows.
        """
        scalar_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        num_salts = self._pieces()
        salt_value = when(
            num_salts > 1, pmod(xxhash64("_origin", *scalar_cols), num_salts)
        ).otherwise(0)
        sized_df = broadcast_left_join(
            df.withColumn("_origin", spark_partition_id()), self.sizes, self.keys
        )
        return sized_df.select(*df.columns, salt_value.cast("int").alias(salt_col))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for every value that ``salt`` can assign to its key."""
        salt_values = explode(sequence(lit(0), self._pieces() - 1))
        return broadcast_left_join(df, self.sizes, self.keys).select(
            *df.columns, salt_values.alias(salt_col)
        )

    def _pieces(self) -> Column:
        required_salts = ceil(coalesce(col(_SIZE), lit(1)) / self.limit)
        return least(required_salts, lit(_MAX_SALTS)).cast("int")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Inner-, left- or anti-join possibly skewed facts to a lookup table of any size with one or a few rows per key.

    Pass ``heavy`` to reuse the fact table's key counts across several joins.
    """
    if heavy is None:
        heavy = HeavyKeys.find(facts, keys)
    if not heavy:
        return facts.join(lookup, list(keys), how)
    return (
        heavy.salt(facts, _SALT)
        .join(heavy.replicate(lookup, _SALT), [*keys, _SALT], how)
        .drop(_SALT)
    )


def join_side_table(
    facts: DataFrame, side_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a small table by broadcast, falling back to a shuffle join if it exceeds the broadcast limits."""
    head = side_table.limit(_MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > _MAX_BROADCAST_ROWS or head.nbytes > _MAX_BROADCAST_BYTES:
        return join_lookup(facts, side_table, keys, "left")
    return facts.join(
        broadcast(facts.sparkSession.createDataFrame(head)), list(keys), "left"
    )


def split_by_group_size(df: DataFrame, heavy: HeavyKeys) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into groups guaranteed to fit in one task and oversized groups, using exact counts for all groups."""
    sizes = materialize(
        _find_heavy_keys(df, heavy.keys, heavy.limit, lit(1)).withColumnRenamed(
            _SIZE, _GROUP_SIZE
        )
    )
    sized_df = _left_join_null_safe(
        heavy.salt(df, _SALT), heavy.replicate(sizes, _SALT), [*heavy.keys, _SALT]
    ).drop(_SALT)
    fits_in_task = col(_GROUP_SIZE).isNull()
    return sized_df.filter(fits_in_task).drop(_GROUP_SIZE), sized_df.filter(
        ~fits_in_task
    ).drop(_GROUP_SIZE)
