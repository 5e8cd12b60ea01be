"""Scan each key's events in time order without sending all events of a heavy key to one task.

The scanner receives one-second buckets. A large bucket is truncated to its first and last timestamp and its count.
The scanner records the seconds whose timestamps it used; if any were truncated, the scan is rerun with those in full.
Rules that wait a whole number of seconds inspect only one bucket per wait, so two passes are almost always enough.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    element_at,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from facetide.session import HEAVY_KEY_ROWS
from facetide.sources.scratch import materialize_with_metrics

# Takes a key, its buckets, and a set in which to record the seconds it used. Yields tuples that start with a second.
# Each bucket has a ``phase``, a ``second``, distinct ``instants`` in microseconds, and their ``counts``.
TimelineScanner = Callable[[tuple, Iterator[tuple], set[int]], Iterable[tuple]]

# A bucket is truncated if this many buckets of its size would exceed the heavy-key threshold.
_SECONDS_PER_HEAVY_KEY = 1_000


def scan_by_second(
    events: DataFrame,
    keys: Sequence[str],
    scanner: TimelineScanner,
    output_ddl: str,
    **metric_exprs: Column,
) -> tuple[DataFrame, dict]:
    """Run ``scanner`` over events in phase and time order. Events need ``keys``, ``phase`` and ``instant`` columns.

    Returns a materialized table of ``keys``, ``second`` and the ``output_ddl`` columns, and the ``metric_exprs`` values.
    """
    spark = events.sparkSession
    base_fields, output_fields = map(
        StructType.fromDDL, ("is_request boolean, second long", output_ddl)
    )
    schema = StructType([*events.select(*keys).schema, *base_fields, *output_fields])
    max_instants = max(2, HEAVY_KEY_ROWS.of(spark) // _SECONDS_PER_HEAVY_KEY)

    def scan_key(key: tuple, buckets: Iterator[tuple]) -> Iterator[tuple]:
        used_seconds, truncated_seconds = set(), set()

        def track_truncated_buckets() -> Iterator[tuple]:
            for bucket in buckets:
                if bucket.is_abridged:
                    truncated_seconds.add(bucket.second)
                yield bucket

        yield from (
            (*key, False, *row)
            for row in scanner(key, track_truncated_buckets(), used_seconds)
        )
        yield from (
            (*key, True, second, *[None] * len(output_fields))
            for second in used_seconds & truncated_seconds
        )

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = (
            bucket for batch in batches for bucket in batch.itertuples(index=False)
        )
        rows = (
            row
            for key, key_buckets in groupby(buckets, lambda bucket: bucket[: len(keys)])
            for row in scan_key(key, key_buckets)
        )
        for chunk in batched(rows, 10_000):
            yield pd.DataFrame(chunk, columns=schema.names, dtype=object)

    buckets = _group_by_second(events, keys)
    all_requests = None
    flagged_df = buckets.withColumn("is_request", lit(None))
    while True:
        truncated_df = _truncate_instants(
            flagged_df, (size("instants") > max_instants) & col("is_request").isNull()
        )
        # Use a fixed rather than adaptive partition count: partitions that are small in bytes are still slow in Python.
        sorted_df = (
            truncated_df.select(
                *keys, "phase", "second", "instants", "counts", "is_abridged"
            )
            .repartition(spark.sparkContext.defaultParallelism, *keys)
            .sortWithinPartitions(*keys, "phase", "second")
        )
        scanned_df = sorted_df.mapInPandas(scan_partition, schema)
        result_df, metrics = materialize_with_metrics(
            scanned_df, requests=count_if("is_request"), **metric_exprs
        )
        if not metrics["requests"]:
            return result_df.drop("is_request"), metrics
        new_requests = result_df.where("is_request").select(
            *keys, "second", "is_request"
        )
        all_requests = (
            new_requests if all_requests is None else all_requests.union(new_requests)
        )
        flagged_df = buckets.join(all_requests, [*keys, "second"], "left")


def _group_by_second(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        events.groupBy(*keys, "phase", "instant")
        .count()
        .groupBy(*keys, "phase", unix_seconds("instant").alias("second"))
        .agg(
            sort_array(
                collect_list(struct(unix_micros("instant").alias("micros"), "count"))
            ).alias("events"),
            F.sum("count").alias("total"),
        )
        .withColumns({"instants": col("events.micros"), "counts": col("events.count")})
        .drop("events")
    )


def _truncate_instants(buckets: DataFrame, condition: Column) -> DataFrame:
    is_truncated = col("is_abridged")
    endpoints = array(element_at("instants", 1), element_at("instants", -1))
    return buckets.withColumn("is_abridged", condition).withColumns(
        {
            "instants": when(is_truncated, endpoints).otherwise(col("instants")),
            "counts": when(is_truncated, array(col("total") - 1, lit(1))).otherwise(
                col("counts")
            ),
        }
    )
