"""Compact the many small files that live publishing writes to a topic into a few files per day."""

import math
from collections import defaultdict
from itertools import accumulate, chain
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from facetide.functions.numbers import sum_or_zero
from facetide.functions.times import date_at, format_day
from facetide.operators.messages import payload_bytes
from facetide.schemas import MESSAGE_SCHEMA
from facetide.sources import files
from facetide.sources.tables import read_table, write_loads

# A day needs no compaction if its files average at least this fraction of the target size, allowing one extra file.
_MIN_FILL_RATIO = 0.25


def compact_topic(
    spark: SparkSession, topic: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Compact each UTC day's small files into files of about ``target_bytes``, and return a per-day summary.

    Messages are not modified. Already compacted days and loads that arrive concurrently are skipped. Replaced files
    are backed up in ``<topic>-replaced``. New files are fully written before any old file is moved, and the next run
    completes an interrupted commit; until then, readers miss the affected days. A streaming reader would reprocess the
    new files as new messages, so only compact topics that have no streaming consumers.
    """
    staging_root = f"{topic}/_compactions"
    for compaction_id in files.list_names(spark, staging_root):
        _commit_compaction(spark, topic, f"{staging_root}/{compaction_id}")
    # Compacted files are smaller than their combined inputs, sometimes by enough to warrant another pass.
    while fragmented_days := _find_fragmented_days(spark, topic, target_bytes):
        _commit_compaction(
            spark,
            topic,
            _stage_compacted_loads(spark, fragmented_days, staging_root, target_bytes),
        )
    return _summarize_days(_read_with_file_metadata(spark, topic))


def _read_with_file_metadata(spark: SparkSession, topic: str) -> DataFrame:
    return read_table(spark, topic, MESSAGE_SCHEMA).select(
        "*", "_metadata.file_path", "_metadata.file_size"
    )


def _find_fragmented_days(
    spark: SparkSession, topic: str, target_bytes: int
) -> dict[str, dict[str, int]]:
    """Return ``{day: {path: size}}`` for days that have too many files or share a file with another day."""
    file_listing = (
        _read_with_file_metadata(spark, topic)
        .select(format_day(col("publish_time")), "file_path", "file_size")
        .distinct()
    )
    file_sizes_by_day = defaultdict(dict)
    day_count_by_file = defaultdict(int)
    for day, path, size in file_listing.collect():
        file_sizes_by_day[day][unquote(path)] = size
        day_count_by_file[unquote(path)] += 1
    return {
        day: sizes
        for day, sizes in file_sizes_by_day.items()
        if len(sizes) > 1 + sum(sizes.values()) / (_MIN_FILL_RATIO * target_bytes)
        or max(map(day_count_by_file.get, sizes)) > 1
    }


def _stage_compacted_loads(
    spark: SparkSession,
    file_sizes_by_day: dict[str, dict[str, int]],
    staging_root: str,
    target_bytes: int,
) -> str:
    """Write compacted loads to a hidden staging folder, then a manifest of the replaced files. Returns the folder."""
    compaction_id = uuid4().hex
    source_paths = sorted(set(chain.from_iterable(file_sizes_by_day.values())))
    partition_counts = {
        day: math.ceil(sum(sizes.values()) / target_bytes)
        for day, sizes in file_sizes_by_day.items()
    }
    partition_offsets = dict(
        zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            strict=False,
        )
    )
    day = format_day(col("publish_time"))
    bucket = pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"),
        _look_up(partition_counts, day),
    )
    # Assign one partition per output file. Hash partitioning by load would give some tasks several and others none.
    partition_id = (_look_up(partition_offsets, day) + bucket).cast("int")
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        *source_paths, recursiveFileLookup=True
    )
    loads = messages.withColumns(
        {"load": concat_ws("-", day, lit(compaction_id), bucket), "task": partition_id}
    )
    write_loads(
        loads.repartitionById(sum(partition_counts.values()), "task").drop("task"),
        f"{staging_root}/{compaction_id}",
    )
    files.write_text_if_absent(
        spark, f"{staging_root}/{compaction_id}/_replaces", "\n".join(source_paths)
    )
    return f"{staging_root}/{compaction_id}"


def _look_up(mapping: dict[str, int], key: Column) -> Column:
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[key]


def _commit_compaction(spark: SparkSession, topic: str, staging_folder: str) -> None:
    """Complete the remaining file moves of a staged compaction. One without a manifest is incomplete and skipped."""
    loads = [
        name
        for name in files.list_names(spark, staging_folder)
        if name.startswith("load=")
    ]
    if not loads or not files.exists(spark, f"{staging_folder}/_replaces"):
        return
    backup_folder = files.new_backup_folder(spark, topic)
    for index, path in enumerate(
        files.read_text_file(spark, f"{staging_folder}/_replaces").splitlines()
    ):
        if files.exists(spark, path):
            files.rename(spark, path, f"{backup_folder}/{index}.parquet")
    for load in loads:
        files.rename(spark, f"{staging_folder}/{load}", f"{topic}/{load}")


def _summarize_days(messages: DataFrame) -> DataFrame:
    day = date_at(col("publish_time")).alias("publish_day")
    message_stats = messages.groupBy(day).agg(
        count("*").alias("messages"),
        count_distinct("message_id").alias("message_ids"),
        sum_or_zero(payload_bytes()).alias("payload_bytes"),
    )
    files_by_day = (
        messages.select(day, "file_path", "file_size").distinct().groupBy("publish_day")
    )
    return message_stats.join(
        files_by_day.agg(
            count("*").alias("files"), F.sum("file_size").alias("file_bytes")
        ),
        "publish_day",
    )
