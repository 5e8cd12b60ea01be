"""Replay archived tables through a streaming job that expects time-ordered input, for example to reprocess them."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from facetide.sources import files
from facetide.sources.tables import read_table
from facetide.streaming.job import Mode, StreamJob, StreamRun, target_batch_bytes


@dataclass(frozen=True)
class Archive:
    """A complete, unordered table and the name of its arrival time column."""

    path: str
    schema: StructType
    arrival: str


def replay(
    spark: SparkSession,
    workspace: str,
    start_job: Callable[..., StreamJob],
    *archives: Archive,
) -> None:
    """Run ``start_job(run, *paths)`` over the archives until all windows are closed.

    Archives that fit in one micro-batch are streamed in place. Larger ones are partitioned into consecutive,
    batch-sized time ranges and fed to the job one at a time, which keeps its state as small as in a live run.
    To resume an interrupted replay, call this again with the same ``workspace``.
    """
    checkpoint = f"{workspace}/checkpoint"
    total_bytes = sum(files.total_bytes(spark, archive.path) for archive in archives)
    files.write_text_if_absent(
        spark,
        f"{workspace}/steps",
        str(math.ceil(total_bytes / target_batch_bytes(spark))),
    )
    steps = int(files.read_text_file(spark, f"{workspace}/steps"))
    if steps <= 1:
        start_job(
            StreamRun(checkpoint, Mode.FINAL), *(archive.path for archive in archives)
        ).wait()
        return

    staging_dirs = [f"{workspace}/queue-{index}" for index in range(len(archives))]
    input_dirs = [f"{workspace}/inbox-{index}" for index in range(len(archives))]
    for archive, staging_dir, input_dir in zip(
        archives, staging_dirs, input_dirs, strict=True
    ):
        files.write_atomically(
            spark, staging_dir, partial(_write_time_partitions, spark, archive, steps)
        )
        files.make_folder(spark, input_dir)
    for step in range(steps):
        moves = [
            (f"{src}/step={step}", f"{dst}/step={step}")
            for src, dst in zip(staging_dirs, input_dirs, strict=True)
        ]
        pending_moves = [
            (source, target) for source, target in moves if files.exists(spark, source)
        ]
        for source, target in pending_moves:
            files.rename(spark, source, target)
        if step == steps - 1:
            start_job(StreamRun(checkpoint, Mode.FINAL), *input_dirs).wait()
        elif pending_moves:
            start_job(StreamRun(checkpoint, Mode.CATCH_UP), *input_dirs).wait()


def prepare_replay_source(spark: SparkSession, archive: Archive, folder: str) -> str:
    """Return a path from which the archive can be streamed in approximate time order.

    This is the archive's own path if it fits in one micro-batch, or otherwise a time-partitioned copy in ``folder``.
    """
    steps = math.ceil(
        files.total_bytes(spark, archive.path) / target_batch_bytes(spark)
    )
    if steps <= 1:
        return archive.path
    files.write_atomically(
        spark, folder, partial(_write_time_partitions, spark, archive, steps)
    )
    # The file source reads files in order of modification time, oldest first.
    for step in range(steps):
        for file_name in files.list_names(spark, f"{folder}/step={step}"):
            files.set_modification_time(
                spark, f"{folder}/step={step}/{file_name}", step + 1
            )
    return folder


def _write_time_partitions(
    spark: SparkSession, archive: Archive, steps: int, folder: str
) -> None:
    """Write an archive partitioned into consecutive time ranges with approximately equal row counts."""
    archive_df = read_table(spark, archive.path, archive.schema).withColumn(
        "_arrival", unix_micros(archive.arrival)
    )
    bounds = archive_df.approxQuantile(
        "_arrival", [step / steps for step in range(1, steps)], 0.05 / steps
    ) or [0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(bounds)), math.inf],
        inputCol="_arrival",
        outputCol="step",
    )
    bucketed_df = bucketizer.transform(archive_df).select(
        *archive.schema.names, col("step").cast("int")
    )
    bucketed_df.hint("rebalance", "step").write.partitionBy("step").parquet(folder)
