"""Backlog catch-up in bounded micro-batches for jobs that require time-ordered input.

Spark reads the oldest files first, but files written together have overlapping time ranges, and a batch boundary
may fall between them. This module measures how far any file lags behind its predecessors and extends the watermark
delay by that amount while the job processes the backlog.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, unix_seconds
from pyspark.sql.types import TimestampType

from facetide.schemas import optional, struct_type
from facetide.sources import files
from facetide.sources.tables import read_table
from facetide.streaming.job import (
    BacklogRun,
    Mode,
    StreamJob,
    target_batch_bytes,
    trigger_batch,
)

# A backlog of up to this many regular micro-batches is processed as a single batch.
_BATCHES_AT_ONCE = 2


@dataclass(frozen=True)
class _Backlog:
    """The files of one input that have not been recorded as processed."""

    paths: list[str]
    size: int = 0
    disorder_seconds: int = 0


def with_backlog_catchup(
    **time_cols: str,
) -> Callable[[Callable[..., StreamJob]], Callable[..., StreamJob]]:
    """Wrap ``start(spark, run, ...)`` to process a large backlog first. ``time_cols`` maps inputs to time columns."""

    def decorator(start: Callable[..., StreamJob]) -> Callable[..., StreamJob]:
        @wraps(start)
        def start_after_backlog(*args: object, **kwargs: object) -> StreamJob:
            bound_args = inspect.signature(start).bind(*args, **kwargs).arguments
            spark = bound_args["spark"]
            run = bound_args["run"]
            log_dir = f"{run.checkpoint}/backlogs"
            backlogs = [
                _measure_backlog(spark, bound_args[name], col, log_dir)
                for name, col in time_cols.items()
            ]
            if max(
                backlog.size for backlog in backlogs
            ) > _BATCHES_AT_ONCE * target_batch_bytes(spark):
                delay_seconds = run.disorder_seconds + max(
                    backlog.disorder_seconds for backlog in backlogs
                )
                catchup_run = BacklogRun(
                    run.checkpoint,
                    Mode.CATCH_UP,
                    run.trigger_seconds,
                    delay_seconds,
                    run.max_lag_seconds,
                )
                start(**bound_args | {"run": catchup_run}).wait()
                trigger_batch(spark, run.checkpoint)
                files.write_text_if_absent(
                    spark,
                    f"{log_dir}/{uuid4().hex}",
                    "\n".join(p for b in backlogs for p in b.paths),
                )
            return start(**bound_args)

        return start_after_backlog

    return decorator


def _measure_backlog(
    spark: SparkSession, path: str, time_col: str, log_dir: str
) -> _Backlog:
    """Measure backlog size and out-of-order lag, reading only the time column of files not logged in ``log_dir``."""
    if not files.exists(spark, path) or files.total_bytes(
        spark, path
    ) <= target_batch_bytes(spark):
        return _Backlog([])
    schema = struct_type(optional(time_col, TimestampType()))
    unread_paths = set(read_table(spark, path, schema).inputFiles())
    for name in files.list_names(spark, log_dir):
        unread_paths -= set(
            files.read_text_file(spark, f"{log_dir}/{name}").splitlines()
        )
    if not unread_paths:
        return _Backlog([])

    epoch_seconds = unix_seconds(time_col)
    time_ranges = (
        spark.read.schema(schema)
        .parquet(*map(unquote, unread_paths), recursiveFileLookup=True)
        .groupBy(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        .agg(F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
    )
    # Files with the same modification time may be read in any order, so assume the worst case.
    preceding_files = Window.orderBy(
        "file_modification_time", desc("last")
    ).rowsBetween(Window.unboundedPreceding, -1)
    file_lags = time_ranges.withColumn(
        "behind", F.max("last").over(preceding_files) + 1 - F.col("first")
    )
    size_bytes, max_lag = file_lags.agg(F.sum("file_size"), F.max("behind")).first()
    return _Backlog(sorted(unread_paths), size_bytes or 0, max(0, max_lag or 0))
