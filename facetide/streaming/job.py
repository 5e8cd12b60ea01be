"""Shared infrastructure for streaming jobs: file sources, watermarks, idempotent writes and query lifecycle."""

import time
from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum
from threading import Event
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from facetide.functions.times import MICROS, add_seconds
from facetide.schemas import MESSAGE_SCHEMA
from facetide.session import BATCH_BYTES_PER_CORE, is_local, temporary_settings
from facetide.sources import files
from facetide.sources.scratch import scratch_scope
from facetide.sources.tables import append_unless_empty, repartition_small_scan

# Writes one micro-batch. The second argument is its load ID, which is stable if the batch is replayed on restart.
BatchWriter = Callable[[DataFrame, str], object]

# Flag column for ticks: heartbeat rows that carry only a timestamp.
_TICK = "_tick"

# Epoch seconds after the year 9999, and therefore later than every window, session and timeout.
_FINAL_TICK_SECONDS = 260_000_000_000

# Spark's watermarks start in 1970 and would drop earlier rows, so timestamps are shifted forward by this many seconds.
_WATERMARK_OFFSET = 100_000_000_000

# Default query settings, applied unless the session already sets them.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# By default, Spark would launch one listing task per new file. File sources re-read this setting for every batch.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Mode(StrEnum):
    """How long a job runs. A checkpoint can be reused across modes until it is used in ``FINAL``."""

    LIVE = "live"
    """Run until stopped."""

    CATCH_UP = "catch-up"
    """Process the available input, then stop. Open windows stay in the checkpoint for the next run."""

    FINAL = "final"
    """Like ``CATCH_UP``, but treat the input as complete: close and write every open window."""


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one run of a streaming job.

    Jobs that track a watermark expect input to be time-ordered across micro-batches; order within a batch does not
    matter. ``disorder_seconds`` delays the watermark to allow for out-of-order rows.

    The watermark does not advance while the input is idle unless ``max_lag_seconds``, an upper bound on how long a
    row takes to reach the job, is set. That option cannot be added to or removed from an existing checkpoint.
    """

    checkpoint: str
    mode: Mode = Mode.LIVE
    trigger_seconds: int = 1
    disorder_seconds: int = 0
    max_lag_seconds: int | None = None

    def stage(self, name: str) -> Self:
        """Return a copy of this run with a separate checkpoint for one stage of a larger job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


class BacklogRun(StreamRun):
    """A run that limits batch size even for ordered input. It ignores ticks, which apply to the entire backlog."""


def target_batch_bytes(spark: SparkSession) -> int:
    """Return the target input size of one micro-batch on this cluster, in bytes."""
    return BATCH_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism


def advance_clock(spark: SparkSession, checkpoint: str, timestamp: datetime) -> None:
    """Signal that all input before ``timestamp`` has arrived, so that an idle job can close its windows."""
    _write_tick(spark, checkpoint, int(timestamp.timestamp()))


def trigger_batch(spark: SparkSession, checkpoint: str) -> None:
    """Trigger a micro-batch on an idle job without advancing its clock."""
    files.write_text_if_absent(
        spark, f"{checkpoint}/clock/{uuid4().hex}", str(-_WATERMARK_OFFSET)
    )


def is_final_clock(clock_micros: int) -> bool:
    """Return whether a final run has advanced the clock, allowing for any out-of-order delay subtracted from it."""
    return clock_micros > 0.99 * _FINAL_TICK_SECONDS * MICROS


def to_watermark_time(timestamp: Column) -> Column:
    """Shift a timestamp forward by the watermark offset used in ``keep_time``."""
    return add_seconds(timestamp, _WATERMARK_OFFSET)


def from_watermark_time(watermark_time: Column) -> Column:
    """Remove the offset added by ``to_watermark_time``."""
    return add_seconds(watermark_time, -_WATERMARK_OFFSET)


def _write_tick(spark: SparkSession, checkpoint: str, epoch_seconds: int) -> None:
    files.write_text_if_absent(
        spark, f"{checkpoint}/clock/{epoch_seconds}", str(epoch_seconds)
    )


class StreamJob:
    """Manages a job's streaming queries. Call ``wait`` or ``stop``, or use a ``with`` block to stop them on exit."""

    def __init__(self, spark: SparkSession, run: StreamRun) -> None:
        self.spark = spark
        self.run = run
        self.queries: list[StreamingQuery] = []
        self._while_running = ExitStack()
        self._stop_wanted = Event()
        self._batch_written = Event()
        if run.mode != Mode.FINAL and files.exists(
            spark, f"{run.checkpoint}/clock/{_FINAL_TICK_SECONDS}"
        ):
            raise RuntimeError(
                f"a final run has closed all windows of {run.checkpoint}; use a new checkpoint"
            )

    def source(
        self,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        in_order: bool = False,
    ) -> DataFrame:
        """Stream the files under ``path`` recursively, reading each once regardless of age. The path must exist.

        A backlog is read in size-limited micro-batches unless ``in_order`` is set: files written together share a
        time range and must stay in the same batch. Such jobs process long backlogs through ``with_backlog_catchup``.
        """
        options = {
            "recursiveFileLookup": "true",
            "maxFileAge": f"{_FINAL_TICK_SECONDS}s",
        }
        if not in_order or isinstance(self.run, BacklogRun):
            options["maxBytesPerTrigger"] = str(target_batch_bytes(self.spark))
        return self.spark.readStream.load(path, file_format, schema, **options)

    def spread_source(
        self, path: str, schema: StructType, in_order: bool = False
    ) -> DataFrame:
        """Stream Parquet rows that are expensive to process, repartitioning a small backlog to use idle cores."""
        df = self.source(path, schema, in_order=in_order)
        return df if self.run.mode == Mode.LIVE else repartition_small_scan(df, path)

    def topic(self, path: str, in_order: bool = False) -> DataFrame:
        """Stream messages from a topic folder."""
        return self.spread_source(path, MESSAGE_SCHEMA, in_order)

    def with_ticks(
        self, df: DataFrame, time_col: str, never_idle: bool = False
    ) -> DataFrame:
        """Add a tick row, timestamped in ``time_col``, for each ``advance_clock`` call and for a final run.

        If ``max_lag_seconds`` is set, every trigger also emits a tick. ``never_idle`` enables per-trigger ticks even
        without it, in which case they have a null timestamp and only force batches to run.
        """
        tick_dir = f"{self.run.checkpoint}/clock"
        max_lag = self.run.max_lag_seconds
        files.make_folder(self.spark, tick_dir)
        if self.run.mode == Mode.FINAL:
            _write_tick(self.spark, self.run.checkpoint, _FINAL_TICK_SECONDS)
        seconds_df = self.spark.readStream.text(tick_dir).select(
            col("value").cast("long")
        )
        if never_idle or max_lag is not None:
            triggers_df = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            seconds_df = seconds_df.union(
                triggers_df.select(unix_seconds(current_timestamp()) - lit(max_lag))
            )
        if isinstance(self.run, BacklogRun):
            seconds_df = seconds_df.select(lit(-_WATERMARK_OFFSET).alias("value"))
        ticks_df = seconds_df.select(
            timestamp_seconds("value").alias(time_col), lit(True).alias(_TICK)
        )
        # Poll the tick source first, so that a tick is never read ahead of the files written before it.
        return ticks_df.unionByName(
            df.withColumn(_TICK, lit(False)), allowMissingColumns=True
        )

    def keep_time(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add a watermark driven by ticks and ``time_col``. The returned column is shifted by ``to_watermark_time``.

        The watermark lags by an extra millisecond, so that rows with the same timestamp can span multiple batches.
        """
        shifted_df = self.with_ticks(df, time_col).withColumn(
            time_col, to_watermark_time(col(time_col))
        )
        watermarked_df = shifted_df.withWatermark(
            time_col, f"{self.run.disorder_seconds}.001 seconds"
        )
        # Drop ticks with a generator. A filter, here or downstream, would be pushed below the watermark operator.
        data_struct = struct(*(name for name in df.columns if name != time_col))
        return watermarked_df.select(
            time_col, inline(when(~col(_TICK), array(data_struct)))
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        batch_writer: BatchWriter,
        output_mode: str = "append",
    ) -> Self:
        """Start a streaming query that passes each micro-batch to ``batch_writer``."""
        checkpoint = f"{self.run.checkpoint}/{name}"
        # Batch IDs restart with every new checkpoint, so load IDs also include a token stored in the checkpoint.
        files.write_text_if_absent(self.spark, f"{checkpoint}/token", uuid4().hex[:12])
        token = files.read_text_file(self.spark, f"{checkpoint}/token")
        started_batch_ids = files.list_names(self.spark, f"{checkpoint}/offsets")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if str(batch_id) in started_batch_ids:
                # Writers skip loads committed before a restart, but Spark still needs the rows to update its state.
                batch_df.write.save(format="noop", mode="append")
            with scratch_scope():
                batch_writer(batch_df, f"{name}-{token}-{batch_id:09d}")
            if self._stop_wanted.is_set():
                # Pause so that the query is stopped here rather than during the next batch.
                self._batch_written.set()
                time.sleep(1)

        is_live = self.run.mode == Mode.LIVE
        trigger = (
            {"processingTime": f"{self.run.trigger_seconds} seconds"}
            if is_live
            else {"availableNow": True}
        )
        stream_writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": parallelism}
            if is_local(self.spark)
            else {}
        )
        self._while_running.enter_context(
            self._unless_chosen({_LISTING_PARALLELISM_KEY: parallelism})
        )
        with self._unless_chosen(_DEFAULT_SETTINGS | shuffle_settings):
            self.queries.append(
                stream_writer.start(
                    checkpointLocation=checkpoint, queryName=f"{name}-{token}"
                )
            )
        return self

    def append(self, name: str, df: DataFrame, table: str, schema: StructType) -> Self:
        """Create the table folder if needed and start a query that appends to it."""
        files.make_folder(self.spark, table)
        output_df = df.select(*schema.names)
        return self.start(
            name,
            output_df,
            lambda batch, load_id: append_unless_empty(batch, table, schema, load_id),
        )

    def adopt(self, other: "StreamJob") -> Self:
        """Add another job's queries to this job, so that they are awaited and stopped together."""
        self.queries += other.queries
        self._while_running.push(other)
        return self

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        with self:
            pending = self.queries
            while pending:
                pending = [query for query in pending if not query.awaitTermination(1)]

    def run_on(self, seconds: float) -> None:
        """Block until each live query has caught up and then finished a batch started at least ``seconds`` later."""
        for query in self.queries:
            while not query.lastProgress and not query.awaitTermination(0.2):
                pass
            target_time = time.time() + seconds
            while not query.awaitTermination(0.2):
                if (
                    datetime.fromisoformat(query.lastProgress.timestamp).timestamp()
                    >= target_time
                ):
                    break

    def stop_between_batches(self) -> None:
        """Stop gracefully after the current batch is written, so that none of its Spark jobs is interrupted."""
        self._stop_wanted.set()
        while any(
            query.isActive and query.status["isTriggerActive"] for query in self.queries
        ):
            if self._batch_written.wait(0.1):
                break
        self.stop()

    def stop(self) -> None:
        """Stop all queries immediately. The next run reprocesses any unfinished batch."""
        for query in self.queries:
            query.stop()
        self._while_running.close()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def _unless_chosen(self, defaults: dict[str, str]) -> AbstractContextManager[None]:
        """Temporarily apply defaults for any settings that the session has not set."""
        unset = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        return temporary_settings(self.spark, unset)
