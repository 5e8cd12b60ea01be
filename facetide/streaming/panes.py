"""Emotion counts on a live topic with early, on-time and late panes.

Spark's triggers apply to a whole query, and its keyed state would send all of a window's hits to a single task.
Instead, pending hits are stored in a state table next to the checkpoint. Each micro-batch combines them with its new
hits and assigns panes using regular joins and aggregations. A window's state is evicted when the window expires.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.types import IntegerType, LongType, TimestampType

from facetide.functions.times import MICROS
from facetide.operators.panes import TriggerClock, assign_panes, collect_fired_panes
from facetide.operators.skew import join_side_table
from facetide.operators.windows import has_expired
from facetide.plans.emotion_windows import WindowOutputs
from facetide.schemas import (
    HIT_SCHEMA,
    PANE_TABLE_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
    optional,
    struct_type,
)
from facetide.settings import TriggerPolicy, Thresholds, Windowing
from facetide.sources.scratch import cached
from facetide.sources.versioned import VersionedTable
from facetide.streaming.backlog import with_backlog_catchup
from facetide.streaming.intake import BatchSummary, MessageIntake
from facetide.streaming.job import StreamJob, StreamRun, is_final_clock

_PENDING_HIT = struct_type(
    WINDOW_TABLE_SCHEMA["window_start"],
    WINDOW_TABLE_SCHEMA["window_end"],
    *HIT_SCHEMA,
    optional("message_id", LongType()),
    optional("publish_time", TimestampType()),
    optional("arrival", TimestampType()),
)

# State schema: pending hits, plus one row per open window and emotion with the number of panes emitted so far.
_OPEN_WINDOWS = struct_type(*_PENDING_HIT, optional("panes_so_far", IntegerType()))


def open_windows_table(spark: SparkSession, checkpoint: str) -> VersionedTable:
    """Return the pane job's state table for the given checkpoint."""
    return VersionedTable(spark, f"{checkpoint}/open_windows", _OPEN_WINDOWS)


@dataclass
class _PaneWriter:
    """Emits panes and updates state for each micro-batch of validated messages and ticks."""

    state: VersionedTable
    intake: MessageIntake
    policy: TriggerPolicy
    disorder_seconds: int
    wall_clock: bool

    # How far the topic clock lagged the wall clock when this run last received a message, in microseconds.
    _lag: int | None = None

    def write(self, batch_df: DataFrame, load_id: str) -> None:
        # State is committed last. If it already has this load, reprocessing would duplicate the batch's pending hits.
        if self.state.has_load(load_id):
            return
        with cached(batch_df):
            summary = self.intake.summarize(batch_df)
            topic_time = self._topic_time(summary)
            is_idle = not summary.messages
            if is_idle and self.state.read().isEmpty():
                return
            previous_watermark, watermark = self.state.advance_clock(
                topic_time, load_id
            )
            hits_df = self.intake.open_hits(
                batch_df, summary, previous_watermark, load_id
            ).select(*_PENDING_HIT.names)
            self._fire(
                hits_df,
                TriggerClock(watermark, summary.arrival if self.wall_clock else None),
                load_id,
                is_idle,
            )

    def _topic_time(self, summary: BatchSummary) -> int | None:
        """Derive the topic clock from a batch. With ``wall_clock``, it advances with processing time while idle."""
        candidate_times = [] if summary.clock is None else [summary.clock]
        if self.wall_clock and summary.messages:
            self._lag = summary.arrival - summary.clock
        elif self._lag is not None and summary.arrival is not None:
            candidate_times.append(summary.arrival - self._lag)
        return (
            max(candidate_times) - self.disorder_seconds * MICROS
            if candidate_times
            else None
        )

    def _fire(
        self, new_hits_df: DataFrame, clock: TriggerClock, load_id: str, is_idle: bool
    ) -> None:
        """Append the panes that are due, then save the remaining state. A batch that changes nothing writes no rows."""
        is_hit = col("panes_so_far").isNull()
        is_expired = has_expired(self.intake.windowing, clock.topic)
        state_df = self.state.read()
        if is_idle and state_df.filter(is_hit | is_expired).isEmpty():
            return
        hits_df = new_hits_df.unionByName(state_df.filter(is_hit).drop("panes_so_far"))
        pane_counts_df = state_df.filter(~is_hit).select(*WINDOW_KEY, "panes_so_far")
        with cached(
            assign_panes(hits_df, self.intake.windowing, self.policy, clock)
        ) as assigned_df:
            panes_df = self.intake.outputs.append_batch(
                _offset_pane_indexes(collect_fired_panes(assigned_df), pane_counts_df),
                PANE_TABLE_SCHEMA,
                load_id,
            )
            if is_final_clock(clock.topic):
                self.state.clear(load_id)
            elif (
                panes_df is not None
                or not is_idle
                or not state_df.filter(is_expired).isEmpty()
            ):
                new_counts_df = (
                    pane_counts_df
                    if panes_df is None
                    else _update_pane_counts(panes_df, pane_counts_df)
                )
                new_state_df = assigned_df.filter(col("timing").isNull()).unionByName(
                    new_counts_df, allowMissingColumns=True
                )
                self.state.replace(new_state_df.filter(~is_expired), load_id)


def _offset_pane_indexes(panes_df: DataFrame, pane_counts_df: DataFrame) -> DataFrame:
    pane_index = col("pane_index") + coalesce("panes_so_far", lit(0))
    return join_side_table(panes_df, pane_counts_df, WINDOW_KEY).withColumn(
        "pane_index", pane_index
    )


def _update_pane_counts(panes_df: DataFrame, pane_counts_df: DataFrame) -> DataFrame:
    combined_df = pane_counts_df.union(
        panes_df.select(*WINDOW_KEY, col("pane_index") + 1)
    )
    return combined_df.groupBy(*WINDOW_KEY).agg(
        F.max("panes_so_far").alias("panes_so_far")
    )


@with_backlog_catchup(topic="publish_time")
def start_emotion_panes(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    outputs: WindowOutputs,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
    policy: TriggerPolicy = TriggerPolicy(),
    wall_clock: bool = False,
) -> StreamJob:
    """Append early, on-time and late panes to the window table. No hit is emitted twice, and no pane is empty.

    Windows end and expire according to the topic clock. By default, the policy's delays use the same clock, which
    makes the panes deterministic. With ``wall_clock``, delays are measured in processing time from when the job
    received a hit; they elapse, and the topic clock advances, even while no messages arrive. A hit that was published
    in time but read after its window closed is written to the stragglers table.
    """
    job = StreamJob(spark, run)
    intake = MessageIntake(outputs, thresholds, windowing)
    validated_df = intake.judge(job.topic(topic, in_order=True)).withColumn(
        "clock", col("publish_time")
    )
    stream_df = job.with_ticks(validated_df, "clock", never_idle=wall_clock)
    arrival_time = current_timestamp() if wall_clock else col("publish_time")
    writer = _PaneWriter(
        open_windows_table(spark, run.checkpoint),
        intake,
        policy,
        run.disorder_seconds,
        wall_clock,
    )
    outputs.create(spark)
    return job.start(
        "panes", stream_df.withColumn("arrival", arrival_time), writer.write
    )
