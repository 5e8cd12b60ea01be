"""Early, on-time and late panes in discarding mode: each holds only the hits since the previous pane.

A pane's start depends on all earlier hits in its window, and a busy topic has only a few windows open. Processing
each window in a single task would not scale, so hits are grouped by arrival second. Pane boundaries are computed from
per-second summaries (see ``timelines``) and joined back to the hits, which are ranked within each second.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, unix_micros, unix_seconds

from facetide.functions.times import MICROS
from facetide.operators.firing import (
    Arrivals,
    PaneRun,
    split_early_panes,
    split_late_panes,
)
from facetide.operators.ordering import PRECEDING_WEIGHT, rank_within_groups
from facetide.operators.skew import HeavyKeys, join_lookup
from facetide.operators.timelines import scan_by_second
from facetide.operators.windows import pane_aggregates
from facetide.schemas import WINDOW_KEY
from facetide.session import HEAVY_KEY_ROWS
from facetide.settings import TriggerPolicy, Windowing

# ``phase`` is true for late hits.
_SECOND_KEY = ("ends_at", "emotion", "phase", "second")

# One row per pane run and second, where ``hits`` is that second's hit count. Hits ranked in ``[first, stop)`` fill
# panes of ``size``, numbered from ``pane_index``. Ranks are relative to the second, so ``first`` may be negative.
_PANE_BOUNDARY_COLUMNS = "phase boolean, hits long, first long, stop long, size long, pane_index int, timing string"


@dataclass(frozen=True)
class TriggerClock:
    """The current time for trigger evaluation, in epoch microseconds. By default every window has expired.

    Windows end and expire according to ``topic`` time. Trigger delays use ``wall`` time if set, else ``topic`` time.
    """

    topic: int = 2**62
    wall: int | None = None


def assign_panes(
    hits: DataFrame,
    windowing: Windowing = Windowing(),
    policy: TriggerPolicy = TriggerPolicy(),
    clock: TriggerClock = TriggerClock(),
) -> DataFrame:
    """Add each hit's 0-based ``pane_index`` and its pane's ``timing``, which is null until the pane fires.

    ``hits`` must have the window columns, ``message_id``, ``publish_time`` and an ``arrival`` timestamp on the same
    clock as the trigger delays. An expiring delay fires before a hit that arrives at the same instant is added.
    """
    keyed = hits.withColumns(
        {
            "ends_at": unix_micros("window_end"),
            "phase": col("publish_time") >= col("window_end"),
            "second": unix_seconds("arrival"),
        }
    )
    splitter = _PaneSplitter(policy, windowing.lateness_seconds * MICROS, clock)
    arrivals = keyed.withColumn("instant", col("arrival"))
    boundaries, metrics = scan_by_second(
        arrivals,
        ["ends_at", "emotion"],
        splitter.cut,
        _PANE_BOUNDARY_COLUMNS,
        busiest=F.max("hits"),
    )
    heavy = HeavyKeys(_SECOND_KEY, HEAVY_KEY_ROWS.of(hits.sparkSession))
    if (metrics["busiest"] or 0) > heavy.limit:
        heavy = HeavyKeys.find(
            boundaries.filter(col("first") <= 0), _SECOND_KEY, weight=col("hits")
        )
    ranked = rank_within_groups(
        keyed, _SECOND_KEY, ["arrival", "message_id"], heavy=heavy
    )
    pane_offset = call_function(
        "div", col(PRECEDING_WEIGHT) - col("first"), col("size")
    )
    return (
        join_lookup(ranked, boundaries, _SECOND_KEY, heavy=heavy)
        .filter(
            (col("first") <= col(PRECEDING_WEIGHT))
            & (col(PRECEDING_WEIGHT) < col("stop"))
        )
        .select(
            *hits.columns,
            (col("pane_index") + pane_offset).cast("int").alias("pane_index"),
            "timing"
        )
    )


def collect_fired_panes(assigned_hits: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_panes`` into one row per fired pane, with its faces."""
    fired_hits = assigned_hits.filter(col("timing").isNotNull())
    return fired_hits.groupBy(*WINDOW_KEY, "pane_index", "timing").agg(
        *pane_aggregates()
    )


@dataclass(frozen=True)
class _PaneSplitter:
    """Applies the trigger policy to the per-second summaries of one window and emotion."""

    policy: TriggerPolicy
    lateness: int
    clock: TriggerClock

    def cut(
        self, window_key: tuple, summaries: Iterator[tuple], accessed_seconds: set[int]
    ) -> Iterator[tuple]:
        ends_at = window_key[0]
        pane_index = 0
        is_pending = False
        for is_late, phase_summaries in groupby(summaries, attrgetter("phase")):
            instants, counts = zip(
                *map(attrgetter("instants", "counts"), phase_summaries), strict=True
            )
            arrivals = Arrivals(np.concatenate(instants), np.concatenate(counts))
            # Late hits are never emitted while early hits are still pending.
            for run in (
                [PaneRun(0, arrivals.total, None)]
                if is_pending
                else self._cut_phase(arrivals, ends_at, is_late)
            ):
                for second, offset, hit_count in arrivals.seconds_of(
                    run.first, run.stop
                ):
                    yield second, is_late, hit_count, run.first - offset, run.stop - offset, run.size, pane_index, run.timing
                pane_index = pane_index + run.panes
                is_pending = run.timing is None
            accessed_seconds |= arrivals.seconds_asked

    def _cut_phase(
        self, arrivals: Arrivals, ends_at: int, is_late: bool
    ) -> Iterator[PaneRun]:
        topic_time = self.clock.topic
        wall_time = self.clock.wall
        if is_late:
            return split_late_panes(
                arrivals,
                self.policy,
                wall_time or topic_time,
                has_expired=ends_at + self.lateness <= topic_time,
            )
        return split_early_panes(
            arrivals,
            self.policy,
            wall_time or min(topic_time, ends_at - 1),
            has_ended=ends_at <= topic_time,
        )
