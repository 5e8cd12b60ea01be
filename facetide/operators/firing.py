"""Split one window's hits into panes according to the trigger policy.

Only arrival times are used, with two or three lookups per trigger delay regardless of the number of hits. Times are
epoch microseconds, and a hit's *rank* is its zero-based position in arrival order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from facetide.functions.times import MICROS
from facetide.settings import TriggerPolicy

EARLY, ON_TIME, LATE = "EARLY", "ON_TIME", "LATE"


class Arrivals:
    """Hit arrival times, given as distinct, ascending ``instants`` and the hit count at each.

    ``seconds_asked`` tracks the seconds whose exact timestamps a lookup depended on.
    """

    def __init__(self, instants: np.ndarray, counts: np.ndarray) -> None:
        self._instants = instants
        self._through = counts.cumsum()
        self.total = int(self._through[-1])
        self.seconds_asked: set[int] = set()

    def time_of(self, rank: int) -> int:
        """Return the arrival time of the hit with the given rank."""
        instant = self._instant_at(rank)
        self.seconds_asked.add(instant // MICROS)
        return instant

    def count_before(self, instant: int) -> int:
        """Count the hits that arrived strictly before ``instant``."""
        self.seconds_asked.add(instant // MICROS)
        return self._rank_at(instant)

    def seconds_of(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Yield each second containing hits ranked in ``[start, stop)``, with the hit counts before and within it."""
        while start < stop:
            second = self._instant_at(start) // MICROS
            preceding_count = self._rank_at(second * MICROS)
            start = self._rank_at((second + 1) * MICROS)
            yield second, preceding_count, start - preceding_count

    def _instant_at(self, rank: int) -> int:
        return int(self._instants[self._through.searchsorted(rank, "right")])

    def _rank_at(self, instant: int) -> int:
        position = self._instants.searchsorted(instant)
        return int(self._through[position - 1]) if position else 0


class PaneRun(NamedTuple):
    """Consecutive ``panes`` of ``size`` hits each, starting at rank ``first``. ``timing`` is None for pending hits."""

    first: int
    size: int
    timing: str | None
    panes: int = 1

    @property
    def stop(self) -> int:
        """The exclusive end rank of the run."""
        return self.first + self.size * self.panes


def split_early_panes(
    arrivals: Arrivals, policy: TriggerPolicy, now: int, has_ended: bool
) -> Iterator[PaneRun]:
    """Split hits that arrived before the window's end into panes. Early panes can fire up to and including ``now``."""
    start = 0
    arrived_count = arrivals.count_before(now + 1)
    while start < arrived_count:
        deadline = arrivals.time_of(start) + policy.early_delay_seconds * MICROS
        buffered_count = min(arrivals.count_before(deadline), arrived_count) - start
        if buffered_count >= policy.early_count:
            # Later panes cannot have an earlier deadline, so the count trigger fires for every full batch of hits.
            run = PaneRun(
                start, policy.early_count, EARLY, buffered_count // policy.early_count
            )
        elif deadline <= now:
            run = PaneRun(start, buffered_count, EARLY)
        else:
            break
        yield run
        start = run.stop
    if start < arrivals.total:
        yield PaneRun(start, arrivals.total - start, ON_TIME if has_ended else None)


def split_late_panes(
    arrivals: Arrivals, policy: TriggerPolicy, now: int, has_expired: bool
) -> Iterator[PaneRun]:
    """Split hits that arrived after the window's end into panes."""
    start = 0
    arrived_count = arrivals.count_before(now + 1)
    while start + policy.late_count <= arrived_count:
        deadline = arrivals.time_of(start) + policy.late_delay_seconds * MICROS
        if deadline > now:
            break
        run = PaneRun(
            start, max(arrivals.count_before(deadline) - start, policy.late_count), LATE
        )
        yield run
        start = run.stop
    if start < arrivals.total:
        yield PaneRun(start, arrivals.total - start, LATE if has_expired else None)
