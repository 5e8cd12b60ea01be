"""Business rule settings that jobs take as parameters, with their defaults."""

from dataclasses import dataclass

# Fixed UTC offset used to display times in reports.
REPORT_OFFSET = "+03:00"


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for a face to count as showing an emotion. Both thresholds are inclusive."""

    min_confidence: float = 0.7
    min_likelihood: int = 3


@dataclass(frozen=True)
class Windowing:
    """Event-time windows ``[start, end)``, aligned to the epoch plus ``offset_seconds``.

    Windows are tumbling unless ``slide_seconds`` is set. A window expires ``lateness_seconds`` after its end, and
    streaming jobs ignore any records published for it from then on.
    """

    size_seconds: int = 30
    offset_seconds: int = 0
    lateness_seconds: int = 60
    slide_seconds: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.step_seconds <= self.size_seconds:
            raise ValueError(
                "a window needs a positive size, and a slide no longer than that"
            )
        if self.lateness_seconds < 0:
            raise ValueError("the allowed lateness cannot be negative")

    @property
    def step_seconds(self) -> int:
        """The interval between consecutive window starts."""
        return self.size_seconds if self.slide_seconds is None else self.slide_seconds

    def expiries_until(self, epoch_seconds: int) -> int:
        """Return a counter, as of ``epoch_seconds``, that increments each time a window expires."""
        return (
            epoch_seconds
            - self.offset_seconds
            - self.size_seconds
            - self.lateness_seconds
        ) // self.step_seconds

    def require_tumbling(self) -> None:
        """Raise ``ValueError`` if the windows overlap."""
        if self.step_seconds != self.size_seconds:
            raise ValueError("this needs windows that do not overlap")


@dataclass(frozen=True)
class TriggerPolicy:
    """Trigger conditions for emitting a window's buffered hits as a pane.

    Before the window ends, a pane fires once ``early_count`` hits are buffered *or* the oldest has waited the early
    delay. Afterwards, it fires once ``late_count`` hits are buffered *and* the oldest has waited the late delay.
    """

    early_count: int = 5
    early_delay_seconds: int = 10
    late_count: int = 2
    late_delay_seconds: int = 20

    def __post_init__(self) -> None:
        if (
            min(
                self.early_count,
                self.early_delay_seconds,
                self.late_count,
                self.late_delay_seconds,
            )
            < 1
        ):
            raise ValueError("firing counts and delays must be at least 1")
