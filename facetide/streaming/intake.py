"""Micro-batch handling shared by the window and pane jobs: validation, time tracking and row routing."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from facetide.functions.faces import has_any_emotion
from facetide.operators.messages import validate_messages, clear_raw_fields_if_valid
from facetide.operators.validation import accepted, refused
from facetide.operators.windows import has_expired, hits_in_time
from facetide.plans.emotion_windows import WindowOutputs
from facetide.schemas import HIT_TABLE_SCHEMA, QUARANTINED_MESSAGE_SCHEMA
from facetide.settings import Thresholds, Windowing
from facetide.sources.tables import append_rows, append_unless_empty


class BatchSummary(NamedTuple):
    """Statistics for one micro-batch. Times are epoch microseconds, or None if the batch has no matching row."""

    clock: int | None
    arrival: int | None
    earliest_hit: int | None
    messages: int
    invalid: int


@dataclass(frozen=True)
class MessageIntake:
    """Validates and routes incoming messages using a job's outputs, thresholds and window settings."""

    outputs: WindowOutputs
    thresholds: Thresholds
    windowing: Windowing

    def judge(self, messages_df: DataFrame) -> DataFrame:
        """Parse and validate messages once for all outputs.

        Messages without a hit are kept to advance the clock, with ``file_path`` set to null to reduce their size.
        """
        validated_df = clear_raw_fields_if_valid(validate_messages(messages_df))
        return validated_df.withColumn(
            "file_path", when(has_any_emotion(self.thresholds), col("file_path"))
        )

    def summarize(self, batch_df: DataFrame) -> BatchSummary:
        """Summarize validated messages and ticks in one pass. Requires ``clock`` and ``arrival`` columns."""
        summary_df = batch_df.agg(
            F.max(unix_micros("clock")),
            F.max(unix_micros("arrival")),
            F.min(when(has_any_emotion(self.thresholds), unix_micros("publish_time"))),
            count("message_id"),
            count("reason"),
        )
        return BatchSummary(*summary_df.first())

    def open_hits(
        self, batch_df: DataFrame, summary: BatchSummary, watermark: int, load_id: str
    ) -> DataFrame:
        """Return the hits whose windows were still open at ``watermark``.

        Invalid messages are quarantined, and hits read after their window expired go to the stragglers table.
        """
        if summary.invalid:
            append_rows(
                refused(batch_df),
                self.outputs.quarantine,
                QUARANTINED_MESSAGE_SCHEMA,
                load_id,
            )
        hits_df = hits_in_time(accepted(batch_df), self.thresholds, self.windowing)
        if summary.earliest_hit is None or summary.earliest_hit >= watermark:
            return hits_df
        is_expired = has_expired(self.windowing, watermark)
        append_unless_empty(
            hits_df.filter(is_expired),
            self.outputs.stragglers,
            HIT_TABLE_SCHEMA,
            load_id,
        )
        return hits_df.filter(~is_expired)
