"""Batch jobs over a topic of face messages."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from facetide.functions.faces import has_any_emotion
from facetide.functions.text import format_window_total
from facetide.operators.emotions import confident_faces, face_hits
from facetide.operators.messages import (
    validate_messages,
    message_source,
    parse_messages,
    clear_raw_fields_if_valid,
)
from facetide.operators.panes import assign_panes, collect_fired_panes
from facetide.operators.validation import accepted, refused
from facetide.operators.windows import (
    collect_panes,
    combine_per_window,
    hits_in_time,
    with_window,
)
from facetide.schemas import (
    HIT_TABLE_SCHEMA,
    PANE_TABLE_SCHEMA,
    PARSED_MESSAGE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    WINDOW_KEY,
    WINDOW_TABLE_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
)
from facetide.settings import TriggerPolicy, Thresholds, Windowing
from facetide.sources import files
from facetide.sources.scratch import cached
from facetide.sources.tables import append_rows, append_unless_empty
from facetide.sources.text import log_rows, read_lines, write_lines
from facetide.sources.topics import read_topic

_LOG_LABEL = "window_table"


def late_hits_table_path(window_table: str) -> str:
    """Return the table path for hits that were published on time but reached the stream after their window closed."""
    return f"{window_table.rstrip('/')}-stragglers"


@dataclass(frozen=True)
class WindowOutputs:
    """Output paths of a window job: the window table, the quarantine table and an optional text log of the rows."""

    window_table: str
    quarantine: str
    log: str | None = None

    @classmethod
    def under(cls, folder: str, logged: bool = False) -> Self:
        """Build the default output paths under ``folder``."""
        return cls(
            f"{folder}/windows",
            f"{folder}/quarantine",
            f"{folder}/log" if logged else None,
        )

    @property
    def stragglers(self) -> str:
        return late_hits_table_path(self.window_table)

    def create(self, spark: SparkSession) -> None:
        """Create both table folders so that they can be read before the first write."""
        for table in (self.window_table, self.quarantine):
            files.make_folder(spark, table)

    def append(self, df: DataFrame, schema: StructType, load: str | None) -> DataFrame:
        """Append rows to the window table and the optional log, and return the written rows."""
        return self._logged(append_rows(df, self.window_table, schema, load), load)

    def append_batch(
        self, df: DataFrame, schema: StructType, load: str
    ) -> DataFrame | None:
        """Append a micro-batch like ``append``, but write nothing and return None if it is empty."""
        written_df = append_unless_empty(df, self.window_table, schema, load)
        return None if written_df is None else self._logged(written_df, load)

    def _logged(self, df: DataFrame, load: str | None) -> DataFrame:
        return log_rows(df, _LOG_LABEL, self.log, load) if self.log else df


def validate_and_filter_messages(
    messages: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Parse messages once for both outputs of a window job, keeping those that have a hit or are invalid."""
    is_invalid_or_hit = col("reason").isNotNull() | has_any_emotion(thresholds)
    return clear_raw_fields_if_valid(
        validate_messages(messages).filter(is_invalid_or_hit)
    )


def count_emotions(
    spark: SparkSession,
    topic: str,
    outputs: WindowOutputs,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
    load: str | None = None,
) -> DataFrame:
    """Count and list the high-confidence faces per window and emotion.

    No message is treated as late, and invalid messages are quarantined. Returns the rows appended to the window table.
    """
    with cached(
        validate_and_filter_messages(read_topic(spark, topic), thresholds)
    ) as validated:
        append_rows(
            refused(validated), outputs.quarantine, QUARANTINED_MESSAGE_SCHEMA, load
        )
        return outputs.append(
            collect_panes(face_hits(accepted(validated), thresholds), windowing),
            WINDOW_TABLE_SCHEMA,
            load,
        )


def count_and_list_hits(
    spark: SparkSession,
    topic: str,
    count_table: str,
    hit_table: str,
    quarantine: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
    load: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write a count per window and emotion, plus one flat row per hit. Scales to windows of any size.

    Hits are written without a shuffle and only partial counts are shuffled, so no task has to hold an entire window.
    No message is treated as late, and invalid messages are quarantined. Returns the appended counts and hits.
    """
    with cached(
        validate_and_filter_messages(read_topic(spark, topic), thresholds)
    ) as validated:
        append_rows(refused(validated), quarantine, QUARANTINED_MESSAGE_SCHEMA, load)
        hits = append_rows(
            with_window(face_hits(accepted(validated), thresholds), windowing),
            hit_table,
            HIT_TABLE_SCHEMA,
            load,
        )
    return (
        append_rows(
            hits.groupBy(*WINDOW_KEY).count(), count_table, WINDOW_TOTALS_SCHEMA, load
        ),
        hits,
    )


def rebuild_panes(
    spark: SparkSession,
    topic: str,
    outputs: WindowOutputs,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
    policy: TriggerPolicy = TriggerPolicy(),
    load: str | None = None,
) -> DataFrame:
    """Rebuild the streaming pane job's output in one pass over a complete topic, using publish time as arrival time.

    Returns the rows appended to the window table.
    """
    with cached(
        validate_and_filter_messages(read_topic(spark, topic), thresholds)
    ) as validated:
        append_rows(
            refused(validated), outputs.quarantine, QUARANTINED_MESSAGE_SCHEMA, load
        )
        hits = hits_in_time(accepted(validated), thresholds, windowing).withColumn(
            "arrival", col("publish_time")
        )
        return outputs.append(
            collect_fired_panes(assign_panes(hits, windowing, policy)),
            PANE_TABLE_SCHEMA,
            load,
        )


def screen_messages(
    spark: SparkSession,
    topic: str,
    events_table: str,
    quarantine: str,
    load: str | None = None,
) -> DataFrame:
    """Write a topic's valid messages as typed face events, and quarantine the rest with their payload and reason.

    Returns the quarantined rows.
    """
    messages_with_source = validate_messages(read_topic(spark, topic)).select(
        "*", message_source()
    )
    with cached(clear_raw_fields_if_valid(messages_with_source)) as validated:
        append_rows(accepted(validated), events_table, PARSED_MESSAGE_SCHEMA, load)
        return append_rows(
            refused(validated), quarantine, QUARANTINED_MESSAGE_SCHEMA, load
        )


def write_window_totals(
    spark: SparkSession,
    topic: str,
    output: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Write the number of high-confidence faces per window, regardless of emotion, as text. Returns the lines."""
    faces = confident_faces(parse_messages(read_topic(spark, topic)), thresholds)
    totals = combine_per_window(faces, windowing=windowing)
    write_lines(
        totals.select(
            format_window_total(col("count"), col("window_start"), col("window_end"))
        ),
        output,
    )
    return read_lines(spark, output)
