"""Alerts for buckets that show anger or sorrow, with a cooldown after each alert.

Whether a signal raises an alert depends on the previous alert, so each bucket's signals must be scanned in order.
A hot bucket may produce most of the topic, so the scan uses per-second summaries (see ``timelines``) and only
needs the full timestamps for seconds in which a cooldown ends.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, timestamp_micros, unix_micros
from pyspark.sql.types import LongType, StringType, TimestampType

from facetide.functions.times import MICROS
from facetide.operators.emotions import face_hits
from facetide.operators.messages import parse_messages
from facetide.operators.timelines import scan_by_second
from facetide.schemas import struct_type, required
from facetide.settings import Thresholds
from facetide.sources import files
from facetide.sources.scratch import cached
from facetide.sources.tables import append_unless_empty
from facetide.sources.versioned import VersionedTable
from facetide.streaming.backlog import with_backlog_catchup
from facetide.streaming.job import StreamJob, StreamRun

_ALERT_KEY = ("ordering_key", "emotion")

LAST_ALERT_SCHEMA = struct_type(
    *(required(name, StringType()) for name in _ALERT_KEY),
    required("alert_time", TimestampType()),
)
ALERT_SCHEMA = struct_type(
    *LAST_ALERT_SCHEMA,
    required("message_id", LongType()),
    required("file_path", StringType()),
)


def _deduplicate_signals(signals: DataFrame) -> DataFrame:
    """Keep the signal with the lowest message ID per key and timestamp. This also removes redeliveries."""
    grouped = signals.groupBy(*LAST_ALERT_SCHEMA.names)
    return grouped.agg(
        F.min("message_id").alias("message_id"),
        min_by("file_path", "message_id").alias("file_path"),
    )


def _compute_alert_times(
    signals: DataFrame, last_alerts: DataFrame, pause_seconds: int
) -> DataFrame:
    """Return the timestamps in ``signals`` that raise an alert, given each key's previous alert."""
    cooldown_micros = pause_seconds * MICROS

    def scan_signals(
        _: tuple, summaries: Iterator[tuple], required_seconds: set[int]
    ) -> Iterator[tuple]:
        cooldown_end = None
        for summary in summaries:
            timestamps = summary.instants
            if not summary.phase:
                cooldown_end = timestamps[0] + cooldown_micros
            elif cooldown_end is None or timestamps[-1] >= cooldown_end:
                alert_ts = timestamps[0]
                if cooldown_end is not None and alert_ts < cooldown_end:
                    required_seconds.add(summary.second)
                    # Signals are dense in a high-volume second, so the cooldown end approximates the next alert time.
                    alert_ts = (
                        cooldown_end
                        if summary.is_abridged
                        else timestamps[timestamps.searchsorted(cooldown_end)]
                    )
                cooldown_end = alert_ts + cooldown_micros
                yield summary.second, int(alert_ts)

    # Scan the previous alert first, in its own phase, to restore its cooldown.
    previous_df, new_df = (
        df.select(
            *_ALERT_KEY, lit(is_new).alias("phase"), col("alert_time").alias("instant")
        )
        for df, is_new in ((last_alerts, False), (signals, True))
    )
    alert_times, _ = scan_by_second(
        new_df.union(previous_df), _ALERT_KEY, scan_signals, "micros long"
    )
    return alert_times.select(
        *_ALERT_KEY, timestamp_micros("micros").alias("alert_time")
    )


def _merge_latest_alerts(stored: DataFrame, raised: DataFrame) -> DataFrame:
    all_alerts = stored.unionByName(raised.select(*LAST_ALERT_SCHEMA.names))
    return all_alerts.groupBy(*_ALERT_KEY).agg(F.max("alert_time").alias("alert_time"))


@with_backlog_catchup(topic="publish_time")
def start_alerts(
    spark: SparkSession,
    run: StreamRun,
    topic: str,
    table: str,
    emotions: Sequence[str] = ("anger", "sorrow"),
    pause_seconds: int = 600,
    thresholds: Thresholds = Thresholds(),
) -> StreamJob:
    """Append an alert when a bucket shows one of ``emotions``, at most once per cooldown per bucket and emotion.

    Suppressed signals do not extend a cooldown. Cooldown state is stored with the checkpoint and survives restarts.
    Alerts fire immediately, unless ``run.disorder_seconds`` is set to buffer signals for out-of-order arrivals.
    """
    if pause_seconds < 1:
        raise ValueError("a pause lasts at least one second")
    job = StreamJob(spark, run)
    last_alerts = VersionedTable(
        spark, f"{run.checkpoint}/last_alerts", LAST_ALERT_SCHEMA
    )
    pending = VersionedTable(spark, f"{run.checkpoint}/waiting_signals", ALERT_SCHEMA)
    files.make_folder(spark, table)

    def emit_alerts(due_signals: DataFrame, load: str) -> None:
        with cached(_deduplicate_signals(due_signals)) as signals:
            alerts = signals.join(
                _compute_alert_times(signals, last_alerts.read(), pause_seconds),
                LAST_ALERT_SCHEMA.names,
            )
            new_alerts = append_unless_empty(alerts, table, ALERT_SCHEMA, load)
        if new_alerts is not None:
            last_alerts.merge(new_alerts, _merge_latest_alerts, load)

    def process_batch(batch_df: DataFrame, load: str) -> None:
        if pending.has_load(load):
            return
        signals = (
            batch_df.filter(col("message_id").isNotNull())
            .select(*ALERT_SCHEMA.names)
            .union(pending.read())
        )
        if not run.disorder_seconds:
            emit_alerts(signals, load)
            if pending.folders():
                pending.clear(load)
            return
        with cached(batch_df):
            (watermark,) = batch_df.agg(
                F.max(unix_micros("alert_time")) - run.disorder_seconds * MICROS
            ).first()
            is_due = (
                unix_micros("alert_time") < pending.advance_clock(watermark, load)[1]
            )
            emit_alerts(signals.filter(is_due), load)
            pending.replace(signals.filter(~is_due), load)

    keyed_messages = job.topic(topic, in_order=True).filter(
        col("ordering_key").isNotNull()
    )
    hits = face_hits(parse_messages(keyed_messages), thresholds).filter(
        col("emotion").isin(*emotions)
    )
    signals = hits.withColumnRenamed("publish_time", "alert_time").select(
        *ALERT_SCHEMA.names
    )
    return job.start("alerts", job.with_ticks(signals, "alert_time"), process_batch)
