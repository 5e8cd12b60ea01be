"""End-to-end batch pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from facetide.operators.reports import format_window_details
from facetide.plans.emotion_windows import WindowOutputs, count_emotions
from facetide.plans.ingestion import IngestionOutputs, ingest_uploads
from facetide.settings import REPORT_OFFSET, Thresholds, Windowing
from facetide.sources.tables import get_load_path


def uploads_to_report(
    spark: SparkSession,
    uploads: str,
    responses: str,
    folder: str,
    load: str,
    thresholds: Thresholds = Thresholds(),
    windowing: Windowing = Windowing(),
    offset: str = REPORT_OFFSET,
) -> DataFrame:
    """Process uploads into the image table, topic and window table, and report this run's windows in local time.

    All tables are written under ``folder``, and each stage reads the previous stage's output. ``load`` identifies the
    run: rerunning with the same name is idempotent and only completes the missing writes.
    """
    ingestion_outputs = IngestionOutputs.under(folder)
    ingest_uploads(spark, uploads, responses, ingestion_outputs, load)
    topic_load_path = get_load_path(ingestion_outputs.topic, load)
    panes = count_emotions(
        spark, topic_load_path, WindowOutputs.under(folder), thresholds, windowing, load
    )
    return format_window_details(panes, offset).withColumn("faces", sort_array("faces"))
