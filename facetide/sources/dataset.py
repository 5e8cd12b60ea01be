"""Access to a data directory, which stores each of the service's tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from facetide import schemas
from facetide.sources import files
from facetide.sources.tables import read_table, repartition_small_scan

TABLE_SCHEMAS = {
    "changelog_lines": schemas.TEXT_LINE_SCHEMA,
    "contact_emails": schemas.CONTACT_EMAIL_SCHEMA,
    "contact_phones": schemas.CONTACT_PHONE_SCHEMA,
    "detector_responses": schemas.DETECTOR_RESPONSE_SCHEMA,
    "documents": schemas.DOCUMENT_SCHEMA,
    "face_messages": schemas.MESSAGE_SCHEMA,
    "image_objects": schemas.IMAGE_OBJECT_SCHEMA,
    "insert_requests": schemas.INSERT_REQUEST_SCHEMA,
    "likelihood_labels": schemas.LIKELIHOOD_LABEL_SCHEMA,
    "series_points": schemas.SERIES_POINT_SCHEMA,
    "stored_images": schemas.IMAGE_TABLE_SCHEMA,
    "stored_panes": schemas.WINDOW_TABLE_SCHEMA,
    "upload_events": schemas.UPLOAD_EVENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a ``TABLE_SCHEMAS`` table within the data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``load``, but repartition a small table across idle cores ahead of expensive per-row work."""
    return repartition_small_scan(
        load(spark, data_dir, name), table_path(data_dir, name)
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table present in the data directory as a temporary view of the same name."""
    for name in TABLE_SCHEMAS:
        if files.exists(spark, table_path(data_dir, name)):
            load(spark, data_dir, name).createOrReplaceTempView(name)
