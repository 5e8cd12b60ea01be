"""Load external data into tables: JSON insert requests and the standard likelihood names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from facetide.operators.validation import JsonValidator, accepted, refused
from facetide.schemas import (
    IMAGE_TABLE_SCHEMA,
    INSERT_REQUEST_SCHEMA,
    LIKELIHOOD_LABEL_SCHEMA,
    LIKELIHOOD_NAMES,
    WINDOW_TABLE_SCHEMA,
    optional,
    struct_type,
    required,
)
from facetide.sources.scratch import materialize
from facetide.sources.tables import (
    append_rows,
    create_literal_df,
    read_table,
    repartition_small_scan,
)

# Supported target tables for insert requests, mapped to their schemas.
TARGET_SCHEMAS = {"images": IMAGE_TABLE_SCHEMA, "windows": WINDOW_TABLE_SCHEMA}

REJECTED_REQUEST_SCHEMA = struct_type(
    *INSERT_REQUEST_SCHEMA,
    required("reason", StringType()),
    optional("field", StringType()),
)


def load_requests(
    spark: SparkSession,
    requests: str,
    target: str,
    table: str,
    rejects: str,
    load: str | None = None,
) -> DataFrame:
    """Validate the JSON requests for ``target``, append valid rows and write the rest to ``rejects`` with a reason.

    Returns each request's ``accepted`` flag and the values written, which are null for rejected requests.
    """
    if target not in TARGET_SCHEMAS:
        raise ValueError(
            f"the target must be one of {', '.join(TARGET_SCHEMAS)}, not {target!r}"
        )
    schema = TARGET_SCHEMAS[target]
    target_requests = read_table(spark, requests, INSERT_REQUEST_SCHEMA).filter(
        col("target_table") == target
    )
    parsed = JsonValidator(schema).judge(
        repartition_small_scan(target_requests, requests), col("body")
    )
    validated = materialize(
        parsed.withColumn("body", when(col("reason").isNotNull(), col("body")))
    )
    append_rows(accepted(validated), table, schema, load)
    append_rows(refused(validated), rejects, REJECTED_REQUEST_SCHEMA, load)
    return validated.select(
        "request_id", col("reason").isNull().alias("accepted"), *schema.names
    )


def query_labels(spark: SparkSession, lookup_table: str) -> DataFrame:
    """Query the likelihood codes and names in a lookup table using Spark SQL."""
    labels = read_table(spark, lookup_table, LIKELIHOOD_LABEL_SCHEMA)
    return spark.sql(
        "SELECT likelihood_value, likelihood_name FROM {labels}", labels=labels
    )


def insert_standard_names(spark: SparkSession, lookup_table: str) -> DataFrame:
    """Append the six standard likelihood names to a lookup table without deduplicating, and return the full table."""
    append_rows(
        create_literal_df(spark, enumerate(LIKELIHOOD_NAMES), LIKELIHOOD_LABEL_SCHEMA),
        lookup_table,
        LIKELIHOOD_LABEL_SCHEMA,
    )
    return query_labels(spark, lookup_table)
