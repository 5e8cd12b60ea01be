"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit set in the Spark config because it depends on the cluster rather than the job."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across multiple tasks.
HEAVY_KEY_ROWS = ConfigurableLimit("spark.facetide.heavyKeyRows", 200_000)

# Input bytes per cluster core that a stream reads in one micro-batch.
BATCH_BYTES_PER_CORE = ConfigurableLimit("spark.facetide.batchBytesPerCore", 128 << 20)

# Settings for new sessions that speed up small jobs and micro-batches. They do not affect results.
RECOMMENDED_SETTINGS = {
    # A micro-batch can overflow the default 100-class codegen cache, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Compiled classes are shared between queries only if their sessions share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing an expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "facetide") -> SparkSession:
    """Return a session with the recommended settings. Master, memory and partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
