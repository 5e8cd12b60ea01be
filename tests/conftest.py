"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from facetide.session import HEAVY_KEY_ROWS, RECOMMENDED_SETTINGS, temporary_settings
from facetide.sources.dataset import TABLE_SCHEMAS, table_path
from tests.made_up import write_rows
from tests.odd_tables import make_edge_case_tables

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session whose time zone has a DST transition within the test data, to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def heavy_keys(spark):
    """Lower the heavy-key threshold so that small tables exercise the skew-handling code paths."""
    with temporary_settings(spark, {HEAVY_KEY_ROWS.key: "8"}):
        yield


@pytest.fixture(params=["ordinary keys", "heavy keys"])
def any_skew(request):
    if request.param == "heavy keys":
        request.getfixturevalue("heavy_keys")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a data directory containing only the given rows."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_rows(table_path(tmp_path, name), rows, TABLE_SCHEMAS[name])
        return query(spark, str(tmp_path))

    return run_query


def _write_data_dir(folder, tables):
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(folder, name), tables.get(name, []), schema)
    return str(folder)


@pytest.fixture(scope="session")
def sample_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return _write_data_dir(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return _write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["larger_data", "odd_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
