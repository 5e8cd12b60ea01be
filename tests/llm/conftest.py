import pyarrow.parquet as pq
import pytest

from facetide.llm.frames import BROADCAST_ROWS
from facetide.session import HEAVY_KEY_ROWS, temporary_settings


@pytest.fixture(params=["broadcast joins", "salted joins"])
def any_join(request, spark):
    """Run a test with both join strategies: broadcast (small tables) and salted (large, skewed tables)."""
    salted_join_settings = {BROADCAST_ROWS.key: "0", HEAVY_KEY_ROWS.key: "8"}
    with temporary_settings(
        spark, salted_join_settings if request.param == "salted joins" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample_documents(larger_data):
    return pq.read_table(f"{larger_data}/documents.parquet").to_pylist()
