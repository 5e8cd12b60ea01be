import re
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import length

from facetide.llm.exact_dedup import drop_duplicates, find_duplicates, md5_bytes
from facetide.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpus import to_multiset, documents, generate_text

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    *[
        (1, "a b"),
        (2, "a \t\r\n b"),
        (3, "a\x0bb"),
        (4, " a b"),
        (5, "A b"),
        (6, "a\xa0b"),
        (None, "a  b"),
    ],
    *[
        (7, None),
        (8, ""),
        (9, " "),
        (10, "\n\n"),
        (11, LONG_TEXT + "x"),
        (12, LONG_TEXT + "y"),
        (13, LONG_TEXT + "x"),
    ],
    *[(14, "twice"), (14, "twice"), (14, "other"), (2, "unique"), (None, "alone")],
    *((doc_id, "common") for doc_id in range(100, 140)),
]


def brute_force_dedup(rows):
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows
    ]
    for (doc_id, _), normalized_text in zip(rows, normalized_texts):
        group = [
            other_id
            for (other_id, _), other_text in zip(rows, normalized_texts)
            if other_text == normalized_text
        ]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            normalized_text.encode()
        ).hexdigest()


def test_query_matches_reference_sql(spark, larger_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{larger_data}/documents.parquet").create_view("documents")
    assert to_multiset(exact_duplicates(spark, larger_data).collect()) == to_multiset(
        connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    )


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, length], ids=["md5", "colliding hash"]
)
def test_edge_cases_match_brute_force(spark, any_join, content_hash):
    assert to_multiset(
        find_duplicates(documents(spark, ROWS), content_hash).drop("row_key").collect()
    ) == to_multiset(brute_force_dedup(ROWS))


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark, any_join):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id").collect()) == to_multiset(
        zip([1, 2, 4, 5, 6, 7, 9, 11, 12, 14, 14, 100, None])
    )


def test_empty_table(spark):
    assert find_duplicates(documents(spark, [])).collect() == []
