"""Test that writes are atomic and idempotent."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from facetide.schemas import IMAGE_TABLE_SCHEMA, WINDOW_TABLE_SCHEMA, WORD_COUNT_SCHEMA
from facetide.sources import scratch, versioned
from facetide.sources.tables import (
    append_rows,
    append_unless_empty,
    create_literal_df,
    read_table,
    repartition_small_scan,
)
from facetide.sources.text import log_rows, read_lines, write_lines
from facetide.sources.versioned import VersionedTable
from tests.made_up import write_rows
from tests.support import to_sorted_rows


@pytest.fixture
def counts(spark):
    return lambda *rows: create_literal_df(spark, rows, WORD_COUNT_SCHEMA.toNullable())


def _merge_word_counts(stored, new):
    return stored.union(new).groupBy("word").agg(F.sum("count").alias("count"))


def test_append_conforms_rows_to_table_schema(spark, tmp_path):
    raw_df = spark.sql(
        "SELECT 1 AS upload_ts, NULL AS faces_info, 'extra', 0 AS faces_number, 'p' AS file_path"
    )
    assert to_sorted_rows(append_rows(raw_df, str(tmp_path), IMAGE_TABLE_SCHEMA)) == [
        ("p", 0, 1.0, ())
    ]


def test_null_in_required_field_fails_entire_load(spark, tmp_path, counts):
    append_rows(counts(("a", 1)), str(tmp_path), WORD_COUNT_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="required field count is null"):
        append_rows(
            counts(("b", 1), ("c", None)).repartition(2),
            str(tmp_path),
            WORD_COUNT_SCHEMA,
        )
    assert to_sorted_rows(read_table(spark, str(tmp_path), WORD_COUNT_SCHEMA)) == [
        ("a", 1)
    ]


def test_append_with_load_id_is_idempotent_and_preserves_existing_files(
    spark, tmp_path, counts
):
    table_path = write_rows(tmp_path, [{"word": "old", "count": 1}], WORD_COUNT_SCHEMA)
    for load_id in ("monday", "monday", "tuesday"):
        append_rows(counts((load_id, 1)), table_path, WORD_COUNT_SCHEMA, load_id)
    assert to_sorted_rows(read_table(spark, table_path, WORD_COUNT_SCHEMA)) == [
        ("monday", 1),
        ("old", 1),
        ("tuesday", 1),
    ]


def test_rows_with_large_arrays_are_written_in_multiple_row_groups(spark, tmp_path):
    faces_expr = "transform(sequence(1, 2000), n -> struct(0.9D, 'joy', 5L, sha1(concat(id, '/', n)), id)) AS faces"
    window_exprs = ("now() AS window_start", "now() AS window_end")
    panes_df = spark.range(0, 200, 1, 1).selectExpr(
        *window_exprs, "'joy' AS emotion", "2000 AS count", faces_expr
    )
    (file_uri,) = append_rows(panes_df, str(tmp_path), WINDOW_TABLE_SCHEMA).inputFiles()
    assert pq.ParquetFile(file_uri.removeprefix("file://")).num_row_groups >= 4


def test_empty_batch_leaves_no_files(tmp_path, counts):
    assert (
        append_unless_empty(counts(), str(tmp_path), WORD_COUNT_SCHEMA, "quiet") is None
    )
    assert not list(tmp_path.iterdir())


def test_write_lines_does_not_overwrite_existing_output(spark, tmp_path, counts):
    write_lines(counts(("é", 1)).select("word"), f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_lines(counts(("other", 1)).select("word"), f"{tmp_path}/out")
    assert to_sorted_rows(read_lines(spark, f"{tmp_path}/out")) == [("é",)]


def test_log_rows_returns_input_unchanged(spark, tmp_path, counts):
    df = counts(("two\nlines", None))
    assert log_rows(df, "seen", str(tmp_path)) is df
    assert to_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ('seen = {"word":"two\\nlines","count":null}',)
    ]


def test_merge_is_atomic_on_failure_and_idempotent_on_replay(spark, tmp_path, counts):
    def open_table():
        return VersionedTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)

    open_table().merge(counts(("a", 1)), _merge_word_counts, "first")
    with pytest.raises(SparkRuntimeException):
        open_table().merge(counts(("a", 5), (None, 1)), _merge_word_counts, "second")
    assert to_sorted_rows(open_table().read()) == [("a", 1)]
    for _ in range(2):
        open_table().merge(counts(("a", 2)), _merge_word_counts, "second")
    assert to_sorted_rows(open_table().read()) == [("a", 3)]


def test_merge_detects_concurrent_write(spark, tmp_path, counts):
    def merge_with_concurrent_write(stored, new):
        VersionedTable(spark, str(tmp_path), WORD_COUNT_SCHEMA).replace(
            counts(("other", 1))
        )
        return _merge_word_counts(stored, new)

    table = VersionedTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)
    with pytest.raises(RuntimeError, match="another writer"):
        table.merge(counts(("a", 1)), merge_with_concurrent_write)
    assert to_sorted_rows(table.read()) == [("other", 1)]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, counts, monkeypatch):
    monkeypatch.setattr(versioned, "_VERSIONS_KEPT_FOR_READERS", 1)
    previous_writer, current_writer = (
        VersionedTable(spark, str(tmp_path), WORD_COUNT_SCHEMA) for _ in range(2)
    )
    previous_writer.replace(counts(("a", 0)))
    previous_folders = list(previous_writer.folders().values())
    for count in (1, 2):
        current_writer.replace(counts(("a", count)))
    assert current_writer.unused_folders() == previous_folders


def test_scratch_folders_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_folder = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        scoped_folder = scratch.create_scratch_folder(spark, "test")
    assert outer_folder.startswith(scratch.get_scratch_root(spark))
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in (outer_folder, scoped_folder)
    ] == [True, False]


def test_cluster_requires_shared_scratch_root(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.facetide.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "test")


@pytest.mark.parametrize(
    ("rows", "files", "is_spread"),
    [(9, 1, False), (200_000, 1, True), (200_000, 4, False)],
)
def test_scan_is_repartitioned_only_when_it_underutilizes_cores(
    spark, tmp_path, rows, files, is_spread
):
    path = f"{tmp_path}/table"
    spark.range(0, rows, 1, files).select(
        sha2(col("id").cast("string"), 256).alias("text")
    ).write.parquet(path)
    scan_df = spark.read.parquet(path)
    assert (repartition_small_scan(scan_df, path) is not scan_df) == is_spread
