import random
import string
from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from facetide.sources import files
from facetide.sources.scratch import materialize, get_scratch_root
from tests.llm.corpus import generate_text, table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_results(spark, docs_df):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        yield docs_df


def test_each_stage_consumes_previous_stage_output(spark):
    clean_docs = [
        (
            n,
            generate_text(n, 300),
            "xx" if n % 5 else None,
            ("a", "b", None)[n % 3],
            None,
        )
        for n in range(30)
    ]
    long_doc = (30, generate_text(30, 40_000), "xx", "b", None)
    # Synthetic gibberish and texts without letters.
    invalid_texts = [
        "".join(random.Random(0).choices(string.ascii_letters + " ", k=900)),
        None,
        "",
        "123",
    ]
    invalid_docs = [
        (n, text, None, "a", None) for n, text in enumerate(invalid_texts, 40)
    ]
    duplicates = [
        clean_docs[0],
        (50, clean_docs[1][1].replace(" ", "\n"), "xx", "a", None),
        (None, *clean_docs[2][1:]),
    ]
    near_duplicate = (60, long_doc[1] + " kalo", "xx", "a", None)
    docs_df = with_conflicting_columns(
        table(
            spark,
            [*clean_docs, long_doc, *invalid_docs, *duplicates, near_duplicate],
            SCHEMA,
        )
    )

    *intermediate_dfs, packed_df = stage_results(spark, docs_df)
    assert all(df.columns == docs_df.columns for df in intermediate_dfs)
    identified, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in intermediate_dfs
    )
    assert identified == Counter([*range(31), 0, 50, None, 60])
    assert exact_deduped == Counter([*range(31), 60])
    assert near_deduped == Counter(range(31))
    assert set(mixed) <= set(near_deduped) and all(
        mixed[n] == 3 for n in range(2, 30, 3)
    )
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect()) == mixed
    )


def test_empty_table_passes_through_all_stages(spark):
    assert [df.count() for df in stage_results(spark, table(spark, [], SCHEMA))] == [
        0
    ] * 5


def test_failed_run_resumes_from_last_completed_stage(spark, sample_data, tmp_path):
    calls = []

    def make_stage(name, condition):
        def filter_docs(spark, docs_df, sf_dir):
            calls.append(name)
            return materialize(docs_df).filter(condition)

        return name, filter_docs

    even_stage = make_stage("even", "doc_id % 2 = 0")
    scratch_before = files.list_names(spark, get_scratch_root(spark))
    with pytest.raises(PySparkException, match="stopped"):
        failing_stage = make_stage("low", "assert_true(doc_id < 10, 'stopped') IS NULL")
        corpus_pipeline.run_stages(
            spark, sample_data, [even_stage, failing_stage], str(tmp_path)
        )
    assert files.list_names(spark, str(tmp_path)) == ["1-even"]

    result_df = corpus_pipeline.run_stages(
        spark,
        sample_data,
        [even_stage, make_stage("low", "doc_id IN (2, 3, 4)")],
        str(tmp_path),
    )
    assert (sorted(row.doc_id for row in result_df.collect()), calls) == (
        [2, 4],
        ["even", "low", "low"],
    )
    assert files.list_names(spark, get_scratch_root(spark)) == scratch_before


def test_end_to_end_run_packs_most_documents(spark, sample_data, tmp_path):
    pieces = Counter(
        (row.doc_id, row.length)
        for row in corpus_pipeline.run(spark, sample_data).collect()
    )
    assert (
        len({doc_id for doc_id, _ in pieces})
        > spark.read.parquet(f"{sample_data}/documents.parquet").count() / 2
    )

    corpus_pipeline.main(
        [sample_data, f"{tmp_path}/sequences", "--work-dir", f"{tmp_path}/work"]
    )
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert (
        Counter(piece for row in sequences for piece in zip(row.doc_ids, row.lengths))
        == pieces
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 1_024 for row in sequences)
