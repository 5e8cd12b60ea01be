import re
from collections import Counter, defaultdict

import pytest

from facetide.llm.mixing import (
    Mixture,
    count_repetitions,
    allocate_targets,
    mix,
    named_weights,
)
from facetide.llm.queries import STANDARD_MIXTURE, source_mixture
from tests.llm.corpus import to_multiset, generate_text, table, with_conflicting_columns


def make_source_docs_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )


def expected_source_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, budget, targets = (
        {name: index % 3 + 1 for index, name in enumerate(names)},
        sum(sizes.values()),
        {},
    )
    while weights:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets


def assert_matches_mixture(actual, input_rows):
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in input_rows
    }
    source_by_doc_id = {doc_id: source for doc_id, _, source in input_rows}
    rows_by_source = defaultdict(list)
    assert to_multiset((row.doc_id, row.size) for row in actual) == to_multiset(
        (row[0], word_counts[row[0]]) for row in input_rows
    )
    for row in actual:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_query_meets_source_targets(spark, larger_data, sample_documents):
    actual = source_mixture(spark, larger_data).collect()
    assert_matches_mixture(
        actual,
        [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_documents],
    )
    assert all(row.taken == row.size * row.copies for row in actual)


def test_edge_cases_and_skewed_source(spark, any_join):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), "hot")
        for doc_id in range(100, 9_000)
    ]
    rows += [
        (1, None, "silent"),
        (2, "", "é"),
        (3, "a\xa0b\tc", "é"),
        (4, generate_text(0, 30_000), None),
        (None, "x", ""),
    ]
    rows += [(5, "twice", "Z"), (5, "twice", "Z"), (6, generate_text(1, 9), "Z")]
    rows += [
        (doc_id, generate_text(doc_id, 500 * doc_id), f"s{doc_id}")
        for doc_id in range(10, 20)
    ]
    assert_matches_mixture(
        count_repetitions(make_source_docs_df(spark, rows), STANDARD_MIXTURE).collect(),
        rows,
    )


def test_mix_repeats_full_rows_and_depends_only_on_input_and_seed(spark):
    docs_df = make_source_docs_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "abc"[doc_id % 3])
            for doc_id in range(90)
        ],
    )
    mixture = Mixture(named_weights({"a": 5, "b": 1}))
    copies = Counter(
        {
            row.doc_id: row.copies
            for row in count_repetitions(docs_df, mixture).collect()
        }
    )
    assert [
        sum(copies[doc_id] for doc_id in range(source_index, 90, 3))
        for source_index in range(3)
    ] == [75, 15, 0]
    mixed_df = mix(docs_df.repartition(5), mixture)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == copies
    assert (
        Counter(
            row.doc_id
            for row in mix(docs_df, Mixture(mixture.weights, seed=1)).collect()
        )
        != copies
    )


def test_excess_budget_caps_every_weighted_source(spark):
    sources_df = table(
        spark,
        [(10, 1.0), (20, 7.0), (30, 0.0), (40, None)],
        "source_size long, weight double",
    )
    assert [
        row.target for row in sorted(allocate_targets(sources_df, 50, 1.5).collect())
    ] == [15, 30, 0, 0]


def test_empty_table(spark):
    assert (
        count_repetitions(make_source_docs_df(spark, []), STANDARD_MIXTURE).collect()
        == []
    )
