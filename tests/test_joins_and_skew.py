"""A skewed key holding a third of all rows is distributed across tasks without changing the results."""

from collections import Counter
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sequence

from facetide.operators.identities import connected_components
from facetide.operators.joins import (
    cogroup,
    collect_side_input,
    replace_likelihood_codes,
)
from facetide.operators.ordering import (
    PRECEDING_WEIGHT,
    SLICE,
    TOTAL_WEIGHT,
    rank_within_groups,
)
from facetide.operators.skew import HeavyKeys, join_lookup, join_side_table
from facetide.operators.windows import merge_panes
from facetide.schemas import WINDOW_TABLE_SCHEMA
from facetide.session import HEAVY_KEY_ROWS, temporary_settings
from tests.made_up import frame, make_hit, pane
from tests.support import assert_same_rows, physical_plan, to_sorted_rows


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 0 and the null key each hold a third of the rows, including exact duplicates."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    with temporary_settings(spark, {HEAVY_KEY_ROWS.key: "100"}):
        yield spark.range(0, 3_000, 1, 4).select(
            key.alias("key"), (col("id") * 7 % 500).alias("value")
        )


def test_detects_heavy_keys_by_sampling(spark):
    df = spark.range(900_000).select(expr("if(id % 3 = 0, -1, id)").alias("key"))
    heavy_keys = HeavyKeys.find(df, ["key"])
    assert [row["key"] for row in heavy_keys.sizes.collect()] == [-1]
    assert heavy_keys.total == pytest.approx(300_000, rel=0.1)
    assert not HeavyKeys.find(df.filter("key >= 0"), ["key"])


def test_salting_splits_heavy_key_into_small_buckets(skewed):
    bucket_sizes = Counter(
        to_sorted_rows(
            HeavyKeys.find(skewed, ["key"]).salt(skewed, "salt").select("key", "salt")
        )
    )
    assert bucket_sizes.total() == 3_000 and max(bucket_sizes.values()) < 150


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 3_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert to_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == to_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (10_001, False)])
def test_side_table_is_broadcast_only_when_small(spark, skewed, size, is_broadcast):
    side_df = spark.range(size).select(col("id").alias("key"), lit("x").alias("found"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_side_table(skewed, side_df, ["key"])
        assert ("SortMergeJoin" not in physical_plan(joined_df)) == is_broadcast
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        skewed.join(side_df, "key", "left")
    )


def test_heavy_group_is_ranked_in_slices(skewed):
    ranked = to_sorted_rows(
        rank_within_groups(skewed, ["key"], ["value"]).select(
            "key", SLICE, PRECEDING_WEIGHT, TOTAL_WEIGHT, "value"
        )
    )
    assert max(Counter(row[:2] for row in ranked).values()) < 300
    for key in (0, None, 1):
        values = sorted(
            value for row_key, value in to_sorted_rows(skewed) if row_key == key
        )
        expected = [(rank, len(values), value) for rank, value in enumerate(values)]
        assert sorted(row[2:] for row in ranked if row[0] == key) == expected


@pytest.mark.usefixtures("heavy_keys")
def test_merge_panes_returns_one_row_per_heavy_window(spark):
    panes = [
        pane(start, [make_hit(n % 2)] * 2) for start in (0, 60) for n in range(30)
    ] + [pane(30, [make_hit(30)])] * 2
    merged = to_sorted_rows(merge_panes(frame(spark, panes, WINDOW_TABLE_SCHEMA)))
    assert sorted(Counter(row[0] for row in merged).values()) == [1, 1, 1]
    expected_faces = sorted(
        tuple(face.values()) for row in panes for face in row["faces"]
    )
    assert sorted(face for row in merged for face in row[-1]) == expected_faces


def test_cogroup_groups_multiple_inputs_without_cross_product(spark):
    inputs = {
        "letters": spark.sql(
            "FROM VALUES (1, 'b'), (1, NULL), (1, 'b'), (NULL, 'n') AS t(id, letter) SELECT *"
        ),
        "numbers": spark.sql(
            "FROM VALUES (1, 7), (1, 3), (2, 5) AS t(id, number) SELECT *"
        ),
        "pairs": spark.sql("FROM VALUES (2, 'x', true) AS t(id, left, right) SELECT *"),
    }
    expected = [
        (1, [None, "b", "b"], [3, 7], []),
        (2, [], [5], [("x", True)]),
        (None, ["n"], [], []),
    ]
    assert_same_rows(cogroup(inputs, "id"), expected)


def test_cogroup_collects_over_five_million_values_into_one_sorted_array(spark):
    df = spark.range(5_400_000, 0, -1, 4).select(
        lit("crowd").alias("key"), col("id").cast("int")
    )
    grouped_df = cogroup({"values": df}, "key")
    assert to_sorted_rows(
        grouped_df.select(
            col("values") == sequence(lit(1), F.size("values")), F.size("values")
        )
    ) == [(True, 5_400_000)]


def test_cogroup_returns_one_row_for_skewed_null_key(skewed):
    groups = to_sorted_rows(cogroup({"values": skewed}, "key"))
    assert len(groups) == len(dict(groups))
    assert Counter(
        (key, value) for key, values in groups for value in values
    ) == Counter(to_sorted_rows(skewed))


def test_oversized_side_input_raises_instead_of_truncating(spark):
    assert_same_rows(
        collect_side_input(spark.range(2), "ids", max_rows=2), [([(0,), (1,)],)]
    )
    with pytest.raises(SparkRuntimeException, match="more than 2 rows"):
        collect_side_input(spark.range(3), "ids", max_rows=2).collect()


def test_strict_lookup_raises_on_unmapped_code(spark):
    labels_df = spark.sql(
        "SELECT 3L AS likelihood_value, 'POSSIBLE' AS likelihood_name"
    )
    assert to_sorted_rows(
        replace_likelihood_codes(
            spark.range(3, 4).toDF("likelihood"), labels_df, strict=True
        )
    ) == [("POSSIBLE",)]
    with pytest.raises(SparkRuntimeException, match="likelihood 4 has no name"):
        replace_likelihood_codes(
            spark.range(3, 5).toDF("likelihood"), labels_df, strict=True
        ).collect()


def test_each_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = Random(3).sample(range(900), 900)
    chains = [nodes[:2], nodes[2:300], sorted(nodes[300:])]
    edges = [
        (max(pair), min(pair))
        for chain in chains
        for pair in zip(chain, chain[1:], strict=False)
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "high long, low long")),
        expected,
    )
