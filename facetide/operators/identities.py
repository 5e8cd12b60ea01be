"""Identity resolution: group names that share a contact detail, directly or transitively.

Connected components are found with the alternating star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and long paths shrink geometrically.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from facetide.operators.skew import HeavyKeys, join_lookup
from facetide.session import HEAVY_KEY_ROWS
from facetide.sources.scratch import materialize

_ENDPOINTS = ("low", "high")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire ``high``-to-``low`` edges until each points to the smallest node of its connected component.

    The smallest node itself has no row in the result.
    """
    skew_threshold, may_be_skewed = HEAVY_KEY_ROWS.of(edges.sparkSession), True
    while True:
        heavy_low_keys, heavy_high_keys = (
            (
                HeavyKeys.find(edges, [endpoint])
                if may_be_skewed
                else HeavyKeys([endpoint], skew_threshold)
            )
            for endpoint in _ENDPOINTS
        )
        rewired = _small_star(_large_star(edges, heavy_low_keys), heavy_high_keys)
        deduplicated = rewired.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        observation = Observation()
        observed = deduplicated.observe(
            observation, count("*").alias("links"), count_if("moved").alias("moved")
        )
        edges = materialize(observed.select("high", "low"))
        if not observation.get["moved"]:
            return edges
        may_be_skewed = observation.get["links"] > skew_threshold


def _with_parent(edges: DataFrame, endpoint: str, heavy: HeavyKeys) -> DataFrame:
    """Add the ``parent`` of each edge's ``endpoint``: its smallest neighbour, if smaller than the node itself."""
    parents = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("parent")
    )
    return join_lookup(edges, parents, [endpoint], "left", heavy)


def _large_star(edges: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Apply the large-star step: reconnect each node's larger neighbours to its parent."""
    return _with_parent(edges, "low", heavy).select(
        "high",
        coalesce("parent", "low").alias("low"),
        col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Apply the small-star step: connect each node and its other smaller neighbours to the node's parent."""
    should_rewire = col("low") != col("parent")
    return _with_parent(edges, "high", heavy).select(
        when(should_rewire, col("low")).otherwise(col("high")).alias("high"),
        col("parent").alias("low"),
        (col("moved") | should_rewire).alias("moved"),
    )


def resolve_identity_groups(contacts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each name with the smallest name and the size of its identity group.

    ``contacts`` maps each kind of contact detail to a DataFrame with ``name`` and a column named after that kind.
    Details match only within the same kind. Null and empty names are ignored, and null and empty details never match.
    """
    unpivoted_dfs = (
        df.unpivot("name", kind, "kind", "detail") for kind, df in contacts.items()
    )
    named_contacts = reduce(DataFrame.unionByName, unpivoted_dfs).filter(
        col("name") != ""
    )
    details = named_contacts.filter(col("detail") != "")

    # Linking all names that share a detail to the smallest one connects them without generating every pair.
    min_names = details.groupBy("kind", "detail").agg(F.min("name").alias("low"))
    edges = join_lookup(details, min_names, ["kind", "detail"]).select(
        col("name").alias("high"), "low"
    )
    members = connected_components(
        materialize(edges.filter(col("high") != col("low")).distinct())
    )

    group_sizes = members.groupBy("low").agg((count("*") + 1).alias("group_size"))
    memberships = join_lookup(members, group_sizes, ["low"]).unionByName(
        group_sizes.withColumn("high", col("low"))
    )
    return (
        named_contacts.select("name")
        .distinct()
        .join(memberships.withColumnRenamed("high", "name"), "name", "left")
        .select(
            "name",
            coalesce("low", "name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
