"""Cogroups, side inputs and lookup joins."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from facetide.operators.skew import join_side_table

# Maximum number of rows collected into a side input, which must fit in a single row.
MAX_SIDE_INPUT_ROWS = 100_000


def cogroup(inputs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any input, with one sorted array per input, named by its tag.

    Each element is the input's non-key column, or a struct if it has several. Duplicates and nulls are preserved,
    null keys form a group, and an input without the key gives an empty array. Inputs are unioned rather than joined,
    so there is no fan-out.
    """

    def tag_input(tag: str, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name != key]
        entry = (
            col(value_columns[0]) if len(value_columns) == 1 else struct(*value_columns)
        )
        # Wrap in a struct so collect_list keeps null values while still skipping the other inputs' rows.
        return df.select(key, struct(entry.alias("entry")).alias(tag))

    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (tag_input(tag, df) for tag, df in inputs.items()),
    )
    aggregates = (sort_array(collect_list(tag)["entry"]).alias(tag) for tag in inputs)
    return unioned.groupBy(key).agg(*aggregates)


def collect_side_input(
    df: DataFrame, output_column: str, max_rows: int = MAX_SIDE_INPUT_ROWS
) -> DataFrame:
    """Collect a lookup table into a single row with one sorted array. Fail if the table exceeds ``max_rows``."""
    entries = sort_array(collect_list(struct("*")))
    limit_error = raise_error(
        lit(f"a side input cannot have more than {max_rows} rows")
    )
    return df.limit(max_rows + 1).agg(
        when(count("*") > max_rows, limit_error).otherwise(entries).alias(output_column)
    )


def with_likelihood_name(
    df: DataFrame, labels: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the ``likelihood_name`` for each row's ``likelihood``, using the smallest name if a code has several.

    An unmatched code gets null, or fails the job if ``strict``. The lookup never changes the row count.
    """
    name_lookup = labels.groupBy(col("likelihood_value").alias("likelihood")).agg(
        F.min("likelihood_name").alias("likelihood_name")
    )
    name = col("likelihood_name")
    if strict:
        name = coalesce(
            name, raise_error(format_string("likelihood %s has no name", "likelihood"))
        )
    return join_side_table(df, name_lookup, ["likelihood"]).select(
        *df.columns, name.alias("likelihood_name")
    )


def replace_likelihood_codes(
    df: DataFrame, labels: DataFrame, strict: bool = False
) -> DataFrame:
    """Replace the code in ``likelihood`` with its name."""
    labeled = with_likelihood_name(df, labels, strict)
    return labeled.withColumn("likelihood", col("likelihood_name")).drop(
        "likelihood_name"
    )
