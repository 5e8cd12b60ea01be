"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from facetide.sources.tables import create_literal_df

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key hash kept count rows size piece draw shard block cell place score verdict target epochs col "
    "fingerprint source_key identity last_draw sequence_id offset _salt"
).split()


def table(spark, rows, schema):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "min", "tus", "re", "ba", "fen", "dor", "si", "pa"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def to_multiset(rows):
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
