"""Generator expressions that turn columns into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per mapping of output column names to columns or literals.

    The rows are fixed when the plan is built, so this unpivots without a join or a shuffle.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def with_optimizer_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a single-row generator that acts as an optimizer barrier.

    With a regular projection, Catalyst would inline the expressions into every downstream filter and compile them
    with adjacent expressions into one method that is too large for the JVM to JIT-compile.
    """
    return inline_rows([columns])
