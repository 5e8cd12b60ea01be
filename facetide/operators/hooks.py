"""Hooks for running user-defined Python code that built-in Spark functions cannot express.

Only the requested columns are sent to Python, in Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from facetide.operators.windows import with_window
from facetide.schemas import struct_type
from facetide.settings import Windowing

_ROWS_PER_OUTPUT_BATCH = 10_000
_FOLD_MERGE_GROUPS = 256


class WindowBounds(NamedTuple):
    """The bounds of a window ``[start, end)``, in UTC."""

    start: datetime
    end: datetime


class RowProcessor(Protocol):
    """A row-level transform that is serialized with its configuration and sent to every task."""

    def process(self, row: dict[str, Any], window: WindowBounds) -> Iterable[tuple]:
        """Yield zero or more output rows for one input row."""


class Accumulator(Protocol):
    """A Python aggregate whose state is any picklable object. It must be commutative and associative."""

    def start(self) -> Any:
        """Return the initial, empty state."""

    def add(self, state: Any, row: dict[str, Any]) -> Any:
        """Add a row and return the updated state. The state may be mutated in place."""

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two partial states."""

    def finish(self, state: Any) -> tuple:
        """Convert a window's fully merged state into its result."""


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy conversion when it is lossless."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def flat_map_rows(
    df: DataFrame,
    function: Callable[..., Iterable[tuple]],
    arguments: Sequence[Column | str],
    schema: StructType | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``function`` with each row's ``arguments`` and emit one row per yielded tuple.

    Output rows contain the ``keep`` columns followed by the ``schema`` fields. They are streamed in batches, so an
    input row may yield any number of them.
    """
    result_schema = _as_struct(schema)
    result_type = to_arrow_type(result_schema)
    output_schema = struct_type(*(df.schema[name] for name in keep), *result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_arrays, argument_arrays = (
                batch.columns[: len(keep)],
                batch.columns[len(keep) :],
            )
            indexed_arguments = enumerate(
                zip(*map(_to_python_list, argument_arrays), strict=True)
            )
            output_rows = (
                (row_index, row)
                for row_index, values in indexed_arguments
                for row in function(*values)
            )
            for chunk in batched(output_rows, _ROWS_PER_OUTPUT_BATCH):
                row_indices = pa.array(
                    [row_index for row_index, _ in chunk], pa.int64()
                )
                result_arrays = pa.array(
                    [row for _, row in chunk], result_type
                ).flatten()
                yield pa.record_batch(
                    [
                        *(column.take(row_indices) for column in passthrough_arrays),
                        *result_arrays,
                    ],
                    names=output_schema.names,
                )

    columns = (
        col(argument) if isinstance(argument, str) else argument
        for argument in arguments
    )
    aliased_columns = (
        column.alias(f"_argument_{index}") for index, column in enumerate(columns)
    )
    return df.select(*keep, *aliased_columns).mapInArrow(map_batches, output_schema)


def map_rows(
    df: DataFrame,
    function: Callable[..., tuple],
    arguments: Sequence[Column | str],
    schema: StructType | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``function`` with each row's ``arguments`` and return the ``keep`` columns plus the ``schema`` fields."""
    return flat_map_rows(
        df, lambda *values: (function(*values),), arguments, schema, keep
    )


def process_rows(
    df: DataFrame,
    processor: RowProcessor,
    schema: StructType | str,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Call ``processor`` with each row as a dict and the window that contains its ``upload_ts``."""
    column_names = df.columns

    def process_row(start: int, end: int, *values: Any) -> Iterable[tuple]:
        window = WindowBounds(
            datetime.fromtimestamp(start, UTC), datetime.fromtimestamp(end, UTC)
        )
        return processor.process(dict(zip(column_names, values, strict=True)), window)

    bounds = (unix_seconds("window_start"), unix_seconds("window_end"))
    return flat_map_rows(
        with_window(df, windowing), process_row, [*bounds, *column_names], schema
    )


def aggregate_per_window(
    df: DataFrame,
    accumulator: Accumulator,
    schema: StructType | str,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Aggregate each window with a Python accumulator into one row of window bounds and ``schema`` fields.

    Rows are pre-aggregated map-side and the partial states are merged in two stages, so no task processes a whole
    window.
    """
    column_names = df.columns
    state_schema = "start long, state binary"

    def serialize_states(
        window_states: Iterable[tuple[int, Any]],
    ) -> Iterator[pa.RecordBatch]:
        pickled = (
            {"start": start, "state": cloudpickle.dumps(state)}
            for start, state in window_states
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(pickled, _ROWS_PER_OUTPUT_BATCH)
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state_by_window = {}
            for start, *values in zip(
                *map(_to_python_list, batch.columns), strict=True
            ):
                state = (
                    state_by_window[start]
                    if start in state_by_window
                    else accumulator.start()
                )
                state_by_window[start] = accumulator.add(
                    state, dict(zip(column_names, values, strict=True))
                )
            yield from serialize_states(state_by_window.items())

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_states = (
            row
            for batch in batches
            for row in zip(*map(_to_python_list, batch.columns), strict=True)
        )
        return serialize_states(
            (
                start,
                reduce(
                    accumulator.merge,
                    (cloudpickle.loads(state) for _, state in window_states),
                ),
            )
            for start, window_states in groupby(partial_states, itemgetter(0))
        )

    def finalize_state(state: bytes) -> tuple:
        return accumulator.finish(cloudpickle.loads(state))

    states = (
        with_window(df, windowing)
        .select(unix_seconds("window_start"), *column_names)
        .mapInArrow(aggregate_batches, state_schema)
    )
    for num_groups in (_FOLD_MERGE_GROUPS, 1):
        repartitioned = states.withColumn(
            "group", spark_partition_id() % num_groups
        ).repartition("start", "group")
        states = (
            repartitioned.drop("group")
            .sortWithinPartitions("start")
            .mapInArrow(merge_states, state_schema)
        )
    bounds = {
        "window_start": timestamp_seconds("start"),
        "window_end": timestamp_seconds(col("start") + windowing.size_seconds),
    }
    return map_rows(
        states.withColumns(bounds), finalize_state, ["state"], schema, keep=list(bounds)
    )
