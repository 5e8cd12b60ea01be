"""User-defined functions receive native Python values and may yield any number of rows."""

from math import nan

from pyspark.sql.functions import count_distinct, upper

from facetide.operators.hooks import (
    flat_map_rows,
    aggregate_per_window,
    map_rows,
    process_rows,
)
from facetide.schemas import IMAGE_TABLE_SCHEMA
from facetide.settings import Windowing
from tests.made_up import at, frame, image
from tests.support import assert_same_rows, to_sorted_rows


def test_map_rows_passes_columns_as_arguments_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(2**62 + 1, "é", nan), (None, None, None)],
        "number long, text string, real double",
    )
    input_columns = ["number", upper("text"), "real"]
    result_df = map_rows(
        df.coalesce(1), lambda *values: (repr(values),), input_columns, "seen string"
    )
    assert to_sorted_rows(result_df) == [
        ("(4611686018427387905, 'É', nan)",),
        ("(None, None, None)",),
    ]


def test_flat_map_rows_handles_empty_and_multi_batch_output(spark):
    df = spark.createDataFrame([(0,), (25_000,)], "size long")
    result_df = flat_map_rows(
        df, lambda size: ((n,) for n in range(size)), ["size"], "n long", keep=["size"]
    )
    assert to_sorted_rows(result_df.groupBy("size").agg(count_distinct("n"))) == [
        (25_000, 25_000)
    ]


def test_processor_is_called_for_each_window_containing_row(spark):
    class WindowBoundsProcessor:
        def process(self, row, window):
            yield row["file_path"], window.start, window.end

    images_df = frame(spark, [image(45), image(nan)], IMAGE_TABLE_SCHEMA)
    schema = "path string, start timestamp, end timestamp"
    result_df = process_rows(
        images_df, WindowBoundsProcessor(), schema, Windowing(60, slide_seconds=30)
    )
    assert_same_rows(
        result_df, [("gs://b/a.jpg", at(0), at(60)), ("gs://b/a.jpg", at(30), at(90))]
    )


def test_python_accumulator_is_merged_across_partitions(spark):
    class RangeAggregator:
        def start(self):
            return set()

        def add(self, acc, row):
            return acc | {row["faces_number"]}

        def merge(self, left, right):
            return left | right

        def finish(self, acc):
            return (max(acc) - min(acc),)

    images_df = frame(
        spark,
        [image(second, number=second**2) for second in range(40)],
        IMAGE_TABLE_SCHEMA,
    ).repartition(4)
    aggregated_df = aggregate_per_window(
        images_df.select("upload_ts", "faces_number"), RangeAggregator(), "spread long"
    )
    assert_same_rows(
        aggregated_df, [(at(0), at(30), 29**2), (at(30), at(60), 39**2 - 30**2)]
    )
