"""Erase all records of the given objects from the image table, the window table and the topic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from facetide.functions.faces import array_length
from facetide.functions.numbers import sum_or_zero
from facetide.functions.times import date_at, event_time
from facetide.operators.skew import join_lookup
from facetide.operators.validation import JsonValidator
from facetide.schemas import (
    FACE_EVENT_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    WINDOW_TABLE_SCHEMA,
    struct_type,
)
from facetide.sources import files
from facetide.sources.scratch import materialize, materialize_with_metrics
from facetide.sources.tables import read_table, table_writer
from facetide.sources.topics import read_topic

PATH_LIST_SCHEMA = struct_type(FACE_EVENT_SCHEMA["file_path"])


@dataclass(frozen=True)
class ErasureReport:
    """Before/after row and face counts per store and UTC day, and the number of non-JSON-object payloads retained."""

    days: DataFrame
    unreadable_payloads: int


def erase_objects(
    paths: DataFrame, image_table: str, window_table: str, topic: str, output: str
) -> ErasureReport:
    """Copy the three stores to ``output``, excluding the objects in the ``file_path`` column of ``paths``.

    The copies go to the ``images``, ``panes`` and ``messages`` subfolders, and the inputs are not modified. Each
    folder is written atomically, so a rerun with the same paths only writes the missing ones.
    """
    spark = paths.sparkSession
    paths_to_erase = materialize(paths.select("file_path").distinct())

    def write_and_compare(
        store: str,
        before: DataFrame,
        cleaned: DataFrame,
        day: Column,
        face_count: Column,
    ) -> DataFrame:
        files.write_atomically(
            spark,
            f"{output}/{store}",
            table_writer(cleaned.select(*before.columns)).parquet,
        )
        return _count_before_and_after(
            before,
            read_table(spark, f"{output}/{store}", before.schema),
            store,
            day,
            face_count,
        )

    images = read_table(spark, image_table, IMAGE_TABLE_SCHEMA)
    messages = read_table(spark, topic, MESSAGE_SCHEMA)
    panes = _read_with_all_columns(spark, window_table, WINDOW_TABLE_SCHEMA)
    parsed = JsonValidator(PATH_LIST_SCHEMA).judge(
        read_topic(spark, topic), col("payload").cast("string")
    )
    parsed, metrics = materialize_with_metrics(
        parsed, unreadable=count_if(col("reason") == "not_object")
    )
    retained_images, retained_messages = (
        join_lookup(df, paths_to_erase, ["file_path"], "left_anti")
        for df in (images, parsed)
    )

    upload_day = date_at(event_time(col("upload_ts")))
    daily_counts = (
        write_and_compare(
            "images",
            images,
            retained_images,
            upload_day,
            array_length(col("faces_info")),
        )
        .union(
            write_and_compare(
                "panes",
                panes,
                _remove_listed_faces(panes, paths_to_erase),
                date_at(col("window_start")),
                col("count"),
            )
        )
        .union(
            write_and_compare(
                "messages",
                messages,
                retained_messages,
                date_at(col("publish_time")),
                lit(1),
            )
        )
    )
    return ErasureReport(daily_counts, metrics["unreadable"])


def erase_listed_objects(
    spark: SparkSession,
    path_table: str,
    image_table: str,
    window_table: str,
    topic: str,
    output: str,
) -> None:
    """Copy the image table, window table and topic to ``output``, excluding the objects listed in ``path_table``."""
    report = erase_objects(
        read_table(spark, path_table, PATH_LIST_SCHEMA),
        image_table,
        window_table,
        topic,
        output,
    )
    report.days.orderBy("store", "day").show(1_000)
    print(f"{report.unreadable_payloads} payloads could not be read and were kept")


def _read_with_all_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table with schema merging to include columns that only some writers add, such as the pane job's timing."""
    df = read_table(spark, path, schema)
    return (
        spark.read.parquet(path, mergeSchema=True, recursiveFileLookup=True)
        if df.inputFiles()
        else df
    )


def _remove_listed_faces(panes: DataFrame, paths_to_erase: DataFrame) -> DataFrame:
    """Remove the given paths' faces from each pane and reduce its count. Drop panes that lose all their faces.

    Only paths and array positions are joined with the path list. The face structs stay in their rows, preserving order.
    """
    panes_with_id = materialize(panes.withColumn("pane", monotonically_increasing_id()))
    face_paths = panes_with_id.select(
        "pane", posexplode("faces.file_path").alias("position", "file_path")
    )
    erased_positions = (
        join_lookup(face_paths, paths_to_erase, ["file_path"])
        .groupBy("pane")
        .agg(collect_list("position").alias("erased"))
    )
    retained_positions = array_except(
        transform("faces", lambda _, position: position), "erased"
    )
    column_updates = {
        "faces": transform(retained_positions, lambda position: get("faces", position)),
        "count": col("count") - size("erased"),
    }
    joined = panes_with_id.join(erased_positions, "pane", "left").withColumn(
        "erased", coalesce("erased", array())
    )
    return joined.filter(
        (size("erased") == 0) | (size("erased") < size("faces"))
    ).withColumns(column_updates)


def _count_before_and_after(
    before: DataFrame, after: DataFrame, store: str, day: Column, face_count: Column
) -> DataFrame:
    def tag_rows(df: DataFrame, is_after: bool) -> DataFrame:
        return df.select(
            day.alias("day"), face_count.alias("faces"), lit(is_after).alias("is_after")
        )

    is_after = col("is_after")
    return (
        tag_rows(before, False)
        .union(tag_rows(after, True))
        .groupBy(lit(store).alias("store"), "day")
        .agg(
            count_if(~is_after).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            sum_or_zero(when(~is_after, col("faces"))).alias("faces_before"),
            sum_or_zero(when(is_after, col("faces"))).alias("faces_after"),
        )
    )
