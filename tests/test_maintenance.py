"""Repair and maintenance jobs are idempotent."""

import shutil

from facetide.operators.windows import merge_panes
from facetide.plans import maintenance, repair
from facetide.plans.ingestion import IngestionOutputs, ingest_uploads
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    WINDOW_TABLE_SCHEMA,
)
from facetide.sources.dataset import load, table_path
from tests.made_up import (
    DAY,
    START,
    face,
    make_hit,
    image,
    pane,
    response,
    make_upload_event,
    write_rows,
)
from tests.support import assert_same_rows, to_sorted_rows


def _copy_table(data_dir, name, folder):
    return shutil.copytree(table_path(data_dir, name), f"{folder}/{name}")


def test_republish_faces_is_idempotent(spark, tmp_path, odd_data):
    image_table = table_path(odd_data, "stored_images")
    topic = _copy_table(odd_data, "face_messages", tmp_path)
    assert not repair.republish_faces(spark, image_table, topic).isEmpty()
    assert repair.republish_faces(spark, image_table, topic).isEmpty()


def test_recover_images_is_idempotent(spark, tmp_path, odd_data):
    image_table = _copy_table(odd_data, "stored_images", tmp_path)
    topic = table_path(odd_data, "face_messages")
    assert not repair.recover_images(spark, image_table, topic).isEmpty()
    assert repair.recover_images(spark, image_table, topic).isEmpty()


def test_ingestion_reads_retry_list(spark, tmp_path, odd_data):
    retries_path = f"{tmp_path}/retries"
    input_paths = table_path(odd_data, "upload_events"), table_path(
        odd_data, "detector_responses"
    )
    events = to_sorted_rows(
        repair.list_retries(spark, *input_paths, retries_path).select(
            "event_id", "file_path"
        )
    )
    responses_path = write_rows(
        tmp_path / "answers",
        [response(n, n, 9 * DAY) for n, _ in events],
        DETECTOR_RESPONSE_SCHEMA,
    )
    images_df = ingest_uploads(
        spark, retries_path, responses_path, IngestionOutputs.under(tmp_path)
    )
    assert_same_rows(images_df.select("file_path"), [(path,) for _, path in events])


def test_compaction_is_idempotent(spark, tmp_path, odd_data):
    compacted_df = maintenance.compact_window_table(
        spark, table_path(odd_data, "stored_panes"), str(tmp_path)
    )
    assert_same_rows(
        merge_panes(compacted_df).drop("panes"),
        to_sorted_rows(compacted_df.drop("panes")),
    )


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    panes = [pane(day * DAY, count=9) for day in (0, 1, 2, 2)]
    window_table = write_rows(tmp_path / "panes", panes, WINDOW_TABLE_SCHEMA)
    image_table = write_rows(
        tmp_path / "images", [image(40, [face()]), image(DAY)], IMAGE_TABLE_SCHEMA
    )
    expected = [pane(30, [make_hit(40)]) | {"origin": "rebuilt"}] + [
        row | {"origin": "kept"} for row in panes[2:]
    ]

    files_per_run = []
    for _ in range(2):
        backfilled_df = maintenance.backfill_windows(
            spark, image_table, window_table, f"{tmp_path}/daily"
        )
        assert_same_rows(backfilled_df, expected)
        files_per_run.append(
            [path for path in backfilled_df.inputFiles() if "2025-03-11" in path]
        )
    assert files_per_run[0] and files_per_run[0] == files_per_run[1]


def test_export_is_lossless_and_idempotent(spark, tmp_path, odd_data):
    export_dir = tmp_path / "export"
    images = to_sorted_rows(load(spark, odd_data, "stored_images"))
    for _ in range(2):
        manifest_df = maintenance.export_images(
            spark, table_path(odd_data, "stored_images"), str(export_dir)
        )
    assert_same_rows(
        maintenance.read_export(spark, str(export_dir)), images, tolerance=0
    )
    assert sum(
        len(file.read_bytes().splitlines()) for file in export_dir.rglob("*.json")
    ) == len(images)
    partitions = {f"day={day}" for day, *_ in to_sorted_rows(manifest_df)}
    assert (
        {folder.name for folder in export_dir.iterdir()}
        == partitions
        > {"day=2025-03-09", "day=unknown"}
    )


def test_upsert_images_is_idempotent(spark, tmp_path, odd_data):
    input_paths = [
        table_path(odd_data, name)
        for name in ("stored_images", "upload_events", "detector_responses")
    ]
    initial_rows = to_sorted_rows(
        maintenance.upsert_images(spark, *input_paths, str(tmp_path))
    )
    assert {row[-1] for row in initial_rows} == {"inserted", "updated", "kept"}
    assert_same_rows(
        maintenance.upsert_images(spark, *input_paths, str(tmp_path)),
        [(*row[:-1], "kept") for row in initial_rows],
    )


def test_upsert_rewrites_only_changed_date_partitions(spark, tmp_path):
    existing_images = [
        image(0, path="gs://b/overwritten"),
        image(DAY, path="gs://b/still"),
    ]
    uploads = [
        make_upload_event(1, 2 * DAY, "overwritten"),
        make_upload_event(2, 2 * DAY, "new"),
        make_upload_event(3, 5, "still"),
    ]
    image_table = write_rows(tmp_path / "images", existing_images, IMAGE_TABLE_SCHEMA)
    responses_path = write_rows(
        tmp_path / "responses",
        [response(n, n, 3 * DAY) for n in (1, 2, 3)],
        DETECTOR_RESPONSE_SCHEMA,
    )

    files_per_run = []
    for batch in ([], uploads):
        uploads_path = write_rows(tmp_path / "uploads", batch, UPLOAD_EVENT_SCHEMA)
        upserted_df = maintenance.upsert_images(
            spark, image_table, uploads_path, responses_path, f"{tmp_path}/current"
        )
        files_per_run.append(
            [path for path in upserted_df.inputFiles() if "2025-03-10" in path]
        )
    assert files_per_run[0] and files_per_run[0] == files_per_run[1]
    expected = [
        ("overwritten", 2 * DAY, "updated"),
        ("new", 2 * DAY, "inserted"),
        ("still", DAY, "kept"),
    ]
    assert_same_rows(
        upserted_df.select("file_path", "upload_ts", "change"),
        [
            (f"gs://b/{name}", float(START + seconds), change)
            for name, seconds, change in expected
        ],
    )
