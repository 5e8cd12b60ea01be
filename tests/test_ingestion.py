"""Ingestion keeps the image table, topic and failed-uploads table consistent."""

import hashlib
import os

import pytest
from pyspark.errors import StreamingQueryException

from facetide.operators.detection import Annotation, run_detector
from facetide.operators.pictures import BrightnessDetector
from facetide.operators.repairs import reconcile_face_counts
from facetide.plans import ingestion
from facetide.plans.end_to_end import uploads_to_report
from facetide.plans.ingestion import IngestionOutputs, ingest_folder
from facetide.plans.loading import (
    REJECTED_REQUEST_SCHEMA,
    insert_standard_names,
    load_requests,
)
from facetide.schemas import (
    DETECTOR_RESPONSE_SCHEMA,
    IMAGE_TABLE_SCHEMA,
    MESSAGE_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
)
from facetide.sources.dataset import table_path
from facetide.sources.tables import read_table
from facetide.streaming.ingestion import (
    FILE_RECORD_SCHEMA,
    start_file_inventory,
    start_folder_ingestion,
    start_uri_ingestion,
)
from facetide.streaming.job import Mode, StreamRun
from tests.made_up import (
    START,
    annotation,
    face,
    make_pgm_image,
    response,
    make_upload_event,
    write_rows,
)
from tests.restarts import delete_last_commit
from tests.support import assert_same_rows, to_sorted_rows


def add_file(folder, name, content, mtime=START):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(content)
    os.utime(folder / name, (mtime, mtime))


def test_rerun_recovers_from_interruption_between_table_write_and_publish(
    spark, tmp_path, monkeypatch
):
    events = [
        make_upload_event(1, 0, "twins.jpg"),
        make_upload_event(2, 1, "nobody.jpg"),
        make_upload_event(3, 2, "failed.jpg"),
    ]
    responses = [
        response(1, 1, 1, [annotation()] * 2),
        response(2, 2, 2),
        response(3, 3, 3, error=13),
    ]
    uploads_path = write_rows(tmp_path / "uploads", events, UPLOAD_EVENT_SCHEMA)
    responses_path = write_rows(
        tmp_path / "responses", responses, DETECTOR_RESPONSE_SCHEMA
    )
    outputs = IngestionOutputs.under(tmp_path)

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingestion, "publish", interrupt)
        uploads_to_report(spark, uploads_path, responses_path, tmp_path, "monday")
    assert os.path.exists(outputs.image_table) and not os.path.exists(outputs.topic)
    for _ in range(2):
        assert to_sorted_rows(
            uploads_to_report(
                spark, uploads_path, responses_path, tmp_path, "monday"
            ).select("count")
        ) == [(2,)]

    images_df = read_table(spark, outputs.image_table, IMAGE_TABLE_SCHEMA).select(
        "file_path", "faces_number"
    )
    assert to_sorted_rows(images_df) == [
        ("gs://b/nobody.jpg", 0),
        ("gs://b/twins.jpg", 2),
    ]
    first, second = read_table(spark, outputs.topic, MESSAGE_SCHEMA).collect()
    assert (
        first["message_id"] != second["message_id"]
        and first["payload"] == second["payload"]
    )
    assert first["attributes"] == {"source": "storage"}
    assert_same_rows(
        read_table(spark, outputs.failed_uploads, UPLOAD_EVENT_SCHEMA), events[2:]
    )


def test_detector_failures_are_isolated_per_image(spark):
    def make_detector():
        responses = {
            "face": [Annotation(0.5, 1, 2, 3, 4)],
            "nobody": [],
            "misshapen": [("high", 1)],
            "silent": None,
        }
        return responses.__getitem__

    uris_df = spark.createDataFrame(
        [(uri,) for uri in ("face", "unknown", "nobody", "misshapen", "silent")],
        "uri string",
    )
    detections_df = run_detector(
        uris_df.coalesce(1), make_detector, keep=["uri"], image="uri"
    )
    assert_same_rows(
        detections_df.select("uri", "status", "face_annotations"),
        [("face", "ok", [(0.5, 1, 2, 3, 4)]), ("nobody", "ok", [])]
        + [(uri, "failed", None) for uri in ("unknown", "misshapen", "silent")],
    )
    assert (
        detections_df.filter("uri = 'unknown'").first()["error"]
        == "KeyError('unknown')"
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_ingests_folder_with_live_detector(spark, tmp_path, streamed):
    folder = tmp_path / "uploads"
    outputs = IngestionOutputs.under(tmp_path)
    for name, content in {
        "lit.pgm": make_pgm_image(1, 1, [200]),
        "dark.pgm": make_pgm_image(1, 1, [9]),
        "note.txt": b"hi",
    }.items():
        add_file(folder, name, content)
    args = (str(folder), BrightnessDetector, f"{tmp_path}/detections", outputs)
    if streamed:
        start_folder_ingestion(
            spark, StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP), *args
        ).wait()
    else:
        ingest_folder(spark, *args)

    images_df = read_table(spark, outputs.image_table, IMAGE_TABLE_SCHEMA)
    bright_image_row = (
        f"file:{folder}/lit.pgm",
        1,
        float(START),
        [face(0.7812, 2, 3, 4, 5)],
    )
    assert_same_rows(
        images_df, [bright_image_row, (f"file:{folder}/dark.pgm", 0, float(START), [])]
    )
    assert reconcile_face_counts(
        images_df, read_table(spark, outputs.topic, MESSAGE_SCHEMA)
    ).isEmpty()
    assert to_sorted_rows(
        spark.read.parquet(outputs.failed_uploads).select("file_path")
    ) == [(f"file:{folder}/note.txt",)]


def test_restart_does_not_repeat_completed_detector_calls(spark, tmp_path, monkeypatch):
    call_log = tmp_path / "asked.txt"
    outputs = IngestionOutputs.under(tmp_path)
    uploads_path = write_rows(
        tmp_path / "uploads",
        [
            make_upload_event(1, 0),
            make_upload_event(2, 1),
            make_upload_event(3, 2, "gone.jpg"),
        ],
        UPLOAD_EVENT_SCHEMA,
    )

    def detect(uri):
        with call_log.open("a") as log:
            print(uri, file=log)
        return {"gs://b/a.jpg": [(0.5, 1, 2, 3, 4)]}[uri]

    def ingest():
        run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
        start_uri_ingestion(
            spark, run, uploads_path, lambda: detect, f"{tmp_path}/detections", outputs
        ).wait()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingestion, "publish", lambda *_: 1 / 0)
        ingest()
    ingest()

    assert sorted(call_log.read_text().split()) == [
        "gs://b/a.jpg",
        "gs://b/a.jpg",
        "gs://b/gone.jpg",
    ]
    images_df = read_table(spark, outputs.image_table, IMAGE_TABLE_SCHEMA)
    assert (
        images_df.count() == 2
        and reconcile_face_counts(
            images_df, read_table(spark, outputs.topic, MESSAGE_SCHEMA)
        ).isEmpty()
    )
    assert to_sorted_rows(
        spark.read.parquet(outputs.failed_uploads).select("file_path")
    ) == [("gs://b/gone.jpg",)]


def test_inventory_records_each_file_once_despite_out_of_order_mtimes(spark, tmp_path):
    folder = tmp_path / "uploads"
    inventory_path = f"{tmp_path}/table"
    run = StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    input_files = [("new.pgm", START), ("ancient 100%.pgm", 1)]
    for name, mtime in input_files:
        delete_last_commit(run.checkpoint)
        add_file(folder, name, b"same", mtime)
        start_file_inventory(spark, run, str(folder), inventory_path).wait()
    expected = [
        (name, float(mtime), 4, hashlib.sha256(b"same").hexdigest())
        for name, mtime in input_files
    ]
    assert_same_rows(read_table(spark, inventory_path, FILE_RECORD_SCHEMA), expected)


def test_requests_are_routed_to_image_table_or_rejects(spark, tmp_path, odd_data):
    images_path = f"{tmp_path}/images"
    rejects_path = f"{tmp_path}/rejects"
    validated_df = load_requests(
        spark,
        table_path(odd_data, "insert_requests"),
        "images",
        images_path,
        rejects_path,
    )

    images_df = read_table(spark, images_path, IMAGE_TABLE_SCHEMA)
    assert to_sorted_rows(images_df) == to_sorted_rows(
        validated_df.filter("accepted").select(*IMAGE_TABLE_SCHEMA.names)
    )
    rejected_df = read_table(spark, rejects_path, REJECTED_REQUEST_SCHEMA)
    assert to_sorted_rows(rejected_df.select("request_id")) == to_sorted_rows(
        validated_df.filter("NOT accepted").select("request_id")
    )
    type_errors_df = rejected_df.filter("""body LIKE '%"faces_number": 1.0%'""").select(
        "reason", "field"
    )
    assert to_sorted_rows(type_errors_df) == [("bad_value", "faces_number")]


def test_insert_standard_names_appends_duplicates_on_rerun(spark, tmp_path):
    initial_rows = to_sorted_rows(insert_standard_names(spark, str(tmp_path)))
    assert initial_rows[3] == (3, "POSSIBLE") and len(initial_rows) == 6
    assert_same_rows(insert_standard_names(spark, str(tmp_path)), initial_rows * 2)
