"""The CLI parses options and passes them to the jobs."""

import pytest

from facetide import cli
from facetide.schemas import IMAGE_TABLE_SCHEMA, MESSAGE_SCHEMA, WINDOW_TOTALS_SCHEMA
from facetide.sources.tables import read_table
from facetide.sources.text import read_lines
from facetide.streaming.alerts import ALERT_SCHEMA
from tests.made_up import at, make_message, make_pgm_image, write_rows
from tests.support import assert_same_rows, to_sorted_rows


def run(command_line):
    cli.main(command_line.split())


def test_every_command_prints_help(capsys):
    for command in ["", *cli.COMMANDS]:
        with pytest.raises(SystemExit, match="0"):
            run(f"{command} --help")
        assert f"usage: facetide {command}" in capsys.readouterr().out


def test_settings_fields_are_exposed_as_individual_options(spark, tmp_path):
    topic = write_rows(
        tmp_path / "topic",
        [make_message(1, 1, confidence=0.6), make_message(2, 45)],
        MESSAGE_SCHEMA,
    )
    output_args = (
        f"--window-table {tmp_path}/windows --quarantine {tmp_path}/quarantine"
    )
    run(
        f"count-emotions --topic {topic} {output_args} --size-seconds 60 --min-confidence 0.5"
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/windows", WINDOW_TOTALS_SCHEMA),
        [(at(0), at(60), "joy", 2)],
    )


def test_parser_uses_job_specific_defaults():
    options = cli.build_parser().parse_args(
        "stream-sliding --checkpoint c --topic t --table o".split()
    )
    assert (options.size_seconds, options.slide_seconds, options.mode) == (
        120,
        30,
        "live",
    )


def test_streaming_command_awaits_termination(spark, tmp_path):
    topic = write_rows(
        tmp_path / "topic", [make_message(1, 1, anger=5)], MESSAGE_SCHEMA
    )
    stream_args = f"--checkpoint {tmp_path}/checkpoint --mode catch-up"
    run(
        f"stream-alerts {stream_args} --topic {topic} --table {tmp_path}/alerts --emotions joy surprise"
    )
    assert to_sorted_rows(
        read_table(spark, f"{tmp_path}/alerts", ALERT_SCHEMA).select("emotion")
    ) == [("joy",)]


def test_loads_detector_from_import_path(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.pgm").write_bytes(make_pgm_image(2, 1, [130, 250]))
    detector_args = f"--make-detector facetide.operators.pictures:BrightnessDetector --detections {tmp_path}/detections"
    output_args = f"--image-table {tmp_path}/images --topic {tmp_path}/topic --failed-uploads {tmp_path}/failed"
    run(f"ingest-folder --folder {tmp_path}/uploads {detector_args} {output_args}")
    assert to_sorted_rows(
        read_table(spark, f"{tmp_path}/images", IMAGE_TABLE_SCHEMA).select(
            "faces_number"
        )
    ) == [(2,)]


def test_count_words_reads_and_writes_text_files(spark, tmp_path):
    (tmp_path / "text.txt").write_text("To be, or not\r\n\nto be\n", encoding="utf-8")
    run(f"count-words --texts {tmp_path}/text.txt --output {tmp_path}/counts")
    lines = [
        line for (line,) in to_sorted_rows(read_lines(spark, f"{tmp_path}/counts"))
    ]
    assert lines == ["To: 1", "be: 2", "not: 1", "or: 1", "to: 1"]


def test_runs_standard_query_by_name(spark, tmp_path, sample_data):
    run(
        f"query --name emotion_cooccurrence --data-dir {sample_data} --output {tmp_path}/out --file-format json"
    )
    assert read_lines(spark, f"{tmp_path}/out").count() == 6
    with pytest.raises(SystemExit, match="choose from: .*upload_gaps"):
        run(f"query --name unheard_of --data-dir {sample_data}")


def test_sql_command_registers_tables_in_data_dir(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "face_messages.parquet",
        [make_message(41, 0), make_message(1, 0)],
        MESSAGE_SCHEMA,
    )
    cli.main(
        [
            "sql",
            "--data-dir",
            str(tmp_path),
            "--statement",
            "SELECT sum(message_id) AS n FROM face_messages",
        ]
    )
    assert "42|" in capsys.readouterr().out
