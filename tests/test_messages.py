"""Payload validation matches strict JSON parsing in Python. The corrupted payloads are synthetic test data."""

import json
from itertools import product
from math import inf, nan
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from facetide.operators.messages import (
    decode_messages,
    encode_messages,
    validate_messages,
    parse_messages,
    compute_schema_drift,
)
from facetide.schemas import FACE_EVENT_SCHEMA, MESSAGE_SCHEMA
from tests.brute_force import judge_payload
from tests.made_up import START, face, frame, make_message, payload
from tests.odd_tables import MALFORMED_PAYLOADS, PATHS, EDGE_CASE_PAYLOADS
from tests.support import assert_same_rows, to_sorted_rows


def _make_messages_df(spark, payloads):
    return frame(
        spark,
        [make_message(message_id, 0, body) for message_id, body in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def _assert_validation_matches_reference(spark, payloads):
    expected = [
        (
            message_id,
            *(event.values() if event else [None] * len(FACE_EVENT_SCHEMA)),
            reason,
            field,
        )
        for message_id, (event, reason, field) in enumerate(
            map(judge_payload, payloads)
        )
    ]
    validated_df = validate_messages(_make_messages_df(spark, payloads))
    assert_same_rows(
        validated_df.select("message_id", *FACE_EVENT_SCHEMA.names, "reason", "field"),
        expected,
        tolerance=0,
    )


def test_validates_malformed_and_edge_case_payloads(spark):
    assert all(judge_payload(body)[1] for body in MALFORMED_PAYLOADS)
    assert not any(judge_payload(body)[1] for body in EDGE_CASE_PAYLOADS)
    _assert_validation_matches_reference(spark, MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS)


def test_validates_single_byte_mutations(spark):
    original = payload(uploaded=0.25)
    replacements = [
        b"",
        *(bytes([byte]) for byte in b' \t\n"\\,:{}[]-+.eE019x\x00\x7f\xc3'),
    ]
    edits = product(range(len(original) + 1), (0, 1), replacements)
    mutated = [
        original[:offset] + replacement + original[offset + length :]
        for offset, length, replacement in edits
    ]
    _assert_validation_matches_reference(spark, mutated)


def test_preserves_numeric_precision_regardless_of_payload_formatting(spark):
    rng = Random(1)
    numbers = [f"{rng.uniform(0, 2e9):.{rng.randrange(30)}f}" for _ in range(500)]
    numbers += [repr(rng.random() * 10 ** rng.randrange(-320, 308)) for _ in range(500)]
    numbers += [
        "1e999",
        "-1e999",
        "9" * 18,
        "9" * 19,
        "1" + "0" * 45,
        "0." + "0" * 45 + "7",
    ]
    payloads = [payload().replace(b"0.9", number.encode()) for number in numbers]
    _assert_validation_matches_reference(
        spark, payloads + [b" " + body for body in payloads]
    )


def test_duplicate_json_key_uses_last_value(spark):
    payloads = [
        payload().replace(b"{", b'{"joy_likelihood": "first", '),
        payload().replace(b"}", b', "joy_likelihood": null}'),
    ]
    _assert_validation_matches_reference(spark, payloads)
    drift_df = (
        compute_schema_drift(_make_messages_df(spark, payloads))
        .filter("field = 'joy_likelihood'")
        .select("json_type", "messages")
    )
    assert to_sorted_rows(drift_df) == [("null", 1), ("number", 1)]


def test_validates_payloads_exceeding_default_parser_limits(spark):
    valid_fields = [b'"x":' + b"[" * depth + b"]" * depth for depth in (1_200, 100_000)]
    valid_fields += [b'"x":' + b"7" * 1_200, b'"' + b"k" * 60_000 + b'":1']
    invalid_fields = [
        field.replace(b"[]", b"[1,]").replace(b":7", b":07").replace(b'k":', b'\\q":')
        for field in valid_fields
    ]
    validated_df = validate_messages(
        _make_messages_df(
            spark,
            [
                payload()[:-1] + b"," + field + b"}"
                for field in valid_fields + invalid_fields
            ],
        )
    )
    expected = [
        (i, 5, None) if i < len(valid_fields) else (i, None, "not_object")
        for i in range(8)
    ]
    assert_same_rows(
        validated_df.select("message_id", "joy_likelihood", "reason"), expected
    )

    long_number_payload = payload().replace(b"0.9", b"0." + b"3" * 1_200)
    _assert_validation_matches_reference(
        spark, [long_number_payload, long_number_payload.replace(b"}", b',"x":1}')]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_preserves_negative_zero(spark):
    (event,) = parse_messages(
        _make_messages_df(spark, [payload(confidence=-0.0)])
    ).collect()
    assert repr(event["face_detection_confidence"]) == "-0.0"


def test_strict_mode_error_identifies_invalid_message(spark):
    assert (
        parse_messages(_make_messages_df(spark, [payload()]), strict=True).count() == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="invalid message 1 bad_value joy_likelihood"
    ):
        parse_messages(
            _make_messages_df(spark, [payload(), payload(joy=3.0)]), strict=True
        ).count()


def test_encode_and_parse_round_trip(spark):
    rng = Random(2)
    events = [
        face(rng.random()) | {"file_path": path, "upload_ts": START + rng.random()}
        for path in PATHS
    ]
    messages_df = encode_messages(frame(spark, events, FACE_EVENT_SCHEMA))

    assert [json.loads(row["payload"]) for row in messages_df.collect()] == events
    expected = [tuple(event.values()) for event in events]
    assert_same_rows(
        parse_messages(messages_df).select(*FACE_EVENT_SCHEMA.names),
        expected,
        tolerance=0,
    )


def test_decode_preserves_events_that_fail_validation(spark):
    events = [
        face(score, joy=None) | {"file_path": "", "upload_ts": -1.0}
        for score in (nan, inf, None)
    ]
    decoded_df = decode_messages(
        encode_messages(frame(spark, events, FACE_EVENT_SCHEMA.toNullable()))
    )
    assert_same_rows(decoded_df, [(*event.values(), "storage") for event in events])
