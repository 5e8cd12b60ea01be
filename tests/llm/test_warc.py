"""Tests for WARC I/O and WAT/WET derivation. All pages, URLs and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.errors import PythonException

from facetide.llm.warc import read_warc, response_records, write_warc
from facetide.llm.warc_derivatives import derive_archives, derive_records
from facetide.llm.web_pages import parse_html
from tests.llm.corpus import to_multiset, generate_text, table, with_conflicting_columns

FETCH_TIME = datetime(2025, 3, 9, 6, 30, tzinfo=UTC)
HTTP_OK_PREFIX = "HTTP/1.1 200 OK\r\nContent-Type: "
PAGE_HTML = (
    '<!DOCTYPE html><head><title>A &amp; B</title><meta name="robots" content="none"><style>p{}</style>'
    '<script>var t="</p>";</script></head><!-- <p>hidden --><p>One <b>bold</b>\n word<br>1 < 2 &copy;'
    "<p><A title='x>y' HREF=../up?a=1&amp;b=2>go <i>up</i></a> é<img src=\"//cdn.example/i.png\">"
)
PAGE_TEXT = "A & B\nOne bold word\n1 < 2 ©\ngo up é"
LONG_TEXT = generate_text(0, 200_000)

# Maps origin to (HTTP status line and headers, payload, expected text).
FETCHES = {
    1: (
        HTTP_OK_PREFIX + "text/html\r\nSet-Cookie: a\r\nSet-Cookie: b:\r\n c",
        PAGE_HTML.encode(),
        PAGE_TEXT,
    ),
    2: (
        HTTP_OK_PREFIX + "text/html; charset=ISO-8859-1",
        b"<p>caf\xe9\r\n\r\nnoir",
        "café noir",
    ),
    3: (
        HTTP_OK_PREFIX + "text/plain\r\nTransfer-Encoding: chunked",
        b"3\r\n<a>\r\n2\r\n b\r\n0\r\n\r\n",
        "<a> b",
    ),
    4: (
        HTTP_OK_PREFIX + "text/html\r\nContent-Encoding: gzip",
        gzip.compress(b"<p>packed"),
        "packed",
    ),
    5: (HTTP_OK_PREFIX + "text/html\r\nContent-Encoding: gzip", b"damaged", None),
    6: (HTTP_OK_PREFIX + "image/png", bytes(range(256)), None),
    7: (
        HTTP_OK_PREFIX + "text/html; charset=nonsense",
        b"\xff<p>" + LONG_TEXT.encode(),
        "\ufffd\n" + LONG_TEXT,
    ),
    8: (HTTP_OK_PREFIX + "text/html", None, ""),
    9: (
        HTTP_OK_PREFIX + "text/html\r\nContent-Encoding: deflate",
        zlib.compress(b"<p>headless", wbits=-15),
        "headless",
    ),
    10: (
        HTTP_OK_PREFIX + "text/html\r\nContent-Encoding: deflate, GZIP",
        gzip.compress(zlib.compress(b"<p>twice")),
        "twice",
    ),
    11: (
        HTTP_OK_PREFIX + "text/html\r\nContent-Encoding: unheard-of",
        b"<p>opaque",
        None,
    ),
    12: (
        HTTP_OK_PREFIX + "text/html; charset=latin1",
        b"<meta charset=utf-8><p>\x93quoted\x94 \x80",
        "“quoted” €",
    ),
    13: (
        HTTP_OK_PREFIX + "text/html",
        "<meta http-equiv=content-type content='text/html;charset=GB2312'>镕".encode(
            "gbk"
        ),
        "镕",
    ),
    14: (HTTP_OK_PREFIX + "text/html", '<meta charset="UTF-16"><p>é'.encode(), "é"),
    15: (
        HTTP_OK_PREFIX + "text/html",
        "<script charset=latin1></script>é".encode(),
        "é",
    ),
    16: (
        HTTP_OK_PREFIX + "text/plain",
        "<meta charset=latin1> é".encode(),
        "<meta charset=latin1> é",
    ),
    None: (None, b"bare", "bare"),
}


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_warc_headers(record):
    return dict(line.split(": ", 1) for line in record.head.split("\r\n")[1:])


def archive(spark, rows):
    schema = "origin long, url string, fetched_at timestamp, http_head string, payload binary"
    return response_records(with_conflicting_columns(table(spark, rows, schema)))


@pytest.fixture(scope="module")
def responses(spark):
    return archive(
        spark,
        [
            (i, i and "http://site.example/a/b", i and FETCH_TIME, *f[:2])
            for i, f in FETCHES.items()
        ],
    )


@pytest.fixture(scope="module")
def derived(responses):
    return {
        (row.origin, parse_warc_headers(row)["WARC-Type"]): row
        for row in derive_records(with_conflicting_columns(responses)).collect()
    }


def test_extracts_text_from_every_decodable_response(derived):
    texts = {
        origin: row.block.decode()
        for (origin, warc_type), row in derived.items()
        if warc_type == "conversion"
    }
    assert texts == {
        origin: text for origin, (_, _, text) in FETCHES.items() if text is not None
    }


def test_derived_records_preserve_ids_headers_and_digests(responses, derived):
    for response in responses.collect():
        source_headers, metadata = (
            parse_warc_headers(response),
            derived[response.origin, "metadata"],
        )
        conversion = derived.get((response.origin, "conversion"))
        assert source_headers["WARC-Block-Digest"] == digest(response.block)
        assert source_headers.get("WARC-Date") == (
            response.origin and "2025-03-09T06:30:00Z"
        )
        for record in filter(None, (metadata, conversion)):
            headers = parse_warc_headers(record)
            uuid_name = f"{headers['WARC-Type']} of {source_headers['WARC-Record-ID']}"
            assert (
                headers["WARC-Record-ID"]
                == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
            )
            assert headers["WARC-Refers-To"] == source_headers["WARC-Record-ID"]
            assert all(
                headers.get(field) == source_headers.get(field)
                for field in ("WARC-Target-URI", "WARC-Date")
            )
            assert (headers["WARC-Block-Digest"], int(headers["Content-Length"])) == (
                digest(record.block),
                len(record.block),
            )
        assert parse_warc_headers(metadata).get("WARC-Concurrent-To") == (
            conversion and parse_warc_headers(conversion)["WARC-Record-ID"]
        )

        envelope = json.loads(metadata.block)["Envelope"]
        assert [
            (entry["name"], entry["value"])
            for entry in envelope["WARC-Header-Metadata"]
        ] == list(source_headers.items())
        http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
        assert http["Entity-Digest"] == digest(FETCHES[response.origin][1] or b"")
        assert (
            envelope["Payload-Metadata"]["Block-Digest-Matches"]
            and http["Entity-Digest-Matches"]
        )


def test_metadata_contains_http_and_html_fields(derived):
    http = json.loads(derived[1, "metadata"].block)["Envelope"]["Payload-Metadata"][
        "HTTP-Response-Metadata"
    ]
    assert (http["Status"], [header["value"] for header in http["Headers"]]) == (
        200,
        ["text/html", "a", "b:\r\n c"],
    )
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Metas": [{"name": "robots", "content": "none"}]},
        "Links": [
            {
                "path": "A@/href",
                "url": "http://site.example/up?a=1&b=2",
                "text": "go up",
            },
            {"path": "IMG@/src", "url": "http://cdn.example/i.png"},
        ],
    }


def test_handles_third_party_corrupt_and_duplicate_records(spark):
    tampered_header = (
        f"WARC/1.0\r\nwarc-type: Response\r\nWARC-Block-Digest: {digest(b'original')}"
    )
    rows = [
        (1, tampered_header, b"altered"),
        (1, tampered_header, b"altered"),
        (2, "WARC/1.0\r\nWARC-Type: response", None),
    ]
    rows += [(3, None, b"x"), (4, "WARC/1.0\r\nWARC-Type: request", b"GET /")]
    records_df = table(spark, rows, "origin long, head string, block binary")
    actual = derive_records(records_df).collect()
    assert sorted(row.origin for row in actual) == [1, 1, 1, 1, 2, 2]
    assert len({row.head for row in actual}) == 4
    assert sum(b'"Block-Digest-Matches":false' in row.block for row in actual) == 2
    assert derive_records(records_df.limit(0)).collect() == []


def test_first_blank_line_ends_http_headers_with_crlf_or_lf(spark):
    line_endings = (b"\r\n", b"\n")
    bodies = (b"", b"text", b"\none\n\ntwo", b"\r\none\r\n\r\ntwo")
    cases = list(product(line_endings, line_endings, bodies))
    blocks = (
        b"HTTP/1.0 200 \xff"
        + eol
        + b"Content-Type: text/plain"
        + eol
        + blank_line
        + body
        for eol, blank_line, body in cases
    )
    rows = [
        (origin, "WARC/1.1\r\nWARC-Type: response", block)
        for origin, block in enumerate(blocks)
    ]
    actual = derive_records(
        table(spark, rows, "origin long, head string, block binary")
    ).collect()
    texts = {
        row.origin: row.block
        for row in actual
        if parse_warc_headers(row)["WARC-Type"] == "conversion"
    }
    assert texts == {origin: body for origin, (_, _, body) in enumerate(cases)}


def test_url_cannot_inject_warc_header(spark):
    (record,) = archive(
        spark,
        [(1, "http://a.example/\r\nWARC-Type: other", FETCH_TIME, HTTP_OK_PREFIX, b"")],
    ).collect()
    assert parse_warc_headers(record)["WARC-Type"] == "response"


def test_files_round_trip(spark, responses, tmp_path):
    records_df = responses.union(derive_records(responses))
    write_warc(records_df, f"{tmp_path}/archive", records_per_file=4)
    restored_df = read_warc(spark, f"{tmp_path}/archive")
    assert to_multiset(restored_df.drop("origin").collect()) == to_multiset(
        records_df.drop("origin").collect()
    )


def test_derive_archives_writes_wat_and_wet_idempotently(
    spark, responses, derived, tmp_path
):
    archive_dir = f"{tmp_path}/archives"
    output_dir = f"{tmp_path}/derived"
    write_warc(responses, archive_dir)
    assert [derive_archives(spark, archive_dir, output_dir) for _ in range(2)] == [
        True,
        False,
    ]
    for subdir, expected_type in (("wat", "metadata"), ("wet", "conversion")):
        expected = [
            (row.head, row.block)
            for (_, warc_type), row in derived.items()
            if warc_type == expected_type
        ]
        assert to_multiset(
            read_warc(spark, f"{output_dir}/{subdir}").drop("origin").collect()
        ) == to_multiset(expected)


def test_empty_archive_produces_no_derived_records(spark, responses, tmp_path):
    write_warc(responses.limit(0), f"{tmp_path}/archives")
    derive_archives(spark, f"{tmp_path}/archives", f"{tmp_path}/derived")
    assert read_warc(spark, f"{tmp_path}/derived/*").collect() == []


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    def make_header(block):
        return f"WARC/1.1\r\nContent-Length: {len(block or b'')}"

    blocks = [bytes(range(256)), None, b"x" * (17 << 20), b"\0"]
    records_df = table(
        spark,
        [*((make_header(block), block) for block in blocks), (None, b"x")],
        "head string, block binary",
    )
    write_warc(records_df.coalesce(1), f"{tmp_path}/archive")
    (file,) = (tmp_path / "archive").glob("*.warc.gz")
    members, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    expected = [
        b"%b\r\n\r\n%b\r\n\r\n" % (make_header(block).encode(), block or b"")
        for block in blocks
    ]
    assert sorted(filter(None, members)) == sorted(expected)
    assert read_warc(spark, f"{tmp_path}/archive").count() == len(blocks)
    with pytest.raises(FileExistsError):
        write_warc(records_df, f"{tmp_path}/archive")


def test_reads_multi_member_gzip_and_rejects_truncated_file(spark, tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 12\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n"
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record) * 3)
    (tmp_path / "cut.warc").write_bytes(record + record[:-9])
    assert [
        row.block for row in read_warc(spark, f"{tmp_path}/whole.warc.gz").collect()
    ] == [b"WARC/1.0\r\n\r\n"] * 3
    with pytest.raises(PythonException, match="incomplete"):
        read_warc(spark, f"{tmp_path}/cut.warc").collect()


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<p " + "= " * 9, "<"]
)
def test_parses_unclosed_markup_in_single_pass(opening):
    assert parse_html("seen&#" + "9" * 5_000 + ";" + opening * 100_000, "")[
        "text"
    ].startswith("seen\ufffd")
