"""Read, build and write WARC records (ISO 28500) as DataFrame rows.

Each record has a text header in ``head`` (the version line and named fields) and binary content in ``block``.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    convert_timezone,
    date_format,
    format_string,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    rtrim,
    sha1,
    substring,
    translate,
)

from facetide.functions.reshape import with_optimizer_barrier
from facetide.sources import files

LINE_END = "\r\n"
VERSION = "WARC/1.1"

_RADIX_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def field(header: Column | str, name: str) -> Column:
    """Extract the first value of a WARC or HTTP header field (case-insensitive), or null if it is missing or empty."""
    return nullif(
        rtrim(regexp_extract(header, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)), lit("")
    )


def format_header(fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC header from ``fields``, omitting nulls and percent-encoding CR and LF in values."""

    def format_field(name: str, value: Column | str) -> Column:
        text = lit(value).cast("string")
        escaped = replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(lit(f"{name}: "), escaped)

    return concat_ws(
        LINE_END,
        lit(VERSION),
        *(format_field(name, value) for name, value in fields.items()),
    )


def labelled_digest(sha1_hex: Column | str) -> Column:
    """Format a hex SHA-1 as a WARC digest, ``sha1:<Base32>``. Every ten hex digits map to eight Base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return concat(
        lit("sha1:"), translate(concat(*groups), _RADIX_32_DIGITS, _BASE_32_DIGITS)
    )


def record_id(name: Column) -> Column:
    """Build a UUIDv5 record id from ``name``. Unlike a random UUID, it is stable across task retries."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    leading_parts = (
        substring(digest, start, length) for start, length in ((1, 8), (9, 4), (14, 3))
    )
    trailing_parts = (
        substring(digest, start, length) for start, length in ((18, 3), (21, 12))
    )
    return format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *leading_parts, variant, *trailing_parts
    )


def serialize_record() -> Column:
    """Serialize the ``head`` and ``block`` columns to WARC record bytes."""
    separator = lit(2 * LINE_END.encode())
    return concat(
        col("head").cast("binary"), separator, coalesce("block", lit(b"")), separator
    )


def response_records(fetches: DataFrame) -> DataFrame:
    """Convert rows of ``origin``, ``url``, ``fetched_at``, ``http_head`` and ``payload`` to WARC response records.

    ``origin`` is a caller-defined fetch identifier that is passed through and used to derive the record id. A null HTTP
    header or payload is treated as empty. A null URL or timestamp omits the corresponding header field.
    """
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    block = concat(
        coalesce(concat("http_head", lit(2 * LINE_END)), lit("")).cast("binary"),
        payload,
    )
    fetched_at_utc = convert_timezone(
        None, lit("UTC"), col("fetched_at").cast("timestamp_ntz")
    )
    hashed = fetches.select(
        "origin",
        "url",
        date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        block.alias("block"),
        sha1(block).alias("block_sha1"),
        sha1(payload).alias("payload_sha1"),
    )
    record_key = concat_ws(
        " ", col("origin").cast("string"), "url", "date", "block_sha1"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(record_key),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Block-Digest": labelled_digest("block_sha1"),
        "WARC-Payload-Digest": labelled_digest("payload_sha1"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length("block"),
    }
    return hashed.select(
        "origin", with_optimizer_barrier({"head": format_header(fields)}), "block"
    )


def write_warc(records: DataFrame, folder: str, records_per_file: int = 10_000) -> None:
    """Atomically write records as ``.warc.gz`` files to a new directory.

    Each record is a separate gzip member, so archive tools can seek to any record. Null blocks are treated as empty,
    and rows with a null header are skipped. Spark's text writer is used because it passes bytes through unchanged,
    supports every file system and commits retried tasks once. Its line separator supplies each member's last byte.
    """
    spark = records.sparkSession

    @arrow_udf("binary")
    def gzip_without_last_byte(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_ending_in_zero(content.as_py())[:-1] for content in contents],
            pa.binary(),
        )

    def write(staging_dir: str) -> None:
        members = records.filter(col("head").isNotNull()).select(
            gzip_without_last_byte(serialize_record()).cast("string")
        )
        members.write.option("maxRecordsPerFile", records_per_file).text(
            staging_dir, compression="none", lineSep="\0"
        )
        for name in files.list_names(spark, staging_dir):
            if name.endswith(".txt"):
                files.rename(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz",
                )

    if not files.write_atomically(spark, folder, write):
        raise FileExistsError(folder)


def _gzip_ending_in_zero(content: bytes) -> bytes:
    """Gzip ``content``, ensuring that the output ends with a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero from 16 MiB
    upwards, in which case an empty member is appended.
    """
    member = gzip.compress(content, _GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, setting ``origin`` to the file path and record index.

    Each task holds one raw file in memory and decompresses it incrementally. A malformed or truncated file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
                for index, (header, block) in enumerate(
                    _parse_records(
                        gzip.open(stream) if is_gzipped else stream, file_path
                    )
                ):
                    rows.append(
                        {
                            "origin": f"{file_path}#{index}",
                            "head": header,
                            "block": block,
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(header) + len(block)
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    raw_files = spark.read.format("binaryFile").load(path).select("path", "content")
    return raw_files.mapInArrow(parse_files, "origin string, head string, block binary")


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[str, bytes]]:
    header = b""
    for line in stream:
        if line.strip():
            header += line
            if not header.startswith(b"WARC/"):
                break
        elif header:
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            yield header.rstrip(b"\r\n").decode(errors="replace"), block
            header = b""
    if header:
        raise ValueError(
            f"{file_path} has a malformed or incomplete record: {header[:200]!r}"
        )
