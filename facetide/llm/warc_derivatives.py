"""Derive metadata records (WAT) and plain-text conversion records (WET) from archived HTTP responses."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha1,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    trim,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from facetide.functions.reshape import with_optimizer_barrier
from facetide.llm.warc import (
    field,
    labelled_digest,
    read_warc,
    record_id,
    format_header,
    write_warc,
)
from facetide.llm.web_pages import read_page
from facetide.sources import files
from facetide.sources.scratch import materialize, scratch_scope

_FOLDER_BY_TYPE = {"metadata": "wat", "conversion": "wet"}

_PAGE_TYPE = pa.struct(
    {
        "title": pa.string(),
        "text": pa.string(),
        "metas": pa.list_(pa.struct({"name": pa.string(), "content": pa.string()})),
        "links": pa.list_(
            pa.struct({"path": pa.string(), "url": pa.string(), "text": pa.string()})
        ),
    }
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata and a conversion record from each response in ``records`` (``origin``, ``head``, ``block``).

    Both reference the response in ``WARC-Refers-To`` and inherit its URL, date and ``origin``. The conversion record
    contains the page text. The metadata record is JSON containing all WARC and HTTP header fields, preserving order and
    duplicates; the computed digests and whether they match the declared ones; the title, meta tags and links; and the
    conversion record's id, which also appears in ``WARC-Concurrent-To``.

    Non-text or undecodable payloads produce only a metadata record. A null or empty block produces empty text, and long
    pages are never truncated. Non-response records and records with a null header are skipped. A missing response id
    is derived from the content, so duplicate rows always produce identical records. Empty input produces empty output.
    """
    metadata_id = record_id(concat(lit("metadata of "), "source_id"))
    conversion_id = record_id(concat(lit("conversion of "), "source_id"))
    parsed = _parse_responses(records).withColumn(
        "conversion_id", when(col("page.text").isNotNull(), conversion_id)
    )

    def build_record(
        warc_type: str,
        derived_id: Column,
        sibling_id: Column,
        content_type: str,
        content: Column,
    ) -> Column:
        return struct(
            lit(warc_type).alias("kind"),
            derived_id.alias("id"),
            sibling_id.alias("sibling_id"),
            lit(content_type).alias("content_type"),
            content.cast("binary").alias("block"),
        )

    record_pair = array(
        build_record(
            "metadata",
            metadata_id,
            col("conversion_id"),
            "application/json",
            _build_envelope(),
        ),
        build_record(
            "conversion",
            col("conversion_id"),
            lit(None),
            "text/plain; charset=utf-8",
            col("page.text"),
        ),
    )
    derived = parsed.select(
        "origin", "source_id", "url", "date", inline(record_pair)
    ).where(col("id").isNotNull())
    fields = {
        "WARC-Type": col("kind"),
        "WARC-Record-ID": col("id"),
        "WARC-Refers-To": col("source_id"),
        "WARC-Concurrent-To": col("sibling_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Block-Digest": labelled_digest("block_sha1"),
        "Content-Type": col("content_type"),
        "Content-Length": octet_length("block"),
    }
    hashed = derived.withColumn("block_sha1", sha1("block"))
    return hashed.select(
        "origin", with_optimizer_barrier({"head": format_header(fields)}), "block"
    )


def derive_archives(spark: SparkSession, input_path: str, output_dir: str) -> bool:
    """Read WARC files from ``input_path`` and write metadata to ``output_dir/wat`` and text to ``output_dir/wet``.

    Each page is parsed once, and both directories are committed atomically to avoid dangling references. An existing
    ``output_dir`` is left unchanged, so reruns are idempotent. Returns whether this call created the output.
    """

    def write(staging_dir: str) -> None:
        derived = materialize(derive_records(read_warc(spark, input_path)))
        for warc_type, folder in _FOLDER_BY_TYPE.items():
            write_warc(
                derived.where(field("head", "WARC-Type") == warc_type),
                f"{staging_dir}/{folder}",
            )

    with scratch_scope():
        return files.write_atomically(spark, output_dir, write)


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse response records into headers, digests and page content."""

    @arrow_udf(from_arrow_schema(pa.schema(_PAGE_TYPE)))
    def read_pages(payloads: pa.Array, *header_values: pa.Array) -> pa.Array:
        columns = (values.fill_null("").to_pylist() for values in header_values)
        return pa.array(
            map(read_page, (payload.as_py() for payload in payloads), *columns),
            _PAGE_TYPE,
            size=len(payloads),
        )

    responses = records.where(lower(field("head", "WARC-Type")) == "response").select(
        "origin",
        make_valid_utf8("head").alias("head"),
        coalesce("block", lit(b"")).alias("block"),
    )
    hashed = _split_http(responses).withColumns(
        {"block_sha1": sha1("block"), "payload_sha1": sha1("payload")}
    )
    content_headers = (
        field("http_head", name)
        for name in ("Content-Type", "Transfer-Encoding", "Content-Encoding")
    )
    with_metadata = hashed.select(
        "origin",
        "head",
        "http_head",
        "payload",
        field("head", "WARC-Target-URI").alias("url"),
        field("head", "WARC-Date").alias("date"),
        coalesce(
            field("head", "WARC-Record-ID"), record_id(concat("head", "block_sha1"))
        ).alias("source_id"),
        labelled_digest("block_sha1").alias("block_digest"),
        labelled_digest("payload_sha1").alias("payload_digest"),
        octet_length("payload").alias("payload_length"),
    )
    return with_metadata.withColumn(
        "page", read_pages("payload", "url", *content_headers)
    ).drop("payload")


def _split_http(responses: DataFrame) -> DataFrame:
    """Split each block into ``http_head`` and ``payload`` at the first blank line, accepting CRLF or LF line endings."""
    text = col("block").cast("string")

    # Both candidates are prefixes of the same string, so ``least`` picks the shorter one.
    header_text = least(
        substring_index(text, "\n\r\n", 1), substring_index(text, "\n\n", 1)
    )
    with_header = responses.withColumn(
        "raw_head", when(startswith("block", lit(b"HTTP/")), header_text)
    )
    header_bytes = octet_length("raw_head")
    separator_bytes = when(
        substring("block", header_bytes + 1, 2) == lit(b"\n\n"), 2
    ).otherwise(3)
    payload = substring(
        "block",
        coalesce(header_bytes + separator_bytes, lit(0)) + 1,
        octet_length("block"),
    )
    return with_header.withColumns(
        {"http_head": make_valid_utf8("raw_head"), "payload": payload}
    )


def _parse_header_fields(header_col: str) -> Column:
    """Parse a header into an ordered array of name/value structs. Folded values keep their line breaks."""
    lines = regexp_extract_all(
        header_col, lit(r"\n([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)"), 1
    )

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"), trim(substr(line, length(name) + 2)).alias("value")
        )

    return transform(lines, parse_field)


def _digest_matches(field_name: str, computed_col: str) -> Column:
    """Return whether the declared and computed digests match, or null if no Base32 SHA-1 is declared."""
    declared = regexp_extract(
        "head", rf"\n(?i:{field_name}:[ \t]*(sha1:[A-Z2-7]{{32}}))\b", 1
    )
    return upper(nullif(declared, lit(""))) == upper(computed_col)


def _build_envelope() -> Column:
    """Build the JSON envelope of a metadata record, omitting null fields."""

    def build_struct(**fields: Column) -> Column:
        return struct(
            *(value.alias(name.replace("_", "-")) for name, value in fields.items())
        )

    status = regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    html = build_struct(
        Head=build_struct(Title=col("page.title"), Metas=col("page.metas")),
        Links=col("page.links"),
    )
    response = build_struct(
        Status=status,
        Headers=_parse_header_fields("http_head"),
        Entity_Length=col("payload_length"),
        Entity_Digest=col("payload_digest"),
        Entity_Digest_Matches=_digest_matches("WARC-Payload-Digest", "payload_digest"),
        HTML_Metadata=html,
    )
    payload = build_struct(
        Block_Digest=col("block_digest"),
        Block_Digest_Matches=_digest_matches("WARC-Block-Digest", "block_digest"),
        HTTP_Response_Metadata=response,
    )
    envelope = build_struct(
        WARC_Header_Metadata=_parse_header_fields("head"),
        Payload_Metadata=payload,
        Conversion_Record_ID=col("conversion_id"),
    )
    return to_json(build_struct(Envelope=envelope))
