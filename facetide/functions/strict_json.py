"""JSON parsing without type coercion.

``from_json`` coerces ``83`` to a string, cannot distinguish missing fields from mistyped ones and ignores trailing
content after the first value. These expressions use the variant type instead, which preserves each value's JSON type.

Variants are slow, and nearly all machine-generated JSON is *plain*: exactly the schema's fields, in order, in ASCII
and without escapes. As a fast path, a single regular expression validates plain JSON and extracts its values.

The variant parser rejects or misparses some valid JSON. Only potentially affected input falls back to Python.
"""

import re
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    forall,
    is_variant_null,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    substring,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from facetide.functions.json_text import simplify_json
from facetide.functions.numbers import is_finite
from facetide.functions.times import parse_utc

# JSON types keyed by the prefix of their ``schema_of_variant`` type name. BIGINT, DECIMAL and DOUBLE are numbers.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}

# Enumerate the characters so Java's regex engine uses a lookup table. Ranges can be many times slower.
_PLAIN_CHARACTERS = "".join(
    rf"\x{code:02x}" for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)

# JSON value patterns by type, restricted to values that can be cast from a string exactly and without overflow.
_PLAIN_VALUES = {
    LongType(): r"((?!0\d)\d{1,18})",
    DoubleType(): r"((?!0\d)\d{1,18}(?:\.\d+)?(?:E\d)?)",
    StringType(): f'"([{_PLAIN_CHARACTERS}]*)"',
}


def _literal_map(entries: dict[str, str]) -> Column:
    return create_map(*(lit(text) for entry in entries.items() for text in entry))


def supports_plain_form(schema: StructType) -> bool:
    """Check whether a schema supports the plain JSON fast path: only long, double and string fields."""
    return all(field.dataType in _PLAIN_VALUES for field in schema)


def _plain_pattern(schema: StructType) -> str:
    members = ", *".join(
        f'"{re.escape(field.name)}": *{_PLAIN_VALUES[field.dataType]}'
        for field in schema
    )
    return rf"\A\{{{members}\}}\z"


def is_plain(text: Column, schema: StructType) -> Column:
    """Check whether ``text`` is a plain JSON object matching ``schema``."""
    return text.rlike(_plain_pattern(schema))


def plain_layout(schema: StructType) -> Column:
    """Return a plain object's keys and their ``json_type`` as map entries."""
    json_types = {
        field.name: "string" if field.dataType == StringType() else "number"
        for field in schema
    }
    return map_entries(_literal_map(json_types))


def strip_plain(text: Column, schema: StructType) -> Column:
    """Reduce a plain object to quote-delimited values for ``plain_values``. Other text is unchanged."""
    return regexp_replace(
        text, _plain_pattern(schema), '"'.join(f"${n + 1}" for n in range(len(schema)))
    )


def plain_values(stripped: Column, text: Column) -> Column:
    """Return the values of ``text`` as an array of strings, or null if it is not plain JSON."""
    return when(octet_length(stripped) < octet_length(text), split(stripped, '"'))


def parsing_steps(text: Column, should_parse: Column, target_type: str) -> list[Column]:
    """Return parsing columns to add sequentially, so each is evaluated once. The last is named ``_document``.

    Where ``should_parse`` is true, ``_document`` is ``text`` parsed as ``target_type``. It is null if the text is not
    exactly one JSON value, does not match the type, or is not valid UTF-8.
    """

    @arrow_udf("string")
    def simplify_json_udf(texts: pa.Array) -> pa.Array:
        simplified = pa.array(
            [simplify_json(text) for text in texts.drop_null().to_pylist()], texts.type
        )
        return pc.replace_with_mask(texts, texts.is_valid(), simplified)

    # The parser ignores trailing content. Append the text's hash as a sentinel to verify there is exactly one value.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), try_validate_utf8(text), lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    needs_fallback = should_parse & when(
        col("_sealed").isNull(), text.contains("}")
    ).otherwise(text.contains("-0.0"))
    document = when(
        col("_simpler").isNotNull(), try_parse_json("_simpler").try_cast(target_type)
    ).when(is_single_value, try_variant_get("_sealed", "$[0]", target_type))
    return [
        when(should_parse, try_parse_json(wrapped)).alias("_sealed"),
        simplify_json_udf(when(needs_fallback, try_validate_utf8(text))).alias(
            "_simpler"
        ),
        document.alias("_document"),
    ]


def variant_struct_ddl(schema: StructType) -> str:
    """Return the DDL for a struct with the schema's field names, each typed as variant."""
    return "struct<" + ",".join(f"`{name}`:variant" for name in schema.names) + ">"


def _type_prefix(variant: Column) -> Column:
    return substring(schema_of_variant(variant), 1, 3)


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: ``null``, ``boolean``, ``string``, ``array``, ``object`` or ``number``."""
    type_name = coalesce(
        _literal_map(_JSON_TYPES)[_type_prefix(variant)], lit("number")
    )
    return when(is_absent(variant), "null").otherwise(type_name)


def is_absent(variant: Column) -> Column:
    """Check whether a field is missing or is JSON ``null``."""
    return variant.isNull() | is_variant_null(variant)


def strict_cast(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` without coercion, returning null on a type mismatch.

    Integers must fit in 64 bits with no fraction or exponent, doubles must be finite, timestamps must be formatted as
    ``2025-03-01 09:00:30 UTC``, and arrays must contain only objects whose fields are absent or correctly typed.
    """
    match data_type:
        case LongType():
            return when(
                schema_of_variant(variant) == "BIGINT", variant.try_cast("long")
            )
        case DoubleType():
            number = variant.try_cast("double")
            return when(
                is_finite(number) & ~_type_prefix(variant).isin(*_JSON_TYPES), number
            )
        case StringType():
            return when(
                schema_of_variant(variant) == "STRING", variant.try_cast("string")
            )
        case TimestampType():
            return parse_utc(strict_cast(variant, StringType()))
        case ArrayType(elementType=StructType() as element_schema):
            return _strict_cast_array(variant, element_schema)
    raise TypeError(f"no strict JSON form for {data_type.simpleString()}")


def _strict_cast_array(variant: Column, schema: StructType) -> Column:
    def matches_schema(element: Column) -> Column:
        checks = (
            is_absent(element[f.name])
            | strict_cast(element[f.name], f.dataType).isNotNull()
            for f in schema
        )
        return reduce(and_, checks, element.isNotNull())

    def cast_element(element: Column) -> Column:
        return struct(
            *(strict_cast(element[f.name], f.dataType).alias(f.name) for f in schema)
        )

    elements = variant.try_cast(f"array<{variant_struct_ddl(schema)}>")
    return when(forall(elements, matches_schema), transform(elements, cast_element))
