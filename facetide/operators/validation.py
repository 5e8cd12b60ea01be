"""Validate untrusted JSON rows against a declared schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, lit, when
from pyspark.sql.types import ArrayType, StructField, StructType

from facetide.functions import strict_json
from facetide.functions.reshape import with_optimizer_barrier

# Additional checks, keyed by field name, that a correctly typed value must pass.
RangeChecks = Mapping[str, Callable[[Column], Column]]


class JsonValidator:
    """Parses a JSON object into the fields of ``schema`` and reports validation errors in ``reason`` and ``field``.

    ``reason`` is null for a valid row. Otherwise it is the first of ``not_object``, ``missing_field`` (a required field
    is absent or null) and ``bad_value`` (wrong type or failed range check) to apply; ``field`` then names the first
    offending field and the parsed columns are null. Unknown keys are ignored and a missing array defaults to empty.

    Construction builds hundreds of expressions, so reuse an instance across DataFrames.
    """

    def __init__(
        self, schema: StructType, range_checks: RangeChecks | None = None
    ) -> None:
        self._steps = _build_parsing_steps(schema) + _build_validation_steps(
            schema, range_checks or {}
        )
        self._added = [*schema.names, "reason", "field"]

    def judge(self, df: DataFrame, text: Column) -> DataFrame:
        """Parse and validate the JSON ``text`` of every row. No rows are dropped."""
        validated_df = df.withColumn("_text", text)
        for columns in self._steps:
            validated_df = validated_df.select("*", *columns)
        return validated_df.select(*df.columns, *self._added)


def _build_parsing_steps(schema: StructType) -> list[list[Column]]:
    """Build projections that parse ``_text`` into ``_is_object``, ``_absent`` field names and typed ``_value_*`` columns."""
    text = col("_text")
    plain = col("_plain")
    document = col("_document")
    has_plain_form = strict_json.supports_plain_form(schema)
    absent_fields = array(
        *(when(strict_json.is_absent(document[name]), name) for name in schema.names)
    )

    def get_field_value(index: int, field: StructField) -> Column:
        parsed = col(f"_parsed_{field.name}")
        return (
            coalesce(plain[index].cast(field.dataType), parsed)
            if has_plain_form
            else parsed
        )

    return [
        [
            (strict_json.strip_plain(text, schema) if has_plain_form else text).alias(
                "_stripped"
            )
        ],
        [strict_json.plain_values(col("_stripped"), text).alias("_plain")],
        *(
            [step]
            for step in strict_json.parsing_steps(
                text, plain.isNull(), strict_json.variant_struct_ddl(schema)
            )
        ),
        [
            strict_json.strict_cast(document[field.name], field.dataType).alias(
                f"_parsed_{field.name}"
            )
            for field in schema
        ],
        [(plain.isNotNull() | document.isNotNull()).alias("_is_object")],
        [
            with_optimizer_barrier(
                {"_absent": when(document.isNotNull(), absent_fields)}
            )
        ],
        [
            get_field_value(index, field).alias(f"_value_{field.name}")
            for index, field in enumerate(schema)
        ],
    ]


def _build_validation_steps(
    schema: StructType, range_checks: RangeChecks
) -> list[list[Column]]:
    """Build projections that validate the parsed values and produce the output columns."""
    values = {name: col(f"_value_{name}") for name in schema.names}
    is_absent = {
        name: array_contains("_absent", name).eqNullSafe(True) for name in schema.names
    }

    def is_invalid(field: StructField) -> Column:
        fails_checks = values[field.name].isNull()
        if field.name in range_checks:
            fails_checks |= ~range_checks[field.name](values[field.name])
        return fails_checks & ~is_absent[field.name] if field.nullable else fails_checks

    def get_output_value(field: StructField) -> Column:
        is_array = isinstance(field.dataType, ArrayType)
        return coalesce(values[field.name], array()) if is_array else values[field.name]

    missing_field = _first_matching_name(
        {field.name: is_absent[field.name] for field in schema if not field.nullable}
    )
    invalid_field = _first_matching_name(
        {field.name: is_invalid(field) for field in schema}
    )
    reasons = {
        "not_object": ~col("_is_object"),
        "missing_field": col("_missing").isNotNull(),
        "bad_value": col("_bad").isNotNull(),
    }
    output_cols = {
        **{
            field.name: when(col("_reason").isNull(), get_output_value(field))
            for field in schema
        },
        "reason": col("_reason"),
        "field": when(col("_is_object"), coalesce("_missing", "_bad")),
    }
    return [
        [missing_field.alias("_missing"), invalid_field.alias("_bad")],
        [_first_matching_name(reasons).alias("_reason")],
        [with_optimizer_barrier(output_cols)],
    ]


def _first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()),
        lit(None).cast("string"),
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` and ``field`` columns."""
    return validated_df.filter(col("reason").isNull()).drop("reason", "field")


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, including the ``reason`` and ``field`` columns."""
    return validated_df.filter(col("reason").isNotNull())
