"""Helpers for JSON with an unknown schema, parsed as variants to preserve value types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_document(json_text: Column) -> Column:
    """Parse a JSON string into a document for `is_single_json_object` and `get_json_field`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is wrapped in an array with its checksum appended: the checksum is the second element
    only if the entire input was parsed as the first.
    """
    return try_parse_json(
        concat(lit("["), json_text, lit(","), _checksum(json_text), lit("]"))
    )


def is_single_json_object(document: Column, json_text: Column) -> Column:
    """Check whether `json_text`, the source of `document`, is exactly one JSON object."""
    checksum_matches = try_variant_get(document, "$[1]", "string").eqNullSafe(
        _checksum(json_text)
    )
    return checksum_matches & json_text.rlike(r"\A\s*\{")


def get_json_field(
    document: Column, field_name: str, data_type: str = "variant"
) -> Column:
    """Extract a top-level field as `data_type`, or null if it is missing or cannot be cast."""
    return try_variant_get(document, f"$[0].{field_name}", data_type)


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def cast_variant_strict(value: Column, variant_type: str, data_type: str) -> Column:
    """Cast a variant to `data_type` only if it holds a `variant_type` (`"5"` is not an integer)."""
    return when(schema_of_variant(value) == variant_type, value.try_cast(data_type))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(spark_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )
