"""Decode and validate a feed of raw change data capture (CDC) messages.

A message has a `message_id` per delivery, a `change_id`, the row's key, `received_at` and a JSON
`payload`: `{"op": "c" | "u" | "d", "before": image, "after": image}`. An image holds the row's
non-key columns: integers as JSON numbers, decimals and timestamps as strings. All of its content
is treated as untrusted input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidemark.functions.documents import (
    is_single_json_object,
    json_type,
    get_json_field,
    parse_document,
    cast_variant_strict,
)
from tidemark.functions.rows import all_of, differing_fields, quoted
from tidemark.functions.text import parse_as, parse_time
from tidemark.lake.table import LakeTable
from tidemark.operators.sequences import Sequences, previous
from tidemark.storage import materialize, scratch_folder

OPS = ("c", "u", "d")


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column. Spark would inline a plain projection into every filter using it."""
    return df.withColumn(name, explode(array(value)))


def _extract_image(side: str, field_names: Sequence[str]) -> Column:
    """Extract image fields as a struct of variants, or null if the image is not a JSON object."""
    fields_ddl = ", ".join(f"{quoted(name)}: variant" for name in field_names)
    return get_json_field(col("envelope"), side, f"struct<{fields_ddl}>")


def _parse_envelope(messages_df: DataFrame) -> DataFrame:
    """Add `envelope` (null unless the payload is a single JSON object) and `op` (null if unknown)."""
    payload = col("payload")
    envelope = col("envelope")
    parsed_df = _with_column_evaluated_once(
        messages_df, "envelope", parse_document(payload)
    )
    validated_df = _with_column_evaluated_once(
        parsed_df, "envelope", when(is_single_json_object(envelope, payload), envelope)
    )
    with_op_df = validated_df.withColumn("op", get_json_field(envelope, "op", "string"))
    return with_op_df.withColumn("op", when(col("op").isin(*OPS), col("op")))


def _cast_variant(value: Column, dtype: DataType, exact_scale: bool) -> Column:
    if isinstance(dtype, IntegralType):
        return cast_variant_strict(value, "BIGINT", dtype.simpleString())
    if isinstance(dtype, BooleanType):
        return cast_variant_strict(value, "BOOLEAN", "boolean")
    text = cast_variant_strict(value, "STRING", "string")
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, TimestampNTZType):
        return parse_time(text)
    if isinstance(dtype, DecimalType) and dtype.scale:
        strict_pattern = (
            rf"-?\d{{1,{dtype.precision - dtype.scale}}}\.\d{{{dtype.scale}}}"
        )
        lenient_pattern = rf"-?\d+(\.\d{{1,{dtype.scale}}}0*)?"
        return parse_as(
            text,
            strict_pattern if exact_scale else lenient_pattern,
            dtype.simpleString(),
        )
    raise TypeError(f"a change feed cannot carry {dtype.simpleString()}")


def decode(
    messages_df: DataFrame, image_schema: StructType, exact_scale: bool = True
) -> DataFrame:
    """Add each message's `outcome`, its `op` and the typed columns of its after image.

    The outcome is `empty`, `malformed`, `bad_op`, `bad_row` or `ok`; the other added columns are
    null unless it is `ok`. If `exact_scale` is false, a decimal may have any number of trailing
    zeros.
    """
    parsed_df = _with_column_evaluated_once(
        _parse_envelope(messages_df), "raw", _extract_image("after", image_schema.names)
    )
    typed_cols = (
        _cast_variant(col(f"raw.{f.name}"), f.dataType, exact_scale).alias(f.name)
        for f in image_schema
    )
    is_valid = all_of(isnotnull(f"row.{name}") for name in image_schema.names)
    outcome = (
        when(expr("payload IS NULL OR payload = ''"), "empty")
        .when(isnull("envelope"), "malformed")
        .when(isnull("op"), "bad_op")
        .when(expr("op = 'd'") | is_valid, "ok")
        .otherwise("bad_row")
    )
    return (
        _with_column_evaluated_once(parsed_df, "row", struct(*typed_cols))
        .withColumn("outcome", outcome)
        .selectExpr(
            *messages_df.columns,
            "outcome",
            "IF(outcome = 'ok', op, NULL) AS op",
            *(
                f"IF(outcome = 'ok' AND op <> 'd', row.{c}, NULL) AS {c}"
                for c in image_schema.names
            ),
        )
    )


def store_decoded(
    messages_df: DataFrame,
    image_schema: StructType,
    accepted: LakeTable,
    quarantine: LakeTable,
) -> None:
    """Decode each message once and append it to `accepted`, or with its payload to `quarantine`."""
    rejected_payload = expr("IF(outcome = 'ok', NULL, payload)")
    with scratch_folder(messages_df.sparkSession) as scratch:
        decoded_df = materialize(
            decode(messages_df, image_schema).withColumn("payload", rejected_payload),
            scratch,
        )
        quarantine.append(
            decoded_df.filter("outcome <> 'ok'").select(*messages_df.columns, "outcome")
        )
        accepted.append(decoded_df.filter("outcome = 'ok'").drop("payload"))


def profile_fields(messages_df: DataFrame, expected_fields: Sequence[str]) -> DataFrame:
    """Count messages per after-image field and JSON type, with first and last seen times."""
    after_image = get_json_field(col("envelope"), "after", "map<string, variant>")
    return (
        _parse_envelope(messages_df)
        .select("received_at", explode(after_image).alias("field_name", "value"))
        .groupBy("field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", col("field_name").isin(*expected_fields))
    )


def find_chain_breaks(
    messages_df: DataFrame, keys: Sequence[str], compare_fields: Sequence[str]
) -> DataFrame:
    """Return messages whose before image differs from the previous after image for the same key.

    A mismatch indicates a lost change. Values are compared as decoded, even if they are invalid.
    """
    parsed_df = _parse_envelope(messages_df).filter("op IS NOT NULL")
    image_cols = []
    for side in ("before", "after"):
        parsed_df = _with_column_evaluated_once(
            parsed_df, side, _extract_image(side, compare_fields)
        )
        json_values = {name: to_json(col(side)[name]) for name in compare_fields}
        value_cols = (
            nullif(text, lit("null")).alias(name) for name, text in json_values.items()
        )
        image_cols.append(struct(*value_cols).alias(side))
    changes_df = materialize(
        parsed_df.select(*keys, "change_id", "message_id", *image_cols)
    )

    sequences = Sequences(changes_df, keys, ["change_id"])
    first_deliveries_df = sequences.distinct(
        changes_df, prefer=[bitwise_not("message_id")]
    )
    return (
        sequences.scan(first_deliveries_df, last=previous("change_id", "after"))
        .filter("last.after <> before")
        .withColumn("expected", col("last.after"))
        .select(
            *keys,
            "change_id",
            col("last.change_id").alias("previous_change_id"),
            differing_fields("expected", "before", compare_fields).alias(
                "differing_fields"
            ),
        )
    )
