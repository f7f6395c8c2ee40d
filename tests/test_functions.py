"""Tests for column expressions: timezone-naive timestamps, strict parsers and exact arithmetic."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import TIME_ZONES, at_minute
from tidemark.functions import clock, documents, numbers, text
from tidemark.functions.rows import fingerprint
from tidemark.operators.constants import create_literal_df


def apply_to_values(spark, function, inputs, data_type="string") -> dict:
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_timestamp_functions_ignore_session_time_zone(session_with, zone):
    timestamp = clock.clock_literal(at_minute(30))
    instant = clock.instant_literal(datetime(2026, 3, 7, 21, tzinfo=UTC))
    df = session_with({"spark.sql.session.timeZone": zone}).range(1)
    actual = df.select(
        clock.time_text(timestamp),
        clock.format_day(timestamp),
        clock.from_epoch_hour(clock.to_epoch_hour(timestamp)),
        clock.millis_between(
            clock.clock_literal(at_minute(-30)), clock.clock_literal(at_minute(90))
        ),
        clock.to_local_time(instant, timedelta(hours=5, minutes=30)),
    ).first()
    assert actual == (
        "2026-03-08 02:30:00.000000",
        "2026-03-08",
        at_minute(0),
        7_200_000,
        at_minute(30),
    )


def test_timestamp_format_round_trips_with_microsecond_precision(spark):
    timestamps = [
        datetime(2026, 1, 2, 3, 4, 0, micros) for micros in (0, 1, 120_000, 999_999)
    ]
    timestamps += [datetime.min, datetime.max]
    formatted = apply_to_values(spark, clock.time_text, timestamps, "timestamp_ntz")
    assert formatted == {ts: clock.format_time(ts) for ts in timestamps}
    assert (
        list(apply_to_values(spark, text.parse_time, formatted.values()).values())
        == timestamps
    )


# The rejected values are synthetic, one for each way in which Spark's casts are too lenient.
@pytest.mark.parametrize(
    ("parser", "accepted", "rejected"),
    [
        (
            text.parse_id,
            {"007": 7},
            ["", " 7", "+7", "-7", "7.0", "7\n", "٧", "9" * 19],
        ),
        (
            text.parse_decimal,
            {"-1.005": Decimal("-1.01"), "3": Decimal("3.00")},
            ["1e3", ".5", "5.", "1,50", "9999999999.995", "NaN"],
        ),
        (
            text.parse_time_any_fraction,
            {
                "2026-03-08 02:00:00": at_minute(0),
                "2026-03-08 02:00:00.6": at_minute(0.01),
            },
            [
                "2026-03-08",
                "2026-02-30 00:00:00",
                "0000-01-01 00:00:00",
                "2026-03-08 02:00:00Z",
            ],
        ),
        (text.parse_flag, {"1": 1, "TRUE": 1, "0": 0, "2": 0, "yes": 0, None: 0}, []),
    ],
)
def test_parsers_enforce_strict_formats(spark, parser, accepted, rejected):
    expected = accepted | dict.fromkeys(rejected)
    assert apply_to_values(spark, parser, expected) == expected


def test_document_must_be_a_single_json_object(spark):
    # Synthetic payloads; Spark's built-in parser accepts most of the invalid ones.
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\n']
    invalid = [
        "",
        "{",
        "{}}",
        "{} {}",
        "{},{}",
        "{}]",
        "{},1]",
        "[{}]",
        "null",
        "{'a': 1}",
        None,
    ]

    def is_valid(payload):
        return documents.is_single_json_object(
            documents.parse_document(payload), payload
        )

    actual = apply_to_values(spark, is_valid, valid + invalid)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_integer_division_is_exact_beyond_double_precision(spark):
    inputs = [-11, -10, -1, 0, 1, 10, 2**62 + 7]
    floors = apply_to_values(
        spark, lambda value: numbers.floor_div(value, 10), inputs, "bigint"
    )
    ceilings = apply_to_values(
        spark, lambda value: numbers.ceil_div(value, 10), inputs, "bigint"
    )
    assert floors == {value: value // 10 for value in inputs}
    assert ceilings == {value: -(-value // 10) for value in inputs}


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_literal_df(spark, [(None, 1), (1, None)], "a int, b int")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 2
