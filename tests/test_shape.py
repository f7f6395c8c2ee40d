"""Tests for change window filtering and batch preparation."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    ITEM_SPEC,
    LOAD_TIME,
    TIME_ZONES,
    at_minute,
    make_item,
    items,
    collect_sorted,
    values,
)
from tidemark import ChangeWindow, FrameSource, TableSpec
from tidemark.operators import capture, shape
from tidemark.operators.constants import create_literal_df

MICROSECOND_IN_MINUTES = 1 / 60_000_000


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_window_excludes_lower_bound_and_includes_upper_bound(session_with, zone):
    minutes = [20, 20 + MICROSECOND_IN_MINUTES, 40, 40 + MICROSECOND_IN_MINUTES, None]
    spark = session_with({"spark.sql.session.timeZone": zone})
    df = items(
        spark, *(make_item(key, "x", minute) for key, minute in enumerate(minutes))
    )
    window = ChangeWindow.resuming(at_minute(30), at_minute(40))
    assert set(values(capture.filter_to_window(df, ITEM_SPEC, window))) == {1, 2}
    assert set(
        values(capture.filter_to_window(df, ITEM_SPEC, replace(window, lower=None)))
    ) == {0, 1, 2}


def test_overlap_moves_only_the_lower_bound():
    overlap = timedelta(hours=1)
    assert ChangeWindow.resuming(at_minute(30), at_minute(40), overlap) == ChangeWindow(
        at_minute(-30), at_minute(40)
    )
    assert ChangeWindow.resuming(None, at_minute(40)) == ChangeWindow(
        None, at_minute(40)
    )


def test_high_watermark_and_stats_include_deleted_rows(spark):
    df = items(spark, make_item(3, "a", 1), make_item(9, "b", 5, gone=1))
    assert collect_sorted(capture.high_watermark(df, ITEM_SPEC)) == [(at_minute(5),)]
    assert collect_sorted(
        capture.window_stats(df, ITEM_SPEC, ChangeWindow(None, at_minute(5)))
    ) == [(2, 1, 3, 9)]


def test_prepare_batch_keeps_latest_row_per_key(spark):
    df = items(
        spark,
        make_item(1, "new", 5, day=2),
        make_item(1, "old", 1),
        make_item(1, "unstamped", None),
        make_item(2, "deleted", 1, gone=1),
        make_item(None, "old", 1),
        make_item(None, "keyless", 2, day=None),
    )
    batch_df = shape.prepare_batch(df, ITEM_SPEC, LOAD_TIME)
    assert collect_sorted(batch_df.select("id", "value", "day", shape.DELETED)) == [
        (None, "keyless", None, False),
        (1, "new", "2026-01-02", False),
        (2, "deleted", "2026-01-01", True),
    ]
    assert set(batch_df.toArrow()["loaded"].to_pylist()) == {LOAD_TIME}


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [make_item(1, value, 1) for value in "abcd"] + [
        make_item(2, "live", 1),
        make_item(2, "x", 1, gone=1),
    ]
    forward_df, reversed_df = (
        shape.prepare_batch(items(spark, *rows[::step]), ITEM_SPEC) for step in (1, -1)
    )
    assert values(forward_df) == values(reversed_df)
    assert values(forward_df)[2] == "x"


@pytest.mark.parametrize(
    ("kind", "flags"),
    [
        (
            "tinyint",
            [
                (None, False, True),
                (0, False, True),
                (1, True, False),
                (2, False, False),
            ],
        ),
        ("boolean", [(None, False, True), (False, False, True), (True, True, False)]),
    ],
)
def test_soft_delete_requires_flag_of_one_or_true(spark, kind, flags):
    df = create_literal_df(spark, [flag[:1] for flag in flags], f"gone {kind}")
    assert (
        collect_sorted(df.select("gone", ITEM_SPEC.is_deleted(), ITEM_SPEC.is_active()))
        == flags
    )


def test_declared_casts_are_applied(spark):
    spec = replace(ITEM_SPEC, casts={"value": "decimal(12,2)"})
    df = shape.add_batch_columns(items(spark, make_item(1, "2.345", 1)), spec)
    assert values(df) == {1: Decimal("2.35")}


def test_rejects_invalid_spec(spark):
    with pytest.raises(ValueError, match="tuple of column names"):
        TableSpec("id", "changed", "day", "created")
    with pytest.raises(TypeError, match="timestamp_ntz"):
        FrameSource(spark.sql("SELECT current_timestamp() AS changed"), ITEM_SPEC)
