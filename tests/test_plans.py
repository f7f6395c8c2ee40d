"""Tests for physical plans: predicate pushdown, column pruning, broadcasts and shuffles."""

import re

import pytest

from tests.support import (
    ITEM_SPEC,
    at_minute,
    make_batch,
    make_item,
    items,
    get_physical_plan,
    make_replica,
)
from tidemark import ChangeWindow, FrameSource
from tidemark.operators.keyed import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    filter_by_key_ranges,
    semi_join,
)
from tidemark.operators.shape import prepare_batch, add_batch_columns
from tidemark.plans import history, reports
from tidemark.storage import materialize


def count_operators(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", get_physical_plan(df), re.MULTILINE))


def get_scanned_columns(df) -> list[list[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


def test_both_window_bounds_are_pushed_down(spark, folder):
    source = FrameSource(
        materialize(items(spark, make_item(1, "a", 1)), folder), ITEM_SPEC
    )
    plan = get_physical_plan(
        source.extract(ChangeWindow(at_minute(0), at_minute(5))).rows
    )
    assert "GreaterThan(changed,2026-03-08T02:00)" in plan
    assert "LessThanOrEqual(changed,2026-03-08T02:05)" in plan


def test_add_batch_columns_does_not_shuffle(spark):
    assert (
        count_operators(
            add_batch_columns(items(spark, make_item(1, "a", 1)), ITEM_SPEC), "Exchange"
        )
        == 0
    )


def test_prepare_batch_partially_deduplicates_before_shuffle(spark, folder):
    batch_df = prepare_batch(
        materialize(items(spark, make_item(1, "a", 1)), folder), ITEM_SPEC
    )
    assert (
        count_operators(batch_df, "WindowGroupLimit"),
        count_operators(batch_df, "Exchange"),
    ) == (2, 1)


def test_merge_on_read_avoids_shuffle_for_small_batch(spark, tmp_path):
    replica = make_replica(spark, tmp_path, make_item(1, "a", 1), compact_every=None)
    replica.upsert(make_batch(spark, make_item(1, "b", 2)))
    assert count_operators(replica.read(), "Exchange") == 0
    assert (
        sum("value" in columns for columns in get_scanned_columns(replica.read())) == 2
    )
    assert "GreaterThanOrEqual(changed,2026-03-08T02:02)" in get_physical_plan(
        replica.read()
    )


def test_large_batch_is_not_broadcast(session_with, tmp_path):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": 10})
    replica = make_replica(spark, tmp_path, make_item(1, "a", 1), compact_every=None)
    replica.upsert(make_batch(spark, make_item(1, "b", 2)))
    assert count_operators(replica.read(), "BroadcastExchange") == 0


def test_large_batches_are_merged_in_one_shuffle(session_with, tmp_path):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": -1})
    replica = make_replica(spark, tmp_path, make_item(1, "a", 1), compact_every=None)
    for minute in (2, 3):
        replica.upsert(make_batch(spark, make_item(1, "b", minute)))
    assert (
        count_operators(replica.read(), "Exchange"),
        count_operators(replica.read(), "Scan"),
    ) == (1, 2)


@pytest.mark.parametrize("kind", ["bigint", "decimal(20,0)"])
def test_outlier_key_is_pushed_down_as_narrow_range(spark, folder, kind):
    stored_df = materialize(
        spark.range(100_000).selectExpr(f"CAST(id AS {kind}) AS id"), folder
    )
    filtered_df = filter_by_key_ranges(
        stored_df, stored_df.filter("id = 7 OR id >= 99000"), ["id"]
    )
    assert "GreaterThanOrEqual(id,7),LessThanOrEqual(id,7)" in get_physical_plan(
        filtered_df
    )
    assert filtered_df.count() == 1001


@pytest.mark.parametrize(
    "key", ["-id * id", "string(id)", "date_from_unix_date(int(id))", "id / 3"]
)
def test_key_ranges_cover_all_lookup_keys(spark, key):
    keys_df = spark.range(500).selectExpr(f"IF(id = 0, NULL, {key}) AS key")
    assert filter_by_key_ranges(keys_df, keys_df, ["key"]).count() == 500


def test_known_row_count_overrides_size_estimate(spark):
    df = spark.range(10)
    for row_count, expected_broadcasts in [
        (MAX_BROADCAST_ROWS, 1),
        (MAX_BROADCAST_ROWS + 1, 0),
    ]:
        joined_df = semi_join(df, broadcast_if_small(df, row_count), ["id"])
        assert count_operators(joined_df, "BroadcastExchange") == expected_broadcasts


def test_report_prunes_unused_columns(spark, data_dirs):
    assert get_scanned_columns(reports.amount_by_city(spark, data_dirs["small"])) == [
        ["city", "amount"]
    ]


def test_column_change_log_shuffles_once(spark, data_dirs):
    assert (
        count_operators(
            history.column_change_log(spark, data_dirs["medium"]), "Exchange"
        )
        == 1
    )
