"""Tests for corrections that incremental syncs miss: hard deletes, backfills and repairs."""

from datetime import date, timedelta

import pytest

from tests.support import (
    LOAD_TIME,
    files_by_day,
    make_item,
    items,
    make_replica,
    values,
)
from tidemark.lake import upkeep

UNCHANGED_ROW = make_item(1, "a", 5, day=1)


@pytest.fixture
def replica(spark, tmp_path):
    """Yield a replica with three daily partitions; assert on teardown that the first was not rewritten."""
    replica = make_replica(
        spark,
        tmp_path,
        UNCHANGED_ROW,
        make_item(2, "b", 5, day=2),
        make_item(3, "c", 5, day=3),
    )
    original_files = files_by_day(replica)["2026-01-01"]
    yield replica
    assert files_by_day(replica)["2026-01-01"] == original_files


def test_apply_hard_deletes_removes_only_keys_missing_from_source(spark, replica):
    source_df = items(spark, UNCHANGED_ROW, make_item(2, "b", 9, day=2, gone=1))
    assert values(upkeep.apply_hard_deletes(replica, source_df)) == {3: "c"}
    assert values(replica.read()) == {1: "a", 2: "b"}
    assert upkeep.apply_hard_deletes(replica, source_df).isEmpty()


def test_backfill_ignores_versions_and_moves_keys_to_correct_partition(spark, replica):
    source_df = items(
        spark, make_item(1, "outside the range", 9), make_item(3, "older", 1, day=2)
    )
    for _ in range(2):
        upkeep.backfill_days(replica, source_df, date(2026, 1, 2), date(2026, 1, 2))
        assert values(replica.read()) == {1: "a", 3: "older"}


def test_repair_writes_only_the_differences(spark, replica):
    source_df = items(
        spark,
        UNCHANGED_ROW,
        make_item(2, "older", 1, day=2),
        make_item(4, "d", 1, day=4),
    )
    repair_time = LOAD_TIME + timedelta(days=1)
    assert upkeep.repair(replica, source_df, repair_time) == upkeep.RepairReport(
        1, 1, 1, 3, 3
    )
    load_times = {
        row["value"]: row["loaded"] for row in replica.read().toArrow().to_pylist()
    }
    assert load_times == {"a": LOAD_TIME, "older": repair_time, "d": repair_time}
    assert upkeep.repair(replica, source_df) == upkeep.RepairReport(0, 0, 0, 3, 3)


def test_empty_source_is_treated_as_outage(spark, replica):
    assert upkeep.apply_hard_deletes(replica, items(spark)).isEmpty()
    assert upkeep.repair(replica, items(spark)) is None
    assert replica.base.snapshot().number == 1
