"""Tests for upserts and deletes, with eager compaction and with merge-on-read."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    ITEM_SPEC,
    make_batch,
    files_by_day,
    make_item,
    make_replica,
    collect_sorted,
    values,
)
from tidemark import Replica, SchemaDrift
from tidemark.lake import catalog
from tidemark.lake.nested import NestedReplica
from tidemark.lake.replica import get_pending_batches
from tidemark.lake.totals import TotalsTable
from tidemark.operators.merge import classify_changes, winning_changes
from tidemark.operators.shape import live_rows

STORED_ROWS = [make_item(key, "stored", 5) for key in (None, 1, 2, 3, 4, 5, 6, 7)]
INCOMING_ROWS = {
    make_item(None, "keyless", 6): "update",
    make_item(1, "newer", 6): "update",
    make_item(2, "tied", 5): "replay",
    make_item(3, "older", 4): "stale",
    make_item(4, "deleted", 5, gone=1): "delete",
    make_item(5, "deleted too early", 4, gone=1): "stale",
    make_item(6, "moved", 6, day=None): "update",
    make_item(8, "new", None): "insert",
    make_item(9, "never stored", 6, gone=1): "noop",
}
parametrize_compaction = pytest.mark.parametrize(
    "compact_every", [1, None], ids=["eager", "on_read"]
)


@parametrize_compaction
def test_upsert_applies_incoming_rows_unless_stale(spark, tmp_path, compact_every):
    replica = make_replica(spark, tmp_path, *STORED_ROWS, compact_every=compact_every)
    expected = dict.fromkeys([3, 5, 7], "stored")
    expected |= {None: "keyless", 1: "newer", 2: "tied", 6: "moved", 8: "new"}
    for _ in range(2):
        replica.upsert(make_batch(spark, *INCOMING_ROWS))
        assert values(replica.read()) == expected


@pytest.mark.parametrize("stale", [None, 4])
def test_stale_row_is_ignored_when_batch_has_newer_rows(spark, tmp_path, stale):
    replica = make_replica(
        spark, tmp_path, make_item(1, "stored", 5), compact_every=None
    )
    replica.upsert(
        make_batch(spark, make_item(1, "stale", stale), make_item(2, "new", 9))
    )
    assert values(replica.read()) == {1: "stored", 2: "new"}


def test_classify_changes_labels_each_incoming_row(spark):
    effects_df = classify_changes(
        live_rows(make_batch(spark, *STORED_ROWS)),
        make_batch(spark, *INCOMING_ROWS),
        ITEM_SPEC,
    )
    expected = {
        (row[1], effect, row[1] == "moved") for row, effect in INCOMING_ROWS.items()
    }
    assert (
        set(collect_sorted(effects_df.select("value", "effect", "moved"))) == expected
    )


def test_full_load_replaces_base_and_pending_rows(spark, tmp_path):
    replica = make_replica(spark, tmp_path, make_item(1, "a", 9), compact_every=None)
    replica.upsert(make_batch(spark, make_item(2, "b", 9)))
    replica.load(
        make_batch(spark, make_item(1, "older", 1), make_item(3, "deleted", 1, gone=1))
    )
    assert values(replica.read()) == {1: "older"}


def test_only_affected_partitions_are_rewritten(spark, tmp_path):
    replica = make_replica(
        spark, tmp_path, *(make_item(day, "a", 1, day=day) for day in (1, 2, 3))
    )
    files_before = files_by_day(replica)
    replica.upsert(
        make_batch(
            spark, make_item(2, "moved", 2, day=4), make_item(3, "a", 2, day=3, gone=1)
        )
    )
    files_after = files_by_day(replica)
    assert files_after.keys() == {"2026-01-01", "2026-01-04"}
    assert files_after["2026-01-01"] == files_before["2026-01-01"]


@parametrize_compaction
def test_upsert_matches_within_partition_when_keys_do_not_move(
    spark, tmp_path, compact_every
):
    spec = replace(ITEM_SPEC, keys_move=False)
    rows = [make_item(1, "a", 1), make_item(2, "b", 1, day=None)]
    replica = make_replica(
        spark, tmp_path, *rows, spec=spec, compact_every=compact_every
    )
    replica.upsert(
        make_batch(spark, make_item(2, "c", 2, day=None), make_item(3, "d", 2, day=5))
    )
    assert values(replica.read()) == {1: "a", 2: "c", 3: "d"}


def test_read_merges_large_batch_only_into_affected_partitions(
    spark, session_with, tmp_path
):
    stored_rows = [make_item(day, "a", 1, day=day) for day in (1, 2, 3)]
    replica = make_replica(spark, tmp_path, *stored_rows, compact_every=None)
    replica.upsert(make_batch(spark, make_item(2, "moved", 2, day=None)))
    assert replica.base.snapshot().notes["touched_days"] is None
    no_broadcast_spark = session_with({"spark.sql.autoBroadcastJoinThreshold": 10})
    Replica(no_broadcast_spark, str(tmp_path), ITEM_SPEC).upsert(
        make_batch(no_broadcast_spark, make_item(3, "a", 2, day=3, gone=1))
    )
    reader = Replica(spark, str(tmp_path), ITEM_SPEC)
    assert set(reader.base.snapshot().notes["touched_days"]) == {
        None,
        "2026-01-02",
        "2026-01-03",
    }
    assert values(reader.read()) == {1: "a", 2: "moved"}


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
@pytest.mark.parametrize("keys_move", [True, False])
def test_result_is_independent_of_broadcast_and_compaction(
    session_with, tmp_path, keys_move, broadcast_bytes
):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    spec = replace(ITEM_SPEC, keys_move=keys_move)
    stored_rows = [*STORED_ROWS, make_item(20, "stays", 1, day=2)]
    replica = make_replica(spark, tmp_path, *stored_rows, spec=spec, compact_every=None)
    replica.upsert(
        make_batch(
            spark, make_item(1, "displaced", 6), make_item(20, "moves", 2, day=3)
        )
    )
    replica.upsert(make_batch(spark, *INCOMING_ROWS))
    expected = {(key, "stored") for key in (3, 5, 7)} | {(None, "keyless")}
    expected |= {(1, "newer"), (2, "tied"), (6, "moved"), (8, "new"), (20, "moves")}
    expected |= set() if keys_move else {(6, "stored"), (20, "stays")}
    for snapshot in (replica.base.snapshot(), replica.compact()):
        rows = collect_sorted(replica.read(snapshot).select("id", "value"))
        assert set(rows) == expected and len(rows) == len(expected)


def test_compacts_every_third_commit(spark, tmp_path):
    base_files = files_by_day(make_replica(spark, tmp_path, make_item(1, "0", 0)))
    for minute, pending_count in [(1, 1), (2, 2), (3, 0)]:
        replica = Replica(spark, str(tmp_path), ITEM_SPEC)
        replica.upsert(make_batch(spark, make_item(1, str(minute), minute)))
        assert len(get_pending_batches(replica.base.snapshot())) == pending_count
        assert (files_by_day(replica) == base_files) == bool(pending_count)
        assert values(replica.read()) == {1: str(minute)}
    assert replica.compact() == replica.base.snapshot(4)


def test_no_commit_on_empty_batch_or_schema_drift(spark, tmp_path):
    replica = make_replica(spark, tmp_path, make_item(1, "a", 1))
    replica.upsert(make_batch(spark))
    with pytest.raises(SchemaDrift, match="value"):
        replica.upsert(make_batch(spark, make_item(1, "b", 2)).drop("value"))
    assert replica.base.snapshot().number == 1


def test_staged_batch_is_not_visible_until_committed(spark, tmp_path):
    replica = make_replica(spark, tmp_path, make_item(1, "a", 1))
    (staged_batch,) = replica.land(make_batch(spark, make_item(1, "b", 2)))
    assert values(replica.read()) == {1: "a"}
    assert len(replica.superseded_folders()) == 1
    replica.accept(staged_batch)
    assert values(replica.read()) == {1: "b"}


@parametrize_compaction
def test_changes_between_commits(spark, tmp_path, compact_every):
    stored_rows = [make_item(key, "a", 1) for key in (1, 2, 3)]
    replica = make_replica(spark, tmp_path, *stored_rows, compact_every=compact_every)
    incoming_rows = (
        stored_rows[0],
        make_item(2, "b", 2),
        make_item(3, "a", 2, gone=1),
        make_item(4, "c", 2),
    )
    replica.upsert(make_batch(spark, *incoming_rows))
    changes_df = replica.changes_between(*replica.base.recent_snapshots(2))
    actual_df = changes_df.selectExpr("id", "before.value AS was", "after.value AS now")
    assert collect_sorted(actual_df) == [(2, "a", "b"), (3, "a", None), (4, None, "c")]


EDITS = st.dictionaries(
    st.integers(0, 3), st.tuples(st.integers(1, 2), st.booleans()), min_size=2
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    runs=st.lists(EDITS, min_size=3, max_size=4),
    compact_every=st.sampled_from([1, 2, None]),
)
def test_replica_matches_source_after_any_upsert_sequence(
    spark, tmp_path_factory, runs, compact_every
):
    replica = make_replica(
        spark, tmp_path_factory.mktemp("replica"), compact_every=compact_every
    )
    source = {}
    for run, edits in enumerate(runs):
        for key, (day, is_deleted) in edits.items():
            source[key] = make_item(
                key, f"run {run}", run // 2, day=day, gone=int(is_deleted)
            )
        replica.upsert(make_batch(spark, *(source[key] for key in edits)))
    assert values(replica.read()) == {
        key: row[1] for key, row in source.items() if not row[2]
    }


def test_catalog_register_syncs_partitions(spark, tmp_path):
    replica = make_replica(
        spark, tmp_path, *(make_item(day, "a", 1, day=day) for day in (1, 2, 3))
    )
    catalog.register(replica, "followed")
    replica.upsert(
        make_batch(spark, make_item(2, "b", 2, day=2), make_item(3, "c", 2, day=None))
    )
    for _ in range(2):
        catalog.register(replica, "followed")
        assert catalog.list_catalog_partitions(spark, "followed") == {
            "2026-01-01",
            "2026-01-02",
            None,
        }
        assert values(spark.table("followed")) == {1: "a", 2: "b", 3: "c"}


def test_catalog_register_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("foreign_rows")
    with pytest.raises(ValueError, match="another table"):
        catalog.register(
            make_replica(spark, tmp_path, make_item(1, "a", 1)), "foreign_rows"
        )
    assert spark.table("foreign_rows").count() == 3


def test_totals_refresh_is_idempotent_per_change_set(spark, tmp_path):
    stored_df = live_rows(make_batch(spark, make_item(1, "a", 1), make_item(2, "b", 1)))
    totals = TotalsTable(spark, str(tmp_path), ["value"], amount="id")
    totals.rebuild(stored_df)
    changes_df = winning_changes(
        stored_df, make_batch(spark, make_item(2, "a", 2)), ITEM_SPEC, totals.inputs
    )
    for _ in range(2):
        totals.refresh(changes_df, change_set=0)
    assert collect_sorted(totals.table.read()) == [("a", 2, 3)]


def test_nested_refresh_merges_both_tables_and_writes_only_affected_parents(
    spark, tmp_path
):
    parents = Replica(spark, f"{tmp_path}/parents", ITEM_SPEC)
    children = Replica(
        spark, f"{tmp_path}/children", replace(ITEM_SPEC, keys=("id", "value"))
    )
    nested = NestedReplica(parents, children, "parts", ["value"])
    child_rows = (
        make_item(1, "x", 1),
        make_item(2, "y", 1),
        make_item(2, "z", 1),
        make_item(4, "early", 1),
    )
    nested.load(
        make_batch(spark, *(make_item(key, "old", 5) for key in (1, 2, 3))),
        make_batch(spark, *child_rows),
    )
    for _ in range(2):
        nested.refresh(
            make_batch(
                spark,
                make_item(2, "stale", 4),
                make_item(3, "old", 6, gone=1),
                make_item(4, "new", 6),
            ),
            make_batch(
                spark,
                make_item(2, "y", 2, gone=1),
                make_item(2, "w", 2),
                make_item(9, "orphan", 2),
            ),
        )
        assert collect_sorted(
            parents.read().selectExpr("id", "value", "parts.value AS names")
        ) == [
            (1, "old", ["x"]),
            (2, "old", ["w", "z"]),
            (4, "new", ["early"]),
        ]
    snapshot = parents.base.snapshot()
    written_df = parents.batch_rows(snapshot, get_pending_batches(snapshot))
    assert {row.id for row in written_df.collect()} == {2, 3, 4}
