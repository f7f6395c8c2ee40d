"""End-to-end sync tests: watermarks, outcomes, and recovery from a crash at any step."""

import json
import time
from dataclasses import replace
from datetime import timedelta
from itertools import islice

import pytest

from tests.support import (
    ITEM_SPEC,
    TIME_ZONES,
    at_minute,
    make_item,
    items,
    collect_sorted,
    values,
)
from tidemark import (
    ChangeWindow,
    FrameSource,
    LakeTable,
    MissingWatermark,
    Outcome,
    Replica,
    RunLedger,
    RunReport,
    SchemaDrift,
    Sync,
    TableLocked,
)
from tidemark.operators.schedule import resume_points
from tidemark.sync.batches import land_window, record_batches, roll_back
from tidemark.sync.catch_up import catch_up, compute_chunk_bounds
from tidemark.sync.lock import table_lock


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def sync_of(spark, tmp_path):
    """Return a factory for syncs over given source rows. Like a new process, each sees only persisted state."""

    def make_sync(*rows, session=spark, compact_every=3) -> Sync:
        return Sync(
            FrameSource(items(session, *rows), ITEM_SPEC, unique_keys=True),
            Replica(session, str(tmp_path / "table"), ITEM_SPEC, compact_every),
            RunLedger(session, str(tmp_path / "runs"), "items"),
        )

    return make_sync


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_full_load_commits_max_version_as_watermark(sync_of, session_with, zone):
    session = session_with({"spark.sql.session.timeZone": zone})
    sync = sync_of(
        make_item(1, "a", 1), make_item(2, "b", 30.016, gone=1), session=session
    )
    assert sync.full(validate=True) == RunReport(
        Outcome.OK, None, at_minute(30.016), 2, 1, 1, 1
    )
    assert sync_of().ledger.watermark() == at_minute(30.016)
    assert collect_sorted(sync_of().sink.read().select("id", "changed")) == [
        (1, at_minute(1))
    ]


def test_late_commits_are_captured_only_within_overlap(sync_of):
    sync_of(make_item(1, "a", 30)).full()
    sync = sync_of(
        make_item(1, "a", 30), make_item(2, "late", 21), make_item(3, "too late", 20)
    )
    report = sync.incremental(validate=True)
    assert report == RunReport(
        Outcome.MISMATCH, at_minute(20), at_minute(30), 2, 0, 3, 2
    )
    assert values(sync.sink.read()) == {1: "a", 2: "late"}
    assert sync.ledger.last_run()["run_id"] == 2


def test_rows_changed_mid_run_are_deferred_to_next_run(sync_of):
    sync_of(make_item(1, "a", 1), make_item(2, "a", 1)).full()
    window = sync_of(make_item(1, "b", 30), make_item(2, "b", 30)).next_window()
    sync = sync_of(make_item(1, "b", 30), make_item(2, "c", 31), make_item(3, "c", 31))
    sync.transfer(window)
    assert values(sync.sink.read()) == {1: "b", 2: "a"}
    assert sync.incremental(validate=True).outcome is Outcome.OK
    assert values(sync.sink.read()) == {1: "b", 2: "c", 3: "c"}


def test_incremental_run_applies_inserts_updates_and_deletes_to_large_table(
    spark, sync_of
):
    def make_sync(row_count: int, value_expr: str, deleted_expr: str) -> Sync:
        df = spark.range(row_count).selectExpr(
            "id",
            f"{value_expr} AS value",
            f"CAST({deleted_expr} AS int) AS gone",
            "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(id % 9) AS created",
            f"to_timestamp_ntz(IF(value = 'a' AND gone = 0, '{at_minute(0)}', '{at_minute(5)}')) AS changed",
        )
        return replace(sync_of(), source=FrameSource(df, ITEM_SPEC))

    full_report = make_sync(100_000, "'a'", "false").full(validate=True)
    assert full_report == RunReport(
        Outcome.OK, None, at_minute(0), 100_000, 0, 100_000, 100_000
    )
    sync = make_sync(102_000, "IF(id < 95000, 'a', 'b')", "id < 500")
    incremental_report = sync.incremental(validate=True)
    assert incremental_report == RunReport(
        Outcome.OK, at_minute(-10), at_minute(5), 102_000, 500, 101_500, 101_500
    )
    assert collect_sorted(sync.sink.read().groupBy("value").count()) == [
        ("a", 94_500),
        ("b", 7000),
    ]


def test_incremental_run_requires_watermark(sync_of):
    with pytest.raises(MissingWatermark):
        sync_of(make_item(1, "a", 1)).incremental()


def test_empty_source_changes_nothing(sync_of):
    sync_of(make_item(1, "a", 1)).full()
    sync = sync_of()
    assert sync.full() == sync.incremental() == RunReport(Outcome.EMPTY_SOURCE)
    assert values(sync.sink.read()) == {1: "a"}
    assert sync.ledger.last_run()["run_id"] == 1


def test_empty_window_commits_only_watermark_even_if_it_regresses(sync_of):
    sync_of(make_item(1, "a", 1), make_item(2, "removed later", 50)).full()
    sync = sync_of(make_item(1, "a", 1))
    assert sync.incremental(validate=True) == RunReport(
        Outcome.NO_CHANGES, at_minute(40), at_minute(1), 0, 0
    )
    assert sync.sink.base.snapshot().number == 1
    (resume_point,) = resume_points(sync.ledger.runs()).collect()
    assert (
        resume_point.watermark,
        resume_point.committed_runs,
        resume_point.moved_back,
    ) == (at_minute(1), 2, 1)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Replica, "accept"), (LakeTable, "_commit"), (RunLedger, "commit")],
)
def test_crashed_run_recovers_on_retry(sync_of, monkeypatch, owner, step):
    sync_of(make_item(1, "a", 1), make_item(2, "a", 1, day=2)).full()
    changed_rows = (
        make_item(1, "b", 30),
        make_item(2, "a", 30, day=2, gone=1),
        make_item(3, "c", 30),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, stop)
        sync_of(*changed_rows, compact_every=1).incremental()

    sync = sync_of(*changed_rows, compact_every=1)
    assert sync.ledger.watermark() == at_minute(1)
    old_values = {1: "a", 2: "a"}
    new_values = {1: "b", 3: "c"}
    assert values(sync.sink.read()) == (
        new_values if owner is RunLedger else old_values
    )
    sync.incremental()
    assert values(sync.sink.read()) == new_values
    assert sync.ledger.last_run()["run_id"] == 2


def test_new_column_requires_full_load(sync_of):
    sync_of(make_item(1, "a", 1)).full()
    sync = sync_of(make_item(1, "b", 30))
    sync = replace(
        sync,
        source=FrameSource(sync.source.rows.selectExpr("*", "1 AS extra"), ITEM_SPEC),
    )
    with pytest.raises(SchemaDrift, match="extra"):
        sync.incremental()
    assert sync.ledger.watermark() == at_minute(1)
    sync.full()
    assert "extra" in sync.sink.read().columns


def test_rollback_restores_rows_and_watermark(sync_of):
    sync_of(make_item(1, "a", 1)).full()
    sync_of(make_item(1, "b", 20)).incremental()
    sync = sync_of(make_item(1, "c", 40))
    sync.incremental()
    with pytest.raises(ValueError, match="cannot undo 3"):
        roll_back(sync.sink, sync.ledger, 3)
    for value, minute in [("b", 20), ("a", 1)]:
        roll_back(sync.sink, sync.ledger, 1)
        assert (values(sync.sink.read()), sync.ledger.watermark()) == (
            {1: value},
            at_minute(minute),
        )


def test_chunks_never_split_tied_versions(spark):
    df = items(spark, *(make_item(0, "a", minute) for minute in (1, 2, 2, 2, 3, 4, 5)))
    assert compute_chunk_bounds(df, "changed", 2) == [
        at_minute(2),
        at_minute(4),
        at_minute(5),
    ]
    assert compute_chunk_bounds(df, "changed", 7) == [at_minute(5)]


def test_catch_up_resumes_after_last_committed_chunk(sync_of):
    sync_of(make_item(0, "a", 0)).full()
    backlog = [make_item(key, "b", 20 + key) for key in range(6)]
    assert len(list(islice(catch_up(sync_of(*backlog), chunks=3), 1))) == 1
    remaining_bounds = [
        (run.lower_bound, run.watermark)
        for run in catch_up(sync_of(*backlog), chunks=3)
    ]
    assert remaining_bounds == [
        (at_minute(21), at_minute(23)),
        (at_minute(23), at_minute(25)),
    ]
    assert values(sync_of().sink.read()) == dict.fromkeys(range(6), "b")


def test_land_window_records_bounds_in_commit_metadata(spark, sync_of, tmp_path):
    source = sync_of(make_item(1, "a", 40)).source
    landing = LakeTable(spark, str(tmp_path))
    assert land_window(source, ITEM_SPEC, at_minute(30), landing).notes == {
        "lower_bound": "2026-03-08 02:20:00.000000",
        "upper_bound": "2026-03-08 02:40:00.000000",
    }


def test_record_batches_is_idempotent(spark, tmp_path):
    df = items(spark, make_item(1, "a", 1), make_item(2, "b", 2))
    landed_df = df.selectExpr("*", "id AS batch_no", "id AS row_id")
    batch_registry = LakeTable(spark, str(tmp_path))
    for input_df in (landed_df.filter("id = 1"), landed_df, landed_df):
        record_batches(batch_registry, input_df, ITEM_SPEC)
    assert collect_sorted(batch_registry.read().select("batch_no", "rows_read")) == [
        (1, 1),
        (2, 1),
    ]


def test_ledger_resumes_from_watermark_file(spark, tmp_path):
    watermark_file = tmp_path / "items.json"
    watermark_file.write_text(
        json.dumps({"last_watermark": "2026-03-08 02:00:00.600000"})
    )
    ledger = RunLedger(spark, str(watermark_file), "items")
    assert ledger.watermark() == at_minute(0.01)
    ledger.commit("incremental", at_minute(5))
    assert RunLedger(spark, str(watermark_file), "items").watermark() == at_minute(5)
    assert "00.600000" in watermark_file.read_text()


def test_ledger_never_rewinds_to_rolled_back_run(spark, tmp_path):
    watermark_file = tmp_path / "items.json"
    watermark_file.write_text(json.dumps({"last_watermark": str(at_minute(0))}))
    ledger = RunLedger(spark, str(watermark_file), "items")
    for table_commit in (2, 4):
        ledger.commit("incremental", at_minute(table_commit), table_commit=table_commit)
        ledger.rewind(table_commit)
        assert ledger.watermark() == at_minute(0)


def test_lock_lease_is_renewed_while_run_is_active(spark, tmp_path):
    table_path = str(tmp_path / "table")
    with table_lock(spark, table_path, lease=timedelta(seconds=2)):
        time.sleep(2.5)
        with pytest.raises(TableLocked), table_lock(spark, table_path):
            pass
    with table_lock(spark, table_path):
        pass


def test_lock_from_killed_run_expires(spark, tmp_path):
    (tmp_path / "table.locks" / "run-killed" / str(time.time() - 1)).mkdir(parents=True)
    with table_lock(spark, str(tmp_path / "table")):
        pass


def test_full_load_of_empty_window_preserves_existing_rows(sync_of):
    empty_window = ChangeWindow(None, at_minute(5))
    sync = sync_of(make_item(1, "restamped", 9))
    assert sync.transfer(empty_window).outcome is Outcome.NO_CHANGES
    assert sync.sink.read().isEmpty()
    sync_of(make_item(1, "a", 1)).full()
    assert sync.transfer(empty_window).outcome is Outcome.NO_CHANGES
    assert (values(sync.sink.read()), sync.ledger.watermark()) == (
        {1: "a"},
        at_minute(5),
    )


def test_deletes_are_counted_after_deduplication(spark, sync_of):
    restored_key_rows = (
        make_item(1, "a", 1, gone=1),
        make_item(1, "a", 2, gone=1),
        make_item(1, "back", 3),
    )
    df = items(
        spark, *restored_key_rows, make_item(2, "b", 1), make_item(2, "b", 2, gone=1)
    )
    sync = replace(sync_of(), source=FrameSource(df, ITEM_SPEC))
    for run in (sync.full, sync.incremental):
        report = run()
        assert (
            report.rows_read,
            report.deletes,
            sync.ledger.last_run()["deletes"],
        ) == (5, 1, 1)
