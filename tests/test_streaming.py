"""Tests for streaming jobs: late and duplicate rows, restarts, and replayed batches."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from tests.oracle import assert_tables_equal, to_multiset, run_sql
from tests.support import (
    ITEM_SCHEMA,
    ITEM_SPEC,
    at_minute,
    make_item,
    make_replica,
    collect_sorted,
    values,
)
from tidemark.lake.totals import TotalsTable
from tidemark.operators.constants import create_literal_df
from tidemark.plans import sql, streams
from tidemark.sources.feed import decode
from tidemark.storage import Folder
from tidemark.streaming.job import await_all, read_parquet_stream
from tidemark.streaming.matching import FollowUpMatch, JoinSide
from tidemark.streaming.monitors import ChangeRates, DeadlineAlerts, LiveTotals
from tidemark.streaming.sinks import ResultTable
from tidemark.streaming.upsert import FeedDedupe, FeedUpsert, RowUpsert

LOG_SCHEMA = f"change_id bigint, committed_at timestamp_ntz, op string, actor string, {ITEM_SCHEMA}"


class LandingZone:
    """A landing directory used as a Parquet streaming source."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder.fresh_child("inbox-")
        self.schema = schema

    def stream_after(self, *rows):
        spark, path = self.folder.spark, self.folder.path
        create_literal_df(spark, rows, self.schema).write.parquet(path, mode="append")
        return read_parquet_stream(spark, path, StructType.fromDDL(self.schema))


def make_change(
    change_id: int, key: int, value: str, minute: int, op: str = "U"
) -> tuple:
    return change_id, at_minute(minute), op, None, *make_item(key, value, minute)


@pytest.fixture
def catch_up_twice(monkeypatch):
    """Return a runner that fails a job after its last write, then restarts it to replay the batch."""

    def fail_after(write_fn):
        def write_then_fail(*args):
            write_fn(*args)
            raise RuntimeError("stopped on purpose")

        return write_then_fail

    def run(job, *inputs) -> list[tuple]:
        with monkeypatch.context() as patch:
            patch.setattr(ResultTable, "put", fail_after(ResultTable.put))
            patch.setattr(TotalsTable, "add", fail_after(TotalsTable.add))
            with pytest.raises(StreamingQueryException, match="on purpose"):
                await_all(job.start(*inputs))
        return run_and_collect(job, *inputs)

    return run


def run_and_collect(job, *inputs) -> list[tuple]:
    await_all(job.start(*inputs))
    return collect_sorted(job.read())


def test_late_row_does_not_undo_a_delete(spark, folder, tmp_path):
    job = RowUpsert(
        folder,
        make_replica(
            spark, tmp_path / "lake", make_item(1, "a", 1), make_item(2, "a", 1)
        ),
    )
    landing = LandingZone(folder, ITEM_SCHEMA)
    run_and_collect(job, landing.stream_after(make_item(1, "a", 9, gone=1)))
    run_and_collect(
        job, landing.stream_after(make_item(1, "late", 5), make_item(2, "b", 5))
    )
    assert values(job.read()) == {2: "b"}


def test_feed_upsert_applies_hard_deletes_and_quarantines_malformed_messages(
    spark, folder, tmp_path
):
    spec = replace(ITEM_SPEC, version=None, watermark="changed")
    replica = make_replica(
        spark, tmp_path / "lake", make_item(1, "a", 1), make_item(2, "a", 1), spec=spec
    )
    job = FeedUpsert(
        folder, replica, replica.read(), StructType.fromDDL(ITEM_SCHEMA)[1:]
    )
    landing = LandingZone(
        folder, "message_id bigint, change_id bigint, id bigint, payload string"
    )
    # Synthetic messages; the second payload is deliberately truncated.
    run_and_collect(
        job, landing.stream_after((1, 1, 1, '{"op": "d"}'), (2, 2, 2, '{"op": "d"'))
    )
    assert values(job.read()) == {2: "a"}
    assert collect_sorted(job.quarantined()) == [(2, 2, 2, '{"op": "d"', "malformed")]


def test_change_rates_count_late_duplicate_once(folder, catch_up_twice):
    job = ChangeRates(folder, ITEM_SPEC)
    landing = LandingZone(folder, LOG_SCHEMA)
    run_and_collect(job, landing.stream_after(make_change(1, 1, "a", 30)))
    late_stream = landing.stream_after(
        make_change(1, 1, "a", 30), make_change(2, 1, "a", 29, op="D")
    )
    assert catch_up_twice(job, late_stream) == [
        (at_minute(-30), None, 1, 1, 0),
        (at_minute(0), None, 2, 1, 0),
        (at_minute(30), None, 1, 0, 0),
    ]


def test_live_totals_retract_updated_and_deleted_rows(folder, catch_up_twice):
    job = LiveTotals(folder, ITEM_SPEC, ["value"], amount="change_id")
    landing = LandingZone(folder, LOG_SCHEMA)
    initial_stream = landing.stream_after(
        make_change(1, 1, "a", 5), make_change(2, 2, "b", 5), make_change(3, 3, "b", 5)
    )
    assert run_and_collect(job, initial_stream) == [("a", 1, 1), ("b", 2, 5)]
    changes = (
        make_change(4, 1, "b", 6),
        make_change(5, 2, "late", 4),
        make_change(6, 3, "b", 6, op="D"),
    )
    assert catch_up_twice(job, landing.stream_after(*changes)) == [("b", 2, 6)]


def test_alert_fires_after_deadline_and_late_row_retracts_it(folder, catch_up_twice):
    conditions = expr("value = 'paid'"), expr("value = 'sent'")
    job = DeadlineAlerts(folder, ["id"], *conditions, timedelta(minutes=10))
    landing = LandingZone(folder, LOG_SCHEMA)
    assert (
        run_and_collect(
            job,
            landing.stream_after(
                make_change(1, 1, "paid", 0), make_change(2, 2, "paid", 1)
            ),
        )
        == []
    )
    assert catch_up_twice(
        job, landing.stream_after(make_change(3, 9, "other", 20))
    ) == [
        (1, at_minute(0), at_minute(10), None),
        (2, at_minute(1), at_minute(11), None),
    ]
    late_changes = (
        make_change(4, 1, "sent", 10),
        make_change(5, 2, "sent", 0),
        make_change(6, 2, "sent", 12),
    )
    assert run_and_collect(job, landing.stream_after(*late_changes)) == [
        (2, at_minute(1), at_minute(11), at_minute(12))
    ]


def test_late_origin_replaces_unmatched_row(folder, catch_up_twice):
    sides = JoinSide("reply", "sent"), JoinSide("ask", "asked")
    job = FollowUpMatch(folder, ["id"], *sides, timedelta(hours=1))
    replies = LandingZone(folder, "id bigint, reply bigint, sent timestamp_ntz")
    requests = LandingZone(folder, "id bigint, ask bigint, asked timestamp_ntz")
    on_time = (1, 10, at_minute(60))
    too_late = (1, 11, at_minute(61))
    unmatched = run_and_collect(
        job, replies.stream_after(on_time, too_late), requests.stream_after()
    )
    assert unmatched == [(*on_time, None, None), (*too_late, None, None)]
    matched = catch_up_twice(
        job, replies.stream_after(), requests.stream_after((1, 20, at_minute(0)))
    )
    assert matched == [(*on_time, 20, at_minute(0)), (*too_late, None, None)]


def test_decode_accepts_plain_decimals_that_fit_precision_and_scale(spark):
    amounts = ["12.300", "12.3", "0012", "12.301", "1e3", "10000000000.00"]
    payloads = [
        (json.dumps({"op": "c", "after": {"amount": text}}),) for text in amounts
    ]
    messages_df = create_literal_df(spark, payloads, "payload string")
    decoded_df = decode(
        messages_df, StructType.fromDDL("amount decimal(12,2)"), exact_scale=False
    )
    expected = [Decimal("12.30"), Decimal("12.30"), Decimal(12), None, None, None]
    assert [row.amount for row in decoded_df.collect()] == expected


def test_dedupe_emits_each_message_once_after_batch_failure(folder):
    job = FeedDedupe(folder, ["id"])
    landing = LandingZone(folder, "id bigint, payload string")
    await_all(job.start(landing.stream_after((1, "a"), (1, "a")), state_partitions=3))
    assert folder.child("progress/state/0").names() == ["0", "1", "2"]

    second_stream = landing.stream_after((1, "a"), (1, None), (2, "b"))
    with pytest.raises(StreamingQueryException, match="on purpose"):
        await_all(
            job.start(
                second_stream.filter(
                    "assert_true(id < 2, 'stopped on purpose') IS NULL"
                )
            )
        )
    assert run_and_collect(job, second_stream) == [(1, None), (1, "a"), (2, "b")]


def max_rows_scanned(spark, action) -> int:
    """Run `action` and return the largest output row count of any of its Parquet scans."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    listener_bus.waitUntilEmpty()
    previous_id = status_store.executionsList().last().executionId()
    max_rows = 0
    action()
    listener_bus.waitUntilEmpty()
    for execution_id in range(
        previous_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        metric_entries = (
            status_store.executionMetrics(execution_id).mkString("|").split("|")
        )
        metrics = dict(entry.split(" -> ") for entry in metric_entries if entry)
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in (
                as_java(node.metrics())
                if node.name().startswith("Scan parquet")
                else ()
            ):
                if metric.name() == "number of output rows":
                    row_count = metrics.get(str(metric.accumulatorId()), "0")
                    max_rows = max(max_rows, int(row_count.replace(",", "")))
    return max_rows


def test_single_row_batch_avoids_full_state_scan(spark, folder):
    conditions = expr("value = 'paid'"), expr("value = 'sent'")
    for job in (
        LiveTotals(folder.child("totals"), ITEM_SPEC, ["value"], amount="change_id"),
        DeadlineAlerts(
            folder.child("alerts"), ["id"], *conditions, timedelta(minutes=10)
        ),
    ):
        landing = LandingZone(folder, LOG_SCHEMA)
        bulk_stream = landing.stream_after(
            *(make_change(key, key, "paid", 0) for key in range(200))
        )
        assert max_rows_scanned(spark, lambda: await_all(job.start(bulk_stream))) >= 200
        single_row_stream = landing.stream_after(make_change(200, 7, "sent", 1))
        assert (
            max_rows_scanned(spark, lambda: await_all(job.start(single_row_stream)))
            <= 3
        )


def test_single_message_batch_scans_only_its_snapshot_partition(
    spark, folder, tmp_path
):
    spec = replace(ITEM_SPEC, version=None, watermark="changed")
    existing_rows = [make_item(key, "a", 1, day=key // 20 + 1) for key in range(200)]
    replica = make_replica(
        spark, tmp_path / "lake", *existing_rows, spec=spec, compact_every=None
    )
    job = FeedUpsert(
        folder, replica, replica.read(), StructType.fromDDL(ITEM_SCHEMA)[1:]
    )
    landing = LandingZone(
        folder, "message_id bigint, change_id bigint, id bigint, payload string"
    )
    single_message_stream = landing.stream_after((1, 1, 7, '{"op": "d"}'))
    assert (
        max_rows_scanned(spark, lambda: await_all(job.start(single_message_stream)))
        == 20
    )


def test_skewed_join_key_is_spread_across_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr("tidemark.streaming.matching.PAIRS_PER_TASK", 1000)
    sides = JoinSide("reply", "sent"), JoinSide("ask", "asked")
    replies_df, requests_df = (
        spark.range(0, 100, 1, 1).selectExpr(
            "1 AS id",
            f"id AS {side.row_id}",
            f"TIMESTAMP_NTZ '{at_minute(0)}' {side.time}",
            "true _new",
        )
        for side in sides
    )
    pairs_df = FollowUpMatch(folder, ["id"], *sides, timedelta(hours=1)).edits(
        replies_df, requests_df, folder
    )
    pairs_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(pairs_per_task) == 10_000 and max(pairs_per_task) < 4000


@pytest.mark.parametrize("data", ["awkward", "small", "empty"])
class TestOrderStreams:
    """Tests for jobs whose expected output can only be partly expressed in SQL."""

    @pytest.mark.parametrize("job", [streams.stream_batch_upsert])
    def test_streaming_upsert_matches_batch_merge(self, job_pool, data_dirs, job, data):
        actual = job_pool.result(job, data).rows
        merge_query = (
            f"SELECT {sql.ORDER_ROW}, order_date FROM {sql.merge_batch(sql.LANDED)}"
        )
        assert_tables_equal(
            actual.drop_columns("ingested_at"), run_sql(data_dirs[data], merge_query)
        )
        assert actual["ingested_at"].null_count == 0

    @pytest.mark.parametrize("job", [streams.stream_feed_dedupe])
    def test_dedupe_keeps_one_delivery_per_message(
        self, job_pool, data_dirs, job, data
    ):
        actual = job_pool.result(job, data).rows
        feed = run_sql(data_dirs[data], "FROM order_feed").select(actual.column_names)
        dedupe_keys = ["change_id", "order_id", "payload"]
        assert to_multiset(actual) <= to_multiset(feed)
        assert to_multiset(actual.select(dedupe_keys)) == dict.fromkeys(
            to_multiset(feed.select(dedupe_keys)), 1
        )
