"""Streaming jobs for the order tables, each backfilled by replaying its input tables as streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import normalise_label
from tidemark.operators.change_log import COMMIT_ORDER, is_live
from tidemark.plans import orders, sql
from tidemark.plans.feeds import decoded_feed_sql
from tidemark.plans.orders import FEED_IMAGE, ORDERS, ORDERS_IN_FEED_ORDER, read_table
from tidemark.storage import Folder, create_work_folder
from tidemark.streaming.job import StreamJob, replay
from tidemark.streaming.matching import FollowUpMatch, JoinSide
from tidemark.streaming.monitors import ChangeRates, DeadlineAlerts, LiveTotals
from tidemark.streaming.upsert import FeedDedupe, FeedUpsert, RowUpsert
from tidemark.sync.batches import BATCH_NO, ROW_ID

CLOSING_STATUSES = ("DISPATCHED", "RECEIVED", "REFUNDED", "WITHDRAWN")


def _replay_change_log(
    spark: SparkSession, data_dir: str, job: StreamJob, *columns: str
) -> DataFrame:
    """Replay the commit log, selecting only `columns` and the columns required by every job."""
    log_df = read_table(spark, data_dir, "order_history")
    return replay(
        job, (log_df.select(*COMMIT_ORDER, "op", "is_deleted", *columns), "change_id")
    )


def _replay_feed(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    return replay(job, (read_table(spark, data_dir, "order_feed"), "message_id"))


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw change feed into the lake, including hard deletes.

    The latest valid message per order is applied, regardless of arrival order. Other messages are
    quarantined or ignored. Returns the final table.
    """
    snapshot_df = read_table(spark, data_dir, "lake_orders").drop("ingested_at")
    replica = orders.new_replica(spark, ORDERS_IN_FEED_ORDER)
    replica.base.overwrite(snapshot_df)
    job = FeedUpsert(create_work_folder(spark), replica, replica.read(), FEED_IMAGE)
    return _replay_feed(spark, data_dir, job)


_VALID_MESSAGES = (
    "(FROM " + decoded_feed_sql(r"-?\d+(\.\d\d?0*)?") + " WHERE outcome = 'ok')"
)
STREAM_FEED_UPSERT_SQL = f"""
WITH deciding AS (
    SELECT m.* FROM {sql.newest(_VALID_MESSAGES, "change_id", "message_id")} m
    LEFT JOIN lake_orders l USING (order_id)
    WHERE raw_op = 'd' OR NOT coalesce(l.updated_at > m.updated_at, false)
)
SELECT {sql.ORDER_ROW}, order_date FROM lake_orders ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT {sql.ORDER_ROW}, {sql.ORDER_DATE} FROM deciding WHERE raw_op <> 'd' AND is_deleted <> 1
"""


def stream_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change files into the lake as they arrive, in any order.

    Tombstones are retained, so a stale, late-arriving row cannot restore a deleted order. Returns
    the final table.
    """
    job = RowUpsert(
        create_work_folder(spark),
        orders.stored_replica(spark, data_dir),
        [BATCH_NO, ROW_ID],
    )
    return replay(job, (read_table(spark, data_dir, "order_batches"), ROW_ID))


def stream_feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed into an append-only table.

    The deduplication key includes the payload, so a corrupt message never suppresses a valid one.
    """
    job = FeedDedupe(create_work_folder(spark), ["change_id", "order_id"])
    messages_df = _replay_feed(spark, data_dir, job)
    return messages_df.select(
        "change_id", "order_id", "payload", "message_id", "received_at"
    )


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, deletes and late commits per writer service in one-hour sliding windows.

    Windows slide every 30 minutes and are updated for late data, with no limit on lateness.
    """
    job = ChangeRates(create_work_folder(spark), ORDERS)
    return _replay_change_log(spark, data_dir, job, "actor", "updated_at")


STREAM_CHANGE_RATES_SQL = f"""
SELECT time_bucket(INTERVAL 30 MINUTE, committed_at) - earlier AS window_start, actor,
       count(*) AS changes, {sql.count_where(f"NOT {sql.LIVE}")} AS deletes,
       {sql.count_where("op <> 'D' AND committed_at > updated_at + INTERVAL 10 MINUTE")}
           AS late_commits
FROM (SELECT *, unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS earlier FROM {sql.CHANGES})
GROUP BY ALL
"""


def stream_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the active order count and total amount per city, retracting superseded values.

    Each order counts once, under the city in its latest committed change, unless that is a delete.
    """
    job = LiveTotals(create_work_folder(spark), ORDERS, ["city"], "amount")
    city_totals_df = _replay_change_log(
        spark, data_dir, job, "order_id", "city", "amount"
    )
    return city_totals_df.withColumnRenamed("row_count", "order_count")


STREAM_CITY_TOTALS_SQL = f"""
SELECT city, count(*) AS order_count, {sql.total()} AS total_amount
FROM {sql.states_at("true")} WHERE {sql.LIVE} GROUP BY city
"""


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, deadline: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Return alerts for paid orders that were not dispatched or closed within the deadline.

    Uses the log's event time. An alert is retracted if late data shows that the order was on time.
    """
    status = normalise_label("status")
    is_closed = status.isin(*CLOSING_STATUSES) | ~is_live(ORDERS)
    job = DeadlineAlerts(
        create_work_folder(spark), ORDERS.keys, status == "PAID", is_closed, deadline
    )
    alerts_df = _replay_change_log(spark, data_dir, job, "order_id", "status")
    return alerts_df.withColumnRenamed("opened_at", "paid_at")


STREAM_OVERDUE_ORDERS_SQL = f"""
WITH changes AS (SELECT *, {sql.CANONICAL_STATUS} AS label FROM order_history),
paid AS (
    SELECT order_id, min(committed_at) AS paid_at FROM changes WHERE label = 'PAID' GROUP BY ALL
)
SELECT order_id, paid_at, paid_at + INTERVAL 48 HOUR AS due_at,
       min(committed_at) FILTER (
           WHERE committed_at >= paid_at AND (label IN {CLOSING_STATUSES} OR NOT {sql.LIVE})
       ) AS closed_at
FROM paid JOIN changes USING (order_id) GROUP BY order_id, paid_at
HAVING coalesce(closed_at, (SELECT max(committed_at) FROM order_history)) > due_at
"""


class BookingMatch(FollowUpMatch):
    """Stream-stream join of parcel bookings with order inserts from the commit log."""

    def __init__(self, folder: Folder, within: timedelta):
        booking = JoinSide("revision_id", "revised_at")
        insert = JoinSide("change_id", "committed_at")
        super().__init__(folder, ORDERS.keys, booking, insert, within)

    def start(
        self, parcels_df: DataFrame, log_df: DataFrame, **trigger
    ) -> list[StreamingQuery]:
        bookings_df = parcels_df.filter(
            "stage = 'booked' AND revised_at IS NOT NULL"
        ).drop("stage")
        return super().start(
            bookings_df, log_df.filter("op = 'I'").drop("op"), **trigger
        )


def stream_parcel_match(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Left join each parcel booking to its order's insert, if committed at most `within` earlier.

    An unmatched booking is emitted with nulls, then replaced if its match arrives late.
    """
    booking_cols = ("parcel_no", "revised_at")
    insert_cols = ("customer_id", "city", "committed_at")
    parcels_df = read_table(spark, data_dir, "parcel_changes")
    log_df = read_table(spark, data_dir, "order_history")
    joined_df = replay(
        BookingMatch(create_work_folder(spark), within),
        (
            parcels_df.select("revision_id", "order_id", "stage", *booking_cols),
            "revision_id",
        ),
        (log_df.select("change_id", "order_id", "op", *insert_cols), "change_id"),
    )
    return joined_df.select(
        "revision_id", "change_id", "order_id", *booking_cols, *insert_cols
    )


STREAM_PARCEL_MATCH_SQL = """
SELECT DISTINCT revision_id, change_id, p.order_id, parcel_no, revised_at, customer_id, city,
       committed_at
FROM parcel_changes p LEFT JOIN (FROM order_history WHERE op = 'I') h
ON h.order_id = p.order_id AND revised_at BETWEEN committed_at AND committed_at + INTERVAL 24 HOUR
WHERE stage = 'booked' AND revised_at IS NOT NULL
"""
