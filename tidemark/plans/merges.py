"""Jobs that merge landed change batches into the lake using copy-on-write or merge-on-read."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from tidemark.functions.clock import clock_literal
from tidemark.functions.numbers import total
from tidemark.lake.nested import NestedReplica
from tidemark.lake.replica import Replica, get_pending_batches
from tidemark.lake.totals import TotalsTable
from tidemark.operators import merge
from tidemark.operators.keyed import semi_join
from tidemark.operators.shape import as_batch, get_latest_images, prepare_batch
from tidemark.plans import orders, sql
from tidemark.plans.orders import LOAD_TIME, ORDER_COLUMNS, ORDERS, PARCELS, read_table
from tidemark.spec import TableSpec
from tidemark.storage import materialize, create_work_folder
from tidemark.sync.batches import BATCH_NO, ROW_ID, commit_batches, roll_back
from tidemark.sync.ledger import RunLedger

LAST_EVENTS = TableSpec(
    keys=("user_id",),
    version="ts",
    partition="event_day",
    partition_from="ts",
    tiebreak=("event_id", "event_type", "value", "props"),
    delete_flag="event_type",
    delete_value="error",
    load_time=None,
)


def _replica_with_committed_batches(
    spark: SparkSession, data_dir: str, compact_every: int | None
) -> tuple[Replica, RunLedger]:
    replica = orders.stored_replica(spark, data_dir, compact_every)
    ledger = orders.new_ledger(spark)
    list(
        commit_batches(
            replica, ledger, read_table(spark, data_dir, "order_batches"), LOAD_TIME
        )
    )
    return replica, ledger


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the landed batches and classify its effect on each order.

    The effect is `insert`, `update` or `delete`; `replay` for an equal version, `stale` for an
    older one, and `noop` for the delete of an unknown order. Nothing is written.
    """
    lake = read_table(spark, data_dir, "lake_orders")
    batch = orders.landed_changes(spark, data_dir)
    return (
        merge.classify_changes(lake, batch, ORDERS)
        .select(
            "order_id", "effect", "updated_at", "order_date", "stored_version", "moved"
        )
        .withColumnRenamed("stored_version", "stored_updated_at")
    )


CLASSIFY_CHANGES_SQL = f"""
SELECT order_id,
       CASE WHEN l.order_id IS NULL THEN if(n.is_deleted = 1, 'noop', 'insert')
            WHEN n.updated_at < l.updated_at THEN 'stale'
            WHEN n.is_deleted = 1 THEN 'delete'
            WHEN n.updated_at = l.updated_at THEN 'replay' ELSE 'update' END AS effect,
       n.updated_at, n.order_date, l.updated_at AS stored_updated_at,
       coalesce(l.order_date <> n.order_date, false) AS moved
FROM (SELECT {sql.LAKE_ROW} FROM {sql.LANDED}) n LEFT JOIN lake_orders l USING (order_id)
"""


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches sequentially, rewriting only the affected partitions (copy-on-write).

    No merge is needed at read time. Tombstones are not retained, so any live row in a later batch
    reinserts a deleted order. Returns the final table.
    """
    replica, _ = _replica_with_committed_batches(spark, data_dir, compact_every=1)
    return replica.read().drop("ingested_at")


UPSERT_MERGE_SQL = f"""
WITH RECURSIVE
steps AS (
    SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY batch_no) AS step,
           struct_pack({sql.ORDER_ROW}, order_date := {sql.ORDER_DATE}) AS image
    FROM {sql.LANDED_PER_BATCH}
),
state(order_id, step, image) AS (
    SELECT order_id, 0::BIGINT, image
    FROM (SELECT order_id, struct_pack({sql.ORDER_ROW}, order_date) AS image FROM lake_orders)
    FULL JOIN (SELECT DISTINCT order_id FROM steps) USING (order_id)
    UNION ALL
    SELECT s.order_id, n.step,
           CASE WHEN s.image.updated_at > n.image.updated_at THEN s.image
                WHEN n.image.is_deleted <> 1 THEN n.image END
    FROM state s JOIN steps n ON n.order_id = s.order_id AND n.step = s.step + 1
)
SELECT unnest(image) FROM {sql.newest("state", "step")} WHERE image IS NOT NULL
"""


def delete_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate soft deletes from the batches to the lake and report the outcome per order.

    A delete applies only if the order has no newer version. `in_lake` is read back from the
    written table so that the requester can verify the deletion.
    """
    replica = orders.stored_replica(spark, data_dir, compact_every=1)
    landed = read_table(spark, data_dir, "order_batches")
    before = replica.read()
    deletes = merge.delete_history(landed, ORDERS, ROW_ID)
    latest_changes = orders.landed_changes(spark, data_dir)
    batch = materialize(latest_changes.join(deletes, "order_id"))
    replica.upsert(batch.select(*latest_changes.columns))
    stored = semi_join(replica.read(), batch, ORDERS.keys).selectExpr(
        "order_id", "true AS in_lake"
    )
    outcomes = merge.delete_outcomes(before, batch, ORDERS).select(
        *deletes.columns, "outcome"
    )
    return outcomes.join(stored, "order_id", "left").fillna({"in_lake": False})


DELETE_PROPAGATION_SQL = f"""
SELECT order_id, tombstones, deleted_at,
       CASE WHEN l.updated_at > n.updated_at THEN 'outdated' WHEN n.is_deleted <> 1 THEN 'restored'
            WHEN l.order_id IS NOT NULL THEN 'removed' ELSE 'unknown' END AS outcome,
       outcome IN ('outdated', 'restored') AS in_lake
FROM (
    SELECT order_id, count(DISTINCT row_id) AS tombstones, max(updated_at) AS deleted_at
    FROM order_batches WHERE is_deleted = 1 GROUP BY order_id
)
JOIN {sql.LANDED} n USING (order_id) LEFT JOIN lake_orders l USING (order_id)
"""


def merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge-on-read view of the unchanged base table and all uncompacted batches.

    The highest version of each order is kept, with ties going to the latest batch. `batch_no` is
    null for base rows.
    """
    replica, _ = _replica_with_committed_batches(spark, data_dir, compact_every=None)
    batch_no = col(merge.BATCH).cast("int").alias(BATCH_NO)
    return replica.read(with_batch=True).select(*ORDER_COLUMNS, "order_date", batch_no)


MERGE_ON_READ_SQL = f"""
SELECT m.* EXCLUDE (fresh, ingested_at), n.batch_no
FROM {sql.merge_batch(sql.LANDED)} m LEFT JOIN {sql.LANDED} n ON m.fresh AND m.order_id = n.order_id
"""


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all pending batches into the base table and reconcile row counts per partition.

    Readers see the same rows afterwards, without the merge-on-read overhead. In every partition,
    `rows_before - rows_displaced + rows_entered` equals `rows_after`.
    """
    replica, _ = _replica_with_committed_batches(spark, data_dir, compact_every=None)
    snapshot = replica.base.snapshot()
    before = replica.base.read(snapshot)
    after = replica.base.read(replica.compact())
    pending_rows = replica.batch_rows(snapshot, get_pending_batches(snapshot))
    latest = get_latest_images(pending_rows, ORDERS, arrival=[merge.BATCH])
    columns = ["order_date", "amount"]
    deltas = merge.to_signed_rows(
        merge.winning_changes(before, latest, ORDERS, columns), columns
    )
    entries = (
        before.selectExpr(*columns, "'before' AS entry")
        .union(
            deltas.selectExpr(*columns, f"IF({merge.SIGN} < 0, 'displaced', 'entered')")
        )
        .union(after.selectExpr(*columns, "'after'"))
    )
    return entries.groupBy("order_date").agg(
        *(
            expr(f"count_if(entry = '{entry_type}') AS rows_{entry_type}")
            for entry_type in ("before", "displaced", "entered", "after")
        ),
        total(expr("IF(entry = 'after', amount, 0)")).alias("amount_after"),
    )


COMPACT_CHANGES_SQL = f"""
WITH entries AS (
    SELECT l.order_date, true AS was, coalesce(n.updated_at >= l.updated_at, false) AS moves,
           0 AS amount
    FROM lake_orders l LEFT JOIN {sql.LANDED} n USING (order_id)
    UNION ALL SELECT order_date, false, fresh, amount FROM {sql.merge_batch(sql.LANDED)}
)
SELECT order_date, {sql.count_where("was")} AS rows_before,
       {sql.count_where("was AND moves")} AS rows_displaced,
       {sql.count_where("moves AND NOT was")} AS rows_entered,
       {sql.count_where("NOT was")} AS rows_after, {sql.total()} AS amount_after
FROM entries GROUP BY order_date
"""


def moving_key_upsert(
    spark: SparkSession, data_dir: str, first_bound: datetime = datetime(2024, 1, 16)
) -> DataFrame:
    """Upsert each user's latest event into a table where keys move between daily partitions.

    Events before `first_bound` form the initial load and the rest are upserted. No stale row for a
    user may remain in an earlier partition. An `error` event deletes its user.
    """
    events = read_table(spark, data_dir, "events")
    replica = orders.new_replica(spark, LAST_EVENTS, compact_every=1)
    is_incremental = col("ts") >= clock_literal(first_bound)
    replica.load(
        prepare_batch(events.filter(isnull("ts") | ~is_incremental), LAST_EVENTS)
    )
    replica.upsert(prepare_batch(events.filter(is_incremental), LAST_EVENTS))
    return replica.read().select(
        "user_id", "event_id", "ts", "event_type", "value", "props", "event_day"
    )


MOVING_KEY_UPSERT_SQL = f"""
SELECT user_id, event_id, ts, event_type, value, props, strftime(ts, '%Y-%m-%d') AS event_day
FROM {sql.newest("events", "ts", "event_id", "event_type", "value", "props", keys="user_id")}
WHERE event_type IS DISTINCT FROM 'error'
"""


def rollback_batches(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Roll back the last `count` committed batches and return the orders that change as a result.

    Use this to recover from a bad extract that has not been compacted yet. The base table is not
    rewritten, and the next run resumes from the last retained batch.
    """
    replica, ledger = _replica_with_committed_batches(
        spark, data_dir, compact_every=None
    )
    snapshot = replica.base.snapshot()
    roll_back(replica, ledger, min(count, len(get_pending_batches(snapshot))))
    output_columns = ("amount", "status", "updated_at")
    return replica.changes_between(
        snapshot, replica.base.snapshot(), ORDER_COLUMNS
    ).selectExpr(
        "order_id",
        """CASE WHEN before IS NULL THEN 'reappears' WHEN after IS NULL THEN 'disappears'
           ELSE 'reverts' END AS effect""",
        *(f"before.{name} AS undone_{name}" for name in output_columns),
        *(f"after.{name} AS restored_{name}" for name in output_columns),
    )


_KEPT_BATCHES = (
    "(FROM order_batches QUALIFY dense_rank() OVER (ORDER BY batch_no DESC) > 2)"
)
ROLLBACK_BATCHES_SQL = f"""
WITH undone AS (SELECT {sql.ORDER_ROW} FROM {sql.merge_batch(sql.LANDED)}),
restored AS (
    SELECT {sql.ORDER_ROW}
    FROM {sql.merge_batch(sql.newest(_KEPT_BATCHES, "updated_at", "batch_no", "row_id"))}
)
SELECT order_id,
       CASE WHEN u.order_id IS NULL THEN 'reappears' WHEN r.order_id IS NULL THEN 'disappears'
            ELSE 'reverts' END AS effect,
       u.amount AS undone_amount, u.status AS undone_status, u.updated_at AS undone_updated_at,
       r.amount AS restored_amount, r.status AS restored_status, r.updated_at AS restored_updated_at
FROM undone u FULL JOIN restored r USING (order_id) WHERE u IS DISTINCT FROM r
"""


def city_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build totals per day and city, then refresh them incrementally from the batches.

    A changed order is subtracted from its old group and added to its new one, which avoids
    re-aggregating the lake. Returns each group's new totals and their deltas.
    """
    lake = read_table(spark, data_dir, "lake_orders")
    totals = TotalsTable(
        spark, create_work_folder(spark).path, ["order_date", "city"], "amount"
    )
    baseline = totals.rebuild(lake)
    batch = orders.landed_changes(spark, data_dir)
    totals.refresh(
        merge.winning_changes(lake, batch, ORDERS, totals.inputs), change_set=1
    )
    return totals.changes_since(baseline).withColumnRenamed("row_count", "order_count")


CITY_TOTALS_REFRESH_SQL = f"""
SELECT order_date, city, {sql.count_where("sign = 1")} AS order_count,
       {sql.total("if(sign = 1, amount, 0)")} AS total_amount,
       sum(sign)::BIGINT AS count_change, {sql.total("sign * amount")} AS amount_change
FROM (
    SELECT order_date, city, amount, 1 AS sign FROM {sql.merge_batch(sql.LANDED)}
    UNION ALL SELECT order_date, city, amount, -1 FROM lake_orders
)
GROUP BY order_date, city
"""


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rows written by appending each batch versus rewriting its affected partitions.

    High write amplification suggests using merge-on-read with infrequent compaction.
    """
    landed, lake = (
        read_table(spark, data_dir, name) for name in ("order_batches", "lake_orders")
    )
    prepared = prepare_batch(landed, ORDERS, arrival=[ROW_ID], within=[BATCH_NO])
    write_costs = merge.write_amplification(lake, prepared, ORDERS, BATCH_NO)
    return write_costs.withColumnRenamed("batch_keys", "batch_orders")


WRITE_AMPLIFICATION_SQL = f"""
WITH batch_rows AS {sql.LANDED_PER_BATCH},
touched AS (
    SELECT batch_no, {sql.ORDER_DATE} AS order_date FROM batch_rows
    UNION SELECT batch_no, order_date FROM batch_rows JOIN lake_orders USING (order_id)
)
SELECT batch_no, batch_orders, count(DISTINCT order_date) AS touched_days,
       count(order_id) AS stored_rows, count(order_id) / batch_orders AS amplification
FROM touched LEFT JOIN lake_orders USING (order_date)
JOIN (SELECT batch_no, count(*) AS batch_orders FROM batch_rows GROUP BY ALL) USING (batch_no)
GROUP BY batch_no, batch_orders
"""


def order_parcels_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2026, 4, 3)
) -> DataFrame:
    """Build a denormalised table of orders and their live parcels, then refresh it incrementally.

    Readers get an order and its parcels without a join. Only orders affected by a change in either
    table are rewritten, and the result matches a full rebuild.
    """
    spec = replace(ORDERS, load_time=None)
    fields = ("parcel_no", "revision_id", "stage", "carrier")
    replicas = orders.new_replica(spark, spec), orders.new_replica(spark, PARCELS)
    nested = NestedReplica(*replicas, "parcels", fields)
    images = read_table(spark, data_dir, "parcel_changes").select(
        "order_id", *fields, "voided", "booked_at", "revised_at"
    )
    is_initial = col("revised_at") <= clock_literal(built_at)
    initial, updates = (
        prepare_batch(images.filter(cond), PARCELS)
        for cond in (is_initial, ~is_initial)
    )
    nested.load(
        as_batch(read_table(spark, data_dir, "lake_orders").drop("ingested_at")),
        initial,
    )
    nested.refresh(orders.landed_changes(spark, data_dir).drop("ingested_at"), updates)
    return nested.parents.read().select(*ORDER_COLUMNS, "parcels")


ORDER_PARCELS_REFRESH_SQL = f"""
SELECT {sql.ORDER_ROW}, coalesce(parcels, []) AS parcels
FROM {sql.merge_batch(sql.LANDED)} LEFT JOIN (
    SELECT order_id,
           list(struct_pack(parcel_no, revision_id, stage, carrier) ORDER BY parcel_no) AS parcels
    FROM {sql.newest("parcel_changes", "revised_at", "revision_id", keys="order_id, parcel_no")}
    WHERE revised_at IS NOT NULL AND voided IS NOT TRUE GROUP BY order_id
) USING (order_id)
"""
