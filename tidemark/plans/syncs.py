"""End-to-end replication runs and their run metadata."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trim

from tidemark.functions import text
from tidemark.functions.clock import time_text
from tidemark.functions.numbers import total
from tidemark.lake.plain import PlainReplica
from tidemark.lake.replica import get_pending_batches
from tidemark.operators import key_ranges, schedule
from tidemark.operators.capture import ChangeWindow
from tidemark.operators.constants import create_literal_df
from tidemark.operators.reports import totals_by
from tidemark.operators.shape import live_rows, prepare_batch, add_batch_columns
from tidemark.plans import orders, sql
from tidemark.plans.orders import LOAD_TIME, ORDER_COLUMNS, ORDERS, PARCELS, read_table
from tidemark.sources.dump import load_dump
from tidemark.sources.frame import FrameSource
from tidemark.storage import materialize, create_work_folder
from tidemark.sync import batches
from tidemark.sync.catch_up import catch_up
from tidemark.sync.run import Outcome, Sync


def full_sync(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run a full load into a date-partitioned table, commit the watermark and validate.

    Use this to initialize or rebuild a replica. Soft-deleted orders are excluded, but their
    versions count towards the watermark. Returns the loaded table.
    """
    source = orders.order_source(spark, data_dir)
    replica = orders.new_plain_replica(spark)
    sync = Sync(source, replica, orders.new_ledger(spark))
    if sync.full(validate=True, load_time=load_time).outcome is Outcome.EMPTY_SOURCE:
        return live_rows(add_batch_columns(source.rows, ORDERS, load_time))
    return replica.read().select(*orders.LAKE_COLUMNS)


FULL_SYNC_SQL = f"SELECT {sql.LAKE_ROW} FROM source_orders WHERE is_deleted <> 1"


def incremental_sync(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Merge the rows changed since the last watermark into the lake table and return it.

    A ten-minute lookback captures late commits. A source row updates or deletes the stored row
    unless the stored row is newer. Raises `MissingWatermark` if there is no watermark. A failed
    row count validation is logged and does not trigger a rollback.
    """
    source = orders.order_source(spark, data_dir)
    replica = orders.new_plain_replica(spark)
    stored_df = read_table(spark, data_dir, "lake_orders")
    replica.table.overwrite(stored_df)
    sync = Sync(source, replica, orders.stored_ledger(spark, data_dir))
    sync.incremental(validate=True, load_time=load_time)
    return replica.read().select(*stored_df.columns)


INCREMENTAL_SYNC_SQL = (
    f"SELECT * EXCLUDE (fresh) FROM {sql.merge_batch(sql.NEXT_WINDOW)}"
)


def synced_amount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake and return the order count and total amount per city."""
    city_totals_df = totals_by(incremental_sync(spark, data_dir), ["city"], "amount")
    return city_totals_df.withColumnRenamed("row_count", "order_count")


SYNCED_AMOUNT_BY_CITY_SQL = f"""
SELECT city, count(*) AS order_count, {sql.total()} AS total_amount
FROM ({INCREMENTAL_SYNC_SQL}) GROUP BY city
"""


def lake_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake and return a change feed of inserts, updates and deletes for downstream jobs.

    Deletes carry the order's last stored values. Rows that were re-read but unchanged are excluded.
    """
    sync = orders.stored_sync(spark, data_dir)
    replica = sync.sink
    previous_snapshot = sync.sink.base.snapshot()
    sync.incremental(load_time=LOAD_TIME)
    changes_df = replica.changes_between(
        previous_snapshot, replica.base.snapshot()
    ).selectExpr(
        """CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'
           ELSE 'update' END AS change_type""",
        "coalesce(after, before) AS image",
    )
    return changes_df.select("change_type", "image.*")


LAKE_CHANGE_FEED_SQL = f"""
WITH was AS (SELECT {sql.ORDER_ROW}, order_date FROM lake_orders),
now AS (SELECT {sql.ORDER_ROW}, order_date FROM {sql.merge_batch(sql.NEXT_WINDOW)})
SELECT if(order_id IN (SELECT order_id FROM was), 'update', 'insert') AS change_type, *
FROM (FROM now EXCEPT FROM was)
UNION ALL SELECT 'delete', * FROM was ANTI JOIN now USING (order_id)
"""


def plain_lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full loads and three merges on a plain Parquet table; report daily totals after each.

    Totals are read directly from the path, as an external reader would. Each load reopens the table
    and is committed to the ledger only once its data is visible. An empty load is a no-op.
    """
    spec = replace(ORDERS, load_time=None)
    path = create_work_folder(spark).path
    ledger = orders.new_ledger(spark)
    landed_df = read_table(spark, data_dir, "order_batches")
    loads = [
        (
            "full",
            add_batch_columns(
                read_table(spark, data_dir, name).select(*ORDER_COLUMNS), spec
            ),
        )
        for name in ("source_orders", "lake_orders")
    ] + [
        (
            "incremental",
            prepare_batch(
                landed_df.filter(predicate), spec, arrival=["batch_no", "row_id"]
            ),
        )
        for predicate in _PUBLISHED_BATCHES
    ]
    result_df = create_literal_df(
        spark,
        [],
        """load_no int, order_date string, row_count bigint, total_amount decimal(22,2),
        newest_version timestamp_ntz""",
    )
    for load_no, (mode, batch_df) in enumerate(loads, start=1):
        replica = PlainReplica(spark, path, spec)
        row_count, watermark = batch_df.agg(count("*"), F.max(spec.version)).first()
        if row_count:
            write = (
                replica.upsert
                if mode == "incremental" and replica.exists()
                else replica.load
            )
            write(batch_df)
            ledger.commit(mode, watermark, rows=row_count)
        if replica.exists():
            by_date = spark.read.parquet(path).groupBy(
                expr("string(order_date) AS day")
            )
            totals_df = by_date.agg(count("*"), total("amount"), F.max(spec.version))
            result_df = result_df.union(
                materialize(
                    totals_df.select(lit(load_no), "*").toDF(*result_df.columns)
                )
            )
    return result_df


_PUBLISHED_BATCHES = ("batch_no < 4", "batch_no BETWEEN 4 AND 6", "batch_no > 6")


def _published_sql(number: int, batches: str) -> str:
    landed_sql = f"(FROM order_batches WHERE {batches})"
    candidates_sql = f"""(
        SELECT *, false AS fresh FROM load_{number - 1} UNION ALL
        SELECT {sql.ORDER_ROW}, true FROM {sql.newest(landed_sql, "updated_at", "batch_no", "row_id")}
    )"""
    return f"""load_{number} AS (
        SELECT {sql.ORDER_ROW} FROM {sql.newest(candidates_sql, "updated_at", "fresh")}
        WHERE is_deleted <> 1
    )"""


PLAIN_LAKE_PUBLISH_SQL = f"""
WITH load_1 AS (FROM source_orders WHERE is_deleted <> 1),
load_2 AS (
    SELECT {sql.ORDER_ROW} FROM lake_orders WHERE is_deleted <> 1
    UNION ALL FROM load_1 WHERE NOT EXISTS (FROM lake_orders)
),
{", ".join(_published_sql(*load) for load in enumerate(_PUBLISHED_BATCHES, start=3))}
SELECT load_no, {sql.ORDER_DATE} AS order_date, count(*) AS row_count,
       {sql.total()} AS total_amount, max(updated_at) AS newest_version
FROM ({" UNION ALL ".join(f"SELECT {n} AS load_no, * FROM load_{n}" for n in range(1, 6))})
GROUP BY ALL
"""


def deferred_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the landed batches as merge-on-read deltas, compacting on every third commit.

    Appending keeps frequent runs cheap. Returns one row per commit with the number of pending
    batches and the row count and total amount visible to readers.
    """
    replica = orders.stored_replica(spark, data_dir)
    ledger = orders.new_ledger(spark)
    landed_df = read_table(spark, data_dir, "order_batches")
    metrics = []
    for batch, commit in batches.commit_batches(replica, ledger, landed_df, LOAD_TIME):
        num_pending = len(get_pending_batches(commit))
        totals = totals_by(replica.read(commit), [], "amount").first()
        metrics.append(
            (batch.batch_no, batch.batch_keys, num_pending == 0, num_pending, *totals)
        )
    return create_literal_df(
        spark,
        metrics,
        """batch_no int, batch_orders bigint, compacted boolean, pending_batches int,
        lake_rows bigint, lake_amount decimal(22,2)""",
    )


DEFERRED_SYNC_SQL = f"""
WITH RECURSIVE
batches AS (
    SELECT batch_no, count(DISTINCT order_id) AS batch_orders,
           row_number() OVER (ORDER BY batch_no) AS step
    FROM order_batches GROUP BY batch_no
),
state(step, order_id, version, amount) AS (
    SELECT 0::BIGINT, order_id, updated_at, amount
    FROM lake_orders FULL JOIN (SELECT DISTINCT order_id FROM order_batches) USING (order_id)
    UNION ALL
    SELECT step, order_id, if(amount IS NULL AND step % 3 = 0, NULL, version), amount
    FROM (
        SELECT b.step, s.order_id, greatest(s.version, n.updated_at) AS version,
               CASE WHEN n.order_id IS NULL OR s.version > n.updated_at THEN s.amount
                    WHEN n.is_deleted <> 1 THEN n.amount END AS amount
        FROM state s JOIN batches b ON b.step = s.step + 1
        LEFT JOIN {sql.LANDED_PER_BATCH} n ON n.batch_no = b.batch_no AND n.order_id = s.order_id
    )
)
SELECT batch_no, batch_orders, step % 3 = 0 AS compacted, (step % 3)::INT AS pending_batches,
       count(amount) AS lake_rows, {sql.total()} AS lake_amount
FROM batches JOIN state USING (step) GROUP BY ALL
"""


def chunked_catch_up(spark: SparkSession, data_dir: str, chunks: int = 6) -> DataFrame:
    """Process the backlog in chunks, committing a watermark and reporting metrics after each.

    After an outage, a single large run could fail repeatedly. Chunks have similar row counts and
    never split rows with the same version, so each chunk's highest version is a safe resume point.
    """
    sync = orders.stored_sync(spark, data_dir)
    metrics = []
    for chunk_no, run in enumerate(catch_up(sync, chunks, LOAD_TIME), start=1):
        totals = totals_by(sync.sink.read(), [], "amount").first()
        metrics.append((chunk_no, run.watermark, run.rows_read, run.deletes, *totals))
    return create_literal_df(
        spark,
        metrics,
        """chunk_no int, watermark timestamp_ntz, rows_read bigint, deletes bigint,
        lake_rows bigint, lake_amount decimal(22,2)""",
    )


CHUNKED_CATCH_UP_SQL = f"""
WITH RECURSIVE
backlog AS (
    SELECT *, count(*) OVER (ORDER BY updated_at) AS through, count(*) OVER () AS n
    FROM {sql.NEXT_WINDOW}
),
chunks(chunk_no, before, taken) AS (
    SELECT 0, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT chunk_no + 1, taken, min(through)
    FROM chunks JOIN backlog ON through >= least(taken + (n + 5) // 6, n) AND through > taken
    GROUP BY ALL
),
effects AS (
    SELECT b.through, b.updated_at, b.is_deleted,
           NOT coalesce(l.updated_at > b.updated_at, false) AS wins,
           (b.is_deleted <> 1)::INT - (l.order_id IS NOT NULL)::INT AS more_rows,
           if(b.is_deleted <> 1, b.amount, 0) - coalesce(l.amount, 0) AS more_amount
    FROM backlog b LEFT JOIN lake_orders l USING (order_id)
)
SELECT chunk_no, max(updated_at) AS watermark, taken - before AS rows_read,
       {sql.count_where("is_deleted = 1 AND through > before")} AS deletes,
       ((SELECT count(*) FROM lake_orders) + sum(if(wins, more_rows, 0)))::BIGINT AS lake_rows,
       ((SELECT {sql.total()} FROM lake_orders) + sum(if(wins, more_amount, 0)))::DECIMAL(22,2)
           AS lake_amount
FROM chunks JOIN effects ON through <= taken GROUP BY chunk_no, before, taken
"""


def configured_table_sync(
    spark: SparkSession, data_dir: str, first_bound: datetime = datetime(2026, 3, 28)
) -> DataFrame:
    """Replicate the parcel table from its spec: a full load to `first_bound`, then an incremental.

    The table's composite key, boolean delete flag, nested values and nulls need no table-specific
    code. Rows with a null version fall outside every change window.
    """
    source = FrameSource(read_table(spark, data_dir, "parcel_changes"), PARCELS)
    sync = Sync(
        source, orders.new_replica(spark, PARCELS), orders.new_ledger(spark, "parcels")
    )
    sync.transfer(ChangeWindow(None, first_bound))
    sync.incremental()
    df = sync.sink.read()
    return df.select(
        *PARCELS.keys, *(name for name in df.columns if name not in PARCELS.keys)
    )


CONFIGURED_TABLE_SYNC_SQL = f"""
SELECT order_id, parcel_no, * EXCLUDE (order_id, parcel_no),
       strftime(booked_at, '%Y-%m-%d') AS booked_date
FROM {sql.newest("parcel_changes", "revised_at", "revision_id", keys="order_id, parcel_no")}
WHERE revised_at IS NOT NULL AND voided IS NOT TRUE
"""


def change_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows changed since the watermark to a landing table, without advancing it.

    Extracting now offloads the source and defers the merge. Soft deletes are included, and
    `in_overlap` flags the rows that a previous run may have read.
    """
    landing_table = orders.new_table(spark)
    source = orders.order_source(spark, data_dir)
    batches.land_window(
        source, ORDERS, orders.stored_watermark(spark, data_dir), landing_table
    )
    return landing_table.read()


CHANGE_WINDOW_SQL = f"""
SELECT *, coalesce(updated_at <= {sql.WATERMARK}, false) AS in_overlap,
       {sql.format_timestamp("updated_at")} AS version_text
FROM source_orders WHERE coalesce(updated_at > {sql.WATERMARK} - INTERVAL 10 MINUTE, true)
"""


def key_range_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equal-width key ranges used to partition a full load, with their row counts.

    Heavily skewed counts mean that one connection would do most of the work.
    """
    return key_ranges.equal_width_ranges(
        read_table(spark, data_dir, "source_orders"), "order_id"
    )


KEY_RANGE_SPLITS_SQL = """
WITH sized AS (
    SELECT min(order_id)::HUGEINT AS lo, max(order_id)::HUGEINT + 1 - min(order_id) AS span,
           least(8, count(*) // 1000 + 1) AS n
    FROM source_orders HAVING count(*) > 0
), ranges AS (
    SELECT r::INT AS range_no, (lo + r * span // n)::BIGINT AS from_id,
           (lo + (r + 1) * span // n)::BIGINT AS to_id
    FROM (SELECT *, unnest(range(n)) AS r FROM sized)
)
SELECT range_no, from_id, to_id, count(order_id) AS row_count
FROM ranges LEFT JOIN source_orders ON order_id >= from_id AND order_id < to_id GROUP BY ALL
"""


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replicated table's resume point from the run ledger.

    Uses the latest successful run, even if its watermark regressed. A table with no successful run
    needs a full load.
    """
    return schedule.resume_points(read_table(spark, data_dir, "sync_runs"))


RESUME_POINTS_SQL = f"""
WITH runs AS (SELECT *, {sql.try_parse_timestamp("last_watermark")} AS mark FROM sync_runs),
counts AS (
    SELECT source_table, count(mark) AS committed_runs, count(*) - count(mark) AS failed_runs,
           max(run_id) FILTER (WHERE mark IS NOT NULL) AS last_run_id,
           {sql.count_where("mark < earlier")} AS moved_back
    FROM (
        SELECT *, lag(mark IGNORE NULLS) OVER (PARTITION BY source_table ORDER BY run_id) AS earlier
        FROM runs
    )
    GROUP BY source_table
)
SELECT c.source_table, committed_runs, failed_runs, last_run_id, mark AS watermark, rows_last_run,
       mark - INTERVAL 10 MINUTE AS lower_bound,
       if(mark IS NULL, 'full', 'incremental') AS next_mode, moved_back
FROM counts c LEFT JOIN runs ON run_id = last_run_id
"""


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each landed batch once, with its row count, delete count, key bounds and watermark.

    The ledger lets an operator see what is waiting to be merged without reading the batches.
    """
    ledger_table = orders.new_table(spark)
    batches.record_batches(
        ledger_table, read_table(spark, data_dir, "order_batches"), ORDERS
    )
    return ledger_table.read().select(
        "batch_no",
        "rows_read",
        col("batch_keys").alias("batch_orders"),
        "deletes",
        col("min_key").alias("min_order_id"),
        col("max_key").alias("max_order_id"),
        time_text("watermark").alias("last_watermark"),
    )


BATCH_LEDGER_SQL = f"""
SELECT batch_no,
       (SELECT count(DISTINCT row_id) FROM order_batches b WHERE b.batch_no = n.batch_no)
           AS rows_read,
       count(*) AS batch_orders, {sql.count_where("is_deleted = 1")} AS deletes,
       min(order_id) AS min_order_id, max(order_id) AS max_order_id,
       {sql.format_timestamp("max(updated_at)")} AS last_watermark
FROM {sql.LANDED_PER_BATCH} n GROUP BY batch_no
"""


def _with_trim(parser):
    return lambda value: parser(trim(value))


EXPORT_PARSERS = {
    "order_id": _with_trim(text.parse_id),
    "customer_id": _with_trim(text.parse_id),
    "city": partial(text.at_most, length=40),
    "category": partial(text.at_most, length=40),
    "amount": _with_trim(text.parse_decimal),
    "status": partial(text.at_most, length=20),
    "is_deleted": _with_trim(text.parse_flag),
    "created_at": _with_trim(text.parse_time_any_fraction),
    "updated_at": _with_trim(text.parse_time_any_fraction),
}


def export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text dump, quarantine invalid lines and bulk-load the rest.

    Parsing is strict: one unparseable or oversized value quarantines the whole line. Keeps each
    order's latest valid version, breaking ties by highest `line_id`. Returns the loaded table.
    """
    replica = orders.new_replica(
        spark, replace(ORDERS, tiebreak=("line_id",), load_time=None)
    )
    export_df = read_table(spark, data_dir, "order_export")
    load_dump(export_df, EXPORT_PARSERS, replica, quarantine=orders.new_table(spark))
    return (
        replica.read()
        .select(*ORDER_COLUMNS, "order_date", "line_id")
        .drop("is_deleted")
    )


_ANY_FRACTION = r"(\.\d{1,6})?"
EXPORT_LOAD_SQL = rf"""
WITH typed AS (
    SELECT TRY_CAST(trim(order_id, ' ') AS BIGINT) AS order_id,
           TRY_CAST(trim(customer_id, ' ') AS BIGINT) AS customer_id,
           city, category, TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) AS amount, status,
           {sql.try_parse_timestamp("trim(created_at, ' ')", _ANY_FRACTION)} AS created_at,
           {sql.try_parse_timestamp("trim(updated_at, ' ')", _ANY_FRACTION)} AS updated_at,
           line_id, coalesce(lower(trim(is_deleted, ' ')) IN ('1', 'true'), false) AS deleted
    FROM order_export e
    WHERE regexp_full_match(e.order_id, ' *\d+ *') AND regexp_full_match(e.customer_id, ' *\d+ *')
      AND regexp_full_match(e.amount, ' *-?\d+(\.\d+)? *')
      AND length(city) <= 40 AND length(category) <= 40 AND length(status) <= 20
)
SELECT * EXCLUDE (deleted, line_id), {sql.ORDER_DATE} AS order_date, line_id
FROM {sql.newest("(FROM typed WHERE COLUMNS(*) IS NOT NULL)", "updated_at", "line_id")}
WHERE NOT deleted
"""
