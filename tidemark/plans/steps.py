"""Individual sync steps that can be run in isolation to check a table before replicating it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tidemark.functions.clock import clock_literal, time_text
from tidemark.functions.text import parse_time
from tidemark.operators import capture, keyed, shape
from tidemark.operators.capture import ChangeWindow
from tidemark.operators.change_log import COMMIT_ORDER
from tidemark.operators.shape import DELETED
from tidemark.plans import orders, sql
from tidemark.plans.orders import LOAD_TIME, ORDER_COLUMNS, ORDERS, read_table
from tidemark.sync.batches import BATCH_NO, ROW_ID
from tidemark.sync.run import MissingWatermark


def _next_window(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ChangeWindow]:
    source = orders.order_source(spark, data_dir)
    watermark = orders.stored_watermark(spark, data_dir)
    if watermark is None:
        raise MissingWatermark(f"{orders.SOURCE_TABLE} needs a full load first")
    return source.rows, ChangeWindow.resuming(
        watermark, source.high_watermark() or watermark
    )


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's high watermark, the upper bound for a run starting now."""
    return capture.high_watermark(read_table(spark, data_dir, "source_orders"), ORDERS)


HIGH_WATERMARK_SQL = "SELECT max(updated_at) AS watermark FROM source_orders"


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a full load reads up to the last watermark, including soft deletes."""
    window = ChangeWindow(None, orders.stored_watermark(spark, data_dir))
    return capture.filter_to_window(
        read_table(spark, data_dir, "source_orders"), ORDERS, window
    )


SNAPSHOT_FILTER_SQL = f"FROM source_orders WHERE updated_at <= {sql.WATERMARK}"


def overlap_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows in the next run's lookback window, up to the last watermark."""
    watermark = orders.stored_watermark(spark, data_dir)
    window = ChangeWindow.resuming(watermark, upper=watermark)
    return capture.filter_to_window(
        read_table(spark, data_dir, "source_orders"), ORDERS, window
    )


OVERLAP_WINDOW_SQL = f"FROM {sql.NEXT_WINDOW} WHERE updated_at <= {sql.WATERMARK}"


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, delete count and key bounds of the next change window."""
    source_df, window = _next_window(spark, data_dir)
    return capture.window_stats(source_df, ORDERS, window)


WINDOW_STATS_SQL = f"""
SELECT count(*) AS row_count, {sql.count_where("is_deleted = 1")} AS deletes,
       min(order_id) AS min_key, max(order_id) AS max_key
FROM {sql.NEXT_WINDOW}
"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change with the highest version for each order in the commit log."""
    log_df = read_table(spark, data_dir, "order_history")
    latest_df = keyed.latest_per_key(
        log_df, ORDERS.keys, [*ORDERS.ordering, *COMMIT_ORDER]
    )
    return latest_df.select(*ORDER_COLUMNS, "change_id", "op", "committed_at")


LATEST_PER_KEY_SQL = f"""
SELECT {sql.ORDER_ROW}, change_id, op, committed_at
FROM {sql.newest("order_history", "updated_at", "committed_at", "change_id")}
"""


def partition_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the partition date of each source order."""
    dated_df = shape.with_partition_day(
        read_table(spark, data_dir, "source_orders"), ORDERS
    )
    return dated_df.select("order_id", "created_at", "order_date")


PARTITION_DAY_SQL = f"""
SELECT order_id, created_at, {sql.ORDER_DATE} AS order_date FROM source_orders
"""


def soft_delete_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag soft-deleted source orders as tombstones."""
    flagged_df = shape.with_delete_marker(
        read_table(spark, data_dir, "source_orders"), ORDERS
    )
    return flagged_df.select("order_id", "is_deleted", col(DELETED).alias("tombstone"))


SOFT_DELETE_FLAG_SQL = (
    "SELECT order_id, is_deleted, is_deleted = 1 AS tombstone FROM source_orders"
)


def decimal_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each source order's amount to the lake's decimal type."""
    typed_df = shape.with_declared_types(
        read_table(spark, data_dir, "source_orders"), ORDERS
    )
    return typed_df.select("order_id", "amount")


DECIMAL_NORMALIZE_SQL = (
    "SELECT order_id, amount::DECIMAL(12,2) AS amount FROM source_orders"
)


def ingest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's ingestion timestamp to each source order."""
    orders_df = shape.with_load_time(
        read_table(spark, data_dir, "source_orders"), ORDERS, LOAD_TIME
    )
    return orders_df.select("order_id", "ingested_at")


INGEST_TIMESTAMP_SQL = (
    f"SELECT order_id, {sql.LOADED} AS ingested_at FROM source_orders"
)


def wall_clock_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each version timestamp through the string format used by ledgers and databases."""
    version_text = time_text("updated_at")
    return read_table(spark, data_dir, "source_orders").select(
        "order_id",
        version_text.alias("version_text"),
        parse_time(version_text).alias("updated_at"),
    )


WALL_CLOCK_TEXT_SQL = f"""
SELECT order_id, {sql.format_timestamp("updated_at")} AS version_text, updated_at FROM source_orders
"""


def prepare_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders per landed batch and add the partition date, tombstone and load time."""
    landed_df = read_table(spark, data_dir, "order_batches")
    batch_df = shape.prepare_batch(
        landed_df, ORDERS, LOAD_TIME, arrival=[ROW_ID], within=[BATCH_NO]
    )
    tombstone_col = col(DELETED).alias("tombstone")
    return batch_df.select(
        BATCH_NO, *ORDER_COLUMNS, "order_date", tombstone_col, "ingested_at"
    )


PREPARE_BATCH_SQL = f"""
SELECT batch_no, {sql.ORDER_ROW}, {sql.ORDER_DATE} AS order_date, is_deleted = 1 AS tombstone,
       {sql.LOADED} AS ingested_at
FROM {sql.LANDED_PER_BATCH}
"""


def batch_delete_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders changed by the landed batches, and those whose latest change is a delete."""
    batch_df = orders.landed_changes(spark, data_dir)
    return batch_df.agg(
        count("*").alias("batch_rows"), count_if(DELETED).alias("deletes")
    )


BATCH_DELETE_COUNT_SQL = f"""
SELECT count(*) AS batch_rows, {sql.count_where("is_deleted = 1")} AS deletes FROM {sql.LANDED}
"""


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed row for each order, excluding tombstones."""
    return shape.live_rows(orders.landed_changes(spark, data_dir))


LIVE_ROWS_SQL = f"SELECT {sql.LAKE_ROW} FROM {sql.LANDED} WHERE is_deleted <> 1"


def align_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake's rows in the shape of a batch, such as another table can be loaded from."""
    batch_df = shape.as_batch(read_table(spark, data_dir, "lake_orders"))
    return batch_df.withColumnRenamed(DELETED, "tombstone")


ALIGN_STORED_ROWS_SQL = "SELECT *, false AS tombstone FROM lake_orders"


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and incoming merge candidates, tagging each row with its `origin`."""
    incoming_df = orders.landed_changes(spark, data_dir).withColumnRenamed(
        DELETED, "tombstone"
    )
    stored_df = align_stored_rows(spark, data_dir).withColumn("origin", lit("stored"))
    return stored_df.unionByName(incoming_df.withColumn("origin", lit("incoming")))


UNION_BY_NAME_SQL = f"""
SELECT *, false AS tombstone, 'stored' AS origin FROM lake_orders
UNION ALL SELECT {sql.LAKE_ROW}, is_deleted = 1, 'incoming' FROM {sql.LANDED}
"""


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's rows partitioned by date, and return the row count per partition."""
    table = orders.new_plain_replica(spark).table
    table.overwrite(read_table(spark, data_dir, "lake_orders"))
    return table.read().groupBy("order_date").agg(count("*").alias("row_count"))


PARTITIONED_WRITE_SQL = (
    "SELECT order_date, count(*) AS row_count FROM lake_orders GROUP BY ALL"
)


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the lake table with the source's active rows."""
    replica = orders.new_plain_replica(spark)
    replica.table.overwrite(read_table(spark, data_dir, "lake_orders"))
    replica.load(
        shape.add_batch_columns(
            read_table(spark, data_dir, "source_orders"), ORDERS, LOAD_TIME
        )
    )
    return replica.read().select(*orders.LAKE_COLUMNS)


BULK_LOAD_SQL = f"SELECT {sql.LAKE_ROW} FROM source_orders WHERE is_deleted <> 1"


def snapshot_read(
    spark: SparkSession,
    data_dir: str,
    first: str = "2026-03-01",
    last: str = "2026-03-14",
) -> DataFrame:
    """Read a date range from the lake table, pruning all other partitions."""
    return orders.stored_replica(spark, data_dir).base.read_between(first, last)


SNAPSHOT_READ_SQL = (
    "FROM lake_orders WHERE order_date BETWEEN '2026-03-01' AND '2026-03-14'"
)


def source_active_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active source rows up to the watermark, which is the lake's expected row count."""
    watermark = orders.stored_watermark(spark, data_dir)
    active_df = capture.active_rows(
        read_table(spark, data_dir, "source_orders"), ORDERS, watermark
    )
    return active_df.agg(
        clock_literal(watermark).alias("upper_bound"), count("*").alias("source_rows")
    )


SOURCE_ACTIVE_COUNT_SQL = f"""
SELECT {sql.WATERMARK} AS upper_bound, count(*) AS source_rows
FROM source_orders WHERE is_deleted = 0 AND updated_at <= {sql.WATERMARK}
"""


def target_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the lake table."""
    return read_table(spark, data_dir, "lake_orders").agg(count("*").alias("lake_rows"))


TARGET_COUNT_SQL = "SELECT count(*) AS lake_rows FROM lake_orders"


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next two incremental syncs and return their ledger entries."""
    sync = orders.stored_sync(spark, data_dir)
    for _ in range(2):
        sync.incremental(load_time=LOAD_TIME)
    runs_df = sync.ledger.runs().filter("run_mode = 'incremental'")
    return runs_df.select(
        "run_id", "lower_bound", "last_watermark", "rows_last_run", "deletes"
    )


RUN_LEDGER_SQL = f"""
WITH bounds AS (
    SELECT unnest([2, 3])::BIGINT AS run_id,
           unnest([{sql.WATERMARK}, upper]) - INTERVAL 10 MINUTE AS lower, upper
    FROM (SELECT max(updated_at) AS upper FROM source_orders HAVING count(*) > 0)
)
SELECT run_id, {sql.format_timestamp("lower")} AS lower_bound, {sql.format_timestamp("upper")} AS last_watermark,
       count(order_id) AS rows_last_run, {sql.count_where("is_deleted = 1")} AS deletes
FROM bounds LEFT JOIN source_orders ON updated_at > lower GROUP BY ALL
"""


def idempotent_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer the next window twice to show that retrying after a lost commit is idempotent."""
    sync = orders.stored_sync(spark, data_dir)
    if window := sync.next_window():
        for _ in range(2):
            sync.transfer(window, load_time=LOAD_TIME)
    return sync.sink.read()


IDEMPOTENT_REPLAY_SQL = (
    f"SELECT * EXCLUDE (fresh) FROM {sql.merge_batch(sql.NEXT_WINDOW)}"
)
