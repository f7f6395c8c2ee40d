"""Maintenance and repair jobs for lake tables."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tidemark.functions.clock import format_day
from tidemark.lake import catalog, upkeep
from tidemark.lake.file_sizes import plan_file_rewrites
from tidemark.lake.plain import DayFolders
from tidemark.lake.table import EMPTY_PARTITION
from tidemark.plans import orders, sql
from tidemark.plans.orders import LOAD_TIME, ORDERS, read_table
from tidemark.storage import create_work_folder


def small_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a file compaction plan for each date partition from the storage listing.

    Files under 100 MiB are merged if a partition has several, and those over 128 MiB are split. No
    data files are read.
    """
    listing_df = read_table(spark, data_dir, "lake_files")
    files_df = listing_df.filter(
        isnotnull("folder_day") & col("file_path").endswith(".parquet")
    )
    return plan_file_rewrites(files_df, ["lake_table", "folder_day"])


SMALL_FILE_PLAN_SQL = f"""
WITH files AS (
    SELECT *, size_bytes < 104857600 AS small, size_bytes > 134217728 AS oversized
    FROM lake_files WHERE folder_day IS NOT NULL AND ends_with(file_path, '.parquet')
), chosen AS (
    SELECT *, oversized OR (small AND count(*) OVER alike >= 2) AS rewritten
    FROM files WINDOW alike AS (PARTITION BY lake_table, folder_day, small)
)
SELECT lake_table, folder_day, count(*) AS data_files, sum(size_bytes)::BIGINT AS total_bytes,
       {sql.count_where("small")} AS small_files, {sql.count_where("oversized")} AS oversized_files,
       bool_or(rewritten) AS needs_rewrite,
       sum(if(rewritten, size_bytes, 0))::BIGINT AS rewrite_bytes,
       if(needs_rewrite, greatest((rewrite_bytes + 134217727) // 134217728, 1), 0) AS target_files
FROM chosen GROUP BY lake_table, folder_day
"""


def catalog_sync(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Register the lake table, upsert the batches, then update the catalog and query it by name.

    Stale or missing partitions in the catalog would give other readers incorrect results. Returns
    each partition's row count and latest version.
    """
    name = name or f"orders_{uuid.uuid4().hex}"
    replica = orders.stored_replica(spark, data_dir)
    catalog.register(replica, name)
    replica.upsert(orders.landed_changes(spark, data_dir))
    catalog.register(replica, name)
    by_date = (
        spark.table(name)
        .replace(EMPTY_PARTITION, "", "order_date")
        .groupBy("order_date")
    )
    return by_date.agg(
        count("*").alias("row_count"), F.max("updated_at").alias("newest_version")
    )


CATALOG_SYNC_SQL = f"""
SELECT order_date, count(*) AS row_count, max(updated_at) AS newest_version
FROM {sql.merge_batch(sql.LANDED)} GROUP BY order_date
"""


def hard_delete_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and return the lake's orders that were hard-deleted from the source.

    A hard delete leaves no row for a change window to capture, so run this periodically alongside
    the syncs. Soft-deleted orders still exist in the source and are not removed.
    """
    source_df = read_table(spark, data_dir, "source_orders")
    return upkeep.apply_hard_deletes(orders.stored_replica(spark, data_dir), source_df)


HARD_DELETE_SWEEP_SQL = """
FROM lake_orders ANTI JOIN source_orders USING (order_id) WHERE EXISTS (FROM source_orders)
"""


def partition_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 2, 1),
    last: date = date(2026, 2, 7),
) -> DataFrame:
    """Backfill a range of date partitions from the source and return the full lake table.

    Source rows take precedence regardless of version, which reverts a bad load or a manual patch.
    Other partitions and the watermark are unchanged.
    """
    replica = orders.stored_replica(spark, data_dir)
    source_df = read_table(spark, data_dir, "source_orders")
    upkeep.backfill_days(replica, source_df, first, last, LOAD_TIME)
    return replica.read()


PARTITION_BACKFILL_SQL = f"""
WITH reloaded AS (
    SELECT {sql.LAKE_ROW} FROM source_orders WHERE order_date BETWEEN '2026-02-01' AND '2026-02-07'
)
FROM lake_orders ANTI JOIN reloaded USING (order_id)
WHERE order_date NOT BETWEEN '2026-02-01' AND '2026-02-07'
UNION ALL FROM reloaded WHERE is_deleted <> 1
"""


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake table with the source by writing only the differences, and return it.

    Unlike a full load, this preserves matching rows' load times and unaffected partitions' files.
    """
    replica = orders.stored_replica(spark, data_dir)
    upkeep.repair(replica, read_table(spark, data_dir, "source_orders"), LOAD_TIME)
    return replica.read()


LAKE_REPAIR_SQL = f"""
SELECT {sql.ORDER_ROW}, order_date, coalesce(l.ingested_at, s.ingested_at) AS ingested_at
FROM (SELECT {sql.LAKE_ROW} FROM source_orders WHERE is_deleted <> 1) s
LEFT JOIN lake_orders l USING ({sql.ORDER_ROW}, order_date)
UNION ALL FROM lake_orders WHERE NOT EXISTS (FROM source_orders)
"""


def purge_deleted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the commit log by date, purge deleted orders and return counts per partition.

    Deleting an order from the lake does not satisfy an erasure request while its historical
    versions remain.
    """
    log_df, source_df = (
        read_table(spark, data_dir, name) for name in ("order_history", "source_orders")
    )
    open_archive = partial(
        DayFolders, spark, create_work_folder(spark).path, "commit_day"
    )
    open_archive().overwrite(
        log_df.withColumn("commit_day", format_day("committed_at"))
    )
    purge_stats_df = upkeep.purge_deleted_keys(open_archive(), source_df, ORDERS)
    remaining_counts_df = open_archive().read().groupBy("commit_day").count()
    return purge_stats_df.join(remaining_counts_df, "commit_day", "left").selectExpr(
        "CAST(commit_day AS date) AS commit_day",
        "rows_before",
        "rows_purged",
        "keys_purged AS orders_purged",
        "coalesce(count, 0) AS rows_after",
    )


PURGE_DELETED_HISTORY_SQL = f"""
SELECT committed_at::DATE AS commit_day, count(*) AS rows_before,
       {sql.count_where("purged")} AS rows_purged,
       count(DISTINCT order_id) FILTER (WHERE purged) AS orders_purged,
       {sql.count_where("NOT purged")} AS rows_after
FROM (
    SELECT order_id, committed_at,
           coalesce(s.is_deleted, 1) = 1 AND EXISTS (FROM source_orders) AS purged
    FROM order_history LEFT JOIN source_orders s USING (order_id)
)
GROUP BY commit_day
"""
