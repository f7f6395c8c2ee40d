"""Reconciliation and data quality jobs that locate and diagnose errors in the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tidemark.functions.clock import clock_literal
from tidemark.operators import key_ranges, quality, reconcile
from tidemark.operators.keyed import latest_per_key
from tidemark.plans import orders, sql
from tidemark.plans.orders import ORDER_COLUMNS, ORDERS, PARCELS, read_table
from tidemark.sync.run import Outcome

log = logging.getLogger(__name__)


def _source_and_lake(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "source_orders"), read_table(
        spark, data_dir, "lake_orders"
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lake's row count with the source's at the watermark, as a post-run check.

    This is cheap but does not detect incorrect values. A mismatch is reported rather than raised.
    """
    upper_bound = orders.stored_watermark(spark, data_dir)
    counts = reconcile.compare_counts(
        *_source_and_lake(spark, data_dir), ORDERS, upper_bound
    )
    counts_match = expr("source_rows = lake_rows")
    exit_code = when(counts_match, Outcome.OK.exit_code).otherwise(
        Outcome.MISMATCH.exit_code
    )
    return counts.select(
        clock_literal(upper_bound).alias("upper_bound"),
        *counts.columns,
        when(counts_match, "OK").otherwise("MISMATCH").alias("validation"),
        exit_code.alias("exit_code"),
    )


RECONCILE_COUNTS_SQL = f"""
SELECT *, if(source_rows = lake_rows, 'OK', 'MISMATCH') AS validation,
       if(source_rows = lake_rows, 0, 3) AS exit_code
FROM (
    SELECT {sql.WATERMARK} AS upper_bound, count(*) AS source_rows,
           (SELECT count(*) FROM lake_orders) AS lake_rows
    FROM source_orders WHERE is_deleted = 0 AND updated_at <= {sql.WATERMARK}
)
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order that differs between source and lake, and whether the next run will read it.

    The `issue` is `missing`, `behind`, `ahead`, `different`, `soft_deleted` or `hard_deleted`.
    Mismatches outside the next extraction window persist until they are repaired.
    """
    watermark = orders.stored_watermark(spark, data_dir)
    return reconcile.compare_rows(*_source_and_lake(spark, data_dir), ORDERS, watermark)


_CHANGED = ", ".join(
    f"CASE WHEN s.{name} <> l.{name} THEN '{name}' END" for name in ORDER_COLUMNS
)
RECONCILE_ROWS_SQL = f"""
SELECT order_id,
       CASE WHEN s.order_id IS NULL THEN 'hard_deleted'
            WHEN s.is_deleted = 1 AND l.order_id IS NOT NULL THEN 'soft_deleted'
            WHEN s.is_deleted <> 1 AND l.order_id IS NULL THEN 'missing'
            WHEN l.updated_at < s.updated_at THEN 'behind'
            WHEN l.updated_at > s.updated_at THEN 'ahead'
            WHEN concat_ws(',', {_CHANGED}) <> '' THEN 'different' END AS issue,
       CASE WHEN s.order_id = l.order_id THEN concat_ws(',', {_CHANGED}) END AS changed_columns,
       coalesce(s.updated_at > {sql.WATERMARK} - INTERVAL 10 MINUTE, false) AS in_next_window
FROM source_orders s FULL JOIN lake_orders l USING (order_id) WHERE issue IS NOT NULL
"""


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and lake partitions by count, amount and content to find the days to reload.

    Only per-day aggregates are shuffled, so this is much cheaper than a row-level comparison.
    """
    return reconcile.compare_partitions(
        *_source_and_lake(spark, data_dir), ORDERS, "amount"
    )


_BOTH_SIDES = f"""(
    SELECT {sql.ORDER_ROW}, {sql.ORDER_DATE} AS order_date, true AS in_source
    FROM source_orders WHERE is_deleted <> 1
    UNION ALL SELECT {sql.ORDER_ROW}, order_date, false FROM lake_orders
)"""
_SIDE_COUNTS = f"""
    {sql.count_where("in_source")} AS source_rows, {sql.count_where("NOT in_source")} AS lake_rows
"""
RECONCILE_PARTITIONS_SQL = f"""
SELECT order_date, {_SIDE_COUNTS},
       {sql.total("if(in_source, amount, 0)")} AS source_amount,
       {sql.total("if(in_source, 0, amount)")} AS lake_amount,
       CASE WHEN source_rows <> lake_rows THEN 'count_differs'
            WHEN source_amount <> lake_amount THEN 'amount_differs'
            WHEN min(twins) = 1 THEN 'content_differs' ELSE 'equal' END AS verdict
FROM (
    SELECT *, count(*) OVER (PARTITION BY {sql.ORDER_ROW}, order_date) AS twins FROM {_BOTH_SIDES}
)
GROUP BY order_date
"""


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched key ranges, from coarse ranges down to ones small enough to re-extract.

    Each level is 16 times narrower than the previous one. The source can query these ranges by key.
    """
    return reconcile.compare_key_ranges(*_source_and_lake(spark, data_dir), ORDERS)


RECONCILE_KEY_RANGES_SQL = f"""
SELECT range_width, order_id & -range_width AS range_start, {_SIDE_COUNTS}
FROM (
    SELECT *, unnest([1048576, 65536, 4096, 256, 16])::BIGINT AS range_width
    FROM (SELECT *, count(*) OVER (PARTITION BY {sql.ORDER_ROW}) AS twins FROM {_BOTH_SIDES})
)
GROUP BY range_width, range_start HAVING min(twins) = 1
"""


def time_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that shifted wall-clock timestamps by a time zone offset.

    A creation time that is off by a multiple of 15 minutes, up to 14 hours, suggests a
    misconfigured time zone rather than an update.
    """
    shifts = reconcile.detect_timezone_shifts(
        *_source_and_lake(spark, data_dir), ORDERS
    )
    return shifts.withColumnRenamed("shifted_rows", "shifted_orders")


TIME_SHIFT_AUDIT_SQL = f"""
SELECT (shift // 60000000)::INT AS shift_minutes,
       make_timestamp(epoch_us(ingested_at))::DATE AS load_day, count(*) AS shifted_orders,
       {sql.count_where("version_shift = shift")} AS version_shifted,
       {sql.count_where(f"order_date <> {sql.ORDER_DATE}")} AS wrong_day,
       min(ingested_at) AS first_load, max(ingested_at) AS last_load
FROM (
    SELECT s.created_at, order_date, ingested_at,
           epoch_us(l.created_at) - epoch_us(s.created_at) AS shift,
           epoch_us(l.updated_at) - epoch_us(s.updated_at) AS version_shift
    FROM lake_orders l JOIN source_orders s USING (order_id)
)
WHERE shift <> 0 AND shift % 900000000 = 0 AND abs(shift) <= 50400000000 GROUP BY ALL
"""


def lake_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lake order and violated data quality rule, without reading the source.

    A row must not be flagged as deleted, stored in the wrong partition, updated before its creation
    or after the watermark, or loaded before its update. Violation counts are logged per rule.
    """
    lake = read_table(spark, data_dir, "lake_orders")
    watermark = orders.stored_watermark(spark, data_dir)
    rules = quality.replica_rules(ORDERS, watermark, orders.SOURCE_UTC_OFFSET)
    log.info("Rows that break each rule: %s", quality.violation_counts(lake, rules))
    violations = quality.find_violations(lake, rules, keep=["order_id", "order_date"])
    return violations.select("order_id", "rule_name", "order_date")


_RULES = {
    "flag_set": "is_deleted <> 0",
    "wrong_day": f"order_date <> {sql.ORDER_DATE}",
    "version_before_creation": "updated_at < created_at",
    "beyond_watermark": f"updated_at > {sql.WATERMARK}",
    "loaded_before_change": "epoch_us(ingested_at) < epoch_us(updated_at - INTERVAL 330 MINUTE)",
}
LAKE_QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT order_id, '{name}' AS rule_name, order_date FROM lake_orders WHERE {predicate}"
    for name, predicate in _RULES.items()
)


def orphan_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live parcels whose order is missing from the lake, along with the cause.

    Tables are synced independently, so referential integrity is not guaranteed. Only the cause
    `not_loaded` indicates a replication problem.
    """
    source, lake = _source_and_lake(spark, data_dir)
    parcel_changes = read_table(spark, data_dir, "parcel_changes")
    live_parcels = latest_per_key(
        parcel_changes, PARCELS.keys, PARCELS.ordering
    ).filter(~PARCELS.is_deleted())
    projected = live_parcels.select(*PARCELS.keys, "revision_id", "stage")
    return quality.find_orphans(projected, lake, source, ORDERS)


ORPHAN_PARCELS_SQL = f"""
SELECT order_id, parcel_no, revision_id, stage,
       CASE WHEN is_deleted IS NULL THEN 'not_in_source' WHEN is_deleted = 1 THEN 'soft_deleted'
            ELSE 'not_loaded' END AS cause
FROM {sql.newest("parcel_changes", "revised_at", "revision_id", keys="order_id, parcel_no")}
ANTI JOIN lake_orders USING (order_id) LEFT JOIN source_orders USING (order_id)
WHERE voided IS NOT TRUE
"""


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the lake's order IDs and count the deleted and live source orders in each.

    Most gaps are deleted or unused IDs. A gap with live source orders means rows were not loaded.
    """
    source, lake = _source_and_lake(spark, data_dir)
    return key_ranges.key_gaps(lake, source, ORDERS)


KEY_GAPS_SQL = f"""
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS gap_size,
       {sql.count_where("is_deleted = 1")} AS deleted_in_source,
       {sql.count_where("is_deleted <> 1")} AS live_in_source
FROM (
    SELECT order_id + 1 AS gap_start, lead(order_id) OVER (ORDER BY order_id) - 1 AS gap_end
    FROM lake_orders QUALIFY gap_end >= gap_start
)
LEFT JOIN source_orders ON order_id BETWEEN gap_start AND gap_end GROUP BY ALL
"""


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw text export before parsing.

    Nulls, blanks, lengths and the most frequent value show which rules a migration will need.
    """
    return quality.profile_text(
        read_table(spark, data_dir, "order_export"), ORDER_COLUMNS
    )


EXPORT_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
           {sql.count_where("trim(value, ' ') = ''")} AS blank_count,
           count(DISTINCT value) AS distinct_count,
           min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
           first(value ORDER BY alike DESC, value) AS top_value, nullif(max(alike), 0) AS top_count
    FROM (
        SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS alike FROM order_export
    )
    """ for name in ORDER_COLUMNS)
