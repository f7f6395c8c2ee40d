"""Jobs that analyze source change activity and how well the sync schedule keeps up with it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import activity, schedule
from tidemark.plans import sql
from tidemark.plans.orders import ORDERS, SOURCE_TABLE, VALUE_COLUMNS, read_table

OVERLAP_CANDIDATES = (0, 1, 5, 10, 30, 60, 180)


def _log_and_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = schedule.committed_runs(
        read_table(spark, data_dir, "sync_runs"), SOURCE_TABLE
    )
    return read_table(spark, data_dir, "order_history"), runs


def daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and deletes that the replica has to apply each day.

    `touches` are no-op updates that change only the version but still incur a merge.
    """
    churn = activity.daily_churn(
        read_table(spark, data_dir, "order_history"), ORDERS, VALUE_COLUMNS
    )
    return churn.withColumnRenamed("changed_keys", "changed_orders")


_CHURN_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE churn = '{name}') AS {name}"
    for name in activity.CHURN_CLASSES
)
DAILY_CHURN_SQL = f"""
WITH compared AS (
    SELECT *, lag(image) OVER ({sql.COMMIT_WINDOW}) AS was
    FROM (SELECT *, struct_pack({", ".join(VALUE_COLUMNS)}) AS image FROM {sql.CHANGES})
), classed AS (
    SELECT *, CASE WHEN op = 'D' THEN 'hard_deletes' WHEN op = 'I' OR was IS NULL THEN 'inserts'
                   WHEN is_deleted = 1 AND was.is_deleted <> 1 THEN 'soft_deletes'
                   WHEN is_deleted <> 1 AND was.is_deleted = 1 THEN 'restores'
                   WHEN image = was THEN 'touches' ELSE 'updates' END AS churn
    FROM compared
)
SELECT committed_at::DATE AS commit_day, {_CHURN_COUNTS}, count(DISTINCT order_id) AS changed_orders
FROM classed GROUP BY commit_day
"""


def partition_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn by partition age, including how often orders move between day partitions.

    A partition is ready for final compaction at the age where `cumulative_share` approaches 1. Any
    `day_moves` mean that merges must look up keys across all partitions.
    """
    churn_by_age = activity.partition_churn_by_age(
        read_table(spark, data_dir, "order_history"), ORDERS
    )
    return churn_by_age.withColumnRenamed("changed_keys", "changed_orders")


PARTITION_HEAT_SQL = f"""
SELECT (committed_at::DATE - created_at::DATE)::INT AS age_days, count(*) AS changes,
       count(DISTINCT order_id) AS changed_orders,
       {sql.count_where("created_at::DATE <> was_on")} AS day_moves,
       sum(count(*)) OVER (ORDER BY age_days) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT *, lag(created_at::DATE) OVER ({sql.COMMIT_WINDOW}) AS was_on FROM {sql.CHANGES})
WHERE op <> 'I' GROUP BY age_days
"""


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with unusually high or low change volume, such as a mass delete or an outage.

    Inserts, updates and deletes are each compared with their median for that hour of the day.
    """
    return activity.volume_anomalies(
        read_table(spark, data_dir, "order_history"), ORDERS
    )


CHANGE_VOLUME_ANOMALIES_SQL = f"""
WITH kinds AS (
    SELECT date_trunc('hour', committed_at) AS hour_start, change_id,
           CASE WHEN NOT {sql.LIVE} THEN 'delete' WHEN op = 'I' THEN 'insert'
                ELSE 'update' END AS kind
    FROM {sql.CHANGES}
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM kinds
), counts AS (
    SELECT hour_start, kind, count(change_id) AS changes
    FROM (SELECT *, unnest(['insert', 'update', 'delete']) AS kind FROM hours)
    LEFT JOIN kinds USING (hour_start, kind) GROUP BY ALL
), centred AS (
    SELECT *, quantile_disc(changes, 0.5) OVER (PARTITION BY kind, hour(hour_start)) AS usual
    FROM counts
)
SELECT *, quantile_disc(abs(changes - usual), 0.5) OVER (PARTITION BY kind, hour(hour_start))
              AS deviation
FROM centred QUALIFY abs(changes - usual) > 6 * greatest(deviation, 1)
"""


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that the next run could not capture: very late commits and hard deletes.

    Unless `superseded` by a later change, they leave the lake out of sync with the source.
    """
    return schedule.missed_changes(*_log_and_runs(spark, data_dir), ORDERS)


_AFTER_A_RUN = f"""(
    SELECT c.*, run_id, watermark FROM {sql.CHANGES} c
    ASOF JOIN {sql.newest(sql.RUNS, "run_id", keys="started_at")} r ON committed_at > started_at
)"""
MISSED_CHANGES_SQL = f"""
SELECT change_id, order_id, if(op = 'D', 'hard_delete', 'below_window') AS cause, updated_at,
       committed_at, run_id AS previous_run_id, watermark - INTERVAL 10 MINUTE AS lower_bound,
       change_id NOT IN (SELECT change_id FROM {sql.states_at("true")}) AS superseded
FROM {_AFTER_A_RUN} WHERE op = 'D' OR updated_at <= lower_bound
"""


def overlap_tuning(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = OVERLAP_CANDIDATES
) -> DataFrame:
    """Count the missed late commits and reread changes for each candidate overlap, in minutes.

    A longer overlap misses fewer changes but rereads more. Both are measured on the run history.
    """
    return schedule.overlap_costs(*_log_and_runs(spark, data_dir), ORDERS, candidates)


OVERLAP_TUNING_SQL = " UNION ALL ".join(f"""
    SELECT {minutes} AS overlap_minutes,
           (SELECT count(*) FROM {_AFTER_A_RUN}
            WHERE op <> 'D' AND updated_at <= watermark - INTERVAL {minutes} MINUTE) AS missed,
           {sql.count_where("op <> 'D' AND committed_at <= started_at")} AS reread
    FROM {sql.CHANGES} c JOIN {sql.RUNS}
    ON c.updated_at > watermark - INTERVAL {minutes} MINUTE AND c.updated_at <= watermark
    """ for minutes in OVERLAP_CANDIDATES)


def replication_lag(
    spark: SparkSession, data_dir: str, target: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Report daily replication lag and the number of changes whose lag exceeded `target`.

    Lag is the time from a change's commit to the next successful run's. Percentiles are exact.
    """
    return schedule.replication_lag(*_log_and_runs(spark, data_dir), target)


REPLICATION_LAG_SQL = f"""
WITH runs AS (
    SELECT started_at, arg_min(finished_at, run_id) AS finished_at
    FROM (SELECT *, {sql.try_parse_timestamp("updated_at")} AS finished_at FROM {sql.RUNS})
    WHERE finished_at IS NOT NULL GROUP BY started_at
), waits AS (
    SELECT committed_at::DATE AS commit_day, {sql.millis_between("committed_at", "finished_at")} AS wait
    FROM {sql.CHANGES} ASOF LEFT JOIN runs ON committed_at <= started_at
)
SELECT commit_day, count(*) AS changes, count(*) - count(wait) AS unserved,
       {sql.count_where("wait > 7200000")} AS breaches,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS p50_ms,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 95 + 99) // 100] AS p95_ms,
       max(wait) AS max_ms
FROM waits GROUP BY commit_day
"""
