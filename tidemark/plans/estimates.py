"""Jobs that use sketches, sampling and models to compute approximate results cheaply."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.lake.key_summary import KeySummary
from tidemark.models.late_commits import train_late_commit_model
from tidemark.models.settling import train_settling_model
from tidemark.models.volume import forecast_volume
from tidemark.operators import activity, key_ranges, reconcile
from tidemark.plans.orders import ORDERS, read_table
from tidemark.storage import create_work_folder


def balanced_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a sparse key space into ranges with nearly equal row counts for parallel reads.

    The split points are approximate; the row counts are exact.
    """
    return key_ranges.balanced_ranges(
        read_table(spark, data_dir, "source_orders"), "order_id"
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed orders per day and trailing week, to compare daily and weekly loads."""
    daily_estimates = activity.changed_key_estimates(
        read_table(spark, data_dir, "order_history"), "order_id"
    )
    return daily_estimates.withColumnsRenamed(
        {"day_keys": "day_orders", "period_keys": "week_orders"}
    )


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit lag percentiles per writer service, to show which need a longer overlap."""
    quantiles = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}
    change_log = read_table(spark, data_dir, "order_history")
    return activity.commit_lag_estimates(change_log, ORDERS, quantiles)


def approx_hot_customers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customers that dominate the change log and would skew partitioning by customer."""
    hot_customers = activity.heavy_hitters(
        read_table(spark, data_dir, "order_history"), "customer_id", share
    )
    return hot_customers.withColumnRenamed("row_count", "estimated_rows")


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a summary of the lake's keys and probe it for landed orders that are definitely new.

    New orders can skip the merge lookup. `maybe_stored` has no false negatives.
    """
    summary = KeySummary(spark, create_work_folder(spark).path, ORDERS.keys)
    summary.rebuild(read_table(spark, data_dir, "lake_orders"))
    return summary.probe(
        read_table(spark, data_dir, "order_batches").select("order_id").distinct()
    )


def sampled_reconcile(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of orders missing or incorrect in the lake from a deterministic sample.

    This is a cheap way to decide whether a full reconciliation is worth running.
    """
    source, lake = (
        read_table(spark, data_dir, name) for name in ("source_orders", "lake_orders")
    )
    return reconcile.compare_sample(source, lake, ORDERS, share, seed)


def late_commit_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Train a model to predict commit lag beyond the overlap, and score changes after the cutoff.

    The model uses only features available before the commit. It is saved with its area under the
    ROC curve.
    """
    change_log = read_table(spark, data_dir, "order_history")
    scored = train_late_commit_model(
        change_log, ORDERS, cutoff, create_work_folder(spark)
    ).scored
    return scored.selectExpr("change_id", "late", "probability AS late_probability")


def order_change_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 24),
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Predict which orders that are live at the cutoff will change again within the horizon.

    Partitions whose orders have stopped changing are candidates for compaction. Only changes from
    before the cutoff are used.
    """
    change_log = read_table(spark, data_dir, "order_history")
    scored = train_settling_model(
        change_log, ORDERS, "status", cutoff, horizon, create_work_folder(spark)
    ).scored
    return scored.selectExpr(
        "order_id", "order_date", "changed", "probability AS change_probability"
    )


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 25),
    hours: int = 168,
) -> DataFrame:
    """Forecast the source's hourly change volume for the coming week, alongside the actuals.

    Use this to size upcoming runs. The forecast error is logged with that of a mean baseline.
    """
    return forecast_volume(
        read_table(spark, data_dir, "order_history"), start, hours
    ).hours
