"""Tests that validate sketches and samples against exact counts, and models on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from tests.oracle import run_sql
from tidemark.lake.key_summary import KeySummary
from tidemark.models.late_commits import train_late_commit_model
from tidemark.models.volume import forecast_volume
from tidemark.plans import audits, estimates, sql
from tidemark.plans.orders import ORDERS, read_table


def parametrize_datasets(job):
    """Parametrize a test to run `job` on the realistic, edge-case and empty datasets."""
    cases = [
        pytest.param(job, data, id=data) for data in ("medium", "awkward", "empty")
    ]
    return pytest.mark.parametrize(("job", "data"), cases)


def as_tuples(table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture
def found(job_pool, job, data) -> list[tuple]:
    """Return the job's output rows as tuples."""
    return as_tuples(job_pool.result(job, data).rows)


@pytest.fixture
def exact(data_dirs, data):
    """Return a function that runs reference SQL against the job's input tables."""
    return lambda query: as_tuples(run_sql(data_dirs[data], query))


def area_under_roc(predictions: list[tuple]) -> float:
    """Compute ROC AUC from rows whose last two fields are the label and score."""
    negative_scores = sorted(score for *_, label, score in predictions if not label)
    return fmean(
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score))
        / 2
        / len(negative_scores)
        for *_, label, score in predictions
        if label
    )


@parametrize_datasets(estimates.late_commit_model)
def test_late_commit_model_meets_auc_threshold(found, exact, data):
    assert sorted(row[:2] for row in found) == exact(
        f"""SELECT change_id, committed_at > updated_at + INTERVAL 10 MINUTE FROM {sql.CHANGES}
        WHERE op <> 'D' AND committed_at >= '2026-03-01' ORDER BY ALL"""
    )
    assert all(0 <= row[-1] <= 1 for row in found)
    if data == "medium":
        assert area_under_roc(found) >= 0.8


@parametrize_datasets(estimates.order_change_model)
def test_order_change_model_meets_auc_threshold(found, exact, data):
    assert sorted(row[:3] for row in found) == exact(
        f"""SELECT order_id, {sql.ORDER_DATE}, order_id IN (
            SELECT order_id FROM order_history
            WHERE committed_at >= '2026-03-24' AND committed_at < '2026-03-31'
        ) FROM {sql.states_at("committed_at < '2026-03-24'")} WHERE {sql.LIVE} ORDER BY ALL"""
    )
    assert all(0 <= row[-1] <= 1 for row in found)
    if data == "medium":
        assert area_under_roc(found) >= 0.85


@parametrize_datasets(estimates.change_volume_forecast)
def test_forecast_outperforms_mean_baseline(found, exact, data):
    start = datetime(2026, 3, 25)
    hour = timedelta(hours=1)
    commit_hours = exact(f"SELECT date_trunc('hour', committed_at) FROM {sql.CHANGES}")
    counts = Counter(time for (time,) in commit_hours)
    forecast_hours = [start + hour * offset for offset in range(168)]
    assert sorted(row[:2] for row in found) == [
        (time, counts[time]) for time in forecast_hours
    ]
    assert all(0 <= predicted < math.inf for *_, predicted in found)
    if data == "medium":
        mean = sum(n for time, n in counts.items() if time < start) / (
            (start - min(counts)) / hour
        )
        mae = fmean(abs(actual - predicted) for _, actual, predicted in found)
        assert mae <= 0.9 * fmean(abs(actual - mean) for _, actual, _ in found)


@parametrize_datasets(estimates.balanced_key_splits)
def test_key_ranges_are_contiguous_and_balanced(found, exact):
    keys = sorted(key for (key,) in exact("SELECT order_id FROM source_orders"))
    ranges = sorted(found)
    assert len(ranges) == (min(8, len(keys) // 1000 + 1) if keys else 0)
    assert all(left[2] == right[1] for left, right in pairwise(ranges))
    assert sum(row_count for *_, row_count in ranges) == len(keys)
    for range_index, low, high, row_count in ranges:
        start_rank = bisect_left(keys, low)
        assert row_count == bisect_left(keys, high) - start_rank
        assert (
            abs(start_rank - range_index * len(keys) / len(ranges))
            <= 0.005 * len(keys) + 1
        )


@parametrize_datasets(estimates.approx_changed_keys)
def test_distinct_orders_per_day_and_week(found, exact):
    keys_by_day = dict(
        exact(
            "SELECT committed_at::DATE, list(order_id) FROM order_history GROUP BY ALL"
        )
    )
    assert sorted(row[0] for row in found) == sorted(keys_by_day)
    for day, day_orders, week_orders in found:
        week_keys = {
            key
            for days_ago in range(7)
            for key in keys_by_day.get(day - timedelta(days_ago), [])
        }
        assert day_orders == pytest.approx(len(set(keys_by_day[day])), rel=0.05)
        assert week_orders == pytest.approx(len(week_keys), rel=0.05)


@parametrize_datasets(estimates.approx_commit_lag)
def test_lag_percentiles_are_within_rank_tolerance(found, exact):
    sorted_lags_sql = (
        f"list_sort(list({sql.millis_between('updated_at', 'committed_at')}))"
    )
    lags = dict(
        exact(
            f"SELECT actor, {sorted_lags_sql} FROM {sql.CHANGES} WHERE op <> 'D' GROUP BY actor"
        )
    )
    assert Counter(row[0] for row in found) == Counter(lags.keys())
    for actor, change_count, *quantiles, max_lag in found:
        assert (change_count, max_lag) == (len(lags[actor]), lags[actor][-1])
        for probability, value in zip((0.5, 0.99, 0.999), quantiles):
            tolerance = 0.0005 * change_count + 1
            min_rank = lags[actor].index(value) + 1
            max_rank = bisect_right(lags[actor], value)
            assert (
                min_rank - tolerance
                <= probability * change_count
                <= max_rank + tolerance
            )


@parametrize_datasets(estimates.approx_hot_customers)
def test_hot_customers_match_exact_counts(found, exact):
    counts = Counter(
        customer for (customer,) in exact("SELECT customer_id FROM order_history")
    )
    total = counts.total()
    heavy_hitters = [
        (key, count, total) for key, count in counts.items() if count >= total / 100
    ]
    assert sorted(found) == sorted(heavy_hitters)


@parametrize_datasets(estimates.approx_stored_key_filter)
def test_stored_key_filter_has_no_false_negatives(found, exact):
    in_lake = "order_id IN (SELECT order_id FROM lake_orders)"
    is_stored = dict(exact(f"SELECT order_id, {in_lake} FROM order_batches"))
    assert sorted(key for key, _ in found) == sorted(is_stored)
    assert all(maybe_stored for key, maybe_stored in found if is_stored[key])
    false_positive_flags = [
        maybe_stored for key, maybe_stored in found if not is_stored[key]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


@parametrize_datasets(estimates.sampled_reconcile)
def test_sampled_drift_rates_are_within_tolerance(found, exact):
    ((population, sample_size, *estimated_rates),) = found
    ((live_count, *true_rates),) = exact(
        f"""SELECT count(*), avg((l.order_id IS NULL)::INT) AS missing,
                   avg((l.order_id IS NOT NULL AND s <> l)::INT) AS different
        FROM source_orders s LEFT JOIN (SELECT {sql.ORDER_ROW} FROM lake_orders) l
        ON s.order_id = l.order_id WHERE s.is_deleted <> 1"""
    )
    assert population == live_count
    assert abs(sample_size - live_count / 10) <= 1.5 * math.sqrt(live_count) + 1
    if not sample_size:
        assert estimated_rates == [None, None]
        return
    for estimate, true_rate in zip(estimated_rates, true_rates):
        assert (
            abs(estimate - true_rate)
            <= 5 * math.sqrt(true_rate * (1 - true_rate) / sample_size)
            + 3 / sample_size
        )


def test_forecast_uses_all_training_weeks_and_reports_error_metrics(spark, data_dirs):
    history_df = read_table(spark, data_dirs["large"], "order_history")
    start = datetime(2026, 3, 25)
    forecast = forecast_volume(history_df, start, 168)
    hourly_rows = sorted(forecast.hours.collect())
    ((mean,),) = as_tuples(
        run_sql(
            data_dirs["large"],
            f"""SELECT count(*) / date_diff('hour', min(committed_at), TIMESTAMP '{start}')
            FROM {sql.CHANGES} WHERE committed_at < '{start}'""",
        )
    )
    assert forecast.error == pytest.approx(
        fmean(abs(actual - predicted) for _, actual, predicted in hourly_rows)
    )
    assert forecast.baseline_error == pytest.approx(
        fmean(abs(actual - mean) for _, actual, _ in hourly_rows)
    )
    assert forecast.error <= 0.6 * forecast.baseline_error

    history_with_gap_df = history_df.filter(
        "committed_at < '2026-01-02' OR committed_at > '2026-01-15'"
    )
    assert (
        sorted(forecast_volume(history_with_gap_df, start, 168).hours.collect())
        != hourly_rows
    )


def test_quality_checks_log_violation_count_per_rule(spark, data_dirs, caplog):
    with caplog.at_level("INFO", audits.log.name):
        violations = audits.lake_quality_checks(spark, data_dirs["medium"]).collect()
    (logged_counts,) = (
        record.args for record in caplog.records if record.name == audits.log.name
    )
    assert len(logged_counts) == 5 and Counter(logged_counts) == Counter(
        row.rule_name for row in violations
    )


def test_key_summary_is_compact_and_persists_across_runs(spark, tmp_path):
    KeySummary(spark, str(tmp_path), ["id"]).rebuild(spark.range(0, 400_000, 2))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * 200_000
    )
    summary = KeySummary(spark, str(tmp_path), ["id"])
    assert (
        summary.probe(spark.range(1, 400_000, 2)).filter("maybe_stored").count() < 2000
    )
    with pytest.raises(TypeError, match="hash by their type"):
        summary.probe(spark.sql("SELECT 2 AS id"))


def test_model_is_saved_with_evaluation_metrics(spark, data_dirs, folder):
    history_df = read_table(spark, data_dirs["awkward"], "order_history")
    result = train_late_commit_model(history_df, ORDERS, datetime(2026, 3, 6), folder)
    assert result.area_under_roc == pytest.approx(
        area_under_roc(result.scored.collect())
    )
    assert (
        folder.read_record("evaluation.json")["area_under_roc"] == result.area_under_roc
    )
    assert PipelineModel.load(folder.child("model").path).uid == result.model.uid
