"""Sync run history analysis: resume points, missed changes, overlap costs and replication lag.

`runs` is a run ledger with `run_id`, `source_table`, `started_at`, `rows_last_run`, and the string
columns `last_watermark` and `updated_at`. A run whose watermark is not a valid timestamp is
treated as failed.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tidemark.functions.clock import (
    to_calendar_date,
    to_epoch_hour,
    interval,
    millis_between,
)
from tidemark.functions.numbers import sum_or_zero
from tidemark.functions.text import parse_time
from tidemark.operators.capture import DEFAULT_OVERLAP
from tidemark.operators.change_log import (
    COMMIT_ORDER,
    deduplicate_changes,
    is_hard_delete,
)
from tidemark.operators.keyed import broadcast_if_small
from tidemark.operators.quantiles import exact_percentiles
from tidemark.operators.sequences import Sequences, following, previous
from tidemark.spec import TableSpec
from tidemark.storage import materialize


def _with_watermark(runs: DataFrame) -> DataFrame:
    return runs.withColumn("watermark", parse_time(col("last_watermark")))


def committed_runs(runs: DataFrame, table: str) -> DataFrame:
    """Return a table's successful runs, with `watermark` parsed as a timestamp."""
    table_runs = runs.filter(col("source_table") == table)
    return _with_watermark(table_runs).filter("watermark IS NOT NULL")


def last_watermark(runs: DataFrame, table: str) -> datetime | None:
    """Return the watermark of a table's latest successful run."""
    return committed_runs(runs, table).agg(max_by("watermark", "run_id")).first()[0]


def resume_points(runs: DataFrame, overlap: timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """Return each table's resume point and its number of watermark regressions (`moved_back`)."""
    runs = _with_watermark(runs).withColumn("committed", isnotnull("watermark"))
    sequences = Sequences(runs, ["source_table", "committed"], ["run_id"])
    committed_run_id = when(col("committed"), col("run_id"))
    table_stats = (
        sequences.scan(runs, before=previous("watermark"))
        .groupBy("source_table")
        .agg(
            expr("count_if(committed) AS committed_runs"),
            expr("count_if(NOT committed) AS failed_runs"),
            F.max(committed_run_id).alias("last_run_id"),
            max_by("watermark", committed_run_id).alias("watermark"),
            max_by("rows_last_run", committed_run_id).alias("rows_last_run"),
            expr("count_if(watermark < before.watermark) AS moved_back"),
        )
    )
    return table_stats.select(
        *table_stats.columns[:-1],
        (col("watermark") - interval(overlap)).alias("lower_bound"),
        expr("IF(watermark IS NULL, 'full', 'incremental') AS next_mode"),
        "moved_back",
    )


def with_adjacent_runs(
    changes: DataFrame, runs: DataFrame, *run_cols: Column | str
) -> DataFrame:
    """Add `run_cols` from the runs before and after each change, as structs (null if no such run).

    `last_run` is the latest run started before `committed_at`, and `next_run` is the one after it.
    Each interval between run starts is exploded into the hourly buckets it overlaps. This turns
    the range join into an equi-join with a lookup table whose size is independent of `changes`.
    """
    start_hour = to_epoch_hour("started_at")
    first_hour, last_hour, run_count = runs.agg(
        F.min(start_hour), F.max(start_hour), F.count("*")
    ).first()
    run_starts = runs.select(
        "started_at", "run_id", struct("started_at", *run_cols).alias("run")
    )
    adjacent_runs = Sequences(run_starts, [], ["started_at", "run_id"]).scan(
        run_starts, before=previous("run_id"), after=following("run")
    )
    run_intervals = adjacent_runs.selectExpr(
        "stack(2, run, after.run, NULL, IF(before IS NULL, run, NULL)) AS (last_run, next_run)"
    ).filter("last_run IS NOT NULL OR next_run IS NOT NULL")
    start = col("last_run.started_at")
    end = col("next_run.started_at")
    hour_buckets = sequence(
        to_epoch_hour(least(start, end)), to_epoch_hour(greatest(start, end))
    )
    commit_bucket = least(
        greatest(to_epoch_hour("committed_at"), lit(first_hour)), lit(last_hour)
    )
    committed_at = col("committed_at")
    in_interval = (start.isNull() | (start < committed_at)) & (
        end.isNull() | (committed_at <= end)
    )
    run_lookup = broadcast_if_small(
        run_intervals.withColumn("_hour", explode(hour_buckets)),
        run_count and run_count + 1 + last_hour - first_hour,
    )
    return changes.join(
        run_lookup, (commit_bucket == col("_hour")) & in_interval, "left"
    ).drop("_hour")


def missed_changes(
    change_log: DataFrame,
    runs: DataFrame,
    spec: TableSpec,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Return the changes that the next run could not capture, given the table's `committed_runs`.

    The `cause` is a hard delete or a timestamp below that run's extraction window. `superseded`
    indicates whether a later change to the same key may have corrected the miss.
    """
    change_ts = col(spec.watermark_column)
    lower_bound = col("last_run.watermark") - interval(overlap)
    cause = when(is_hard_delete(), "hard_delete").when(
        change_ts <= lower_bound, "below_window"
    )
    missed = deduplicate_changes(
        with_adjacent_runs(change_log, runs, "run_id", "watermark").filter(
            "last_run IS NOT NULL"
        ),
        *spec.keys,
        cause.alias("cause"),
        change_ts,
        "committed_at",
        col("last_run.run_id").alias("previous_run_id"),
        lower_bound.alias("lower_bound"),
    ).filter("cause IS NOT NULL")
    # Join on the change ID rather than the key, so that a hot key does not skew the join.
    latest_changes = change_log.groupBy(*spec.keys).agg(
        max_by("change_id", struct(*COMMIT_ORDER)).alias("last_change")
    )
    is_latest = expr("change_id = last_change")
    return missed.join(latest_changes.select("last_change"), is_latest, "left").select(
        *missed.columns, isnull("last_change").alias("superseded")
    )


def overlap_costs(
    change_log: DataFrame, runs: DataFrame, spec: TableSpec, candidates: Sequence[int]
) -> DataFrame:
    """Count the changes that each candidate `overlap_minutes` would have `missed` and `reread`."""
    change_ts = col(spec.watermark_column).alias("stamp")
    changes = deduplicate_changes(
        change_log.filter(~is_hard_delete()), change_ts, "committed_at"
    )
    overlaps = {minutes: interval(timedelta(minutes=minutes)) for minutes in candidates}

    min_lower_bound = col("watermark") - overlaps[max(candidates)]
    overlap_buckets = runs.select(
        "started_at",
        "watermark",
        explode(
            sequence(to_epoch_hour(min_lower_bound), to_epoch_hour("watermark"))
        ).alias("hour"),
    )
    visible_to_run = expr("committed_at <= started_at AND stamp <= watermark")
    reread_candidates = changes.join(
        overlap_buckets,
        (to_epoch_hour("stamp") == col("hour")) & visible_to_run,
        "left",
    )
    changes_with_runs = with_adjacent_runs(changes, runs, "watermark")
    # `depth` is how far a change's timestamp is below the watermark of a run that either already
    # read the change or started before it was committed.
    depths = reread_candidates.selectExpr(
        "true AS was_read", "watermark - stamp AS depth"
    ).union(changes_with_runs.selectExpr("false", "last_run.watermark - stamp"))
    was_read = col("was_read")
    depth = col("depth")
    costs = (
        struct(
            lit(minutes).alias("overlap_minutes"),
            count_if(~was_read & (depth >= overlap)).alias("missed"),
            count_if(was_read & (depth < overlap)).alias("reread"),
        )
        for minutes, overlap in overlaps.items()
    )
    return depths.agg(array(*costs).alias("costs")).select(inline("costs"))


def replication_lag(
    change_log: DataFrame, runs: DataFrame, target: timedelta
) -> DataFrame:
    """Summarize, per `commit_day`, the lag from source commit to the next successful run's commit."""
    finished_runs = runs.withColumn("finished_at", parse_time(col("updated_at")))
    changes_with_runs = with_adjacent_runs(
        deduplicate_changes(change_log, "committed_at"),
        finished_runs.filter("finished_at IS NOT NULL"),
        "finished_at",
    )
    lag_histogram = materialize(
        changes_with_runs.groupBy(
            to_calendar_date("committed_at").alias("commit_day"),
            millis_between("committed_at", "next_run.finished_at").alias("wait"),
        ).count()
    )
    lag_ms, count = col("wait"), col("count")
    daily_stats = lag_histogram.groupBy("commit_day").agg(
        F.sum(count).alias("changes"),
        sum_or_zero(when(lag_ms.isNull(), count)).alias("unserved"),
        sum_or_zero(when(lag_ms > target // timedelta(milliseconds=1), count)).alias(
            "breaches"
        ),
        F.max(lag_ms).alias("max_ms"),
    )
    percentiles = exact_percentiles(
        lag_histogram, ["commit_day"], "wait", {"p50_ms": 50, "p95_ms": 95}
    )
    return daily_stats.join(percentiles, "commit_day", "left").select(
        "commit_day", "changes", "unserved", "breaches", "p50_ms", "p95_ms", "max_ms"
    )
