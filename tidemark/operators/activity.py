"""Change volume and commit lag metrics computed from a source's change log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    hll_sketch_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tidemark.functions.clock import (
    to_calendar_date,
    to_epoch_hour,
    from_epoch_hour,
    millis_between,
)
from tidemark.operators.change_log import (
    deduplicate_changes,
    is_hard_delete,
    is_live,
    with_previous,
)
from tidemark.spec import TableSpec

CHURN_CLASSES = (
    "inserts",
    "updates",
    "touches",
    "soft_deletes",
    "restores",
    "hard_deletes",
)
CHANGE_KINDS = ("insert", "update", "delete")

# 2^15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 20_000


def daily_churn(
    log: DataFrame, spec: TableSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Count changes in each of the `CHURN_CLASSES`, and distinct `changed_keys`, per `commit_day`.

    `touches` counts updates that leave all `tracked_cols` unchanged.
    """
    row_images = log.withColumns(
        {"deleted": spec.is_deleted(), "image": struct(*tracked_cols)}
    )
    churn_class = (
        when(is_hard_delete(), "hard_deletes")
        .when(F.expr("op = 'I' OR before IS NULL"), "inserts")
        .when(F.expr("deleted AND NOT before.deleted"), "soft_deletes")
        .when(F.expr("before.deleted AND NOT deleted"), "restores")
        .when(F.expr("image = before.image"), "touches")
        .otherwise("updates")
    )
    return (
        with_previous(row_images, spec, ["deleted", "image"], ["op"])
        .select(
            *spec.keys,
            to_calendar_date("committed_at").alias("commit_day"),
            churn_class.alias("churn"),
        )
        .groupBy("commit_day")
        .agg(
            *(count_if(col("churn") == name).alias(name) for name in CHURN_CLASSES),
            count_distinct(*spec.keys).alias("changed_keys"),
        )
    )


def partition_churn_by_age(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Count non-insert changes and cross-partition moves by partition age in days."""
    dated_log = log.withColumn("day", to_calendar_date(spec.partition_from))
    counts = (
        with_previous(dated_log, spec, ["day"], ["op"])
        .filter("op <> 'I'")
        .groupBy(datediff(to_calendar_date("committed_at"), "day").alias("age_days"))
        .agg(
            count("*").alias("changes"),
            count_distinct(*spec.keys).alias("changed_keys"),
            F.expr("count_if(day <> before.day) AS day_moves"),
        )
    )
    # These unpartitioned windows hold only one row per age in days, regardless of log size.
    running_total = F.sum("changes").over(Window.orderBy("age_days"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("changes").over(Window.partitionBy())
    )


def volume_anomalies(log: DataFrame, spec: TableSpec, tolerance: int = 6) -> DataFrame:
    """Find hours with an anomalous change count, per change kind.

    A count is anomalous if it is more than `tolerance` median absolute deviations from the median
    for that hour of the day (`usual`). Hours without changes count as 0.
    """
    kind = (
        when(~is_live(spec), "delete")
        .when(F.expr("op = 'I'"), "insert")
        .otherwise("update")
    )
    changes = deduplicate_changes(
        log, to_epoch_hour("committed_at").alias("hour"), kind.alias("kind")
    )
    first_hour, last_hour = (
        to_epoch_hour(agg_fn("committed_at")) for agg_fn in (F.min, F.max)
    )
    zero_counts = (
        log.agg(sequence(first_hour, last_hour).alias("hours"))
        .select(explode("hours").alias("hour"))
        .select("hour", explode(lit(list(CHANGE_KINDS))), lit(0))
    )
    counts = (
        changes.selectExpr("hour", "kind", "1 AS changes")
        .union(zero_counts)
        .groupBy("hour", "kind")
        .agg(F.sum("changes").alias("changes"))
    )

    def median(expr: str):
        # Each window partition holds one row per calendar day.
        window_spec = "PARTITION BY kind, pmod(hour, 24)"
        median_sql = (
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {expr}) OVER ({window_spec})"
        )
        return F.expr(median_sql).cast("bigint")

    return (
        counts.withColumn("usual", median("changes"))
        .withColumn("deviation", median("abs(changes - usual)"))
        .filter(f"abs(changes - usual) > {tolerance} * greatest(deviation, 1)")
        .select(
            from_epoch_hour("hour").alias("hour_start"),
            "kind",
            "changes",
            "usual",
            "deviation",
        )
    )


def changed_key_estimates(
    log: DataFrame, key_col: str, window_days: int = 7
) -> DataFrame:
    """Estimate distinct changed keys per `commit_day` and over the `window_days` ending on it.

    The log is read once into one HyperLogLog sketch per day, and the sketches are merged.
    """
    sketches = log.groupBy(to_calendar_date("committed_at").alias("day")).agg(
        hll_sketch_agg(key_col, _SKETCH_BITS).alias("sketch")
    )
    return (
        sketches.withColumn("later", explode(lit(list(range(window_days)))))
        .groupBy(date_add("day", col("later")).alias("commit_day"))
        .agg(
            F.expr("max(IF(later = 0, hll_sketch_estimate(sketch), NULL)) AS day_keys"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS period_keys"),
        )
        .filter("day_keys IS NOT NULL")
    )


def commit_lag_estimates(
    log: DataFrame, spec: TableSpec, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of the lag from row timestamp to commit, in milliseconds, per `actor`."""
    lag = millis_between(spec.watermark_column, "committed_at").alias("lag")
    lags_by_actor = deduplicate_changes(
        log.filter(~is_hard_delete()), "actor", lag
    ).groupBy("actor")
    return lags_by_actor.agg(
        count("*").alias("changes"),
        percentile_approx("lag", list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            "found"
        ),
        F.max("lag").alias("max_ms"),
    ).select(
        "actor",
        "changes",
        *(get("found", index).alias(name) for index, name in enumerate(quantiles)),
        "max_ms",
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values found in at least `min_share` of rows, with `row_count` and `total_rows`.

    The first pass keeps a fixed number of candidates per task and has no false negatives. The
    second counts only those candidates, so the long tail of rare values is never shuffled.
    """
    candidates = df.stat.freqItems([column], min_share / 2).first()[0]
    candidate = when(col(column).isin(candidates), col(column)).alias(column)
    counts = df.groupBy(candidate).agg(count("*").alias("row_count"))
    return counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    ).filter(isnotnull(column) & (col("row_count") / col("total_rows") >= min_share))
