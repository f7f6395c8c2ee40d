"""Predict which rows will change again soon and which are stable enough to compact."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    struct,
    when,
)

from tidemark.functions.clock import (
    MICROS_PER_HOUR,
    clock_literal,
    format_day,
    micros_between,
)
from tidemark.functions.text import normalise_label
from tidemark.models.classifier import Evaluation, train_and_evaluate, with_features
from tidemark.operators.change_log import COMMIT_ORDER, is_live
from tidemark.spec import TableSpec
from tidemark.storage import Folder


def build_settling_examples(
    log: DataFrame,
    spec: TableSpec,
    stage_col: str,
    cutoff: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Build one labelled example per row that is live at `cutoff`.

    Features use only changes committed before the cutoff. The `changed` label indicates whether the
    row changed within the following `horizon`.
    """
    cutoff_ts = clock_literal(cutoff)
    commit_ts = col("committed_at")
    state = struct(
        is_live(spec).alias("live"), stage_col, "committed_at", spec.partition_from
    )
    live_rows = (
        log.filter(commit_ts < clock_literal(cutoff + horizon))
        .groupBy(*spec.keys)
        .agg(
            max_by(state, when(commit_ts < cutoff_ts, struct(*COMMIT_ORDER))).alias(
                "last"
            ),
            bool_or(commit_ts >= cutoff_ts).alias("changed"),
        )
        .filter("last.live")
        .withColumn(spec.partition, format_day(f"last.{spec.partition_from}"))
    )

    def to_age_bucket(time_col: str) -> Column:
        days = micros_between(time_col, cutoff_ts) / (24 * MICROS_PER_HOUR)
        return floor(log2(greatest(days, lit(0.0)) + 1))

    stage = normalise_label(f"last.{stage_col}")
    recency_bucket = to_age_bucket("last.committed_at")
    features = {
        "stage": stage,
        "quiet": recency_bucket,
        "age": to_age_bucket(f"last.{spec.partition_from}"),
        "quiet_by_stage": concat_ws("/", stage, recency_bucket),
    }
    return with_features(live_rows, features).drop("last")


def train_settling_model(
    log: DataFrame,
    spec: TableSpec,
    stage_col: str,
    cutoff: datetime,
    horizon: timedelta,
    folder: Folder,
) -> Evaluation:
    """Train a model to predict which rows change within `horizon` of `cutoff`, given `stage_col`.

    Training examples use a cutoff one horizon earlier, so their labels are fully observed by
    `cutoff`.
    """
    train_df = build_settling_examples(log, spec, stage_col, cutoff - horizon, horizon)
    holdout_df = build_settling_examples(log, spec, stage_col, cutoff, horizon)
    return train_and_evaluate(train_df, holdout_df, "changed", folder)
