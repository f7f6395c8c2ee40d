"""Predict which changes have a commit lag longer than the overlap and so risk being missed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull

from tidemark.functions.clock import clock_literal
from tidemark.models.classifier import Evaluation, train_and_evaluate, with_features
from tidemark.operators.capture import DEFAULT_OVERLAP
from tidemark.operators.change_log import deduplicate_changes, is_hard_delete, is_late
from tidemark.spec import TableSpec
from tidemark.storage import Folder


def late_commit_features(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build features known before commit from the actor, op, hour and shared-transaction flag."""
    hour = F.hour(spec.watermark_column)
    is_shared_txn = isnotnull("txn_id")
    features = {
        "actor": col("actor"),
        "op": col("op"),
        "shared": is_shared_txn,
        "shared_by_hour": concat_ws("/", is_shared_txn, hour),
    }
    return with_features(changes, features).drop(
        "actor", "op", "txn_id", spec.watermark_column
    )


def train_late_commit_model(
    log: DataFrame,
    spec: TableSpec,
    cutoff: datetime,
    folder: Folder,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> Evaluation:
    """Train a classifier for `late` on changes committed before `cutoff` and score the rest."""

    def build_examples(df: DataFrame) -> DataFrame:
        label = is_late(spec, overlap).alias("late")
        inputs = "actor", "op", "txn_id", spec.watermark_column
        return late_commit_features(
            deduplicate_changes(df.filter(~is_hard_delete()), label, *inputs), spec
        )

    is_train = col("committed_at") < clock_literal(cutoff)
    return train_and_evaluate(
        build_examples(log.filter(is_train)),
        build_examples(log.filter(~is_train)),
        "late",
        folder,
    )
