"""Forecast hourly change volume."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    least,
    lit,
    percentile,
    sequence,
)

from tidemark.functions.clock import clock_literal, to_epoch_hour, from_epoch_hour
from tidemark.operators.change_log import deduplicate_changes
from tidemark.storage import materialize

log = logging.getLogger(__name__)

# Weighted medians need integer weights. This is the weight before decay; the minimum weight is 1.
_FULL_WEIGHT = 1_000_000


@dataclass(frozen=True)
class Forecast:
    """Actual and predicted changes per hour, with the forecast and baseline mean absolute errors.

    `baseline_error` is the error from always predicting the mean of the training hours.
    """

    hours: DataFrame
    error: float
    baseline_error: float


def forecast_volume(
    changes: DataFrame,
    start: datetime,
    hours: int,
    season_half_life: float = 28,
    level_half_life: float = 7,
) -> Forecast:
    """Forecast `hours` hours from the hour-aligned `start`, using all changes committed before it.

    Each hourly forecast is the daily volume times a weekday factor times that hour's typical share
    of a day. All three are medians, so outliers such as outages or bulk updates do not skew the
    forecast. All past days are used, with exponentially decaying weights. The half-life is
    `level_half_life` days for the volume and `season_half_life` days for the two seasonal factors.
    """

    def weighted_median(column: str, half_life: float = season_half_life) -> Column:
        weight = floor(F.pow(2.0, col("day") / half_life) * _FULL_WEIGHT) + 1
        return percentile(column, 0.5, weight)

    origin = to_epoch_hour(clock_literal(start))
    counts = _count_changes_per_hour(
        changes.withColumn("hour", to_epoch_hour("committed_at") - origin), hours
    )
    train_df = counts.filter("hour < 0")
    holdout_df = counts.filter("hour >= 0")
    daily_rates = train_df.groupBy("day", "weekday").agg(avg("changes").alias("rate"))
    season_rate, level_rate = daily_rates.agg(
        weighted_median("rate"), weighted_median("rate", level_half_life)
    ).first()

    hourly_medians = train_df.groupBy("hour_of_day").agg(
        weighted_median("changes").alias("usual")
    )
    weekday_rates = daily_rates.groupBy("weekday").agg(
        weighted_median("rate").alias("weekday_rate")
    )
    factor = lit(1.0)
    if season_rate:
        factor = coalesce("weekday_rate", lit(season_rate)) * (
            level_rate / season_rate**2
        )
    predictions = materialize(
        holdout_df.join(hourly_medians, "hour_of_day", "left")
        .join(weekday_rates, "weekday", "left")
        .select(
            from_epoch_hour(origin + col("hour")).alias("hour_start"),
            col("changes").alias("actual_changes"),
            (coalesce("usual", lit(0.0)) * factor).alias("predicted_changes"),
        )
    )

    baseline = train_df.agg(avg("changes")).first()[0] or 0.0
    actual = col("actual_changes")
    mae_exprs = (
        avg(F.abs(actual - pred)) for pred in (col("predicted_changes"), baseline)
    )
    forecast = Forecast(predictions, *predictions.agg(*mae_exprs).first())
    log.info(
        "Mean absolute error %.2f; of the mean %.2f",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast


def _count_changes_per_hour(changes: DataFrame, hours: int) -> DataFrame:
    """Count changes per hour from the first logged to the last forecast hour, zero-filling gaps."""
    hour_range = sequence(least(F.min("hour"), lit(0)), lit(hours - 1))
    zero_counts = changes.agg(hour_range.alias("span")).selectExpr("explode(span)", "0")
    return materialize(
        deduplicate_changes(changes.filter(col("hour") < hours), "hour")
        .selectExpr("hour", "1 AS changes")
        .union(zero_counts)
        .groupBy("hour")
        .agg(F.sum("changes").alias("changes"))
        .selectExpr(
            "*",
            "pmod(hour, 24) AS hour_of_day",
            "floor(hour / 24) AS day",
            "pmod(floor(hour / 24), 7) AS weekday",
        )
    )
