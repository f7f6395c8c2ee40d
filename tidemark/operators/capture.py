"""Watermark-based change capture: select the source rows that each run reads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tidemark.functions.clock import clock_literal
from tidemark.spec import TableSpec

DEFAULT_OVERLAP = timedelta(minutes=10)


@dataclass(frozen=True)
class ChangeWindow:
    """The interval `lower < t <= upper` in source wall-clock time. A full load has no `lower`."""

    lower: datetime | None
    upper: datetime

    @classmethod
    def resuming(
        cls,
        watermark: datetime | None,
        upper: datetime,
        overlap: timedelta = DEFAULT_OVERLAP,
    ) -> ChangeWindow:
        """Create a window that resumes from a committed watermark.

        A row is timestamped before its transaction commits, so it can become visible after the
        watermark has passed its timestamp. Starting `overlap` earlier captures these late commits.
        """
        return cls(None if watermark is None else watermark - overlap, upper)

    def covers(self, column: str) -> Column:
        """Return a range predicate for this window that Spark can push down to the scan."""
        within_upper = col(column) <= clock_literal(self.upper)
        if self.lower is None:
            return within_upper
        return (col(column) > clock_literal(self.lower)) & within_upper


def high_watermark(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with the maximum `watermark`, including deleted rows; null for empty input."""
    return df.agg(F.max(spec.watermark_column).alias("watermark"))


def filter_to_window(df: DataFrame, spec: TableSpec, window: ChangeWindow) -> DataFrame:
    """Return the rows changed within the window, including soft deletes."""
    return df.filter(window.covers(spec.watermark_column))


def window_stats(df: DataFrame, spec: TableSpec, window: ChangeWindow) -> DataFrame:
    """Return a one-row summary of the window: `row_count`, `deletes`, `min_key` and `max_key`."""
    return filter_to_window(df, spec, window).agg(
        count("*").alias("row_count"),
        count_if(spec.is_deleted()).alias("deletes"),
        F.min(spec.keys[0]).alias("min_key"),
        F.max(spec.keys[0]).alias("max_key"),
    )


def active_rows(df: DataFrame, spec: TableSpec, upper: datetime | None) -> DataFrame:
    """Return the active rows expected in a lake synced up to `upper`; empty if `upper` is None."""
    return df.filter(
        spec.is_active() & (col(spec.watermark_column) <= clock_literal(upper))
    )
