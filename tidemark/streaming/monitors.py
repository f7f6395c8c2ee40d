"""Real-time metrics and alerts computed from a change log stream."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.clock import (
    clock_literal,
    format_time,
    interval,
    micros_between,
    parse_formatted_time,
)
from tidemark.lake.totals import TotalsTable
from tidemark.operators.capture import DEFAULT_OVERLAP
from tidemark.operators.change_log import COMMIT_ORDER, is_late, is_live
from tidemark.operators.keyed import (
    broadcast_if_small,
    join_on_keys,
    filter_by_key_ranges,
)
from tidemark.operators.shape import DELETED
from tidemark.spec import TableSpec
from tidemark.storage import Folder, Journal, materialize, scratch_folder
from tidemark.streaming.job import deduplicate_stream, for_each_batch
from tidemark.streaming.retractions import to_retract_stream
from tidemark.streaming.sinks import ResultTable, append_batch


class ChangeRates:
    """Counts `changes`, `deletes` and `late_commits` per sliding window and `actor`."""

    def __init__(
        self,
        folder: Folder,
        spec: TableSpec,
        length: str = "60 minutes",
        slide: str = "30 minutes",
        overlap: timedelta = DEFAULT_OVERLAP,
    ):
        self.folder = folder
        self.spec = spec
        self.overlap = overlap
        self.length, self.slide = length, slide
        self._rates = ResultTable(
            folder.child("rates"), ("window_start", "actor"), "window_start"
        )

    def start(self, changes_df: DataFrame, **trigger) -> list[StreamingQuery]:
        flagged_df = changes_df.select(
            *COMMIT_ORDER,
            "actor",
            is_live(self.spec).alias("live"),
            is_late(self.spec, self.overlap).alias("late"),
        )
        rates_df = (
            deduplicate_stream(flagged_df, ["change_id"])
            .groupBy(window("committed_at", self.length, self.slide), "actor")
            .agg(
                expr("count(*) AS changes"),
                expr("count_if(NOT live) AS deletes"),
                expr("count_if(late) AS late_commits"),
            )
            .selectExpr("window.start AS window_start", "*")
            .drop("window")
        )
        return [
            for_each_batch(
                rates_df, self._store, self.folder.child("progress"), **trigger
            )
        ]

    def read(self) -> DataFrame:
        return self._rates.read()

    def _store(self, rates_df: DataFrame, _batch_id: int) -> None:
        self._rates.put(rates_df)


class LiveTotals:
    """Maintains the `row_count` and `total_amount` of the live rows in each group.

    The state store holds each key's latest change, so that a newer one can retract its values.
    """

    def __init__(
        self, folder: Folder, spec: TableSpec, group_cols: Sequence[str], amount: str
    ):
        self.folder, self.spec = folder, spec
        self._totals = TotalsTable(
            folder.spark, folder.child("totals").path, group_cols, amount
        )

    def start(self, changes_df: DataFrame, **trigger) -> list[StreamingQuery]:
        commit_micros = micros_between(clock_literal(datetime.min), "committed_at")
        deltas_df = to_retract_stream(
            changes_df.withColumn("live", is_live(self.spec)),
            self.spec.keys,
            [commit_micros, col("change_id")],
            [*self._totals.inputs, "live"],
        )
        return [
            for_each_batch(
                deltas_df, self._add, self.folder.child("progress"), **trigger
            )
        ]

    def read(self) -> DataFrame:
        return self._totals.table.read()

    def _add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of signed deltas to the totals.

        The totals skip a replayed batch, but it must still be computed to update the state store.
        """
        with scratch_folder(self.folder.spark) as scratch:
            deltas_df = materialize(deltas_df.filter("live"), scratch)
            if not self._totals.table.snapshot().number:
                self._totals.rebuild(deltas_df.limit(0))
            self._totals.add(deltas_df, batch_id)


class DeadlineAlerts:
    """Alerts on keys with no `closes` event within `deadline` of their first `opens` event.

    An alert has `opened_at`, `due_at` and `closed_at`. The state store holds four timestamps per
    key, and a table holds the keys that are still open or were closed late. An open key becomes an
    alert once the maximum `committed_at` seen passes its deadline. A late-arriving row can retract
    an alert.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        opens: Column,
        closes: Column,
        deadline: timedelta,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.deadline = deadline
        self.opens, self.closes = opens, closes
        self._watched = ResultTable(
            folder.child("alerts"), keys, "opened_at", keys_move=True
        )
        self._closings = folder.child("closings")
        self._clock = Journal(folder.child("clock"))

    def start(self, changes_df: DataFrame, **trigger) -> list[StreamingQuery]:
        commit_time = col("committed_at")
        summaries_df = changes_df.groupBy(*self.keys).agg(
            F.min(when(self.opens, commit_time)).alias("opened_at"),
            F.min(when(self.closes, commit_time)).alias("first_closing"),
            F.max(when(self.closes, commit_time)).alias("last_closing"),
            F.max(commit_time).alias("newest"),
        )
        close_events_df = changes_df.filter(self.closes).select(
            *self.keys, commit_time.alias("closing")
        )
        combined_df = summaries_df.unionByName(
            close_events_df, allowMissingColumns=True
        )
        return [
            for_each_batch(
                combined_df, self._apply, self.folder.child("progress"), **trigger
            )
        ]

    def read(self) -> DataFrame:
        evaluated_at = coalesce("closed_at", clock_literal(self._now()))
        return self._watched.read().filter(evaluated_at > col("due_at"))

    def _now(self) -> datetime:
        sequence_number = self._clock.last_number()
        return (
            parse_formatted_time(self._clock.read(sequence_number)["now"])
            if sequence_number
            else datetime.min
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of updated per-key summaries and their close events."""
        with scratch_folder(self.folder.spark) as scratch:
            batch_df = materialize(batch_df, scratch)
            close_events_df = batch_df.filter("closing IS NOT NULL").select(
                *self.keys, "closing"
            )
            append_batch(
                close_events_df.sortWithinPartitions(*self.keys),
                batch_id,
                self._closings,
            )
            periods_df = self._periods(batch_df.filter("opened_at IS NOT NULL"))
            self._watched.put(
                periods_df.withColumn(DELETED, expr("(closed_at <= due_at) IS TRUE"))
            )
            (max_commit_time,) = batch_df.agg(F.max("newest")).first()
        if max_commit_time and max_commit_time > self._now():
            self._clock.write(
                self._clock.last_number() + 1, {"now": format_time(max_commit_time)}
            )

    def _periods(self, opened_df: DataFrame) -> DataFrame:
        """Return `opened_at`, `due_at` and `closed_at` for each key.

        The summary is sufficient for nearly all keys. Stored close events are read only for keys
        that were also closed before they were opened, and are pruned by key range.
        """
        needs_lookup = "first_closing < opened_at AND opened_at <= last_closing"
        periods_df = opened_df.filter(f"({needs_lookup}) IS NOT TRUE").selectExpr(
            *self.keys,
            "opened_at",
            "IF(first_closing >= opened_at, first_closing, NULL) AS closed_at",
        )
        reopened_df = opened_df.filter(needs_lookup).select(*self.keys, "opened_at")
        if reopened_count := reopened_df.count():
            stored_df = self.folder.spark.read.parquet(self._closings.path)
            close_events_df = filter_by_key_ranges(stored_df, reopened_df, self.keys)
            periods_df = periods_df.union(
                join_on_keys(
                    close_events_df,
                    broadcast_if_small(reopened_df, reopened_count),
                    self.keys,
                )
                .filter("closing >= opened_at")
                .groupBy(*self.keys, "opened_at")
                .agg(F.min("closing"))
            )
        due_at = (col("opened_at") + interval(self.deadline)).alias("due_at")
        return periods_df.select(*self.keys, "opened_at", due_at, "closed_at")
