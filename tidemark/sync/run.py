"""Execution of a single full or incremental replication run."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame

from tidemark.operators.capture import DEFAULT_OVERLAP, ChangeWindow
from tidemark.operators.shape import DELETED, prepare_batch, add_batch_columns
from tidemark.sources.base import Extract, Source
from tidemark.spec import TableSpec
from tidemark.storage import materialize, scratch_folder
from tidemark.sync.ledger import RunLedger

log = logging.getLogger(__name__)


class Sink(Protocol):
    """A keyed lake table. Writes return a commit number if the table format provides one."""

    spec: TableSpec

    def exists(self) -> bool:
        """Return whether the table has been written."""

    def check(self, batch_df: DataFrame) -> None:
        """Raise if the batch schema is incompatible with the table. Does not read any rows."""

    def load(self, batch_df: DataFrame) -> int | None:
        """Overwrite the table with a prepared batch."""

    def upsert(self, batch_df: DataFrame) -> int | None:
        """Upsert a prepared batch. Must be idempotent."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


class Outcome(StrEnum):
    """The final status of a run."""

    OK = "ok"
    NO_CHANGES = "no_changes"
    EMPTY_SOURCE = "empty_source"
    LOCKED = "locked"
    NO_WATERMARK = "no_watermark"
    MISMATCH = "mismatch"

    @property
    def exit_code(self) -> int:
        """The exit code for the scheduler. Non-zero only if manual intervention is required."""
        return {Outcome.NO_WATERMARK: 2, Outcome.MISMATCH: 3}.get(self, 0)


class MissingWatermark(RuntimeError):
    """Raised when an incremental run has no watermark to resume from."""


@dataclass(frozen=True)
class RunReport:
    """The outcome and metrics of a run. Fields are `None` for steps that did not execute."""

    outcome: Outcome
    lower_bound: datetime | None = None
    watermark: datetime | None = None
    rows_read: int | None = None
    deletes: int | None = None
    source_rows: int | None = None
    lake_rows: int | None = None


@dataclass(frozen=True)
class Sync:
    """Replicates `source` to `sink`.

    Each run captures its upper bound before reading, so concurrent changes are picked up by the
    next run. The bound is committed only after the write, so a failed run is safe to retry.
    """

    source: Source
    sink: Sink
    ledger: RunLedger
    overlap: timedelta = DEFAULT_OVERLAP

    def full(
        self, *, validate: bool = False, load_time: datetime | None = None
    ) -> RunReport:
        """Overwrite the sink with the source's non-deleted rows, ignoring any earlier watermark."""
        upper_bound = self.source.high_watermark()
        if upper_bound is None:
            return self._reported(RunReport(Outcome.EMPTY_SOURCE))
        return self.transfer(
            ChangeWindow(None, upper_bound), validate=validate, load_time=load_time
        )

    def incremental(
        self, *, validate: bool = False, load_time: datetime | None = None
    ) -> RunReport:
        """Upsert the rows changed since the last watermark, or raise `MissingWatermark`."""
        window = self.next_window()
        if window is None:
            return self._reported(RunReport(Outcome.EMPTY_SOURCE))
        return self.transfer(window, validate=validate, load_time=load_time)

    def next_window(self) -> ChangeWindow | None:
        """Return the window for the next incremental run, or `None` if the source is empty."""
        upper_bound = self.source.high_watermark()
        if upper_bound is None:
            return None
        watermark = self.ledger.watermark()
        if watermark is None:
            raise MissingWatermark(
                f"{self.ledger.source_table} needs a full load first"
            )
        return ChangeWindow.resuming(watermark, upper_bound, self.overlap)

    def transfer(
        self,
        window: ChangeWindow,
        *,
        validate: bool = False,
        load_time: datetime | None = None,
        **metadata,
    ) -> RunReport:
        """Write one window to the sink, then commit its upper bound and `metadata` to the ledger.

        A window without a lower bound overwrites the table. An empty window leaves an existing
        table unchanged. A failed validation does not roll back the write or the watermark.
        """
        started_at = self.ledger.now()
        is_full_load = window.lower is None
        extract = self.source.extract(window)
        table_commit = None
        with self._prepared(extract, load_time) as (batch_df, delete_count):
            if is_full_load and (extract.row_count or not self.sink.exists()):
                table_commit = self.sink.load(batch_df)
            elif extract.row_count:
                table_commit = self.sink.upsert(batch_df)
            elif not is_full_load:
                self.sink.check(batch_df)
        self.ledger.commit(
            "full" if is_full_load else "incremental",
            window.upper,
            lower_bound=window.lower,
            started_at=started_at,
            rows=extract.row_count,
            deletes=delete_count,
            table_commit=table_commit,
            **metadata,
        )
        outcome = Outcome.OK if extract.row_count else Outcome.NO_CHANGES
        report = RunReport(
            outcome, window.lower, window.upper, extract.row_count, delete_count
        )
        return self._reported(
            self._validated(report) if validate and extract.row_count else report
        )

    @contextmanager
    def _prepared(
        self, extract: Extract, load_time: datetime | None
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield the batch, deduplicated to the latest row per key, and its delete count."""
        spec = self.sink.spec
        if self.source.unique_keys or not extract.row_count:
            yield add_batch_columns(extract.rows, spec, load_time), extract.deletes
            return
        with scratch_folder(extract.rows.sparkSession) as scratch:
            batch_df = materialize(
                prepare_batch(extract.rows, spec, load_time), scratch
            )
            yield batch_df, batch_df.filter(DELETED).count()

    def _validated(self, report: RunReport) -> RunReport:
        expected = self.source.active_count(report.watermark)
        actual = self.sink.read().count()
        outcome = Outcome.OK if expected == actual else Outcome.MISMATCH
        return replace(report, outcome=outcome, source_rows=expected, lake_rows=actual)

    def _reported(self, report: RunReport) -> RunReport:
        level = logging.WARNING if report.outcome.exit_code else logging.INFO
        fields = (
            f"{name}={value}"
            for name, value in vars(report).items()
            if value is not None
        )
        log.log(level, "Sync of %s: %s", self.ledger.source_table, ", ".join(fields))
        return report
