"""Table maintenance operations that use the same settings and lock as sync runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.lake import catalog, file_sizes, upkeep
from tidemark.lake.table import RETAINED_COMMITS
from tidemark.operators.capture import ChangeWindow
from tidemark.operators.reconcile import compare_rows
from tidemark.operators.shape import (
    live_rows,
    get_latest_images,
    add_batch_columns,
    with_declared_types,
)
from tidemark.storage import materialize, scratch_folder
from tidemark.sync.batches import roll_back
from tidemark.sync.settings import Settings

_UNBOUNDED_WINDOW = ChangeWindow(None, datetime.max)


class Maintenance:
    """Maintains a Parquet replica. Operations raise `TableLocked` if another run holds the lock."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.spec = settings.spec
        self.replica = settings.open_replica(spark)
        self.ledger = settings.open_ledger(spark)

    def adopt(self, path: str) -> int:
        """Bootstrap from a plain Parquet table instead of a full load, and return the row count.

        The input table is not modified. Its rows are cast to the current source schema on load.
        """
        target_schema = live_rows(
            add_batch_columns(self._source_rows(), self.spec)
        ).schema
        cast_cols = (col(field.name).cast(field.dataType) for field in target_schema)
        with self.settings.lock(self.spark):
            self.replica.base.overwrite(
                self.spark.read.parquet(path).select(*cast_cols)
            )
            return self.replica.read().count()

    def audit(self) -> dict[str, int]:
        """Reconcile all values with the source and count mismatches no sync will fix, by issue."""
        source_df = with_declared_types(self._source_rows(), self.spec)
        with self.settings.lock(self.spark):
            issues_df = compare_rows(
                source_df,
                self.replica.read(),
                self.spec,
                self.ledger.watermark(),
                self.settings.overlap,
            )
            return dict(
                issues_df.filter("NOT in_next_window")
                .groupBy("issue")
                .count()
                .collect()
            )

    def sweep(self) -> int:
        """Delete keys that no longer exist in the source, and return the number deleted."""
        with self._locked_with_copy(
            self._source_rows().select(*self.spec.keys)
        ) as source_keys_df:
            return upkeep.apply_hard_deletes(self.replica, source_keys_df).count()

    def repair(self) -> upkeep.RepairReport | None:
        """Apply the changes needed to make the replica match the source."""
        with self._locked_with_copy(self._source_rows()) as source_df:
            return upkeep.repair(self.replica, source_df)

    def backfill(self, start_date: date, end_date: date) -> None:
        """Reload an inclusive date range, pushing the date filter down to database sources."""
        backfill_spec = replace(self.spec, watermark=self.spec.partition_from)
        source = self.settings.open_source(self.spark, backfill_spec)
        lower_bound = datetime.combine(start_date - timedelta(days=1), time.max)
        window = ChangeWindow(lower_bound, datetime.combine(end_date, time.max))
        with self.settings.lock(self.spark):
            source_df = (
                source.extract(window).rows
                if source.unique_keys
                else self._source_rows()
            )
            if source.high_watermark() is not None:
                upkeep.backfill_days(self.replica, source_df, start_date, end_date)

    def compact(self) -> None:
        """Compact pending changes into the base table."""
        with self.settings.lock(self.spark):
            self.replica.compact()

    def resize(self) -> None:
        """Merge small files and split oversized files in each daily partition."""
        with self.settings.lock(self.spark):
            file_sizes.resize_files(self.replica.base)

    def rollback(self, num_batches: int) -> None:
        """Roll back the last `num_batches` uncompacted batches and rewind the watermark."""
        with self.settings.lock(self.spark):
            roll_back(self.replica, self.ledger, num_batches)

    def register(self, name: str) -> None:
        """Register the table's current rows as `name` in the session catalog."""
        with self.settings.lock(self.spark):
            catalog.register(self.replica, name)

    def superseded(self, retained_commits: int = RETAINED_COMMITS) -> list[str]:
        """List folders not referenced by any retained commit, for a retention job to delete."""
        with self.settings.lock(self.spark):
            return self.replica.superseded_folders(retained_commits)

    def _source_rows(self) -> DataFrame:
        """Return the latest source row per key, including rows that change during the read."""
        source = self.settings.open_source(self.spark)
        source_df = source.extract(_UNBOUNDED_WINDOW).rows
        return (
            source_df if source.unique_keys else get_latest_images(source_df, self.spec)
        )

    @contextmanager
    def _locked_with_copy(self, df: DataFrame) -> Iterator[DataFrame]:
        """Lock the table and materialize `df`, since a live source can change between actions."""
        with self.settings.lock(self.spark), scratch_folder(self.spark) as scratch:
            yield materialize(df, scratch)
