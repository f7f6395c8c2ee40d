"""A merge-on-read replica of a keyed table: a day-partitioned base plus pending delta batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.functions.clock import clock_literal, parse_formatted_time
from tidemark.lake.table import (
    RETAINED_COMMITS,
    LakeTable,
    Snapshot,
    partition_value,
    read_folders,
    touched_days,
    find_unreferenced_paths,
)
from tidemark.operators.keyed import latest_per_key, filter_by_key_ranges, semi_join
from tidemark.operators.merge import (
    BATCH,
    apply_changes,
    changed_rows,
    is_broadcastable,
)
from tidemark.operators.shape import DELETED, as_batch, live_rows
from tidemark.spec import TableSpec

COMPACT_EVERY = 3


@dataclass(frozen=True)
class DeltaBatch:
    """A prepared batch of changes stored separately from the base table.

    Attributes:
        number: Batch sequence number. The higher batch takes precedence when row versions tie.
        folder: Data location, relative to the replica's `changes` folder.
        oldest_version: Lower bound on the batch's row versions, if they are all timestamps.
        commit: The table commit that made the batch visible.
    """

    number: int
    folder: str
    oldest_version: str | None
    commit: int | None = None


def get_pending_batches(snapshot: Snapshot) -> list[DeltaBatch]:
    """Return the snapshot's batches to merge on read, in ascending order of batch number."""
    records = snapshot.notes.get("pending", [])
    batches = (
        DeltaBatch(*(record[f.name] for f in fields(DeltaBatch))) for record in records
    )
    return sorted(batches, key=lambda batch: batch.number)


class Replica:
    """A lake table with one row per key, maintained through upserts and deletes.

    An upsert writes only its batch. Every `compact_every`-th upsert also compacts pending batches
    into the affected partitions: 1 means copy-on-write, and `None` requires calling `compact`.
    Compaction drops tombstones, so batches must arrive in extraction order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        compact_every: int | None = COMPACT_EVERY,
    ):
        self.spark = spark
        self.spec = spec
        self.compact_every = compact_every
        self.base = LakeTable(spark, path, spec.partition, sort_by=spec.keys)
        self._changes = self.base.root.child("changes")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.base.snapshot().number > 0

    def read(
        self, snapshot: Snapshot | None = None, *, with_batch: bool = False
    ) -> DataFrame:
        """Return the rows visible in a snapshot. Later commits do not affect the result.

        `with_batch` adds each row's pending batch number, or null for rows from the base table.
        """
        snapshot = snapshot or self.base.written_snapshot()
        if not (batches := get_pending_batches(snapshot)):
            df = self.base.read(snapshot)
            return df.withColumn(BATCH, lit(None).cast("bigint")) if with_batch else df
        affected = set(snapshot.notes["touched_days"] or snapshot.partitions)
        df = self._merged(self.base.read(snapshot, affected), snapshot, batches)
        if unaffected := snapshot.partitions - affected:
            df = df.unionByName(
                self.base.read(snapshot, unaffected), allowMissingColumns=True
            )
        return df if with_batch else df.drop(BATCH)

    def lookup(self, keys_df: DataFrame, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the visible rows whose key is in `keys_df`. Only matching rows are merged."""
        snapshot = snapshot or self.base.written_snapshot()
        spec = self.spec
        pending_df = self.batch_rows(snapshot, get_pending_batches(snapshot))
        df = as_batch(self.base.read(snapshot)).unionByName(
            pending_df, allowMissingColumns=True
        )
        df = semi_join(filter_by_key_ranges(df, keys_df, spec.keys), keys_df, spec.keys)
        return live_rows(
            latest_per_key(df, spec.identity, [*spec.ordering, BATCH])
        ).drop(BATCH)

    def changes_between(
        self, old: Snapshot, new: Snapshot, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows that differ between two snapshots, as `before` and `after` structs.

        Compares `columns`, which defaults to all columns except the load time. Only keys in folders
        and batches that differ between the snapshots are checked.
        """
        diff_snapshot = replace(new, folders=tuple(set(old.folders) ^ set(new.folders)))
        old_batches = get_pending_batches(old)
        new_batches = get_pending_batches(new)
        batches = [
            b
            for b in old_batches + new_batches
            if (b in old_batches) != (b in new_batches)
        ]
        diff_dfs = self.base.read(diff_snapshot), self.batch_rows(new, batches)
        rewritten_keys, pending_keys = (df.select(*self.spec.keys) for df in diff_dfs)
        compare_cols = columns or [
            name for name in new.schema.names if name != self.spec.load_time
        ]
        before_df, after_df = (
            self.lookup(rewritten_keys.union(pending_keys), snapshot).select(
                *compare_cols
            )
            for snapshot in (old, new)
        )
        return changed_rows(before_df, after_df, self.spec.keys)

    def batch_rows(
        self, snapshot: Snapshot, batches: Sequence[DeltaBatch]
    ) -> DataFrame:
        """Read the given batches, including tombstones and the `BATCH` column."""
        metadata_fields = [
            StructField(DELETED, BooleanType()),
            StructField(BATCH, LongType()),
        ]
        schema = StructType([*snapshot.schema, *metadata_fields])
        return read_folders(self._changes, [batch.folder for batch in batches], schema)

    def check(self, batch: DataFrame) -> None:
        """Raise `SchemaDrift` if a prepared batch does not match the table schema."""
        self.base.written_snapshot().check_columns(batch.drop(DELETED, BATCH))

    def load(self, batch: DataFrame) -> int:
        """Overwrite the table with a prepared batch and return the commit number."""
        return self.base.overwrite(live_rows(batch)).number

    def upsert(self, batch: DataFrame) -> int:
        """Apply a prepared batch and return the commit number. The batch is read only once."""
        staged = self.land(batch)
        return (self.accept(staged[0]) if staged else self.base.snapshot()).number

    def land(self, df: DataFrame, batch_col: str | None = None) -> list[DeltaBatch]:
        """Stage prepared rows as delta batches, invisible to readers until `accept` commits them.

        Writes a single batch, or one per value of `batch_col` if given. A schema mismatch raises
        `SchemaDrift` before anything is written.
        """
        if batch_col is None:
            numbers = (
                batch.number
                for batch in get_pending_batches(self.base.written_snapshot())
            )
            df = df.withColumn(BATCH, lit(max(numbers, default=0) + 1))
        else:
            df = df.withColumnRenamed(batch_col, BATCH)
        self.check(df)

        # Stateful streams run without AQE, and their rows are already partitioned by key.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            df = df.hint("rebalance", *self.spec.keys)
        observation = Observation()
        load_dir = self._changes.fresh_child("load=")
        observed_df = df.observe(observation, self._oldest_version(df))
        observed_df.write.partitionBy(BATCH).parquet(load_dir.path, compression="zstd")
        if not (names := load_dir.names()):
            return []

        folders = {
            int(partition_value(name)): f"{load_dir.name}/{name}" for name in names
        }
        return [
            DeltaBatch(*entry, observation.get["oldest"])
            for entry in sorted(folders.items())
        ]

    def accept(self, batch: DeltaBatch) -> Snapshot:
        """Publish a staged batch in a single commit, compacting if the threshold is reached."""
        snapshot = self.base.written_snapshot()
        batches = [
            *get_pending_batches(snapshot),
            replace(batch, commit=snapshot.number + 1),
        ]
        if self.compact_every is not None and len(batches) >= self.compact_every:
            return self._fold(snapshot, batches)
        return self.set_pending(snapshot, batches)

    def set_pending(
        self, snapshot: Snapshot, batches: Sequence[DeltaBatch]
    ) -> Snapshot:
        """Set the pending batches in a metadata-only commit.

        Batches too large to broadcast would force every reader to shuffle the base table, so their
        affected partitions are computed once here and readers skip the merge for the rest. No
        change can match a row in those other partitions, so this affects only the query plan.
        """
        affected = None
        changes_df = self.batch_rows(snapshot, batches)
        if batches and not is_broadcastable(changes_df, self.spec):
            affected = list(
                touched_days(self.base.read(snapshot), changes_df, self.spec)
            )
        pending = [asdict(batch) for batch in batches]
        return self.base.annotate(snapshot, pending=pending, touched_days=affected)

    def compact(self) -> Snapshot:
        """Compact all pending batches into the base table without changing the visible rows."""
        snapshot = self.base.written_snapshot()
        batches = get_pending_batches(snapshot)
        return self._fold(snapshot, batches) if batches else snapshot

    def superseded_folders(self, keep: int = RETAINED_COMMITS) -> list[str]:
        """Return the base and batch folders not referenced by the last `keep` commits."""
        snapshots = self.base.recent_snapshots(keep)
        referenced = {
            b.folder for snapshot in snapshots for b in get_pending_batches(snapshot)
        }
        return self.base.superseded_folders(keep) + find_unreferenced_paths(
            self._changes, referenced
        )

    def _oldest_version(self, df: DataFrame) -> Column:
        """Return the minimum version as a string, or null unless all versions are timestamps.

        The aggregate is unaffected by task retries.
        """
        version_col = self.spec.version
        version = lit(None).cast("timestamp_ntz")
        if version_col and isinstance(
            df.select(version_col).schema[0].dataType, TimestampNTZType
        ):
            version = col(version_col)
        return (
            when(F.min(version.isNotNull()), F.min(version))
            .cast("string")
            .alias("oldest")
        )

    def _merged(
        self, base_df: DataFrame, snapshot: Snapshot, batches: Sequence[DeltaBatch]
    ) -> DataFrame:
        versions = [parse_formatted_time(batch.oldest_version) for batch in batches]
        return apply_changes(
            base_df,
            self.batch_rows(snapshot, batches),
            self.spec,
            several_batches=len(batches) > 1,
            oldest=None if None in versions else clock_literal(min(versions)),
        )

    def _fold(self, snapshot: Snapshot, batches: Sequence[DeltaBatch]) -> Snapshot:
        partitions = touched_days(
            self.base.read(snapshot), self.batch_rows(snapshot, batches), self.spec
        )
        merged_df = self._merged(
            self.base.read(snapshot, partitions), snapshot, batches
        )
        return self.base.replace(
            snapshot, partitions, merged_df.drop(BATCH), pending=[]
        )
