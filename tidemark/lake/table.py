"""A partitioned Parquet table with immutable data files and atomic partition replacement.

    <path>/data/load=<id>/<partition>=<value>/   written once by a single standard Spark write
    <path>/commits/<number>.json                 the table's schema and list of data folders

This is the standard way to swap partitions on object stores: write to a new location, then update
the metadata to point at it. Rows are written once, readers never see partial changes, and orphan
files from failed writes are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemark.functions.rows import quoted
from tidemark.operators.keyed import estimated_bytes, filter_by_key_ranges, semi_join
from tidemark.session import scoped_settings
from tidemark.spec import TableSpec
from tidemark.storage import Folder, Journal

RETAINED_COMMITS = 10
TARGET_FILE_BYTES = 128 * 2**20
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sentinel for empty strings, which Spark would write to the null partition and read back as null.
EMPTY_PARTITION = "__EMPTY_TEXT__"

# On a local filesystem, listing folders on the driver is faster than launching a listing job.
_LOCAL_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"
}
# Parquet pages already have checksums, so Hadoop's `.crc` files would only double the file count.
_LOCAL_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Approximate ratio of shuffle size to ZSTD Parquet size for the same rows.
_SHUFFLE_INFLATION = 3
_MIN_SPLIT_BYTES = 2**20
_TASKS_PER_CORE = 3


class MissingTable(RuntimeError):
    """Raised when the table has no commits."""


class Drift(NamedTuple):
    """Names of the columns that differ between an incoming schema and the table schema."""

    added: list[str]
    dropped: list[str]
    retyped: list[str]


class SchemaDrift(ValueError):
    """Raised when rows do not match the table schema. Schema changes require a full load."""

    def __init__(self, drift: Drift):
        super().__init__(
            f"columns differ from the table's: {drift}; a full load adopts them"
        )
        self.drift = drift


def partition_value(folder: str) -> str | None:
    """Parse the partition value from the path of a `<partition>=<value>` folder or a file in it."""
    value = folder.rsplit("=", 1)[1].partition("/")[0]
    return {NULL_PARTITION: None, EMPTY_PARTITION: ""}.get(value, unquote(value))


def read_folders(root: Folder, folders: Sequence[str], schema: StructType) -> DataFrame:
    """Read only the given folders under `root`, using an explicit schema."""
    spark = root.spark
    if not folders:
        empty_df = spark.range(1).filter(lit(False))
        return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")
    reader = spark.read.schema(schema).option("basePath", root.path)
    with scoped_settings(spark, _LOCAL_LISTING_SETTINGS if root.is_local else {}):
        df = reader.parquet(*(f"{root.path}/{folder}" for folder in folders))
    return df.selectExpr(*map(quoted, schema.names))


@dataclass(frozen=True)
class Snapshot:
    """The table state as of a commit. Number 0 represents a table with no commits.

    `notes` holds metadata that must be committed with the data, such as the last applied batch.
    """

    number: int = 0
    schema: StructType | None = None
    folders: tuple[str, ...] = ()
    notes: dict = field(default_factory=dict)

    @property
    def partitions(self) -> set[str | None]:
        """The values of all non-empty partitions."""
        return set(map(partition_value, self.folders))

    def drift(self, schema: StructType) -> Drift:
        """Compare `schema` with the table schema, ignoring column order."""
        expected, actual = (
            {column.name: column.dataType.simpleString() for column in columns}
            for columns in (self.schema, schema)
        )
        return Drift(
            added=[name for name in actual if name not in expected],
            dropped=[name for name in expected if name not in actual],
            retyped=[
                name
                for name, dtype in expected.items()
                if actual.get(name, dtype) != dtype
            ],
        )

    def check_columns(self, rows: DataFrame) -> None:
        """Raise `SchemaDrift` if `rows` does not match the table schema."""
        if any(drift := self.drift(rows.schema)):
            raise SchemaDrift(drift)


class LakeTable:
    """A ZSTD Parquet table, optionally partitioned by one string column and sorted within files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition = partition
        self.sort_by = tuple(sort_by)
        self.root = Folder(spark, path)
        self.data = self.root.child("data")
        self._commits = Journal(self.root.child("commits"))
        self._last_committed = Snapshot()

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot for a commit number, defaulting to the latest."""
        number = self._commits.last_number() if number is None else number
        if number == 0:
            return Snapshot()
        if number == self._last_committed.number:
            return self._last_committed
        record = self._commits.read(number)
        schema = StructType.fromJson(record["schema"])
        return Snapshot(number, schema, tuple(record["folders"]), record["notes"])

    def written_snapshot(self) -> Snapshot:
        """Return the latest snapshot, or raise `MissingTable` if the table does not exist."""
        snapshot = self.snapshot()
        if snapshot.schema is None:
            raise MissingTable(
                f"{self.root.path} holds no table; a full load creates it"
            )
        return snapshot

    def read(
        self,
        snapshot: Snapshot | None = None,
        partitions: Collection[str | None] | None = None,
    ) -> DataFrame:
        """Read a snapshot with its stored schema, pruning to `partitions` before listing files."""
        snapshot = snapshot or self.written_snapshot()
        folders = snapshot.folders
        if partitions is not None:
            folders = [
                folder for folder in folders if partition_value(folder) in partitions
            ]
        df = read_folders(self.data, folders, snapshot.schema)
        if "" in map(partition_value, folders):
            df = df.replace(EMPTY_PARTITION, "", self.partition)
        return df

    def read_between(self, start: str, end: str) -> DataFrame:
        """Read the partitions from `start` to `end` inclusive, compared as strings."""
        snapshot = self.written_snapshot()
        return self.read(
            snapshot, {p for p in snapshot.partitions if p and start <= p <= end}
        )

    def create(self, schema: StructType) -> Snapshot:
        """Create an empty table. The table must not already exist."""
        return self._commit(Snapshot(1, schema.toNullable()))

    def overwrite(
        self, rows: DataFrame, base: Snapshot | None = None, **notes
    ) -> Snapshot:
        """Overwrite the whole table, including its schema and `notes` metadata."""
        number = (base or self.snapshot()).number + 1
        folders = self._write(self._balanced(rows))
        return self._commit(Snapshot(number, rows.schema.toNullable(), folders, notes))

    def replace(
        self,
        base: Snapshot,
        partitions: Collection[str | None],
        rows: DataFrame,
        *,
        balance: bool = True,
        **notes,
    ) -> Snapshot:
        """Remove `partitions` from `base` and add `rows`. Partitions left empty are dropped.

        Pass `balance=False` if the rows are already repartitioned to one task per output file.
        Raises `ConcurrentWriteError` if `base` is no longer the latest commit.
        """
        base.check_columns(rows)
        rows = rows.selectExpr(*map(quoted, base.schema.names))
        retained = tuple(
            path for path in base.folders if partition_value(path) not in partitions
        )
        folders = retained + self._write(self._balanced(rows) if balance else rows)
        return self._commit(
            Snapshot(base.number + 1, base.schema, folders, base.notes | notes)
        )

    def append(self, rows: DataFrame, **notes) -> Snapshot:
        """Append rows as new files, creating the table if it does not exist."""
        base = self.snapshot()
        if base.schema is None:
            return self.overwrite(rows, base, **notes)
        return self.replace(base, (), rows, **notes)

    def annotate(self, base: Snapshot, **notes) -> Snapshot:
        """Update `notes` in a metadata-only commit."""
        number = base.number + 1
        return self._commit(
            Snapshot(number, base.schema, base.folders, base.notes | notes)
        )

    def recent_snapshots(self, count: int) -> list[Snapshot]:
        """Return the last `count` snapshots, oldest first."""
        last = self._commits.last_number()
        return [
            self.snapshot(number)
            for number in range(max(last - count, 0) + 1, last + 1)
        ]

    def superseded_folders(self, keep: int = RETAINED_COMMITS) -> list[str]:
        """Return the data folders not referenced by the last `keep` commits.

        The library never deletes data written by another run, so pass this list to an external
        retention job. Hold the table lock while calling this to ensure no write is in progress.
        """
        referenced = {
            path
            for snapshot in self.recent_snapshots(keep)
            for path in snapshot.folders
        }
        return find_unreferenced_paths(self.data, referenced)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so each small partition goes to one task and Spark can split large ones."""
        return (
            rows if self.partition is None else rows.hint("rebalance", self.partition)
        )

    def _write(self, rows: DataFrame) -> tuple[str, ...]:
        load_dir = self.data.fresh_child("load=")
        write_partitions(rows, load_dir, self.partition, self.sort_by)
        if self.partition is None:
            return (load_dir.name,)
        return tuple(f"{load_dir.name}/{name}" for name in load_dir.names())

    def _commit(self, snapshot: Snapshot) -> Snapshot:
        record = {
            "schema": snapshot.schema.jsonValue(),
            "folders": snapshot.folders,
            "notes": snapshot.notes,
        }
        self._commits.write(snapshot.number, record)
        self._last_committed = snapshot
        return snapshot


def write_partitions(
    rows: DataFrame,
    folder: Folder,
    partition: str | None,
    sort_by: Sequence[str],
    *,
    replace: bool = False,
) -> None:
    """Write sorted ZSTD Parquet to a new folder, or `replace` partitions in an existing one."""
    partition_by = [partition] if partition else []
    if partition:
        rows = rows.replace("", EMPTY_PARTITION, partition)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.options(**_LOCAL_WRITE_OPTIONS if folder.is_local else {})
    if replace and partition:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with scoped_settings(
        rows.sparkSession, _partition_size_settings(rows) if partition else {}
    ):
        writer.partitionBy(*partition_by).parquet(folder.path, compression="zstd")


def _partition_size_settings(rows: DataFrame) -> dict[str, str]:
    """Return the AQE settings for splitting and coalescing shuffle partitions during a write.

    Large writes aim for the target file size. Smaller writes are distributed across all cores, even
    when the data is skewed to one partition or the cost is dominated by opening a file per day.
    """
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE
    file_bytes = min(
        max(estimated_bytes(rows) // num_tasks, _MIN_SPLIT_BYTES), TARGET_FILE_BYTES
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            file_bytes * _SHUFFLE_INFLATION
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }


def find_unreferenced_paths(root: Folder, referenced: Collection[str]) -> list[str]:
    """Return the load, partition or file paths under `root` that contain no `referenced` data."""
    subpaths_by_child = defaultdict(set)
    for child, _, subpath in (path.partition("/") for path in referenced):
        subpaths_by_child[child].add(subpath)
    unreferenced = []
    for name in root.names():
        if name not in subpaths_by_child:
            unreferenced.append(f"{root.path}/{name}")
        elif "" not in subpaths_by_child[name]:
            unreferenced += find_unreferenced_paths(
                root.child(name), subpaths_by_child[name]
            )
    return unreferenced


def collect_partition_values(rows: DataFrame, partition: str) -> set[str | None]:
    """Collect the distinct partition values. The result scales with partitions, not rows."""
    return {row[0] for row in rows.select(partition).distinct().collect()}


def touched_days(
    base_df: DataFrame, changes_df: DataFrame, spec: TableSpec
) -> set[str | None]:
    """Return the partitions that the changes target or that currently contain their keys.

    Scans only the key columns, and only in row groups that overlap the changes' key ranges.
    """
    partitions_df = changes_df.select(spec.partition)
    if spec.keys_move:
        matched_df = semi_join(
            filter_by_key_ranges(base_df, changes_df, spec.keys), changes_df, spec.keys
        )
        partitions_df = partitions_df.union(matched_df.select(spec.partition))
    return collect_partition_values(partitions_df, spec.partition)
