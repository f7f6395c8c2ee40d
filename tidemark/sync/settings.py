"""Sync configuration loaded from a JSON file. See the README for all settings."""

from __future__ import annotations

import json
import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from tidemark.lake.hudi import HudiTable
from tidemark.lake.plain import PlainReplica
from tidemark.lake.replica import COMPACT_EVERY, Replica
from tidemark.operators.capture import DEFAULT_OVERLAP
from tidemark.operators.key_ranges import MAX_SPLITS
from tidemark.sources.base import Source
from tidemark.sources.frame import FrameSource
from tidemark.sources.jdbc import Database, JdbcSource
from tidemark.spec import TableSpec
from tidemark.sync.ledger import RunLedger
from tidemark.sync.lock import DEFAULT_LEASE, TableLocked, table_lock
from tidemark.sync.run import MissingWatermark, Outcome, RunReport, Sink, Sync

log = logging.getLogger(__name__)

MODES = ("incremental", "full")
SINKS = ("parquet", "plain", "hudi")
TABLE_TYPES = ("MERGE_ON_READ", "COPY_ON_WRITE")

_MINUTE = timedelta(minutes=1)


@dataclass(frozen=True)
class SourceSettings:
    """The `source` section: a database table (`url`) or files (`path`).

    By default, keys are assumed unique in a database table but not in files. Set `unique_keys` to
    override this.
    """

    table: str
    key: str | list[str]
    watermark_col: str
    delete_flag: str | None = "is_deleted"
    delete_value: str | None = None
    url: str | None = None
    driver: str | None = None
    user: str | None = None
    password_env: str | None = None
    password: str | None = None
    fetch_size: int | None = None
    num_partitions: int = MAX_SPLITS
    split_col: str | None = None
    balance_splits: bool = True
    path: str | None = None
    format: str = "parquet"
    unique_keys: bool | None = None
    options: dict[str, str] | None = None

    def __post_init__(self):
        if (self.url is None) == (self.path is None):
            raise ValueError("a source needs either a url or a path")
        if self.url is not None and None in (self.driver, self.user):
            raise ValueError("a database source needs a JDBC driver class and a user")

    def __repr__(self) -> str:
        return f"SourceSettings(table={self.table!r})"

    def open(self, spark: SparkSession, spec: TableSpec) -> Source:
        """Create a file or JDBC source from these settings."""
        if self.path is not None:
            source_df = spark.read.load(self.path, self.format, **(self.options or {}))
            return FrameSource(source_df, spec, bool(self.unique_keys))
        db_options = {
            field.name: getattr(self, field.name) for field in fields(Database)
        }
        database = Database(**{k: v for k, v in db_options.items() if v is not None})
        return JdbcSource(
            spark,
            database,
            self.table,
            spec,
            max_splits=self.num_partitions,
            split_column=self.split_col,
            balanced=self.balance_splits,
            unique_keys=self.unique_keys is not False,
        )


@dataclass(frozen=True)
class TargetSettings:
    """The `target` section. Key and version default to the source's key and watermark column."""

    path: str
    partition: str
    partition_from: str = "created_at"
    table_name: str | None = None
    key: str | list[str] | None = None
    precombine: str | None = None
    tiebreak: str | list[str] | None = None
    casts: dict[str, str] | None = None
    load_time_col: str | None = "ingested_at"
    keys_move: bool = True
    table_type: str = "MERGE_ON_READ"
    compact_every_commits: int = COMPACT_EVERY
    parallelism: int = 8

    def __post_init__(self):
        _check_choice("table_type", self.table_type, TABLE_TYPES)


@dataclass(frozen=True)
class Settings:
    """The complete configuration for one replicated table."""

    source: SourceSettings
    target: TargetSettings
    state_path: str
    overlap_minutes: float = DEFAULT_OVERLAP / _MINUTE
    lock_minutes: float = DEFAULT_LEASE / _MINUTE
    time_zone: str = "UTC"

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a JSON file."""
        return cls.from_document(json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_document(cls, config: dict) -> Settings:
        """Build settings from a dict. Raises `ValueError` for missing or unknown keys."""
        try:
            sections = {
                "source": SourceSettings(**config.get("source", {})),
                "target": TargetSettings(**config.get("target", {})),
            }
            return cls(**config | sections)
        except TypeError as error:
            raise ValueError(f"invalid settings: {error}") from error

    @property
    def spec(self) -> TableSpec:
        """The table spec that defines the key, version, partition and other column roles."""
        source, target = self.source, self.target
        return TableSpec(
            keys=_to_name_tuple(target.key or source.key),
            version=target.precombine or source.watermark_col,
            partition=target.partition,
            partition_from=target.partition_from,
            tiebreak=_to_name_tuple(target.tiebreak),
            watermark=source.watermark_col,
            delete_flag=source.delete_flag,
            delete_value=source.delete_value,
            load_time=target.load_time_col,
            casts=target.casts or {},
            keys_move=target.keys_move,
        )

    @property
    def overlap(self) -> timedelta:
        """The lookback interval subtracted from the last watermark when a run resumes."""
        return self.overlap_minutes * _MINUTE

    def open_source(self, spark: SparkSession, spec: TableSpec | None = None) -> Source:
        """Open the source. Keys are not assumed unique if the source and target keys differ."""
        source = self.source.open(spark, spec or self.spec)
        if self.spec.keys != _to_name_tuple(self.source.key):
            source.unique_keys = False
        return source

    def open_replica(self, spark: SparkSession) -> Replica:
        """Open the target table as a Parquet replica."""
        is_copy_on_write = self.target.table_type == "COPY_ON_WRITE"
        compaction_interval = (
            1 if is_copy_on_write else self.target.compact_every_commits
        )
        return Replica(spark, self.target.path, self.spec, compaction_interval)

    def open_sink(self, spark: SparkSession, sink: str = "parquet") -> Sink:
        """Open the target table with the given sink type, which must be one of `SINKS`."""
        _check_choice("sink", sink, SINKS)
        if sink == "parquet":
            return self.open_replica(spark)
        if sink == "plain":
            return PlainReplica(spark, self.target.path, self.spec)
        return HudiTable(
            spark,
            self.target.path,
            self.spec,
            name=self.target.table_name or self.source.table,
            table_type=self.target.table_type,
            compact_every=self.target.compact_every_commits,
            parallelism=self.target.parallelism,
        )

    def open_ledger(self, spark: SparkSession) -> RunLedger:
        """Open the table's run ledger."""
        return RunLedger(
            spark, self.state_path, self.source.table, ZoneInfo(self.time_zone)
        )

    def open_sync(self, spark: SparkSession, sink: str = "parquet") -> Sync:
        """Create a `Sync` from the configured source, sink and ledger."""
        source = self.open_source(spark)
        target_table = self.open_sink(spark, sink)
        return Sync(source, target_table, self.open_ledger(spark), self.overlap)

    def lock(self, spark: SparkSession) -> AbstractContextManager:
        """Return a context manager that holds an exclusive lock on the target table."""
        return table_lock(spark, self.target.path, self.lock_minutes * _MINUTE)


def run_sync(
    spark: SparkSession,
    settings: Settings,
    *,
    mode: str = "incremental",
    sink: str = "parquet",
    validate: bool = False,
    load_time: datetime | None = None,
) -> RunReport:
    """Run one sync while holding the table lock.

    A lock conflict or missing watermark is reported as an outcome rather than raised.
    """
    _check_choice("mode", mode, MODES)
    try:
        with settings.lock(spark):
            sync = settings.open_sync(spark, sink)
            run = sync.full if mode == "full" else sync.incremental
            return run(validate=validate, load_time=load_time)
    except TableLocked as error:
        log.info("Skipped: %s", error)
        return RunReport(Outcome.LOCKED)
    except MissingWatermark as error:
        log.error("Refused: %s", error)
        return RunReport(Outcome.NO_WATERMARK)


def _to_name_tuple(value: str | list[str] | None) -> tuple[str, ...]:
    return (value,) if isinstance(value, str) else tuple(value or ())


def _check_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
