"""Test helpers for building a small replicated table from inline rows."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark import Replica, TableSpec
from tidemark.operators.constants import create_literal_df
from tidemark.operators.shape import add_batch_columns

ITEM_SPEC = TableSpec(
    ("id",), "changed", "day", "created", delete_flag="gone", load_time="loaded"
)
ITEM_SCHEMA = (
    "id bigint, value string, gone int, created timestamp_ntz, changed timestamp_ntz"
)
LOAD_TIME = datetime(2026, 5, 1, tzinfo=UTC)

# This hour falls in New York's DST gap, which exposes conversions through the session time zone.
START_TIME = datetime(2026, 3, 8, 2, 0)
TIME_ZONES = ("UTC", "Asia/Kolkata", "America/New_York")


def at_minute(minute: float) -> datetime:
    """Return the timestamp `minute` minutes after `START_TIME`."""
    return START_TIME + timedelta(minutes=minute)


def make_item(
    key: int | None,
    value: str,
    minute: float | None,
    *,
    day: int | None = 1,
    gone: int = 0
):
    """Build a source row created on the given `day` of January and updated at `at_minute(minute)`."""
    created_at = None if day is None else datetime(2026, 1, day, 12)
    return key, value, gone, created_at, None if minute is None else at_minute(minute)


def items(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of source rows."""
    return create_literal_df(spark, rows, ITEM_SCHEMA)


def make_batch(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a prepared batch from source rows with unique keys."""
    return add_batch_columns(items(spark, *rows), ITEM_SPEC, LOAD_TIME)


def make_replica(
    spark: SparkSession,
    path: Path,
    *rows: tuple,
    spec: TableSpec = ITEM_SPEC,
    compact_every=1
) -> Replica:
    """Create a replica and run a full load of the given rows."""
    replica = Replica(spark, str(path), spec, compact_every)
    replica.load(make_batch(spark, *rows))
    return replica


def values(df: DataFrame) -> dict:
    """Return a mapping of `id` to `value`, asserting that each `id` is unique."""
    pairs = df.select("id", "value").collect()
    assert len(pairs) == len(dict(pairs)), pairs
    return dict(pairs)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return [tuple(row) for row in df.coalesce(1).sort(*df.columns).collect()]


def files_by_day(replica: Replica) -> dict[str | None, set[str]]:
    """Return the base table's current data files, grouped by day partition."""
    partitions = replica.base.snapshot().partitions
    return {
        day: set(replica.base.read(partitions=[day]).inputFiles()) for day in partitions
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
