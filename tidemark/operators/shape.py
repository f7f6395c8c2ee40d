"""Transformations that turn raw source rows into a batch for the lake."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark.functions.clock import format_day, instant_literal
from tidemark.functions.rows import fingerprint
from tidemark.operators.keyed import latest_per_key
from tidemark.spec import TableSpec

DELETED = "_deleted"


def with_partition_day(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the partition column."""
    return rows.withColumn(spec.partition, format_day(spec.partition_from))


def with_delete_marker(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the boolean tombstone marker, keeping the source's soft-delete flag."""
    return rows.withColumn(DELETED, spec.is_deleted())


def with_declared_types(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to the types declared in the spec."""
    return rows.withColumns(
        {name: col(name).cast(dtype) for name, dtype in spec.casts.items()}
    )


def with_load_time(
    rows: DataFrame, spec: TableSpec, load_time: datetime | None
) -> DataFrame:
    """Add the load timestamp (default: now) as a literal, so task retries write the same value."""
    if spec.load_time is None:
        return rows
    return rows.withColumn(
        spec.load_time, instant_literal(load_time or datetime.now(UTC))
    )


def add_batch_columns(
    rows: DataFrame, spec: TableSpec, load_time: datetime | None = None
) -> DataFrame:
    """Build a batch from rows that are already unique by key. No shuffle is required."""
    return (
        rows.transform(with_declared_types, spec)
        .transform(with_partition_day, spec)
        .transform(with_delete_marker, spec)
        .transform(with_load_time, spec, load_time)
    )


def get_latest_images(
    rows: DataFrame,
    spec: TableSpec,
    *,
    arrival: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row image per key, separately for each value of the `within` columns.

    Ties are broken by the greatest `arrival` values. Without `arrival`, tombstones take precedence
    and a row hash breaks any remaining ties, so the result is deterministic across reads.
    """
    tiebreakers = list(arrival)
    if not tiebreakers:
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        tiebreakers = [spec.is_deleted(), fingerprint(hashable_cols)]
    return latest_per_key(rows, [*within, *spec.keys], [*spec.ordering, *tiebreakers])


def prepare_batch(
    rows: DataFrame,
    spec: TableSpec,
    load_time: datetime | None = None,
    *,
    arrival: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows by key and add the partition, delete marker and load time columns.

    Tombstones are kept. The `arrival` columns are only used to break ties and are then dropped.
    """
    latest_images = get_latest_images(rows, spec, arrival=arrival, within=within)
    return add_batch_columns(latest_images.drop(*arrival), spec, load_time)


def live_rows(batch: DataFrame) -> DataFrame:
    """Convert a batch to table rows by filtering out tombstones and dropping the delete marker."""
    return batch.filter(f"NOT {DELETED}").drop(DELETED)


def as_batch(table_rows: DataFrame, deleted: bool = False) -> DataFrame:
    """Convert table rows to a batch of upserts or deletes, ignoring their soft-delete flag."""
    return table_rows.withColumn(DELETED, lit(deleted))
