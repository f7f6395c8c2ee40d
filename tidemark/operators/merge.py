"""Operators that merge a prepared batch into stored rows and report on the effects.

Conflicts are always resolved the same way: an incoming row is applied unless the stored row for
its key is newer. A tombstone deletes the key, and any other change is a full-row upsert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tidemark.functions.numbers import sum_or_zero, total
from tidemark.operators.keyed import (
    fits_broadcast,
    join_on_keys,
    latest_per_key,
    join_as_structs,
    semi_join,
    anti_join,
)
from tidemark.operators.shape import DELETED, live_rows
from tidemark.spec import TableSpec

BATCH = "change_batch"
SIGN = "_sign"
_STORED = "_stored"


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    *,
    several_batches: bool = False,
    oldest: Column | None = None,
) -> DataFrame:
    """Merge a prepared batch into `stored`. Columns new in the batch are null in stored rows.

    If the batch `is_broadcastable`, its keys and versions are broadcast and stored rows are not
    shuffled. Otherwise both sides are read and shuffled once. The result is the same either way.

    Args:
        several_batches: Whether changes are numbered by `BATCH`; the highest wins version ties.
        oldest: The minimum version among the changes, if known and not null. Lets the search for
            stored rows that supersede a change skip nearly all of the table.
    """
    if not is_broadcastable(changes, spec):
        return _merge_in_one_shuffle(
            stored, changes, spec, [BATCH] if several_batches else []
        )
    keys = spec.identity
    if spec.ordering:
        version = struct(*spec.ordering)
        incoming_version = col("_offered")
        stored_version = col("_held")
        incoming_keys = changes.select(*keys, version.alias("_offered"))
        unchanged = join_on_keys(
            stored, incoming_keys, keys, "left_anti", incoming_version >= version
        )

        recent = (
            stored if oldest is None else stored.filter(col(spec.version) >= oldest)
        )
        stored_keys = recent.select(*keys, version.alias("_held"))
        newer_stored = join_on_keys(
            stored_keys,
            incoming_keys,
            keys,
            "left_semi",
            stored_version > incoming_version,
        )
        accepted = join_on_keys(
            changes, newer_stored, keys, "left_anti", stored_version > version
        )
    else:
        unchanged = anti_join(stored, changes, keys)
        accepted = changes
    if several_batches:
        accepted = latest_per_key(accepted, keys, [*spec.ordering, BATCH])
    return unchanged.unionByName(live_rows(accepted), allowMissingColumns=True)


def is_broadcastable(batch: DataFrame, spec: TableSpec) -> bool:
    """Return whether Spark will broadcast a batch's keys and versions."""
    return fits_broadcast(batch.select(*spec.identity, *spec.ordering))


def _merge_in_one_shuffle(
    stored: DataFrame, changes: DataFrame, spec: TableSpec, tiebreakers: Sequence[str]
) -> DataFrame:
    """Merge using one window over each key's few rows. Stored rows have a null delete marker."""
    key_window = Window.partitionBy(*spec.identity)
    is_incoming = isnotnull(DELETED)
    rank = struct(*spec.ordering, is_incoming, *tiebreakers)
    max_rank, max_incoming_rank = (
        F.max(expr).over(key_window) for expr in (rank, when(is_incoming, rank))
    )
    should_keep = when(is_incoming, (rank == max_rank) & ~col(DELETED)).otherwise(
        coalesce(rank > max_incoming_rank, lit(True))
    )
    combined = stored.unionByName(changes, allowMissingColumns=True)
    return (
        combined.withColumn("_stands", should_keep)
        .filter("_stands")
        .drop("_stands", DELETED)
    )


def _with_stored_row(batch: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Attach each key's stored row as a struct.

    A left join cannot broadcast its left side, so a small batch first prunes the table with a
    semi-join. A large batch skips this step and is evaluated only once.
    """
    if fits_broadcast(batch.select(*spec.keys)):
        stored = semi_join(stored, batch, spec.keys)
    stored_structs = stored.select(*spec.keys, struct(*stored.columns).alias(_STORED))
    return join_on_keys(batch, stored_structs, spec.keys, "left")


def _versions(spec: TableSpec) -> tuple[Column, Column]:
    """Return the incoming and stored versions of a row from `_with_stored_row`."""
    return struct(*spec.ordering), struct(
        *(f"{_STORED}.{name}" for name in spec.ordering)
    )


def classify_changes(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Preview a merge by adding `effect`, `stored_version` and `moved` to each batch row."""
    incoming_version, stored_version = _versions(spec)
    is_unmatched = isnull(_STORED)
    is_tombstone = col(DELETED)
    same_partition = equal_null(f"{_STORED}.{spec.partition}", spec.partition)
    stored_metadata = stored.select(*spec.keys, *spec.ordering, spec.partition)
    return _with_stored_row(batch, stored_metadata, spec).select(
        *batch.columns,
        when(is_unmatched & is_tombstone, "noop")
        .when(is_unmatched, "insert")
        .when(incoming_version < stored_version, "stale")
        .when(is_tombstone, "delete")
        .when(incoming_version == stored_version, "replay")
        .otherwise("update")
        .alias("effect"),
        col(f"{_STORED}.{spec.version}").alias("stored_version"),
        (~is_unmatched & ~same_partition).alias("moved"),
    )


def winning_changes(
    stored: DataFrame, batch: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the non-stale batch rows, each with the `columns` of the stored row it replaces."""
    incoming_version, stored_version = _versions(spec)
    should_apply = isnull(_STORED) | (incoming_version >= stored_version)
    required_columns = dict.fromkeys([*spec.keys, *spec.ordering, *columns])
    return _with_stored_row(batch, stored.select(*required_columns), spec).filter(
        should_apply
    )


def to_signed_rows(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the output of `winning_changes` to retractions (sign -1) and insertions (sign 1)."""
    retraction = struct(*(f"{_STORED}.{name}" for name in columns), lit(-1).alias(SIGN))
    insertion = struct(*columns, lit(1).alias(SIGN))
    deltas = array(when(isnotnull(_STORED), retraction), when(~col(DELETED), insertion))
    return changes.select(inline(deltas)).filter(isnotnull(SIGN))


def aggregate_deltas(
    signed_rows: DataFrame, group_keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Aggregate signed rows into the net change in each group's `row_count` and `total_amount`."""
    return signed_rows.groupBy(*group_keys).agg(
        F.sum(SIGN).alias("row_count"),
        total(col(amount_column) * col(SIGN)).alias("total_amount"),
    )


def delete_history(raw_rows: DataFrame, spec: TableSpec, id_column: str) -> DataFrame:
    """Return the distinct tombstone count and latest tombstone version for each deleted key."""
    return (
        raw_rows.filter(spec.is_deleted())
        .groupBy(*spec.keys)
        .agg(
            count_distinct(id_column).alias("tombstones"),
            F.max(spec.version).alias("deleted_at"),
        )
    )


def delete_outcomes(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the `outcome` of merging a batch of keys that were deleted at some point.

    It is `outdated` if the stored row is newer, `restored` if a later live row undid the delete,
    `removed` if the key is deleted from the table and `unknown` if there is no row to delete.
    """
    effect = col("effect")
    return classify_changes(stored, batch, spec).select(
        *batch.columns,
        when(effect == "stale", "outdated")
        .when(effect == "delete", "removed")
        .when(effect == "noop", "unknown")
        .otherwise("restored")
        .alias("outcome"),
    )


def write_amplification(
    stored: DataFrame, batches: DataFrame, spec: TableSpec, batch_column: str
) -> DataFrame:
    """Compute each batch's ratio of stored rows in affected partitions to keys in the batch."""
    partition_entries = array(
        struct(col(spec.partition).alias("day"), lit(1).alias("keys")),
        when(
            isnotnull(_STORED),
            struct(
                col(f"{_STORED}.{spec.partition}").alias("day"), lit(0).alias("keys")
            ),
        ),
    )
    affected_partitions = (
        _with_stored_row(batches, stored.select(*spec.keys, spec.partition), spec)
        .select(batch_column, inline(partition_entries))
        .filter("keys IS NOT NULL")
        .groupBy(batch_column, "day")
        .agg(F.sum("keys").alias("keys"))
    )
    partition_counts = stored.groupBy(col(spec.partition).alias("day")).count()
    return (
        join_on_keys(affected_partitions, partition_counts, ["day"], "left")
        .groupBy(batch_column)
        .agg(
            F.sum("keys").alias("batch_keys"),
            count("*").alias("touched_days"),
            sum_or_zero("count").alias("stored_rows"),
        )
        .withColumn("amplification", col("stored_rows") / col("batch_keys"))
    )


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots, returning each changed key with the structs `before` and `after`."""
    joined = join_as_structs(keys, before=before, after=after.select(*before.columns))
    return joined.filter("NOT before <=> after")
