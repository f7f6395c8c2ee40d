"""Maintenance that incremental loads do not cover: hard deletes, backfills, repairs and purges.

Each job rewrites only the affected day partitions, and none advances the watermark. Full-table
jobs treat an empty source as an outage, not as a table whose rows were all deleted.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.functions.clock import clock_literal
from tidemark.lake.plain import DayFolders
from tidemark.lake.replica import Replica
from tidemark.lake.table import collect_partition_values
from tidemark.operators.keyed import (
    broadcast_if_small,
    join_on_keys,
    join_as_structs,
    semi_join,
    anti_join,
)
from tidemark.operators.shape import live_rows, add_batch_columns, with_load_time
from tidemark.spec import TableSpec
from tidemark.storage import materialize, scratch_folder

log = logging.getLogger(__name__)


def apply_hard_deletes(replica: Replica, source: DataFrame) -> DataFrame:
    """Delete rows whose keys are missing from the source, and return the deleted rows.

    Only key columns are compared. Full rows are read only from the affected partitions.
    """
    spec, base = replica.spec, replica.base
    snapshot = replica.compact()
    if source.isEmpty():
        return base.read(snapshot, ())
    stored_keys = base.read(snapshot).select(*spec.keys, spec.partition)
    deleted_keys = materialize(anti_join(stored_keys, source, spec.keys))
    days = collect_partition_values(deleted_keys, spec.partition)
    affected = base.read(snapshot, days)
    if days:
        base.replace(snapshot, days, anti_join(affected, deleted_keys, spec.keys))
    return semi_join(affected, deleted_keys, spec.keys)


def backfill_days(
    replica: Replica,
    source: DataFrame,
    first: date,
    last: date,
    load_time: datetime | None = None,
) -> None:
    """Reload the day partitions `first` through `last` from the source, ignoring stored versions.

    If a reloaded key is stored in a partition outside this range, that stale row is removed too.
    """
    spec, base = replica.spec, replica.base
    snapshot = replica.compact()
    start, end = (
        datetime.combine(day, time()) for day in (first, last + timedelta(days=1))
    )
    created = col(spec.partition_from)
    in_range = source.filter(
        (created >= clock_literal(start)) & (created < clock_literal(end))
    )
    reload_days = {
        day for day in snapshot.partitions if day and str(first) <= day <= str(last)
    }
    with scratch_folder(replica.spark) as scratch:
        batch = materialize(add_batch_columns(in_range, spec, load_time), scratch)
        other_df = base.read(snapshot, snapshot.partitions - reload_days)
        stale_days = collect_partition_values(
            semi_join(other_df, batch, spec.keys), spec.partition
        )
        retained = anti_join(base.read(snapshot, stale_days), batch, spec.keys)
        snapshot.check_columns(live_rows(batch))
        base.replace(
            snapshot, reload_days | stale_days, retained.unionByName(live_rows(batch))
        )


@dataclass(frozen=True)
class RepairReport:
    """Change counts for a repair, plus the source and lake row counts used to validate it."""

    inserts: int
    updates: int
    deletes: int
    source_rows: int
    lake_rows: int


def repair(
    replica: Replica, source: DataFrame, load_time: datetime | None = None
) -> RepairReport | None:
    """Reconcile the replica with the source. Unchanged rows keep their load time.

    Returns `None` and changes nothing if the source is empty.
    """
    if source.isEmpty():
        return None
    spec, base = replica.spec, replica.base
    snapshot = replica.compact()
    expected = live_rows(add_batch_columns(source, spec, load_time))
    stored = base.read(snapshot)
    snapshot.check_columns(expected)
    cols = [name for name in stored.columns if name != spec.load_time]
    joined = join_as_structs(
        spec.keys, wanted=expected.select(cols), stored=stored.select(cols)
    )

    with scratch_folder(replica.spark) as scratch:
        changes = materialize(joined.filter("NOT wanted <=> stored"), scratch)
        new_rows = changes.filter("wanted IS NOT NULL").select("wanted.*")
        old_rows = changes.filter("stored IS NOT NULL").select("stored.*")
        counts = changes.selectExpr(
            "count_if(stored IS NULL)",
            "count_if(stored IS NOT NULL AND wanted IS NOT NULL)",
            "count_if(wanted IS NULL)",
        ).first()
        if any(counts):
            days = collect_partition_values(new_rows.union(old_rows), spec.partition)
            unchanged = anti_join(base.read(snapshot, days), changes, spec.keys)
            repaired = unchanged.unionByName(with_load_time(new_rows, spec, load_time))
            snapshot = base.replace(snapshot, days, repaired)

    source_count = source.filter(spec.is_active()).count()
    report = RepairReport(*counts, source_count, base.read(snapshot).count())
    level = logging.INFO if report.source_rows == report.lake_rows else logging.WARNING
    log.log(level, "Repaired %s: %s", base.root.path, report)
    return report


class IncompletePurgeError(RuntimeError):
    """Raised when purged rows may remain in folders that the library is not allowed to delete."""


def purge_deleted_keys(
    archive: DayFolders, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Purge all archived rows for keys that were soft- or hard-deleted in the source.

    Affected partitions are overwritten, so the rows are physically removed. Returns `rows_before`,
    `rows_purged` and `keys_purged` per day. If interrupted runs left staged data behind, the purge
    still runs, then raises `IncompletePurgeError` listing the folders that must be deleted.
    """
    orphan_dirs = archive.finish()
    day = archive.partition
    key_counts = (
        archive.read(() if source.isEmpty() else None).groupBy(*spec.keys, day).count()
    )
    day_counts = archive.read().groupBy(day).agg(count("*").alias("rows_before"))
    with scratch_folder(archive.spark) as scratch:
        live = source.filter(~spec.is_deleted())
        deleted_keys = materialize(anti_join(key_counts, live, spec.keys), scratch)
        purge_counts = deleted_keys.groupBy(day).agg(
            F.sum("count").alias("rows_purged"), count("*").alias("keys_purged")
        )
        report = materialize(
            join_on_keys(day_counts, purge_counts, [day], "left").fillna(0)
        )
        if days := dict(
            report.filter("keys_purged > 0").select(day, "keys_purged").collect()
        ):
            deleted_keys = broadcast_if_small(deleted_keys, sum(days.values()))
            archive.replace(
                days, anti_join(archive.read(days), deleted_keys, [*spec.keys, day])
            )
    if orphan_dirs:
        raise IncompletePurgeError(
            f"delete what stopped runs have left: {', '.join(orphan_dirs)}"
        )
    return report
