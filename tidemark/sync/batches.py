"""Two-stage sync: write raw change windows to a landing table, then merge them later."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    struct,
)

from tidemark.functions.clock import clock_literal, format_time, time_text
from tidemark.lake.replica import DeltaBatch, Replica, get_pending_batches
from tidemark.lake.table import LakeTable, Snapshot
from tidemark.operators.capture import DEFAULT_OVERLAP, ChangeWindow
from tidemark.operators.keyed import anti_join
from tidemark.operators.shape import prepare_batch
from tidemark.sources.base import Source
from tidemark.spec import TableSpec
from tidemark.sync.ledger import RunLedger

# Each landed row has a batch number (its window, in extraction order) and a row ID.
BATCH_NO = "batch_no"
ROW_ID = "row_id"


def land_window(
    source: Source,
    spec: TableSpec,
    watermark: datetime | None,
    landing_table: LakeTable,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> Snapshot:
    """Write the raw rows changed since `watermark`, with the window bounds as commit metadata.

    Adds the columns `version_text` and `in_overlap`, which flags rows that may already have been
    read. Does not commit a watermark.
    """
    upper_bound = source.high_watermark()
    window = ChangeWindow.resuming(watermark, upper_bound or datetime.min, overlap)
    version = col(spec.watermark_column)
    changes_df = source.extract(window).rows.withColumns(
        {
            "in_overlap": coalesce(version <= clock_literal(watermark), lit(False)),
            "version_text": time_text(version),
        }
    )
    bounds = {
        "lower_bound": format_time(window.lower),
        "upper_bound": format_time(upper_bound),
    }
    return landing_table.overwrite(changes_df, **bounds)


def summarise_batches(landed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute `rows_read`, `batch_keys`, `deletes`, `min_key`, `max_key` and `watermark` per batch.

    Duplicate rows count once. A key counts as deleted if its latest row in the batch is a delete.
    """
    versions_df = landed_df.select(
        BATCH_NO,
        *spec.keys,
        col(spec.watermark_column).alias("_stamp"),
        struct(*spec.ordering, ROW_ID, spec.is_deleted().alias("deleted")).alias(
            "_image"
        ),
    )
    key_stats_df = (
        versions_df.distinct()
        .groupBy(BATCH_NO, *spec.keys)
        .agg(
            F.count("*").alias("_rows"),
            *(F.max(c).alias(c) for c in ("_stamp", "_image")),
        )
    )
    return key_stats_df.groupBy(BATCH_NO).agg(
        F.sum("_rows").alias("rows_read"),
        F.count("*").alias("batch_keys"),
        count_if("_image.deleted").alias("deletes"),
        F.min(spec.keys[0]).alias("min_key"),
        F.max(spec.keys[0]).alias("max_key"),
        F.max("_stamp").alias("watermark"),
    )


def record_batches(
    summary_table: LakeTable, landed_df: DataFrame, spec: TableSpec
) -> None:
    """Append a summary, with `recorded_at`, for each batch not yet in `summary_table`."""
    if summary_table.snapshot().number:
        landed_df = anti_join(landed_df, summary_table.read(), [BATCH_NO])
    summaries_df = summarise_batches(landed_df, spec)
    summary_table.append(summaries_df.withColumn("recorded_at", current_timestamp()))


def commit_batches(
    replica: Replica,
    ledger: RunLedger,
    landed_df: DataFrame,
    load_time: datetime | None = None,
) -> Iterator[tuple[Row, Snapshot]]:
    """Commit landed batches sequentially, yielding each batch's summary and resulting snapshot.

    All batches are prepared and written in a single pass, regardless of the number of batches.
    """
    summaries = {
        row[BATCH_NO]: row
        for row in summarise_batches(landed_df, replica.spec).collect()
    }
    prepared_df = prepare_batch(
        landed_df, replica.spec, load_time, arrival=[ROW_ID], within=[BATCH_NO]
    )
    for batch in replica.land(prepared_df, BATCH_NO):
        snapshot = replica.accept(batch)
        summary = summaries[batch.number]
        ledger.commit(
            "incremental",
            summary.watermark,
            rows=summary.rows_read,
            deletes=summary.deletes,
            table_commit=snapshot.number,
        )
        yield summary, snapshot


def roll_back(replica: Replica, ledger: RunLedger, count: int) -> list[DeltaBatch]:
    """Roll back and return the last `count` pending batches without rewriting the base table.

    The watermark is rewound first, so a failure between the steps only causes rows to be re-read.
    """
    snapshot = replica.base.written_snapshot()
    batches = get_pending_batches(snapshot)
    if not 0 <= count <= len(batches):
        raise ValueError(
            f"cannot undo {count} batches; {len(batches)} are not compacted yet"
        )
    retained = batches[: len(batches) - count]
    rolled_back = batches[len(batches) - count :]
    if rolled_back:
        ledger.rewind(min(batch.commit for batch in rolled_back))
        replica.set_pending(snapshot, retained)
    return rolled_back
