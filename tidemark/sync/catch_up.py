"""Chunked processing of a large backlog, so a failure loses at most one chunk of progress."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.operators.capture import ChangeWindow
from tidemark.operators.sequences import Sequences, running_sum
from tidemark.storage import materialize, scratch_folder
from tidemark.sync.run import RunReport, Sync


def catch_up(
    sync: Sync, chunks: int, load_time: datetime | None = None
) -> Iterator[RunReport]:
    """Sync the backlog in up to `chunks` windows, yielding a report after each commit.

    The ledger records the chunk size while chunks remain. A restart then resumes exactly at the
    last committed watermark with the same chunk size, without applying the overlap.
    """
    backlog = sync.next_window()
    if backlog is None:
        return
    chunk_size = sync.ledger.last_run().get("next_chunk_rows")
    if chunk_size:
        backlog = replace(backlog, lower=sync.ledger.watermark())
    extract = sync.source.extract(backlog)
    if not extract.row_count:
        return
    chunk_size = chunk_size or -(-extract.row_count // chunks)
    bounds = compute_chunk_bounds(
        extract.rows, sync.sink.spec.watermark_column, chunk_size
    )
    for lower, upper in zip([backlog.lower, *bounds], bounds):
        next_size = None if upper == bounds[-1] else chunk_size
        yield sync.transfer(
            ChangeWindow(lower, upper), load_time=load_time, next_chunk_rows=next_size
        )


def compute_chunk_bounds(df: DataFrame, column: str, chunk_size: int) -> list:
    """Return the inclusive upper bound of `column` for each chunk of `chunk_size` rows plus ties."""
    with scratch_folder(df.sparkSession) as scratch:
        counts_df = materialize(df.groupBy(col(column).alias("value")).count(), scratch)
        running_df = Sequences(counts_df, [], ["value"]).scan(
            counts_df, through=running_sum("count")
        )
        cumulative_df = materialize(running_df.select("value", "through"), scratch)
        max_value, row_count = cumulative_df.agg(
            F.max("value"), F.max("through")
        ).first()
        if row_count is None:
            return []
        bounds, rows_assigned = [], 0
        while rows_assigned + chunk_size < row_count:
            candidates_df = cumulative_df.filter(
                col("through") >= rows_assigned + chunk_size
            )
            bound, rows_assigned = candidates_df.agg(
                F.min("value"), F.min("through")
            ).first()
            bounds.append(bound)
        return bounds if rows_assigned == row_count else [*bounds, max_value]
