"""Compact small data files and split oversized ones for efficient reads."""

import math
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from tidemark.functions.numbers import ceil_div
from tidemark.lake.table import TARGET_FILE_BYTES, LakeTable, Snapshot, partition_value
from tidemark.operators.constants import create_literal_df
from tidemark.operators.keyed import join_on_keys

SMALL_FILE_BYTES = 100 * 2**20

# Fill new files to this fraction of the target size so they do not end up oversized.
_FILL_FACTOR = 0.95


def plan_file_rewrites(
    files_df: DataFrame,
    folder: Sequence[str],
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Build a rewrite plan from each file's `size_bytes`, grouped by the `folder` columns.

    The plan splits oversized files, and merges small files when a group has at least two.
    """
    size = col("size_bytes")
    is_small = size < small_bytes
    is_oversized = size > target_bytes
    stats_df = files_df.groupBy(*folder).agg(
        count("*").alias("data_files"),
        F.sum(size).alias("total_bytes"),
        count_if(is_small).alias("small_files"),
        count_if(is_oversized).alias("oversized_files"),
        F.sum(when(is_small, size).otherwise(0)).alias("small_bytes"),
        F.sum(when(is_oversized, size).otherwise(0)).alias("oversized_bytes"),
    )
    needs_rewrite = expr("small_files >= 2 OR oversized_files > 0")
    rewrite_bytes = expr("oversized_bytes + IF(small_files >= 2, small_bytes, 0)")
    num_files = when(
        needs_rewrite, greatest(ceil_div(rewrite_bytes, target_bytes), lit(1))
    ).otherwise(0)
    return stats_df.withColumns(
        {
            "needs_rewrite": needs_rewrite,
            "rewrite_bytes": rewrite_bytes,
            "target_files": num_files,
        }
    ).drop("small_bytes", "oversized_bytes")


def list_data_files(table: LakeTable, snapshot: Snapshot) -> DataFrame:
    """Return each file's partition, `file_path` and `size_bytes` without reading column data."""
    if not snapshot.folders:
        null_exprs = [
            "CAST(NULL AS string) AS file_path",
            "CAST(NULL AS bigint) AS size_bytes",
        ]
        return table.read(snapshot).selectExpr(table.partition, *null_exprs)
    metadata_exprs = ["_metadata.file_path", "_metadata.file_size AS size_bytes"]
    return table.read(snapshot).selectExpr(table.partition, *metadata_exprs).distinct()


def resize_files(
    table: LakeTable,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Snapshot:
    """Rewrite only the files selected by `plan_file_rewrites`. Other files keep their paths.

    Each output file is written by one task from slightly less than `target_bytes` of input. The
    remainder goes to the partition's last file, so the partition does not immediately qualify for
    another rewrite.
    """
    snapshot = table.written_snapshot()
    partition_col = table.partition
    files_df = list_data_files(table, snapshot)
    size = col("size_bytes")
    plan_df = plan_file_rewrites(
        files_df, [partition_col], small_bytes, target_bytes
    ).filter("needs_rewrite")
    is_selected = (size > target_bytes) | (size < small_bytes) & (
        col("small_files") >= 2
    )
    rel_path = substring_index("file_path", "/", -3)
    candidates_df = join_on_keys(files_df, plan_df, [partition_col]).select(
        partition_col, "rewrite_bytes", rel_path, is_selected
    )
    partition_bytes = {}
    rewrite_paths = []
    retained_paths = []
    for (
        partition,
        rewrite_bytes,
        encoded_path,
        should_rewrite,
    ) in candidates_df.collect():
        partition_bytes[partition] = rewrite_bytes
        (rewrite_paths if should_rewrite else retained_paths).append(
            unquote(encoded_path)
        )
    if not partition_bytes:
        return snapshot
    retained_paths += (
        path
        for path in snapshot.folders
        if partition_value(path) not in partition_bytes
    )

    assignments = []
    num_tasks = 0
    file_bytes = target_bytes * _FILL_FACTOR
    for partition, rewrite_bytes in partition_bytes.items():
        assignments.append((partition, rewrite_bytes, num_tasks))
        num_tasks += math.ceil(rewrite_bytes / file_bytes)
    assignments_df = create_literal_df(
        table.spark,
        assignments,
        f"`{partition_col}` string, _bytes bigint, _first_task int",
    )

    df = table.read(replace(snapshot, folders=tuple(rewrite_paths)))
    offset = pmod(xxhash64(*(table.sort_by or df.columns)), col("_bytes"))
    task_id = col("_first_task") + (offset / file_bytes).cast("int")
    repartitioned_df = (
        join_on_keys(df, assignments_df, [partition_col])
        .repartitionById(num_tasks, task_id)
        .select(*df.columns)
    )
    return table.replace(
        replace(snapshot, folders=tuple(retained_paths)),
        (),
        repartitioned_df,
        balance=False,
    )
