"""Tests for partitioned Parquet tables: file layout, commits, and state after failures."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import least, lit

from tests.support import collect_sorted
from tidemark import LakeTable, MissingTable, SchemaDrift
from tidemark.lake.file_sizes import list_data_files, resize_files
from tidemark.operators.constants import create_literal_df
from tidemark.storage import (
    ConcurrentWriteError,
    Folder,
    Journal,
    materialize,
    scratch_folder,
    create_work_folder,
)


@pytest.fixture
def table(spark, tmp_path) -> LakeTable:
    return LakeTable(spark, str(tmp_path), "day", sort_by=["id"])


def make_day_rows(spark, *rows):
    return create_literal_df(spark, rows, "day string, id bigint")


def test_writes_one_zstd_parquet_directory_per_partition(spark, table, tmp_path):
    table.overwrite(
        make_day_rows(spark, ("2026-01-01", 2), ("2026-01-01", 1), ("2026-01-02", 3))
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    assert [file.parent.name for file in files] == ["day=2026-01-01", "day=2026-01-02"]
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"
    assert pq.ParquetFile(files[0]).read()["id"].to_pylist() == [1, 2]


def test_large_partition_is_written_by_multiple_tasks(spark, table, folder):
    ids_df = spark.range(0, 1_500_000, 1, 12)
    df = ids_df.selectExpr(
        "IF(id % 1000 = 0, 'quiet', 'busy') AS day", "xxhash64(id) AS id"
    )
    table.overwrite(materialize(df, folder))
    small_partition_files, large_partition_files = (
        table.read(partitions=[day]).inputFiles() for day in ("quiet", "busy")
    )
    assert len(small_partition_files) == 1
    assert len(large_partition_files) >= min(
        spark.sparkContext.defaultParallelism // 4, 3
    )


def test_partition_values_round_trip(spark, table):
    rows = [(None, 1), ("", 2), ("007", 3), ("2026-01-01", 4), ("a=b/c %41 {x,y}*", 5)]
    assert table.overwrite(make_day_rows(spark, *rows)).partitions == {
        day for day, _ in rows
    }
    assert collect_sorted(table.read()) == rows


def test_empty_table_preserves_schema(spark, table):
    with pytest.raises(MissingTable):
        table.read()
    table.overwrite(make_day_rows(spark))
    assert table.read().dtypes == [("day", "string"), ("id", "bigint")]
    assert table.read().isEmpty()


def test_range_read_prunes_partitions(spark, table):
    table.overwrite(make_day_rows(spark, ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    assert [
        Path(f).parent.name for f in table.read_between("b", "bb").inputFiles()
    ] == ["day=b"]


def test_reader_has_snapshot_isolation(spark, table):
    base_snapshot = table.overwrite(make_day_rows(spark, ("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.replace(base_snapshot, {"a"}, make_day_rows(spark, ("c", 3)))
    assert collect_sorted(snapshot_df) == [("a", 1), ("b", 2)]
    assert collect_sorted(table.read()) == [("b", 2), ("c", 3)]


def test_failed_write_preserves_existing_rows(spark, table):
    base_snapshot = table.overwrite(make_day_rows(spark, ("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "'a' AS day", "IF(id < 8, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(base_snapshot, {"a"}, failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, table, tmp_path):
    base_snapshot = table.overwrite(make_day_rows(spark, ("a", 1)))
    LakeTable(spark, str(tmp_path), "day").replace(
        base_snapshot, {"a"}, make_day_rows(spark, ("a", 2))
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace(base_snapshot, {"a"}, make_day_rows(spark, ("a", 3)))
    assert collect_sorted(table.read()) == [("a", 2)]


def test_schema_drift_error_reports_affected_columns(spark, table):
    table.overwrite(make_day_rows(spark, ("a", 1)).withColumn("old", lit(1)))
    drifted_df = spark.sql("SELECT 'x' AS id, 'a' AS day, 1 AS new")
    with pytest.raises(SchemaDrift) as exc_info:
        table.append(drifted_df)
    assert exc_info.value.drift == (["new"], ["old"], ["id"])
    assert table.snapshot().number == 1


def test_superseded_folders_are_listed_but_not_deleted(spark, table):
    base_snapshot = table.overwrite(make_day_rows(spark, ("a", 1), ("b", 2)))
    table.replace(base_snapshot, {"a"}, make_day_rows(spark, ("a", 3)))
    assert table.superseded_folders(keep=2) == []
    (superseded_path,) = map(Path, table.superseded_folders(keep=1))
    assert superseded_path.name == "day=a"
    assert collect_sorted(table.read(base_snapshot)) == [("a", 1), ("b", 2)]


def test_resize_compacts_small_files_and_skips_other_partitions(spark, table):
    table.overwrite(make_day_rows(spark, ("a", 1), ("b", 2), (None, 3)))
    before = table.append(make_day_rows(spark, ("a", 1), (None, 4)))
    after = resize_files(table)
    assert collect_sorted(table.read(after)) == collect_sorted(table.read(before))
    assert len(table.read(after).inputFiles()) == 3
    assert (
        table.read(after, ["b"]).inputFiles() == table.read(before, ["b"]).inputFiles()
    )
    assert resize_files(table) == after


def test_resize_splits_large_partition_near_target_file_size(spark, table):
    for batch in range(6):
        ids_df = spark.range(batch * 20_000, (batch + 1) * 20_000)
        table.append(ids_df.selectExpr("'a' AS day", "xxhash64(id) AS id"))
    after = resize_files(table, small_bytes=250_000, target_bytes=350_000)
    sizes = sorted(file.size_bytes for file in list_data_files(table, after).collect())
    assert len(sizes) == 3
    assert all(250_000 < size < 380_000 for size in sizes[1:])
    assert table.read().distinct().count() == 120_000


def test_resize_rewrites_only_small_and_oversized_files(spark, table):
    for day, count in [
        ("a b", 1),
        ("a b", 2),
        ("a b", 35_000),
        ("a b", 60_000),
        ("c", 60_001),
    ]:
        ids_df = spark.range(count, numPartitions=1)
        before = table.append(
            ids_df.selectExpr(f"'{day}' AS day", "xxhash64(id) AS id")
        )
    sizes_before = dict(
        list_data_files(table, before).select("file_path", "size_bytes").collect()
    )
    (well_sized_file,) = (
        path for path, size in sizes_before.items() if 250_000 < size < 350_000
    )
    after = resize_files(table, small_bytes=250_000, target_bytes=350_000)
    sizes_after = dict(
        list_data_files(table, after).select("file_path", "size_bytes").collect()
    )
    assert sizes_after.keys() & sizes_before.keys() == {well_sized_file}
    assert len(sizes_after) == 5 and max(sizes_after.values()) <= 350_000
    assert table.read(after).exceptAll(table.read(before)).isEmpty()
    assert table.read(after).count() == 155_004
    assert resize_files(table, small_bytes=250_000, target_bytes=350_000) == after


def test_resize_preserves_well_sized_file_in_directory_with_small_files(spark, table):
    df = spark.range(35_000).repartitionById(3, least("id", lit(2)).cast("int"))
    df = df.selectExpr("'a' AS day", "xxhash64(id) AS id")
    table.replace(table.create(df.schema), (), df, balance=False)
    before = set(table.read().inputFiles())
    resize_files(table, small_bytes=250_000, target_bytes=350_000)
    after = set(table.read().inputFiles())
    assert (len(before & after), len(after), table.read().count()) == (1, 2, 35_000)
    assert {Path(path).as_uri() for path in table.superseded_folders(keep=1)} == {
        Path(path.removeprefix("file://")).as_uri() for path in before - after
    }


def test_journal_finds_latest_record_and_rejects_overwrite(folder):
    for number in range(1, 12):
        assert Journal(folder).last_number() == number - 1
        Journal(folder).write(number, {"number": number})
    with pytest.raises(ConcurrentWriteError):
        Journal(folder).write(11, {})
    assert Journal(folder).read(11) == {"number": 11}


def test_only_owned_folders_can_be_deleted(spark, folder):
    for unowned_folder in (
        folder,
        folder.child("given"),
        Folder(spark, folder.fresh_child("x").path),
    ):
        with pytest.raises(PermissionError):
            unowned_folder.discard()
    with pytest.raises(ValueError, match="not a name within"):
        folder.fresh_child("own").child("../..")


def test_work_folder_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_work_folder(spark).path.startswith(checkpoint_dir)
    with scratch_folder(spark) as scratch:
        scratch.create()
    assert not scratch.has("")


def test_cluster_never_falls_back_to_a_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context))
