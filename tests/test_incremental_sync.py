"""Tests for the output table of an incremental sync."""

from tidemark.plans import syncs


def test_synced_table_is_readable_by_path_as_plain_parquet(spark, data_dirs):
    synced_df = syncs.incremental_sync(spark, data_dirs["small"])
    (path,) = {file.partition("/order_date=")[0] for file in synced_df.inputFiles()}
    assert "/load=" not in path
    parquet_df = (
        spark.read.schema(synced_df.schema).parquet(path).select(*synced_df.columns)
    )
    assert (
        parquet_df.orderBy("order_id").collect()
        == synced_df.orderBy("order_id").collect()
    )
