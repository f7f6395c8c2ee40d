"""Tests for the rows and options passed to the Hudi writer. The Hudi bundle is not required."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import ITEM_SPEC, make_batch, make_item, collect_sorted
from tidemark import HudiTable, Settings


@pytest.fixture
def writes(monkeypatch) -> list[tuple]:
    """Patch `DataFrameWriter.save` to record the rows, mode and options of each call."""
    calls = []

    def fake_save(writer, path, table_format, mode, **options):
        assert (path, table_format) == ("/lake/items", "hudi")
        calls.append(
            (
                collect_sorted(writer._df.select("id", "_hoodie_is_deleted")),
                mode,
                options,
            )
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    return calls


@pytest.mark.parametrize(
    ("write", "rows", "mode", "operation"),
    [
        (HudiTable.load, [(1, False)], "overwrite", "bulk_insert"),
        (HudiTable.upsert, [(1, False), (2, True)], "append", "upsert"),
    ],
)
def test_load_and_upsert_write_expected_rows_and_options(
    spark, writes, write, rows, mode, operation
):
    table = HudiTable(spark, "/lake/items", ITEM_SPEC, "items")
    write(table, make_batch(spark, make_item(1, "a", 1), make_item(2, "b", 1, gone=1)))
    assert writes == [(rows, mode, table.writer_options(operation))]
    assert writes[0][2]["hoodie.datasource.write.operation"] == operation


def test_writer_options_are_derived_from_spec(spark):
    table = HudiTable(
        spark, "/lake/items", replace(ITEM_SPEC, keys=("id", "value")), "items"
    )
    assert table.writer_options("upsert").items() >= {
        ("hoodie.datasource.write.recordkey.field", "id,value"),
        ("hoodie.datasource.write.precombine.field", "changed"),
        ("hoodie.datasource.write.partitionpath.field", "day"),
        ("hoodie.index.type", "GLOBAL_SIMPLE"),
        ("hoodie.compact.inline.max.delta.commits", "3"),
    }
    cow_table = replace(
        table, spec=replace(ITEM_SPEC, keys_move=False), table_type="COPY_ON_WRITE"
    )
    assert cow_table.writer_options("upsert")["hoodie.index.type"] == "SIMPLE"
    assert "hoodie.compact.inline" not in cow_table.writer_options("upsert")


def test_open_sink_builds_hudi_table_from_settings(spark):
    target_options = {
        "table_name": "lake_items",
        "compact_every_commits": 5,
        "parallelism": 64,
    }
    settings = Settings.from_document(
        {
            "source": {
                "path": "/landing",
                "table": "items",
                "key": "id",
                "watermark_col": "at",
            },
            "target": {"path": "/lake/items", "partition": "day", **target_options},
            "state_path": "/lake/runs",
        }
    )
    assert settings.open_sink(spark, "hudi") == HudiTable(
        spark, "/lake/items", settings.spec, "lake_items", "MERGE_ON_READ", 5, 64
    )


def test_rejects_tiebreak_columns(spark):
    with pytest.raises(ValueError, match="exactly one column"):
        HudiTable(
            spark, "/lake/items", replace(ITEM_SPEC, tiebreak=("value",)), "items"
        )
