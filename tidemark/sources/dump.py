"""Migrate a table from a text dump that may contain invalid values."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, lit, struct, when

from tidemark.lake.replica import Replica
from tidemark.lake.table import LakeTable
from tidemark.operators.shape import prepare_batch
from tidemark.storage import materialize, scratch_folder

log = logging.getLogger(__name__)

Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class DumpReport:
    """Line counts by load outcome. The four counts sum to the number of lines in the dump."""

    loaded: int
    deleted: int
    superseded: int
    quarantined: int


def validate_lines(lines_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse each line into a typed `row`, or keep it as `raw` with its `failing_columns`.

    A parser rejects a value by returning null. Columns without a parser pass through unchanged.
    """
    typed_cols = (
        parsers[c](col(c)).alias(c) if c in parsers else c for c in lines_df.columns
    )
    failing_cols = array(*(when(isnull(f"row.{name}"), lit(name)) for name in parsers))
    return (
        lines_df.select(
            struct(*lines_df.columns).alias("raw"), struct(*typed_cols).alias("row")
        )
        .withColumn("failing_columns", array_compact(failing_cols))
        .selectExpr(
            "IF(size(failing_columns) = 0, row, NULL) AS row",
            "IF(size(failing_columns) > 0, raw, NULL) AS raw",
            "failing_columns",
        )
    )


def load_dump(
    lines_df: DataFrame,
    parsers: Mapping[str, Parser],
    replica: Replica,
    quarantine: LakeTable,
) -> DumpReport:
    """Overwrite `replica` with the latest valid row per key, and `quarantine` with invalid rows."""
    with scratch_folder(lines_df.sparkSession) as scratch:
        validated_df = materialize(validate_lines(lines_df, parsers), scratch)
        valid_df = validated_df.filter("size(failing_columns) = 0").select("row.*")
        invalid_df = validated_df.filter("size(failing_columns) > 0").select(
            "raw.*", "failing_columns"
        )
        quarantine.overwrite(invalid_df)
        replica.load(prepare_batch(valid_df, replica.spec))
        key_counts_df = valid_df.groupBy(*replica.spec.keys).count()
        key_count, valid_count = key_counts_df.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
    loaded_count = replica.read().count()
    report = DumpReport(
        loaded_count,
        key_count - loaded_count,
        valid_count - key_count,
        quarantine.read().count(),
    )
    log.info("Loaded a dump into %s: %s", replica.base.root.path, report)
    return report
