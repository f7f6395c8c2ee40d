"""Materialized aggregates maintained incrementally from a table's changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidemark.functions.numbers import sum_or_zero, total
from tidemark.lake.table import LakeTable, Snapshot
from tidemark.operators.merge import to_signed_rows, aggregate_deltas
from tidemark.operators.reports import totals_by


class TotalsTable:
    """An aggregate table with the `row_count` and `total_amount` of each non-empty group."""

    def __init__(
        self, spark: SparkSession, path: str, group_cols: Sequence[str], amount: str
    ):
        self.table = LakeTable(spark, path)
        self.groups = list(group_cols)
        self.amount = amount

    @property
    def inputs(self) -> list[str]:
        """The source columns required to compute the totals."""
        return [*self.groups, self.amount]

    def rebuild(self, df: DataFrame) -> Snapshot:
        """Recompute the totals from the full source table."""
        return self.table.overwrite(totals_by(df, self.groups, self.amount))

    def refresh(self, changes_df: DataFrame, change_set: int) -> Snapshot:
        """Update the totals incrementally from the output of `winning_changes`."""
        return self.add(to_signed_rows(changes_df, self.inputs), change_set)

    def add(self, signed_df: DataFrame, change_set: int) -> Snapshot:
        """Add each row to the totals or subtract it, according to its sign.

        Addition is not idempotent, so the change set number is committed with the totals and
        replayed change sets are skipped.
        """
        snapshot = self.table.written_snapshot()
        if change_set <= snapshot.notes.get("change_set", -1):
            return snapshot
        totals_df = (
            self.table.read(snapshot)
            .unionByName(aggregate_deltas(signed_df, self.groups, self.amount))
            .groupBy(*self.groups)
            .agg(
                F.sum("row_count").alias("row_count"),
                total("total_amount").alias("total_amount"),
            )
            .filter("row_count > 0")
        )
        return self.table.overwrite(totals_df, snapshot, change_set=change_set)

    def changes_since(self, baseline: Snapshot) -> DataFrame:
        """Return the current totals with `count_change` and `amount_change` since `baseline`.

        Includes groups present in either snapshot.
        """
        new_df = self.table.read()
        old_df = self.table.read(baseline)
        signed_df = new_df.withColumn("sign", lit(1)).union(
            old_df.withColumn("sign", lit(-1))
        )
        return signed_df.groupBy(*self.groups).agg(
            sum_or_zero(expr("IF(sign = 1, row_count, 0)")).alias("row_count"),
            total(expr("IF(sign = 1, total_amount, 0)")).alias("total_amount"),
            sum_or_zero(expr("sign * row_count")).alias("count_change"),
            total(expr("sign * total_amount")).alias("amount_change"),
        )
