"""Aggregate reports over a replicated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    getbit,
    grouping,
    isnull,
    lit,
    rank,
    row_number,
    when,
)

from tidemark.functions.numbers import sum_or_zero, total
from tidemark.operators.keyed import join_on_keys

_MAX_PARTITION_SHARE = 0.25


def totals_by(df: DataFrame, group_cols: Sequence[str], amount_col: str) -> DataFrame:
    """Return `row_count` and exact `total_amount` per group; one row if `group_cols` is empty."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), total(amount_col).alias("total_amount")
    )


def totals_cube(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, member_col: str
) -> DataFrame:
    """Compute `totals_by` and the exact distinct `members` count for every subset of `group_cols`.

    A distinct count over a cube shuffles each member once per subtotal it belongs to, so it is
    only used for the few skewed members that are too large for one task. Every other member's rows
    are co-located in one partition before being expanded into grouping sets, so only counts and
    sums are shuffled afterwards. `member_col` is scanned twice.
    """
    df = df.withColumn("_member", col(member_col))
    member_totals = totals_by(df, [*group_cols, "_member"], amount_col)
    row_count = F.sum("row_count").alias("row_count")
    total_amount = total("total_amount").alias("total_amount")
    if not group_cols:
        return member_totals.cube().agg(
            row_count, count("_member").alias("members"), total_amount
        )

    # Sorting by the last column lets one copy cover a grouping set with and without that column.
    *leading_cols, last_col = group_cols
    keys = ["_subset", *leading_cols]
    expanded = _expand_grouping_sets(
        _repartition_with_salt(member_totals, _find_skewed_members(df), group_cols),
        leading_cols,
    )
    window = Window.partitionBy("_member", "_salt", *keys).orderBy(last_col)
    ranked = expanded.withColumns(
        {"_number": row_number().over(window), "_rank": rank().over(window)}
    )
    # Count each member once per value of the last column, or once overall when it is rolled up.
    partial_totals = ranked.groupBy(*keys, last_col, "_busy_member").agg(
        row_count,
        total_amount,
        expr("count(_member) FILTER (WHERE _number = _rank) AS _with_last"),
        expr("count(_member) FILTER (WHERE _number = 1) AS _without_last"),
    )
    has_last_col = grouping(last_col) == 0
    non_skewed_count = when(has_last_col, sum_or_zero("_with_last")).otherwise(
        sum_or_zero("_without_last")
    )
    member_count = (non_skewed_count + count_distinct("_busy_member")).alias("members")
    grouped = partial_totals.groupingSets([[*keys, last_col], keys], *keys, last_col)
    return grouped.agg(row_count, member_count, total_amount).drop("_subset")


def _find_skewed_members(df: DataFrame) -> DataFrame:
    """Return each `_member` that would fill too much of a shuffle partition, as `_busy_member`.

    The result is bounded to a few members per partition, regardless of input size or cardinality.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member_counts = df.filter("_member IS NOT NULL").groupBy("_member").count()
    skew_threshold = member_counts.agg(
        F.sum("count") / num_partitions * _MAX_PARTITION_SHARE
    ).scalar()
    return member_counts.filter(col("count") > skew_threshold).selectExpr(
        "_member AS _busy_member"
    )


def _repartition_with_salt(
    df: DataFrame, skewed_members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Repartition by `_member`, using `_salt` to spread skewed and null members across partitions.

    For skewed members, the value moves to `_busy_member` and `_member` is set to null.
    """
    flagged = df.join(broadcast(skewed_members), expr("_member = _busy_member"), "left")
    flagged = flagged.withColumn(
        "_member", when(isnull("_busy_member"), col("_member"))
    )
    salted = flagged.withColumn("_salt", when(isnull("_member"), F.hash(*group_cols)))
    return salted.repartition("_member", "_salt")


def _expand_grouping_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each row once per `_subset` of `columns`, setting the excluded columns to null.

    Spark preserves output partitioning through an explode, but not through a cube.
    """
    expanded = df.withColumn("_subset", explode(lit(list(range(2 ** len(columns))))))
    for bit_index, column in enumerate(columns):
        is_included = getbit("_subset", lit(bit_index)) == 1
        expanded = expanded.withColumn(column, when(is_included, col(column)))
    return expanded


def top_members(
    df: DataFrame, group_col: str, member_col: str, amount_col: str, top_n: int
) -> DataFrame:
    """Return each group's `top_n` members by total amount, with `rank` and `group_amount`.

    Ties are broken by ascending member. Rows are aggregated per member first, and each task then
    emits only its local top N, so no task receives all members of a large group.
    """
    member_totals = totals_by(df, [group_col, member_col], amount_col)
    window = Window.partitionBy(group_col).orderBy(desc("total_amount"), member_col)
    top_ranked = member_totals.withColumn("rank", row_number().over(window)).filter(
        f"rank <= {top_n}"
    )
    group_totals = df.groupBy(group_col).agg(total(amount_col).alias("group_amount"))
    return join_on_keys(top_ranked, group_totals, [group_col])
