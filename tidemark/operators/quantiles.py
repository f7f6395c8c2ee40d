"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, when

from tidemark.functions.numbers import ceil_div, floor_div
from tidemark.operators.keyed import join_on_keys

_BLOCK_WIDTH = 2**16


def exact_percentiles(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per entry of `percentiles`.

    Percentile p is the value at rank `ceil(n * p / 100)`. `histogram` has one row per group and
    integer value, with its `count`; it is read twice. Values are bucketed into fixed-width blocks.
    Block totals identify the block containing each rank, and only those blocks are sorted, each
    with a bounded number of rows.
    """
    values = histogram.filter(isnotnull(value_column)).withColumn(
        "_block", floor_div(col(value_column), _BLOCK_WIDTH)
    )
    group_window = Window.partitionBy(*group_keys)
    group_size = F.sum("_rows").over(group_window)
    offset = F.sum("_rows").over(group_window.orderBy("_block")) - col("_rows")
    target_ranks = array(
        *(ceil_div(group_size * p, 100) - offset for p in percentiles.values())
    )
    blocks = (
        values.groupBy(*group_keys, "_block")
        .agg(F.sum("count").alias("_rows"))
        .withColumn("_places", target_ranks)
        .filter("exists(_places, place -> place BETWEEN 1 AND _rows)")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_keys, "_block").orderBy(value_column)
    )
    ranked = join_on_keys(values, blocks, [*group_keys, "_block"]).withColumn(
        "_through", running_count
    )

    def get_percentile(index: int) -> Column:
        contains_rank = expr(
            f"_places[{index}] BETWEEN _through - count + 1 AND _through"
        )
        return F.max(when(contains_rank, col(value_column)))

    agg_exprs = (
        get_percentile(index).alias(name) for index, name in enumerate(percentiles)
    )
    return ranked.groupBy(*group_keys).agg(*agg_exprs)
