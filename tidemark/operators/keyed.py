"""Null-safe joins and deduplication by key.

Broadcast hints are only used when the row count is known. Otherwise Spark broadcasts a side if it
is small enough, or shuffles and splits skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    struct,
)
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from tidemark.functions.rows import all_of

MAX_BROADCAST_ROWS = 1_000_000

_MAX_LARGE_GROUPS = 10_000
_MAX_KEY_RANGES = 16
# Log-scale buckets span about 0.1% of a key's magnitude: at most 180,000, even for 38-digit keys.
_GROUPS_PER_LOG_UNIT = 1024


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ordering: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to `ordering`; nulls rank lowest.

    Spark applies the rank filter before and after the shuffle, so each input split sends at most
    one row per key, even for skewed keys.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, ordering))
    ranked = df.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter("_rank = 1").drop("_rank")


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Null-safe join on `keys` and an optional extra condition, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    joined = left.join(right.withColumnsRenamed(aliases), all_of(conditions), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key occurs in `right`."""
    return join_on_keys(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`."""
    return join_on_keys(left, right.select(*keys), keys, "left_anti")


def filter_by_key_ranges(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to a few ranges of the first key column that cover every key in `lookup`.

    `lookup` is evaluated eagerly. The range predicates are pushed down to the scan, which then
    skips most of a table sorted by key. Numeric keys are split at their widest gaps, so one old key
    among recent ones adds only a narrow range. No filter is applied unless the key has an integral,
    decimal, string, binary or date type.
    """
    key = col(keys[0])
    key_type = lookup.select(keys[0]).schema[0].dataType
    is_numeric = isinstance(key_type, (IntegralType, DecimalType))
    if is_numeric:
        bucket = floor(asinh(key) * _GROUPS_PER_LOG_UNIT)
    elif isinstance(key_type, (StringType, BinaryType, DateType)):
        bucket = pmod(F.hash(key), lit(_MAX_KEY_RANGES))
    else:
        return df
    bucket_bounds = (
        lookup.filter(key.isNotNull()).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    ranges = sorted(row[1:] for row in bucket_bounds.collect())
    if is_numeric and ranges:
        indexes_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_points = [0, *sorted(indexes_by_gap[: _MAX_KEY_RANGES - 1]), len(ranges)]
        ranges = [
            (ranges[start][0], ranges[end - 1][1])
            for start, end in pairwise(split_points)
        ]
    predicates = (
        key.between(*(lit(bound).cast(key_type) for bound in bounds))
        for bounds in ranges
    )
    return df.filter(reduce(or_, predicates, key.isNull()))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join for a narrow DataFrame based on its actual row count.

    Spark's own estimate does not account for rows dropped by a filter or added by an explode.
    """
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def join_group_stats(
    df: DataFrame, stats: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Join `df` to `stats`, which has one row for every group with its size in `count_column`.

    Stats for large groups are broadcast to avoid shuffling skewed keys. Only groups that fit in
    one task are shuffled. Both inputs are read more than once.
    """
    # At most n groups can each hold 1/n of all rows, which bounds the broadcast size.
    is_large = (
        col(count_column) >= stats.agg(F.sum(count_column) / _MAX_LARGE_GROUPS).scalar()
    )
    large_group_stats = broadcast(stats.filter(is_large))
    small_group_rows = join_on_keys(anti_join(df, large_group_stats, keys), stats, keys)
    return join_on_keys(df, large_group_stats, keys).union(small_group_rows)


def join_as_structs(
    keys: Sequence[str], how: str = "full", **sides: DataFrame
) -> DataFrame:
    """Join two tables on unique keys, returning the keys and each side's row as a struct.

    The structs are named after the keyword arguments and are null where a side has no match.
    """
    left, right = (
        df.select(*keys, struct(*df.columns).alias(name)) for name, df in sides.items()
    )
    return join_on_keys(left, right, keys, how)
