"""Reconciliation of a source with its lake replica, from row counts down to individual values.

The source has one row per key. Only its columns are compared; the lake may have more.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tidemark.functions.clock import (
    MICROS_PER_MINUTE,
    clock_literal,
    to_calendar_date,
    format_day,
    micros_between,
    to_local_time,
)
from tidemark.functions.numbers import floor_to, total
from tidemark.functions.rows import differing_fields, fingerprint
from tidemark.operators.capture import DEFAULT_OVERLAP, active_rows
from tidemark.operators.keyed import join_as_structs
from tidemark.operators.shape import with_partition_day
from tidemark.spec import TableSpec

RANGE_WIDTHS = (16**5, 16**4, 16**3, 16**2, 16)

# Every UTC offset is a multiple of 15 minutes and at most 14 hours.
_TZ_OFFSET_STEP_MICROS = 15 * MICROS_PER_MINUTE
_MAX_TZ_OFFSET_MICROS = 14 * 60 * MICROS_PER_MINUTE
_SAMPLE_BUCKETS = 2**32


def _union_source_and_lake(
    source: DataFrame, lake: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both tables, marking each row's origin with `_in_source`."""
    return source.select(*columns, lit(True).alias("_in_source")).union(
        lake.select(*columns, lit(False))
    )


def _side_counts() -> list[Column]:
    return [
        expr("count_if(_in_source) AS source_rows"),
        expr("count_if(NOT _in_source) AS lake_rows"),
    ]


def _content_differs(columns: Sequence[str]) -> Column:
    """Return an aggregate over the unioned tables that is true if any row is unmatched.

    Identical rows cancel out in two 64-bit XOR checksums, so only partial aggregates are shuffled.
    """
    first_differs, second_differs = (
        bit_xor(fingerprint(columns, seed)) != 0 for seed in (1, 2)
    )
    return first_differs | second_differs


def compare_counts(
    source: DataFrame, lake: DataFrame, spec: TableSpec, upper_bound: datetime | None
) -> DataFrame:
    """Return one row counting the active `source_rows` up to `upper_bound` and all `lake_rows`."""
    return _union_source_and_lake(active_rows(source, spec, upper_bound), lake, []).agg(
        *_side_counts()
    )


def compare_partitions(
    source: DataFrame, lake: DataFrame, spec: TableSpec, amount_column: str
) -> DataFrame:
    """Compare counts, amounts and content per partition; `verdict` names the first mismatch."""
    live_source = with_partition_day(source.filter(~spec.is_deleted()), spec)
    in_source = col("_in_source")
    partition_stats = (
        _union_source_and_lake(live_source, lake, live_source.columns)
        .groupBy(spec.partition)
        .agg(
            *_side_counts(),
            total(when(in_source, col(amount_column))).alias("source_amount"),
            total(when(~in_source, col(amount_column))).alias("lake_amount"),
            _content_differs(source.columns).alias("_differs"),
        )
    )
    verdict = (
        when(expr("source_rows <> lake_rows"), "count_differs")
        .when(expr("source_amount <> lake_amount"), "amount_differs")
        .when(col("_differs"), "content_differs")
        .otherwise("equal")
    )
    return partition_stats.withColumn("verdict", verdict).drop("_differs")


def compare_key_ranges(
    source: DataFrame,
    lake: DataFrame,
    spec: TableSpec,
    widths: Sequence[int] = RANGE_WIDTHS,
) -> DataFrame:
    """Return the ranges of the first key column whose rows differ, at each of the nested `widths`.

    Each table is read once. The narrowest ranges are compared, then rolled up into the wider ones.
    """
    min_width = min(widths)
    leaf_ranges = (
        _union_source_and_lake(source.filter(~spec.is_deleted()), lake, source.columns)
        .groupBy(floor_to(col(spec.keys[0]), min_width).alias("_start"))
        .agg(*_side_counts(), _content_differs(source.columns).alias("_differs"))
        .withColumn("_differs", expr("_differs OR source_rows <> lake_rows"))
    )
    width = col("range_width")
    return (
        leaf_ranges.withColumn(
            "range_width", explode(lit(list(widths)).cast("array<bigint>"))
        )
        .filter(col("_differs") | (width > min_width))
        .groupBy(width, floor_to(col("_start"), width).alias("range_start"))
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("lake_rows").alias("lake_rows"),
            bool_or("_differs").alias("_differs"),
        )
        .filter("_differs")
        .drop("_differs")
    )


def compare_rows(
    source: DataFrame,
    lake: DataFrame,
    spec: TableSpec,
    watermark: datetime | None,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Return each mismatched key with its `issue`, `changed_columns` and `in_next_window`."""
    flagged = source.withColumn("_deleted", spec.is_deleted())
    joined = join_as_structs(
        spec.keys, source=flagged, lake=lake.select(*source.columns)
    )
    changed_columns = differing_fields("source", "lake", source.columns)
    lake_version = col(f"lake.{spec.version}")
    source_version = col(f"source.{spec.version}")
    issue = (
        when(isnull("source"), "hard_deleted")
        .when(col("source._deleted"), when(isnotnull("lake"), "soft_deleted"))
        .when(isnull("lake"), "missing")
        .when(lake_version < source_version, "behind")
        .when(lake_version > source_version, "ahead")
        .when(changed_columns != "", "different")
    )
    lower_bound = clock_literal(watermark and watermark - overlap)
    in_next_window = col(f"source.{spec.watermark_column}") > lower_bound
    return joined.select(
        *spec.keys,
        issue.alias("issue"),
        when(isnotnull("source") & isnotnull("lake"), changed_columns).alias(
            "changed_columns"
        ),
        coalesce(in_next_window, lit(False)).alias("in_next_window"),
    ).filter("issue IS NOT NULL")


def compare_sample(
    source: DataFrame, lake: DataFrame, spec: TableSpec, fraction: float, seed: int = 0
) -> DataFrame:
    """Return one row estimating the `missing_share` and `different_share` of live source rows.

    Keys are sampled by hash, so both sides select the same keys before the shuffle.
    """
    bucket = pmod(xxhash64(lit(seed), *spec.keys), lit(_SAMPLE_BUCKETS))
    in_sample = bucket < int(fraction * _SAMPLE_BUCKETS)
    live_source = source.filter(~spec.is_deleted())
    lake_sample = lake.filter(in_sample).select(*source.columns)
    joined = join_as_structs(
        spec.keys, "left", source=live_source.filter(in_sample), lake=lake_sample
    )
    stats = joined.selectExpr(
        "count(*) AS sampled",
        "try_divide(count_if(lake IS NULL), count(*)) AS missing_share",
        "try_divide(count_if(lake <> source), count(*)) AS different_share",
    )
    return stats.select(
        live_source.agg(count("*")).scalar().alias("population"), *stats.columns
    )


def detect_timezone_shifts(
    source: DataFrame, lake: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count rows whose creation time differs by a plausible UTC offset, per offset and load day."""
    time_columns = [spec.partition_from, spec.version]
    joined = join_as_structs(
        spec.keys,
        "inner",
        source=source.select(*spec.keys, *time_columns),
        lake=lake.select(*spec.keys, *time_columns, spec.partition, spec.load_time),
    )
    shift, version_shift = (
        micros_between(f"source.{name}", f"lake.{name}") for name in time_columns
    )
    load_time = col(f"lake.{spec.load_time}")
    in_wrong_partition = col(f"lake.{spec.partition}") != format_day(
        f"source.{spec.partition_from}"
    )
    return (
        joined.filter(
            (shift % _TZ_OFFSET_STEP_MICROS == 0)
            & F.abs(shift).between(1, _MAX_TZ_OFFSET_MICROS)
        )
        .groupBy(
            (shift / MICROS_PER_MINUTE).cast("int").alias("shift_minutes"),
            to_calendar_date(to_local_time(load_time)).alias("load_day"),
        )
        .agg(
            count("*").alias("shifted_rows"),
            count_if(version_shift == shift).alias("version_shifted"),
            count_if(in_wrong_partition).alias("wrong_day"),
            F.min(load_time).alias("first_load"),
            F.max(load_time).alias("last_load"),
        )
    )
