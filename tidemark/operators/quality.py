"""Row-level data quality checks and referential integrity checks for replicated tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tidemark.functions.clock import clock_literal, format_day, to_local_time
from tidemark.operators.constants import create_literal_df
from tidemark.operators.keyed import join_on_keys, anti_join
from tidemark.spec import TableSpec


def replica_rules(
    spec: TableSpec, watermark: datetime | None, source_utc_offset: timedelta
) -> dict[str, Column]:
    """Return predicates that match invalid replica rows, keyed by rule name."""
    changed_at = col(spec.watermark_column)
    return {
        "flag_set": ~spec.is_active(),
        "wrong_day": ~equal_null(spec.partition, format_day(spec.partition_from)),
        "version_before_creation": changed_at < col(spec.partition_from),
        "beyond_watermark": changed_at > clock_literal(watermark),
        "loaded_before_change": to_local_time(spec.load_time, source_utc_offset)
        < changed_at,
    }


def find_violations(
    df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with the `keep` columns and `rule_name`."""
    violations = array(*(when(rule, lit(name)) for name, rule in rules.items()))
    return df.select(*keep, explode(violations).alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> dict[str, int]:
    """Count the rows that violate each rule, including rules with no violations."""
    counts = (count_if(rule).alias(name) for name, rule in rules.items())
    return df.agg(*counts).first().asDict()


def find_orphans(
    children: DataFrame, lake: DataFrame, source: DataFrame, parent_spec: TableSpec
) -> DataFrame:
    """Return child rows whose parent is not in the lake, with a `cause` derived from the source."""
    orphans = anti_join(children, lake, parent_spec.keys)
    delete_flags = source.select(
        *parent_spec.keys, parent_spec.is_deleted().alias("_deleted")
    )
    cause = (
        when(isnull("_deleted"), "not_in_source")
        .when(col("_deleted"), "soft_deleted")
        .otherwise("not_loaded")
    )
    joined = join_on_keys(orphans, delete_flags, parent_spec.keys, "left")
    return joined.select(*children.columns, cause.alias("cause"))


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, lengths and most common value.

    All columns are profiled in one scan, and value counts are pre-aggregated before the shuffle.
    """
    values = df.unpivot([], list(columns), "column_name", "value")
    counts = values.groupBy("column_name", "value").count()
    # Add zero-count rows so that every column is reported even if the table is empty.
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, count bigint",
    )
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("sum(IF(trim(value) = '', count, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min_by(value, (-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
