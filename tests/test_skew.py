"""Tests that skew-aware operators return exact results and keep partitions balanced."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tests.support import collect_sorted
from tidemark.operators import sequences
from tidemark.operators.components import connected_components
from tidemark.operators.constants import create_literal_df
from tidemark.operators.keyed import join_group_stats
from tidemark.operators.quantiles import exact_percentiles
from tidemark.operators.sequences import MIN_SEGMENT_ROWS, Sequences


@pytest.fixture
def cluster(session_with):
    """Return a session configured to process small inputs as if they were large."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            MIN_SEGMENT_ROWS: 50,
        }
    )


def make_skewed_df(spark, hot_key: str = "NULL"):
    """Build 6,000 rows, half of them sharing one hot key, with long runs of null values."""
    return spark.range(0, 6000, 1, 16).selectExpr(
        f"CAST(IF(id % 2 = 0, {hot_key}, id % 501) AS string) AS key",
        "id DIV 1000 AS time",
        "id",
        "IF(id % 900 < 500, NULL, hash(id)) AS value",
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    ("keys", "hot_key"), [(["key"], "NULL"), (["key"], "'3'"), ([], "NULL")]
)
def test_segmented_scans_match_window_functions(cluster, keys, hot_key):
    df = make_skewed_df(cluster, hot_key)
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = df.withColumns(
        {
            "before": lag(struct("value")).over(window),
            "after": lead(struct("value")).over(window),
            "known": last("value", ignorenulls=True).over(window),
            "record": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "total": F.sum("value").over(window),
        }
    )
    actual_df = Sequences(df, keys, ["time", "id"]).scan(
        df,
        before=sequences.previous("value"),
        after=sequences.following("value"),
        known=sequences.last_non_null("value"),
        record=sequences.max_preceding("value"),
        total=sequences.running_sum("value"),
    )
    actual = actual_df.select(
        struct(*expected_df.columns), spark_partition_id()
    ).collect()
    assert Counter(row for row, _ in actual) == Counter(expected_df.collect())
    assert (
        max(Counter(partition_id for _, partition_id in actual).values())
        < len(actual) / 5
    )


@pytest.mark.parametrize("copies", [3, 3000])
def test_distinct_removes_any_number_of_duplicates(cluster, copies):
    df = make_skewed_df(cluster)
    duplicates_df = df.filter("id = 8").withColumn(
        "copy", explode(expr(f"sequence(1, {copies})"))
    )
    input_df = df.union(duplicates_df.drop("copy"))
    key_sequences = Sequences(input_df, ["key"], ["id"])
    numbered_df = key_sequences.scan(
        key_sequences.distinct(input_df), place=sequences.running_sum(lit(1))
    )
    assert collect_sorted(numbered_df.filter("key IS NULL").select("id", "place")) == [
        (2 * index, index + 1) for index in range(3000)
    ]


def test_join_group_stats_keeps_partitions_balanced_with_hot_key(cluster):
    df = cluster.range(0, 40_000, 1, 16).selectExpr("IF(id % 2 = 0, NULL, id) AS key")
    joined_df = join_group_stats(df, df.groupBy("key").count(), ["key"], "count")
    sizes_df = joined_df.groupBy("count").agg(count("*").alias("rows"))
    assert collect_sorted(sizes_df) == [(1, 20_000), (20_000, 20_000)]
    assert largest_partition_share(joined_df) < 0.1


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(0)
    samples = {
        None: [rng.randrange(-(2**24), 2**24) for _ in range(200)] + [7] * 100,
        "one": [5],
        "two": [2**40, -1],
    }
    counts = [
        (group, *pair)
        for group, values in samples.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_literal_df(
        spark, counts, "name string, value bigint, count bigint"
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    assert collect_sorted(
        exact_percentiles(histogram_df, ["name"], "value", percentiles)
    ) == [
        (
            group,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for group, values in samples.items()
    ]


def test_connected_components_across_multiple_partitions(spark):
    path_nodes = random.Random(0).sample(range(-300, 300), 600)
    edges = [*pairwise(path_nodes), *((1000, node) for node in range(700, 1300))]
    edges += [(2000, 2001), (2001, 2000), (2001, 2002), (2002, 2000)]
    labels_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), 150
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert collect_sorted(components_df.drop("component")) == [
        (-300, 299, 600),
        (700, 1299, 600),
        (2000, 2002, 3),
    ]
