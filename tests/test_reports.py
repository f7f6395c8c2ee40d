"""Tests for cube aggregations: exact subtotals, distinct member counts and shuffle behavior."""

import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.support import get_physical_plan, collect_sorted
from tidemark.functions.numbers import total
from tidemark.operators.constants import create_literal_df
from tidemark.operators.reports import (
    _find_skewed_members,
    _repartition_with_salt,
    totals_cube,
)
from tidemark.plans.reports import amount_cube

GROUPS = ["city", "kind", "month"]
SALE_SCHEMA = "city string, kind string, month int, paid boolean, buyer long, amount decimal(12,2)"


def odd_sales(spark):
    """Build synthetic edge-case sales: nulls in every column, near-identical strings and duplicates."""
    column_values = [
        [None, "", "Pune", "pune", "Pune "],
        [None, "café", "cafe\N{COMBINING ACUTE ACCENT}"],
        [None, 1, 2, 3],
        [None, True, False],
        [None, -1, *[0] * 10, *range(1, 20)],
        [None, *map(Decimal, ["0.00", "-3.10", "0.01", "9999999999.99"])],
    ]
    random_choice = random.Random(1).choice
    rows = [tuple(map(random_choice, column_values)) for _ in range(150)]
    null_buyer_row = ("Agra", "tea", 4, True, None, None)
    return create_literal_df(
        spark, [*rows, *rows[:30], null_buyer_row, (None,) * 6], SALE_SCHEMA
    )


def assert_equals_plain_cube(sales_df, group_cols):
    expected_df = sales_df.cube(*group_cols).agg(
        count("*").alias("row_count"),
        count_distinct("buyer").alias("members"),
        total("amount").alias("total_amount"),
    )
    actual_df = totals_cube(sales_df, group_cols, "amount", "buyer")
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.fixture
def cluster(session_with):
    """Return a session with AQE coalescing disabled, so small inputs use all shuffle partitions."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.parametrize(
    "groups",
    [[], ["city"], ["buyer", "city"], GROUPS, ["paid", "month", "kind", "city"]],
)
def test_totals_cube_matches_builtin_cube_on_edge_cases(cluster, groups):
    assert_equals_plain_cube(odd_sales(cluster).repartition(3), groups)


@pytest.mark.parametrize(
    ("buyer", "busy"),
    [
        ("id % 499", []),
        ("IF(id < 800, 0, id % 499)", [0]),
        ("IF(id < 800, NULL, id % 499)", []),
        ("id % 3", [0, 1, 2]),
        ("NULL", []),
    ],
)
def test_skewed_members_are_salted_and_counted_once(cluster, buyer, busy):
    sales_df = cluster.range(0, 4000, 1, 4).selectExpr(
        "string(id % 41) AS city",
        "string(id % 7) AS kind",
        "id % 5 AS month",
        f"CAST({buyer} AS long) AS buyer",
        "CAST(id / 100 AS decimal(12,2)) AS amount",
    )
    assert_equals_plain_cube(sales_df, GROUPS)

    df = sales_df.withColumnRenamed("buyer", "_member")
    assert collect_sorted(_find_skewed_members(df)) == [(member,) for member in busy]
    salted_df = _repartition_with_salt(df, _find_skewed_members(df), GROUPS)
    partition_sizes = Counter(salted_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 800


@pytest.mark.parametrize("groups", [[], GROUPS])
def test_totals_cube_is_empty_for_empty_input(spark, groups):
    sales_df = create_literal_df(spark, [], SALE_SCHEMA)
    assert totals_cube(sales_df, groups, "amount", "buyer").collect() == []


def test_customer_ids_are_not_shuffled_after_cube_expansion(spark, data_dirs):
    plan = get_physical_plan(amount_cube(spark, data_dirs["small"])).partition(
        "= Subqueries ="
    )[0]
    _, plan_after_expand = re.split(r"\n\(\d+\) (?:Expand|Generate)", plan, maxsplit=1)
    exchange_inputs = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", plan_after_expand)
    )
    shuffled_cols = set(re.findall(r"(\w+)#", exchange_inputs))
    assert "city" in shuffled_cols
    assert not shuffled_cols & {"customer_id", "_member"}


def test_orders_are_partially_aggregated_before_first_shuffle(spark, data_dirs):
    plan = get_physical_plan(amount_cube(spark, data_dirs["small"]))
    assert plan.index("partial_sum(amount#") < plan.index(") Exchange\n")
