"""Business reports on the lake's order table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from tidemark.functions.clock import format_day
from tidemark.operators import reports
from tidemark.plans import sql
from tidemark.plans.orders import read_table


def amount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount per city."""
    lake = read_table(spark, data_dir, "lake_orders")
    return reports.totals_by(lake, ["city"], "amount").drop("row_count")


AMOUNT_BY_CITY_SQL = (
    f"SELECT city, {sql.total()} AS total_amount FROM lake_orders GROUP BY city"
)


def amount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, distinct customers and amount over a cube of city, category and month.

    Rolled-up dimensions are null in subtotal rows. The distinct customer count is exact.
    """
    month = substring_index(format_day("created_at"), "-", 2)
    lake = read_table(spark, data_dir, "lake_orders").withColumn("order_month", month)
    cube = reports.totals_cube(
        lake, ["city", "category", "order_month"], "amount", "customer_id"
    )
    return cube.withColumnsRenamed({"row_count": "order_count", "members": "customers"})


AMOUNT_CUBE_SQL = f"""
SELECT city, category, strftime(created_at, '%Y-%m') AS order_month, count(*) AS order_count,
       count(DISTINCT customer_id) AS customers, {sql.total()} AS total_amount
FROM lake_orders GROUP BY CUBE (city, category, order_month) HAVING count(*) > 0
"""


def top_customers_by_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` customers in each city by total order amount.

    Ties go to the lower customer id. `city_amount` covers all of the city's customers.
    """
    lake = read_table(spark, data_dir, "lake_orders")
    return reports.top_members(lake, "city", "customer_id", "amount", count).selectExpr(
        "city",
        "rank AS customer_rank",
        "customer_id",
        "row_count AS order_count",
        "total_amount",
        "group_amount AS city_amount",
    )


TOP_CUSTOMERS_BY_CITY_SQL = f"""
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, customer_id)::INT
           AS customer_rank,
       customer_id, count(*) AS order_count, {sql.total()} AS total_amount,
       sum(sum(amount)) OVER (PARTITION BY city)::DECIMAL(22,2) AS city_amount
FROM lake_orders GROUP BY city, customer_id QUALIFY customer_rank <= 10
"""
