"""Small DataFrames built from literal rows, such as a plan or run reports."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of scalar values and a DDL schema.

    The rows are embedded in the query plan as a single literal. Unlike `createDataFrame`, this
    starts no Python worker and applies no time zone conversion to naive timestamps.
    """
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    literal = from_json(lit(json.dumps(string_rows)), "array<array<string>>")
    cast_exprs = (
        f"CAST(texts[{index}] AS {field.dataType.simpleString()}) AS `{field.name}`"
        for index, field in enumerate(StructType.fromDDL(schema))
    )
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(explode(literal).alias("texts")).selectExpr(*cast_exprs)
