"""Synthetic corpora and the edge-case rows that every corpus operator must handle."""

import os
import random
import re
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_physical_plan

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "_salt",
        "anchor",
        "bucket",
        "content",
        "copies",
        "count",
        "data",
        "digest",
        "epoch",
        "id",
    ),
    *(
        "group",
        "item",
        "kept",
        "key",
        "license",
        "offset",
        "range",
        "row",
        "score",
        "size",
        "tree",
    ),
)


def sample_data_dir(size: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], size))


def load_sample_rows(table: str = "documents", size: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(size)}/{table}.parquet").to_pylist()


def load_sample_texts(size: str = "sf0.001") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows(size=size)}


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate a text of random pseudo-words. Different seeds produce unrelated texts."""
    rng = random.Random(str(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with three partitions from the given texts."""
    provided = {"doc_id": list(texts), "text": list(texts.values())} | columns
    values = {name: provided.get(name, [None] * len(texts)) for name in SCHEMA.names}
    return spark.createDataFrame(pa.table(values, SCHEMA)).repartition(3)


def add_edge_cases(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-ID copy of every row, plus columns with conflicting names."""
    null_id_df = docs.withColumn(id_column, docs[id_column] + None)
    return (
        docs.union(docs)
        .union(null_id_df)
        .selectExpr("*", *(f"7 AS `{n}`" for n in CONFLICTING_COLUMNS))
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(id_column): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
