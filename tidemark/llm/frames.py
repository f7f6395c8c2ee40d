"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tidemark.session import scoped_settings
from tidemark.storage import Folder, materialize

SALTS = 1024

_STAGE_SETTINGS = {
    # Keep Arrow batches small: several copies of each are held off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialise(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write `df` to shared storage, clean up its shuffle files, and read it back."""
    with scoped_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, parent_folder)


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row whose JSON representation sorts last.

    The duplicate check reads only the id column, so full rows are not shuffled if ids are unique.
    """
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids = df.groupBy(id_column).count().filter("count > 1").select(id_column)
    if duplicate_ids.isEmpty():
        return df
    packed = df.select(col(id_column).alias("id"), struct("*").alias("row"))
    return (
        packed.groupBy("id")
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, **extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_columns`, with one row per document."""
    columns = {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    columns |= {
        name: col(c) if isinstance(c, str) else c for name, c in extra_columns.items()
    }
    df = deduplicate_by_id(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )
    return df.withColumn("text", coalesce("text", lit("")))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving all columns."""
    ids = materialise(excluded.select("doc_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` to `lookup_df`, which has one row per key, using a salted join key.

    Hashing `salt_cols` spreads each key over up to `SALTS` tasks. Lookup rows are replicated only
    for the salts in use, so rare keys add no overhead. `skewed_df` is read twice.
    """
    salted = skewed_df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(SALTS)))
    replicated = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def sha256(value: Column | str) -> Column:
    """Return the SHA-256 digest as a 32-byte binary column."""
    return unhex(sha2(value, 256))
