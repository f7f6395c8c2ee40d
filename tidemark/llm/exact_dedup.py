"""Sort-based exact deduplication using only built-in DataFrame functions.

Normalised bytes are range-partitioned on sampled splitters, Spark's external sort makes duplicates
adjacent, and each row is compared in full with the previous row. Digests only help to partition
rows; they are never used to test equality.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.frames import materialise, select_texts

MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 20

# A splitter is a text prefix, a digest prefix and an id hash. The digest spreads texts with a
# common prefix across ranges, and the id hash does the same for duplicates of one text.
_OPENING_BYTES = 16
_DIGEST_BYTES = 16
_ID_BYTES = 4
_CONTENT_BYTES = _OPENING_BYTES + _DIGEST_BYTES
_SPLITTER_BYTES = _CONTENT_BYTES + _ID_BYTES


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    num_ranges: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared bytewise after `lower_ascii`, and null and empty texts form one group. `keep`
    selects which id to retain per group. Texts are shuffled once into `num_ranges` partitions,
    which defaults to the session's shuffle partitions and is capped at `MAX_RANGES`. A large
    duplicate group spans several ranges. Rows are deduplicated by id, null ids are dropped, extra
    columns are ignored, and empty input produces empty output.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    num_ranges = num_ranges or int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    texts = select_texts(docs)
    splitters = _sample_splitters(texts, min(num_ranges, MAX_RANGES))
    by_run = Window.partitionBy("range", "run")
    runs_df = materialise(
        _assign_run_ids(_add_range_keys(texts), splitters).withColumns(
            {
                "run_keep_id": agg_func("doc_id").over(by_run),
                "run_size": count("*").over(by_run),
            }
        )
    )
    # At most two runs per range touch a splitter, so `MAX_RANGES` bounds this broadcast table.
    boundary_groups = (
        runs_df.filter(col("cut_content").isNotNull())
        .groupBy("cut_content")
        .agg(
            agg_func("run_keep_id").alias("keep_id"),
            F.sum("run_size").alias("group_size"),
            collect_list(struct("range", "run")).alias("runs"),
        )
        .select(inline("runs"), "keep_id", "group_size")
    )
    keep_id = coalesce("keep_id", "run_keep_id")
    return runs_df.join(broadcast(boundary_groups), ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def _add_range_keys(texts: DataFrame) -> DataFrame:
    """Compute each text's normalised `content`, its digest and its range partitioning `key`."""
    key = concat(
        rpad("content", _OPENING_BYTES, lit(b"\0")),
        substring(unhex("text_sha256"), 1, _DIGEST_BYTES),
        substring(unhex(md5(col("doc_id").cast("string"))), 1, _ID_BYTES),
    )
    return (
        texts.select("doc_id", lower_ascii(col("text")).cast("binary").alias("content"))
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("key", key)
    )


def _sample_splitters(texts: DataFrame, num_ranges: int) -> list[bytes]:
    """Pick evenly spaced keys from a sorted sample. Sampling by id hash is deterministic."""
    modulus = max(texts.count() // (num_ranges * SAMPLES_PER_RANGE), 1)
    sample = _add_range_keys(texts.filter(pmod(xxhash64("doc_id"), lit(modulus)) == 0))
    keys = sorted(bytes(row.key) for row in sample.select("key").collect())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _assign_run_ids(keyed_df: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Assign an id to each run of identical content within a `range`.

    A run that may cross a range boundary keeps its bytes in `cut_content` on its first row.
    """
    packed_splitters = lit(b"".join(splitters))

    def get_splitter(index: Column, length: int) -> Column:
        return substring(packed_splitters, (index - 1) * _SPLITTER_BYTES + 1, length)

    def binary_search_step(acc: Column, step: Column) -> Column:
        can_advance = get_splitter(acc + step, _SPLITTER_BYTES) <= col("key")
        return when((acc + step <= len(splitters)) & can_advance, acc + step).otherwise(
            acc
        )

    step_sizes = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])
    touches_splitter = substring("key", 1, _CONTENT_BYTES).isin(
        get_splitter(col("range"), _CONTENT_BYTES),
        get_splitter(col("range") + 1, _CONTENT_BYTES),
    )
    by_content = Window.partitionBy("range").orderBy("content")
    by_position = Window.partitionBy("range").orderBy("position")
    return (
        keyed_df.withColumn("range", aggregate(step_sizes, lit(0), binary_search_step))
        .withColumn("touches_splitter", touches_splitter)
        .repartitionById(len(splitters) + 1, "range")
        .withColumns(
            {
                "position": row_number().over(by_content),
                "opens_run": ~lag("content")
                .over(by_content)
                .eqNullSafe(col("content")),
            }
        )
        .select(
            "doc_id",
            "text_sha256",
            "range",
            "position",
            "opens_run",
            when(expr("opens_run AND touches_splitter"), col("content")).alias(
                "cut_content"
            ),
        )
        .withColumn("run", count_if("opens_run").over(by_position))
        .drop("position", "opens_run")
    )
