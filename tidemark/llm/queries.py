"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables:

- `documents`: `doc_id`, `text`, `lang`, `source`;
- `pages`: `page_id`, `url`, `html`;
- `benchmark`: `item_id`, `text`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    try_divide,
)

from tidemark.llm import warc
from tidemark.llm.decontamination import Decontaminator
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.jaccard_join import JaccardJoin
from tidemark.llm.language_id import identify_languages, train_language_model
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.mixing import plan_mix, round_robin_weights
from tidemark.llm.secret_scan import find_secrets
from tidemark.llm.substring_dedup import remove_duplicate_substrings
from tidemark.storage import scratch_folder

# Assigned round-robin to the sources sorted by name, nulls last.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with at most two copies of each document.

    Quality is the fraction of letters and whitespace in a text, which favours prose over symbols.
    """
    weights = round_robin_weights(SOURCE_WEIGHTS)
    prose_length = length(regexp_replace("text", r"[^\p{L}\s]+", ""))
    quality = try_divide(prose_length, length("text"))
    return plan_mix(docs, weights, budget_share=1.5, max_epochs=2, quality=quality)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document against known licence texts and detect the licence notices it contains."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and list the indexed captures."""
    with scratch_folder(spark) as scratch:
        raw_dir = scratch.child("whole").path
        seekable_dir = scratch.child("seekable").path
        warc.write_archives(
            read_table(spark, data_dir, "pages"), raw_dir, datetime.now(UTC)
        )
        report = warc.normalise_archives(spark, raw_dir, seekable_dir)
        if damaged := report.filter("damage IS NOT NULL").first():
            raise OSError(f"{damaged.archive} is damaged: {damaged.damage}")
        return warc.list_captures(warc.read_records(spark, seekable_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the `standard_mix`."""
    return standard_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document and count them by kind and verdict.

    Each document is treated as a repository, with its source as the owner. Spans are formatted as
    `kind:start:end` and cover the full match, so the span of an assignment starts at its label.
    `base_sha256` is the digest of the spans matched by the base rules.
    """

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["match_start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return array_join(transform(findings, format_span), ",")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(format_spans(F.filter("findings", lambda f: f["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a verbatim or edited benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().screen(docs, benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and report statistics per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest ID in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))
