"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last are filters that leave the columns unchanged. Every stage treats null text as
empty, drops rows with a null `doc_id`, deduplicates on `doc_id`, passes extra columns through
regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import Decontaminator
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.frames import materialise, exclude_documents
from tidemark.llm.jaccard_join import JaccardJoin
from tidemark.llm.language_id import identify_languages, train_language_model
from tidemark.llm.mixing import apply_mix
from tidemark.llm.queries import is_held_out, read_table, standard_mix
from tidemark.storage import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on `docs` and drop those it rejects, e.g. texts without letters."""
    model = train_language_model(docs.filter(~is_held_out()))
    return exclude_documents(docs, identify_languages(docs, model).filter("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest `doc_id`."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, keep="largest").filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate cluster. Texts without words are all kept."""
    return exclude_documents(
        docs, JaccardJoin().membership(docs).filter("doc_id <> class_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the `benchmark` table."""
    return exclude_documents(
        docs, Decontaminator().matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, numbering repeats in a new or overwritten `epoch`."""
    return apply_mix(docs, standard_mix(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch:
        for name, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir), scratch.child(name))
        return materialise(final_stage(spark, docs, sf_dir))
