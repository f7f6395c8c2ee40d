"""Tests for the five corpus pipeline stages, each run on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
)

ITEM = generate_text("item", 40)


def write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 120) for n in range(60)}
    texts |= {
        100: None,
        101: "",
        102: "12 34",
        103: texts[0].upper(),
        104: texts[1] + " kalo",
    }
    texts |= {
        105: f"{generate_text('host', 80)} {ITEM}",
        106: generate_text("long", 100_000),
    }
    languages, sources = zip(
        *([("xx", "a"), ("xx", "b"), (None, None)][n % 3] for n in texts)
    )
    write_tables(
        spark,
        tmp_path,
        add_edge_cases(make_documents(spark, texts, lang=languages, source=sources)),
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected = collect_by_id(docs.filter("doc_id IS NOT NULL").distinct())
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{100, 101, 102}, {0}, {104}, {105}], strict=True
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        expected = {n: row for n, row in expected.items() if n not in dropped_ids}
        assert docs.columns == columns and collect_by_id(docs) == expected

    copy_counts = Counter(
        row.doc_id for row in mix_stage(spark, docs, str(tmp_path)).collect()
    )
    assert copy_counts.keys() <= expected.keys() and max(copy_counts.values()) == 2


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents(spark, {}))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_on_sample_data(spark):
    rows = corpus_pipeline.run(spark, sample_data_dir()).collect()
    assert len({(row.text.lower(), row.epoch) for row in rows}) == len(rows) > 150
