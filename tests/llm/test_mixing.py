"""Tests for mixing sources according to target weights."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_rows,
)
from tests.support import get_physical_plan
from tidemark.llm import mixing, queries
from tidemark.llm.mixing import apply_mix, plan_mix, round_robin_weights
from tidemark.operators.sequences import MIN_SEGMENT_ROWS


def water_fill(sizes, weights, budget, max_epochs):
    targets, weights = {}, dict(weights)
    while weights:
        remaining = budget - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped := [
                name for name in weights if shares[name] > max_epochs * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped:
            targets[name] = max_epochs * sizes[name]
            del weights[name]
    return targets


def check_standard_mix(rows, plan):
    doc_sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or "")) for row in rows
    }
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
        sampled_sizes[row["source"]] += plan[row["doc_id"]]["taken"]
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], doc_sizes[row["doc_id"]]
        )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    targets = water_fill(
        source_sizes,
        zip(names, cycle([3, 1, 2])),
        Fraction(3, 2) * source_sizes.total(),
        2,
    )
    assert plan.keys() == doc_sizes.keys()
    for row in rows:
        actual = plan[row["doc_id"]]
        source = row["source"]
        assert (actual["size"], actual["source_size"]) == (
            doc_sizes[row["doc_id"]],
            source_sizes[source],
        )
        assert actual["target"] == pytest.approx(float(targets[source]))
        epochs = targets[source] / source_sizes[source] if source_sizes[source] else 0
        assert math.floor(epochs) <= actual["copies"] <= math.ceil(epochs)
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2


def test_source_mix_on_sample_data(spark):
    plan = collect_by_id(queries.source_mix(spark, sample_data_dir("sf0.01")))
    check_standard_mix(load_sample_rows(size="sf0.01"), plan)


def test_edge_case_texts_and_sources(spark):
    texts = [None, "", "a\u00a0b\x0bc\x1cd", generate_text("long", 200_000)]
    texts += [generate_text(n, 900) for n in range(400)]
    sources = ["empty", "empty", "Z", "é", *["a", None, "", "😀"] * 100]
    docs = add_edge_cases(make_documents(spark, dict(enumerate(texts)), source=sources))
    rows = [
        {"doc_id": n, "text": t, "source": s}
        for n, (t, s) in enumerate(zip(texts, sources))
    ]
    plan = queries.standard_mix(docs)
    check_standard_mix(rows, collect_by_id(plan))

    mixed_df = apply_mix(docs, plan)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == [
        (n, epoch)
        for n, row in sorted(collect_by_id(plan).items())
        for epoch in range(row["copies"])
    ]


def test_ranks_many_sources_across_partitions(session_with):
    spark = session_with({MIN_SEGMENT_ROWS: 50})
    names = sorted(
        f"{prefix}{n}"
        for prefix in ("Z", "a", '"', "é", "\uffee", "😀")
        for n in range(99)
    )
    names.append(None)
    sources_df = spark.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    weights_df = round_robin_weights([3, 1, 2])(sources_df).select("source", "weight")
    assert dict(weights_df.collect()) == dict(zip(names, cycle([3, 1, 2])))
    assert "hashpartitioning(_segment" in get_physical_plan(weights_df)


def test_samples_in_key_order_regardless_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "'web' AS source",
        "id % 7 AS tokens",
        "1 + id % 2 * 8 grade",
    )
    options = {"budget_share": 1.1, "size": "tokens", "quality": "grade"}
    plan = collect_by_id(plan_mix(docs, {"web": 1}, **options))
    assert plan == collect_by_id(plan_mix(docs.repartition(5), {"web": 1}, **options))

    remaining = plan[0]["target"] - plan[0]["source_size"]
    for row in docs.orderBy(mixing._log_key(col("doc_id"), col("grade"), 0)).collect():
        assert plan[row.doc_id]["copies"] == 1 + (row.tokens / 2 < remaining)
        remaining -= row.tokens
    upsampled_counts = Counter(
        doc_id % 2 for doc_id, row in plan.items() if row["copies"] == 2
    )
    assert 5 < upsampled_counts[1] / upsampled_counts[0] < 13


def test_excludes_unweighted_sources_and_ranks_invalid_quality_last(spark):
    qualities = [None, 0.0, -1.0, math.nan, 1.0, 1.0, 1.0, math.inf]
    rows = [(n, "word", None, quality) for n, quality in enumerate(qualities)]
    docs = spark.createDataFrame(
        [*rows, (8, "word", "other", 1.0)],
        "doc_id long, text string, source string, q double",
    )
    for weights in ({None: 1.0}, {None: 1.0, "other": math.nan}):
        plan = collect_by_id(plan_mix(docs, weights, budget_share=4 / 9, quality="q"))
        assert [plan[n]["copies"] for n in range(9)] == [0, 0, 0, 0, 1, 1, 1, 1, 0]


def test_empty_input(spark):
    assert queries.standard_mix(make_documents(spark, {})).count() == 0
