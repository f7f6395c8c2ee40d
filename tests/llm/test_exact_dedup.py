"""Tests for sort-based exact deduplication."""

import hashlib
from collections import defaultdict

import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    uses_python_udf,
    sample_data_dir,
)
from tests.oracle import assert_tables_equal, run_sql
from tidemark.llm import exact_dedup, queries
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.frames import select_texts

LONG_TEXT = generate_text("long", 300_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a\0",
    "é",
    "É",
    "Éa",
    "ÉA",
    "K",
    "k",
    "\u212a",
    "İ",
    "i",
]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT.upper(),
            LONG_TEXT + ".",
            *["Copy", "cOPY"] * 200,
        ],
        -3,
    )
)
TEXTS |= {1000 + n: f"one and the same long opening {n % 70}" for n in range(100)}


def brute_force(texts, choose):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode().lower()].append(doc_id)
    return {
        doc_id: {
            "keep_id": choose(ids),
            "group_size": len(ids),
            "kept": doc_id == choose(ids),
            "text_sha256": hashlib.sha256(content).hexdigest(),
        }
        for content, ids in groups.items()
        for doc_id in ids
    }


@pytest.mark.parametrize(
    ("keep", "choose", "ranges"), [("smallest", min, 1), ("largest", max, 23)]
)
def test_duplicate_groups_match_brute_force(spark, keep, choose, ranges):
    result_df = find_exact_duplicates(
        add_edge_cases(make_documents(spark, TEXTS)), keep, ranges
    )
    assert collect_by_id(result_df) == brute_force(TEXTS, choose)


def test_large_duplicate_group_is_split_across_ranges_without_python_udfs(spark):
    texts = select_texts(spark.range(4000).selectExpr("id AS doc_id", "'same' AS text"))
    runs = exact_dedup._assign_run_ids(
        exact_dedup._add_range_keys(texts), exact_dedup._sample_splitters(texts, 10)
    )
    assert max(row["count"] for row in runs.groupBy("range").count().collect()) < 1000
    assert not uses_python_udf(runs)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, {})).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = run_sql(data_dir, queries.EXACT_DUPLICATES_SQL)
    assert_tables_equal(queries.exact_duplicates(spark, data_dir), expected)
