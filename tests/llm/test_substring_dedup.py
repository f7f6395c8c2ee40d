"""Tests for substring deduplication and the underlying Burrows-Wheeler transform (BWT)."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_texts,
)
from tidemark.llm import arrays, bwt, queries, substring_dedup
from tidemark.llm.substring_dedup import remove_duplicate_substrings

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(bytes)
SHARD = st.lists(STRINGS, min_size=1, max_size=4)


def brute_force(texts, window):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    offsets = {
        doc_id: range(len(text) - window + 1) for doc_id, text in encoded.items()
    }
    window_counts = Counter(
        text[pos : pos + window] for n, text in encoded.items() for pos in offsets[n]
    )
    result = {}
    for doc_id, text in encoded.items():
        duplicate_mask = bytearray(len(text))
        for pos in offsets[doc_id]:
            if window_counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        result[doc_id] = {
            "n_bytes": len(text),
            "removed": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
        }
    return result


def build_bwt(strings):
    return bwt.transform(*arrays.flatten_bytes(pa.array(strings)))


def test_bwt_matches_known_example():
    last_column, (sentinel_index,) = build_bwt([b"banana"])
    last_column[sentinel_index] = ord("$")
    assert last_column.tobytes() == b"annb$aa"


@settings(deadline=None)
@given(st.lists(SHARD, min_size=1, max_size=4), st.integers(1, 33))
def test_bwt_merge_sorts_suffixes_by_prefix(shards, depth):
    merged = bwt.merge([build_bwt(strings) for strings in shards], depth)
    strings = sum(shards, [])
    blocks = merged.block[bwt.walk_suffixes(merged, np.array([*map(len, strings)]))]
    prefixes = [
        string[pos : pos + depth] for string in strings for pos in range(len(string))
    ]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted({b"", *prefixes}))}
    assert blocks.tolist() == [ranks[prefix] for prefix in prefixes]


def test_edge_case_texts_at_window_boundaries(spark):
    passage = generate_text("p", 60)[:200]
    short_text = generate_text("s", 60)[:199]
    split_text = generate_text("h", 80)[:300]
    long_text = generate_text("long", 60_000)
    texts = dict(
        enumerate(
            [
                *(
                    None,
                    "",
                    short_text,
                    short_text,
                    passage,
                    f"<{passage}>",
                    f"({short_text})",
                ),
                *(
                    "a" * 200,
                    "b" * 201,
                    "xy" * 40_000,
                    "語" * 67 + "é",
                    "語" * 66 + "誤",
                ),
                *(
                    split_text,
                    split_text[:150],
                    split_text[150:],
                    long_text + long_text[32_700:33_100] + "!",
                ),
                *(
                    generate_text("twice", 50) * 2,
                    *[generate_text("copy", 90)] * 3,
                    generate_text("copy", 45) + "?",
                ),
            ]
        )
    )
    assert collect_by_id(
        remove_duplicate_substrings(add_edge_cases(make_documents(spark, texts)))
    ) == brute_force(texts, 200)


@pytest.mark.parametrize("window", [9, 50])
def test_splitting_skewed_anchors_preserves_result(spark, window):
    rng = random.Random(window)
    passage = generate_text("hot", 14)
    texts = {
        n: f"{generate_text(n, 9)}{passage[rng.randrange(60) :]}{generate_text(-n, 9)}"
        for n in range(1, 150)
    }
    texts |= {200 + n: "".join(rng.choices("ab", [9, 1], k=150)) for n in range(30)}
    result_df = remove_duplicate_substrings(
        make_documents(spark, texts),
        window,
        segments_per_bucket=200,
        segments_per_anchor=4,
    )
    assert collect_by_id(result_df) == brute_force(texts, window)


def test_segments_per_anchor_stay_within_limit(spark, folder):
    passage = generate_text("hot", 50)
    docs = make_documents(
        spark,
        {
            n: f"{generate_text(n, 20)}{passage}{generate_text(-n, 20)}"
            for n in range(1, 200)
        },
    )
    texts_df = docs.selectExpr("doc_id", "CAST(text AS binary) AS data")
    _, segments_df = substring_dedup._segment_texts(texts_df, 200, 20, folder)
    assert (
        max(row["count"] for row in segments_df.groupBy("anchor").count().collect())
        <= 20
    )


def test_frequent_segments_are_spread_across_shards_and_still_deduplicated(spark):
    duplicates_df = spark.range(4000).selectExpr(
        "id AS doc_id", "0 AS offset", "4000 uses", "X'61' data"
    )
    shard_counts = (
        duplicates_df.groupBy(substring_dedup._assign_shard(250)).count().collect()
    )
    assert max(row["count"] for row in shard_counts) < 350

    rng = random.Random(0)
    passage = generate_text("hot", 50)
    texts = {
        n: f"{generate_text(n, 9)}{passage[rng.randrange(99) :]}{generate_text(-n, 9)}"
        for n in range(1, 60)
    }
    result_df = remove_duplicate_substrings(
        make_documents(spark, texts), segments_per_bucket=4
    )
    assert collect_by_id(result_df) == brute_force(texts, 200)


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, {})).count() == 0


def test_repeated_substrings_on_sample_data(spark):
    assert collect_by_id(queries.repeated_substrings(spark, sample_data_dir())) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force(load_sample_texts(), 200).items()
    }
