"""Tests that incremental token counts match a full re-encoding of the edited text."""

import os
from dataclasses import replace

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
)
from tidemark.llm.token_counts import (
    PretokenCounter,
    Tokenizer,
    apply_edit,
    apply_edits,
    build_tree,
    index_tokens,
)

PIECES = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "r",
    "e",
    "ll",
    "1",
    ".",
    "é",
    "語",
    "😀",
    "\x1c",
    "\xa0",
]
TEXT = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)
EDITS = "array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def count(tokenizer):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.fixture(scope="module")
def small_leaves(tokenizer):
    return PretokenCounter(replace(tokenizer, pretokens_per_leaf=1))


@settings(deadline=None, max_examples=1000)
@given(
    TEXT, st.lists(st.tuples(st.integers(0, 99), st.integers(0, 9), TEXT), max_size=6)
)
def test_tree_counts_stay_exact_after_arbitrary_edits(small_leaves, count, text, edits):
    tree = build_tree(text, small_leaves)
    for offset, delete_length, replacement in edits:
        start = offset % (len(text) + 1)
        end = min(start + delete_length, len(text))
        expected = text[:start] + replacement + text[end:]
        text, _ = apply_edit(text, tree, start, end, replacement, small_leaves)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            count(text),
        )
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_persisted_trees_handle_edge_case_edits_incrementally(
    spark, tokenizer, count, tmp_path
):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, [(0, 5, "new")], "new"),
        ("", None, ""),
        ("<|endoftext|>", [], "<|endoftext|>"),
        ("all gone", [(-4, 99, None)], ""),
        ("one two three", [(8, 13, "3"), (0, 3, "1"), None, (None, 2, "x")], "1 two 3"),
        (
            "overlapping",
            [(0, 6, "A"), (4, 8, "B"), (5, 2, "C"), (5, 2, "C")],
            "ABCCing",
        ),
        ("x" * 100_000, [(7, 7, " ")], "x" * 7 + " " + "x" * 99_993),
        (
            long_text,
            [(700_000, 700_010, "we'll")],
            f"{long_text[:700_000]}we'll{long_text[700_010:]}",
        ),
    ]
    texts = {n: text for n, (text, _, _) in enumerate(cases)}
    index_tokens(add_edge_cases(make_documents(spark, texts)), tokenizer).write.parquet(
        f"{tmp_path}/trees"
    )
    rows = [(n, edits) for n, (_, edits, _) in enumerate(cases)]
    edits = spark.createDataFrame(rows, f"doc_id long, edits {EDITS}")
    indexed_df = spark.read.parquet(f"{tmp_path}/trees").join(edits, "doc_id")
    actual = collect_by_id(apply_edits(indexed_df, tokenizer))
    for n, (before, _, after) in enumerate(cases):
        assert actual[n]["n_tokens_before"] == count(before or "")
        assert (actual[n]["text"], actual[n]["n_tokens"]) == (after, count(after))
    assert actual[7]["chars_encoded"] < 1000


def test_empty_input(spark, tokenizer):
    indexed_df = index_tokens(make_documents(spark, {}), tokenizer)
    assert apply_edits(indexed_df, tokenizer, lit(None).cast(EDITS)).isEmpty()
