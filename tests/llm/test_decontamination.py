"""Tests for detecting benchmark contamination in documents."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_rows,
    load_sample_texts,
)
from tidemark.llm import queries
from tidemark.llm.decontamination import GAP, MATCH, MISMATCH, Decontaminator, align

ITEM = generate_text("item", 40)
OTHER = generate_text("other", 30)
WORDS = st.lists(st.integers(0, 3), max_size=14)


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def perturb_item(interval):
    return " ".join(
        "changed" if i % interval == 2 else w for i, w in enumerate(ITEM.split())
    )


@given(WORDS, WORDS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark):
    words = ITEM.split()
    leaks = [
        f"{generate_text(1, 50)} {ITEM} {generate_text(2, 50)}",
        ", ".join(words).upper(),
        perturb_item(5),
        " ".join(
            f"{word} also" if i % 6 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(word for i, word in enumerate(words) if i % 7),
        " ".join(words[20:] + words[:20]),
        f"{generate_text(3, 50)} {' '.join(words[5:18])}",
        f"{generate_text('long', 200_000)} {ITEM}",
        f"{OTHER} {ITEM}",
    ]
    clean = [
        None,
        "",
        "too short",
        " ".join(words[:8]),
        " ".join(sorted(words)),
        generate_text(4, 5000),
    ]
    items = [
        (5, ITEM),
        (6, ITEM),
        (5, ITEM),
        (7, OTHER),
        (8, None),
        (9, ""),
        (None, "too short"),
    ]
    docs = add_edge_cases(make_documents(spark, dict(enumerate(leaks + clean))))
    actual = collect_by_id(Decontaminator().screen(docs, make_benchmark(spark, items)))

    assert [actual[n]["item_id"] for n in sorted(actual)] == [5] * len(leaks) + [
        None
    ] * len(clean)
    assert [n for n in sorted(actual) if actual[n]["contaminated"]] == [
        *range(len(leaks))
    ]
    assert [actual[0][name] for name in ("score", "start_word", "end_word")] == [
        1,
        50,
        90,
    ]
    assert actual[2]["score"] == pytest.approx(
        (32 * MATCH + 8 * MISMATCH) / (40 * MATCH)
    )
    assert actual[7]["start_word"] == 200_000 and actual[8]["n_items"] == 2


def test_detects_leaks_with_high_frequency_ngrams(spark):
    texts = {
        n: f"{generate_text(n, 10)} {perturb_item(6) if n % 2 else ITEM}"
        for n in range(200)
    }
    matches = Decontaminator().matches(
        make_documents(spark, texts), make_benchmark(spark, [(None, ITEM)])
    )
    assert collect_by_id(matches).keys() == texts.keys()


@pytest.mark.parametrize("copies", [1, 200])
def test_edited_and_partial_matches_are_independent_of_duplicate_count(spark, copies):
    # The leaks are synthetic. Some copies contain the same passage at different offsets.
    long_item = generate_text("long item", 59)
    leaks = [
        (1, perturb_item(4), (30 * MATCH + 10 * MISMATCH) / (40 * MATCH)),
        (2, " ".join(long_item.split()[20:33]), 13 / 59),
    ]
    texts, expected = {}, {}
    for item_id, leak, score in leaks:
        for copy_index in range(copies):
            doc_id, start = len(texts), 2 * copy_index
            texts[doc_id] = f"{'before ' * start}{leak} after{copy_index % 3}"
            expected[doc_id] = (
                item_id,
                pytest.approx(score),
                start,
                start + len(leak.split()),
            )
    items = make_benchmark(spark, [(1, ITEM), (2, long_item)])
    actual = collect_by_id(
        Decontaminator().matches(make_documents(spark, texts), items)
    )
    assert {n: tuple(match.values()) for n, match in actual.items()} == expected


def test_shared_passage_matches_every_item_containing_it(spark):
    shared_passage = generate_text("shared", 13)
    items = make_benchmark(
        spark, [(n, f"{shared_passage} {generate_text(n, 46)}") for n in range(30)]
    )
    docs = make_documents(
        spark, {1: shared_passage, 2: " ".join(shared_passage.split()[:5])}
    )
    matches = Decontaminator().matches(docs, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (1, n) for n in range(30)
    ]


@pytest.mark.parametrize(("texts", "items"), [({}, [(1, ITEM)]), ({1: ITEM}, [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    result_df = Decontaminator().screen(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(texts)


def test_job_matches_substring_search_on_sample_data(spark):
    items = [row["text"] for row in load_sample_rows("benchmark", "sf0.01")]
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_data_dir("sf0.01")))
    assert {n: row["contaminated"] for n, row in actual.items()} == {
        n: any(item in text for item in items)
        for n, text in load_sample_texts("sf0.01").items()
    }
