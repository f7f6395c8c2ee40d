"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_texts,
)
from tidemark.llm import queries
from tidemark.llm.jaccard_join import JaccardJoin, choose_banding


def brute_force_links(texts):
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        if words := (text or "").lower().split():
            shingles[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    links = {}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        intersection = len(left & right)
        if 5 * intersection >= 4 * (union := len(left) + len(right) - intersection):
            links[a, b] = intersection / union
    return links


def brute_force(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b in brute_force_links(texts):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if b not in clusters[a]:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {n: {"class_id": min(clusters[n]), "n_links": degrees[n]} for n in texts}


def brute_force_membership(texts):
    return {n: {"class_id": row["class_id"]} for n, row in brute_force(texts).items()}


def make_near_duplicates(count, edits=(0, 3)):
    """Yield near-duplicates of one text, with many pairs close to the similarity threshold."""
    rng = random.Random(1)
    words = generate_text("base", 150).split()
    for _ in range(count):
        edited = list(words)
        for i in rng.sample(range(150), rng.randint(*edits)):
            edited[i] += "x"
        yield " ".join(edited)


def test_chooses_strictest_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.9999, 128) == (24, 5)
    assert choose_banding(0.8, 0.9, 128) == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text("long", 100_000)
    words = generate_text("edge", 200).split()
    texts = dict(
        enumerate(
            [
                *(
                    None,
                    None,
                    "",
                    " \n",
                    "one",
                    "ONE\u2003",
                    "one two",
                    "two one",
                    "a a a a a a",
                ),
                *("a a a a a", long_text, long_text + " more", "***", "###"),
                *(
                    " ".join(words[: num_shingles + 4])
                    for num_shingles in (100, 80, 63, 125, 157)
                ),
            ],
            -2,
        )
    )
    docs = add_edge_cases(make_documents(spark, texts))
    assert collect_by_id(JaccardJoin().classes(docs)) == brute_force(texts)
    assert collect_by_id(JaccardJoin().membership(docs)) == brute_force_membership(
        texts
    )


@pytest.mark.parametrize(
    "limits", [{}, {"texts_per_block": 16}, {"grams_per_block": 3000}]
)
def test_tiling_counts_each_link_in_large_cluster_once(spark, limits):
    texts = dict(enumerate(make_near_duplicates(160)))
    assert collect_by_id(
        JaccardJoin(**limits).classes(make_documents(spark, texts))
    ) == brute_force(texts)


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts sent to tiles in each verification pass."""
    counts, original_link = [], JaccardJoin._link

    def link_spy(self, tiles):
        counts.append(sum(row["count"] for row in tiles.count().collect()))
        return original_link(self, tiles)

    monkeypatch.setattr(JaccardJoin, "_link", link_spy)
    return counts


def test_membership_finds_sparse_links_missed_by_adjacent_blocks(spark, texts_sent):
    texts = dict(enumerate(make_near_duplicates(160, edits=(3, 4))))
    actual = collect_by_id(
        JaccardJoin(texts_per_block=6).membership(make_documents(spark, texts))
    )
    assert actual == brute_force_membership(texts)
    assert (
        10 < len({row["class_id"] for row in actual.values()}) < 150
        and len(texts_sent) == 2
    )


def test_membership_scales_linearly_with_cluster_size(spark, texts_sent):
    for count in (200, 800):
        texts = {n: f"{generate_text('base', 150)} page{n}" for n in range(count)}
        result_df = JaccardJoin(texts_per_block=16).membership(
            make_documents(spark, texts)
        )
        assert collect_by_id(result_df) == dict.fromkeys(texts, {"class_id": 0})
    small_cost, large_cost = texts_sent
    assert large_cost < 5 * small_cost


def test_link_counting_scales_linearly_with_cluster_size(spark, texts_sent):
    words = generate_text("base", 150).split()
    for count in (200, 800):
        texts = {
            n: " ".join([*words[: n % 150], f"page{n}", *words[n % 150 + 1 :]])
            for n in range(count)
        }
        texts |= {-1: texts[0], -2: " ".join(words[:128]), -3: " ".join(words[:100])}
        actual = collect_by_id(
            JaccardJoin(texts_per_block=16).classes(make_documents(spark, texts))
        )
        assert actual == brute_force(texts) and 0 < actual[-2]["n_links"] < count
    small_cost, large_cost = texts_sent
    assert large_cost < 5 * small_cost


@given(
    st.lists(st.sets(st.integers(0, 24), max_size=4), min_size=1, max_size=8),
    st.sampled_from([0.5, 0.8, 0.9, 1.0]),
)
def test_texts_near_centre_are_pairwise_similar(differences, threshold):
    sets = [set(range(20)) ^ difference for difference in differences]
    texts = [" ".join(map(str, words)) for words in sets]
    block = pa.table(
        {"doc_id": range(len(sets)), "copies": [1] * len(sets), "text": texts}
    )
    near_centre_ids = (
        JaccardJoin(ngram=1, threshold=threshold)._centre(block)["doc_id"].to_pylist()
    )
    for a, b in combinations(near_centre_ids, 2):
        assert len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold


def test_representative_pairs_cover_all_links(spark):
    texts = dict(enumerate(make_near_duplicates(50)))
    links, members = JaccardJoin(texts_per_block=16).pairs(make_documents(spark, texts))
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert collect_by_id(members) == {
        n: {"representative": first_id_by_text[text]} for n, text in texts.items()
    }
    expected = brute_force_links(
        {doc_id: text for text, doc_id in first_id_by_text.items()}
    )
    assert sorted(links.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(make_documents(spark, {})).count() == 0
    assert JaccardJoin().membership(make_documents(spark, {})).count() == 0


def test_job_matches_brute_force_on_sample_data(spark):
    actual = collect_by_id(queries.near_duplicates(spark, sample_data_dir("sf0.01")))
    assert actual == brute_force(load_sample_texts("sf0.01"))
