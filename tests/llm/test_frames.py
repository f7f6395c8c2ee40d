"""Tests for the helpers shared by corpus operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import collect_by_id
from tidemark.llm import arrays
from tidemark.llm.frames import salted_join, select_texts

TEXTS = st.lists(st.text("ab c\n.É語\u2003😀0", max_size=40), min_size=1, max_size=6)


def test_deduplication_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    for ordered_rows in (rows, rows[::-1]):
        docs = spark.createDataFrame(ordered_rows, "doc_id int, text string")
        assert collect_by_id(select_texts(docs)) == {1: {"text": ""}, 2: {"text": ""}}


def test_salted_join_spreads_hot_key_across_partitions(session_with):
    spark = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2900, 0, id) AS key")
    lookup_df = spark.range(2950).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
    actual = collect_by_id(joined_df.withColumn("task", spark_partition_id()), "id")
    assert [actual[n]["value"] for n in (0, 2899, 2900, 2999)] == [0, 0, -2900, None]
    assert np.bincount([row["task"] for row in actual.values()]).max() < 600


@given(TEXTS)
def test_split_words_matches_regex_tokenisation(texts):
    words = arrays.split_words(pa.array(["skipped", *texts])[1:], str.isalnum)
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, []) and np.diff(words.bounds).tolist() == [
        *map(len, expected)
    ]
    assert len({*zip(actual, words.hashes)}) == len({*actual}) == len({*words.hashes})


@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    hashes, _ = arrays.hash_word_ngrams(
        arrays.split_words(pa.array(texts), str.isalnum), n
    )
    expected = [
        tuple(words[start : start + n])
        for words in (re.findall(r"\w+", text.lower()) for text in texts)
        for start in range(max(len(words) - n + 1, bool(words)))
    ]
    assert (
        len({*zip(expected, hashes, strict=True)}) == len({*expected}) == len({*hashes})
    )


def test_invalid_utf8_bytes_are_word_separators():
    # Synthetic text with a deliberately invalid byte.
    texts = pa.array([b"one\xfftwo"]).view(pa.string())
    assert len(arrays.split_words(texts, str.isalpha).hashes) == 2
