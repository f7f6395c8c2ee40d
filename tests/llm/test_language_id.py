"""Tests for language identification, evaluated on held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when

from tests.llm.support import (
    collect_by_id,
    make_documents,
    add_edge_cases,
    generate_text,
    sample_data_dir,
    load_sample_rows,
)
from tidemark.llm import language_id, queries
from tidemark.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)

# Synthetic languages that share half of their syllables.
SYLLABLES = {"north": "ka lo mi ne sø ty", "south": "ka lo mi ne ba çu"}


def make_labelled_sentence(seed, num_words):
    language = sorted(SYLLABLES)[seed % 2]
    return generate_text(seed, num_words, SYLLABLES[language]), language


def make_labelled_documents(spark, seeds, num_words):
    texts, languages = zip(*(make_labelled_sentence(seed, num_words) for seed in seeds))
    return make_documents(spark, dict(zip(seeds, texts)), lang=list(languages))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        add_edge_cases(make_labelled_documents(spark, range(1500), 60))
    )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    predictions = collect_by_id(queries.predicted_languages(spark, data_dir))
    rows = load_sample_rows(size="sf0.01")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0]
    assert {n for n in predictions if predictions[n]["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    assert sum(row["rejected"] for row in predictions.values()) <= 0.01 * len(rows)

    docs = queries.read_table(spark, data_dir, "documents").repartition(5)
    relabelled_df = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(docs.lang)
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_by_id(queries.predicted_languages(spark, str(tmp_path))) == predictions
    )


def test_handles_edge_case_texts(spark, model):
    mixed_text = (
        generate_text("start", 2000, SYLLABLES["south"])
        + " "
        + make_labelled_sentence(0, 300_000)[0]
    )
    texts = [
        None,
        "",
        "12 + 3 = ½ 😀",
        "Совсем другой язык",
        mixed_text,
        "sø" * 300_000,
    ]
    predictions = collect_by_id(
        identify_languages(
            add_edge_cases(make_documents(spark, dict(enumerate(texts)))), model
        )
    )
    assert [predictions[n] for n in range(3)] == [
        {"lang_pred": "und", "score": 0, "rejected": True}
    ] * 3
    assert predictions[3]["rejected"] and predictions[3]["lang_pred"] in SYLLABLES
    assert (
        predictions[4]["lang_pred"] == predictions[5]["lang_pred"] == "north"
        and not predictions[4]["rejected"]
    )


def test_scores_are_calibrated_and_rejection_improves_precision(spark, model):
    seeds = range(10_000, 12_000)
    predictions = collect_by_id(
        identify_languages(make_labelled_documents(spark, seeds, 1), model)
    )
    is_correct = {
        seed: predictions[seed]["lang_pred"] == make_labelled_sentence(seed, 1)[1]
        for seed in seeds
    }
    accuracy = sum(is_correct.values()) / len(seeds)
    assert (
        abs(sum(row["score"] for row in predictions.values()) / len(seeds) - accuracy)
        <= 0.08
    )
    accepted = [is_correct[seed] for seed in seeds if not predictions[seed]["rejected"]]
    assert (
        len(seeds) / 2 < len(accepted) < len(seeds)
        and sum(accepted) / len(accepted) > accuracy
    )


@pytest.mark.parametrize("wrong_in_100", [3, 30])
def test_label_noise_does_not_cause_rejection_of_clean_texts(spark, wrong_in_100):
    docs = make_labelled_documents(spark, range(1500), 60)
    flipped_label = when(docs.lang == "north", "south").otherwise("north")
    should_flip = pmod(F.hash("doc_id"), lit(100)) < wrong_in_100
    noisy_df = docs.withColumn(
        "lang", when(should_flip, flipped_label).otherwise(docs.lang)
    )
    assert (
        identify_languages(docs, train_language_model(noisy_df))
        .filter("rejected")
        .count()
        <= 15
    )


def test_training_sample_is_bounded_and_retains_rare_language(spark):
    docs = make_labelled_documents(spark, [*range(0, 2000, 2), 1, 3, 5], 100)
    sample = language_id._sample_excerpts(
        docs, TrainingConfig(max_rows=40, excerpt_chars=50)
    ).to_pylist()
    assert 10 < len(sample) <= 40 and max(len(row["excerpt"]) for row in sample) <= 50
    assert sum(row["lang"] == "south" for row in sample) == 3


def test_handles_empty_or_minimal_training_data(spark):
    def fit_predict(texts, **columns):
        docs = make_documents(spark, texts, **columns)
        predictions = collect_by_id(
            identify_languages(docs, train_language_model(docs))
        )
        return [
            (predictions[n]["lang_pred"], predictions[n]["rejected"])
            for n in sorted(predictions)
        ]

    assert fit_predict({}) == []
    assert fit_predict({1: "words", 2: "123"}, lang=[None, "xx"]) == [
        ("und", False),
        ("und", True),
    ]
    assert (
        fit_predict({1: "some words", 2: "other"}, lang=["en", None])
        == [("en", False)] * 2
    )
