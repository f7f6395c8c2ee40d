"""Language identification from averaged, hashed subword embeddings and a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample, and then applied to full
texts on the executors. Part of the sample is held out to calibrate the rejection thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)

from tidemark.llm import arrays
from tidemark.llm.frames import materialise, select_texts
from tidemark.operators.keyed import broadcast_if_small

UNDETERMINED = "und"

# Sizes of the byte n-grams taken from each word, padded with a space on both sides.
SUBWORD_BYTES = (2, 3, 4)

_BATCH_EXAMPLES, _MIN_STEPS = 32, 300
_CALIBRATE_EVERY = 5
_MIN_CALIBRATION_EXAMPLES = 50
_SHORT_EXAMPLE_CHARS = (8, 20, 50, 120)
_GATHER_BATCH_ROWS = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    The sample holds at most `max_rows` documents, balanced across languages. Each contributes an
    excerpt of at most `excerpt_chars`, at an offset derived from its id. The model has `buckets`
    times `dimensions` weights, regardless of corpus size.

    A text needs a calibrated score of at least `min_score` to be accepted. If that would reject
    more than a fraction `max_false_rejections` of the correctly classified calibration texts, as
    with noisy labels or closely related languages, the threshold is lowered to meet that rate.
    """

    max_rows: int = 4000
    excerpt_chars: int = 400
    buckets: int = 1 << 17
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 1.0
    min_score: float = 0.65
    max_false_rejections: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights and the score and subword coverage thresholds for accepting a text."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, its subword coverage, and whether it has any subwords.

        Coverage is the fraction of the text's subwords seen in training. Each distinct word is
        looked up once, however often it occurs.
        """
        words = arrays.split_words(texts, str.isalpha)
        word_ids, vocab = pd.factorize(words.hashes)
        word_indices = np.empty(len(vocab), np.int64)
        word_indices[word_ids] = np.arange(len(word_ids))
        subword_ids, bounds = _hash_subwords(words, word_indices, len(self.embeddings))
        seen_counts = np.diff(
            arrays.counts_to_bounds(self.embeddings[subword_ids, 0] != 0)[bounds]
        )
        word_sums = np.column_stack(
            [
                _sum_rows(self.embeddings, subword_ids, bounds),
                seen_counts,
                np.diff(bounds),
            ]
        )
        text_sums = _sum_rows(word_sums, word_ids, words.bounds)
        means = text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1)
        return (
            means[:, :-1] @ self.output / self.temperature,
            means[:, -1],
            text_sums[:, -1] > 0,
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns. Training is deterministic.

    Rows with no language or no letters are ignored. If the sample is too small for calibration,
    the model rejects only texts without letters.
    """
    sample = _sample_excerpts(docs, config)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    excerpts = np.array(sample["excerpt"].to_pylist(), object)
    index_in_class = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    is_holdout = index_in_class % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    is_holdout &= is_holdout.sum() >= _MIN_CALIBRATION_EXAMPLES
    weights = _fit_sgd(
        *_build_examples(excerpts[~is_holdout], labels[~is_holdout]),
        len(languages),
        config
    )
    model = LanguageModel(tuple(languages), *weights)
    if not is_holdout.any():
        return model
    return _calibrate(
        model, *_build_examples(excerpts[is_holdout], labels[is_holdout]), config
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id`, `lang_pred`, its probability as `score`, and `rejected`.

    Predictions use the full text and nothing else. A text is rejected if its score is too low, or
    if too few of its subwords were seen in training, as with an unseen script. Null texts and texts
    without letters are labelled `und` with score 0 and rejected. A model with no languages labels
    every text `und`, but does not reject those with letters. Ties go to the language that sorts
    first. Rows with a null id are dropped, duplicate ids count once, extra columns are ignored, and
    empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**broadcast_model.value)
        languages = np.array(model.languages or (UNDETERMINED,), object)
        for batch in arrays.slice_batches(batches, size=1 << 20):
            logits, coverage, has_letters = model.judge(batch["text"])
            scores = _softmax(logits).max(axis=1).round(6) * (
                has_letters & bool(model.languages)
            )
            is_accepted = (scores >= model.min_score) & (
                coverage >= model.min_familiarity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(
                        has_letters, languages[logits.argmax(axis=1)], UNDETERMINED
                    ),
                    "score": scores,
                    "rejected": ~(is_accepted & has_letters),
                }
            )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return select_texts(docs).mapInArrow(predict, schema)


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample labelled excerpts in a deterministic shuffled order. Each starts with a letter."""
    labelled = select_texts(docs, lang=col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    language_counts = materialise(labelled.groupBy("lang").count())
    num_languages = language_counts.count()
    id_hash = pmod(xxhash64(lit(config.seed), "doc_id"), lit(1 << 52))
    sample_rank = id_hash / (1 << 52) * col("count")
    num_offsets = greatest(F.length("text") - config.excerpt_chars, lit(1))
    excerpt = substring(
        "text", (id_hash % num_offsets + 1).cast("int"), config.excerpt_chars
    )
    sampled = (
        labelled.join(broadcast_if_small(language_counts, num_languages), "lang")
        .where(sample_rank < config.max_rows / max(num_languages, 1))
        .select(sample_rank.alias("place"), "doc_id", "lang", excerpt.alias("excerpt"))
        .withColumn("excerpt", regexp_replace("excerpt", r"^\P{L}+", ""))
    )
    non_empty = materialise(sampled).where("excerpt <> ''")
    return non_empty.orderBy("place", "doc_id").limit(config.max_rows).toArrow()


def _build_examples(
    excerpts: np.ndarray, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Augment the excerpts with short prefixes so the model learns uncertainty on short texts."""
    prefix_lengths = np.resize(_SHORT_EXAMPLE_CHARS, len(excerpts))
    texts = [
        *excerpts,
        *(excerpt[:length] for excerpt, length in zip(excerpts, prefix_lengths)),
    ]
    return pa.array(texts, pa.string()), np.tile(labels, 2)


def _hash_subwords(
    words: arrays.Words, word_indices: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the hash buckets of the selected words' subwords and their per-word bounds."""
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]
    padded_bounds = arrays.counts_to_bounds(lengths + 2)
    padded = words.data[arrays.concat_ranges(starts - 1, lengths + 2)]
    padded[padded_bounds[:-1]] = padded[padded_bounds[1:] - 1] = ord(" ")
    sizes = np.array(SUBWORD_BYTES)
    remaining_bytes = np.repeat(padded_bounds[1:], lengths + 2) - np.arange(len(padded))
    masks = np.array([(1 << 8 * size) - 1 for size in SUBWORD_BYTES], np.uint64)
    subwords = (arrays.sliding_uint64(padded)[:, None] & masks)[
        remaining_bytes[:, None] >= sizes
    ]
    subword_ids = ((subwords * arrays.GOLDEN >> 32) * num_buckets >> 32).view(np.int64)
    return subword_ids, arrays.counts_to_bounds(
        np.maximum(lengths[:, None] + 3 - sizes, 0).sum(axis=1)
    )


def _sum_rows(
    table: np.ndarray, row_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the selected rows of `table` by group, gathering in batches to bound memory."""
    sums = np.zeros((len(bounds) - 1, table.shape[1]))
    group_ids = arrays.bounds_to_group_ids(bounds)
    for start in range(0, len(row_indices), _GATHER_BATCH_ROWS):
        batch = slice(start, start + _GATHER_BATCH_ROWS)
        group_starts = np.flatnonzero(arrays.run_start_mask(group_ids[batch]))
        sums[group_ids[batch][group_starts]] += np.add.reduceat(
            table.take(row_indices[batch], axis=0), group_starts
        )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, num_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, max(num_classes, 1))).astype(
        np.float32
    )
    features = []
    for chunk in arrays.slice_batches([pa.record_batch({"text": texts})]):
        words = arrays.split_words(chunk["text"], str.isalpha)
        subword_ids, bounds = _hash_subwords(
            words, np.arange(len(words.starts)), config.buckets
        )
        features += [
            subword_ids[start:end] for start, end in pairwise(bounds[words.bounds])
        ]
    num_steps = (
        max(config.epochs * len(labels) // _BATCH_EXAMPLES, _MIN_STEPS)
        if features
        else 0
    )
    for learning_rate in np.linspace(
        config.learning_rate, 0, num_steps, endpoint=False
    ):
        batch = rng.integers(len(labels), size=_BATCH_EXAMPLES)
        counts = np.array([len(features[i]) for i in batch])
        columns, active_ids = pd.factorize(np.concatenate([features[i] for i in batch]))
        flat_indices = (
            arrays.bounds_to_group_ids(arrays.counts_to_bounds(counts))
            * len(active_ids)
            + columns
        )
        term_freqs = np.bincount(
            flat_indices, minlength=len(batch) * len(active_ids)
        ).reshape(len(batch), -1)
        term_freqs = np.float32(term_freqs) / np.float32(np.maximum(counts, 1))[:, None]
        hidden = np.einsum("bt,td->bd", term_freqs, embeddings[active_ids])
        errors = _softmax(hidden @ output_weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        embeddings[active_ids] -= learning_rate * np.einsum(
            "bt,bd->td", term_freqs, errors @ output_weights.T
        )
        output_weights -= learning_rate * hidden.T @ errors / len(batch)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then set both thresholds, on held-out texts."""
    logits, coverage, _ = model.judge(texts)
    # As in Platt scaling, smooth the targets to allow for one error, which keeps the fit finite.
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    temperature = min(
        np.geomspace(0.05, 20, 61),
        key=lambda candidate: -(
            targets * np.log(_softmax(logits / candidate) + 1e-300)
        ).sum(),
    )
    correct_scores = _softmax(logits / temperature).max(axis=1)[
        logits.argmax(axis=1) == labels
    ]
    max_threshold = (
        np.quantile(correct_scores, config.max_false_rejections)
        if len(correct_scores)
        else 0.0
    )
    return replace(
        model,
        temperature=float(temperature),
        min_score=min(config.min_score, float(max_threshold)),
        min_familiarity=float(np.quantile(coverage, config.max_false_rejections) / 2),
    )
