"""Detect benchmark items in training documents, including edited or reworded copies.

Short word n-grams from the items (seeds) are the join key between documents and items. Each
distinct passage around the seeds is then aligned with the item using the Smith-Waterman algorithm.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    xxhash64,
)

from tidemark.llm import arrays
from tidemark.llm.frames import salted_join, materialise, select_texts
from tidemark.storage import Folder, scratch_folder

# Alignment points for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Cap the seed bitmap at 32 MiB. A denser bitmap only lets more false positives reach the join.
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_GRAM = 1024


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's points and its start and end word offsets in the passage.

    The scoring matrix is computed one row at a time. Each cell packs its points into the high 32
    bits and its alignment's start into the low 32 bits, so no traceback is needed.
    """
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = -GAP * scale * initial_row
    row, best = initial_row, initial_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best >> 32))
    return *divmod(int(best[end]), scale), end


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark that has `item_id` and `text` columns.

    Words are lowercased alphanumeric runs. Every n-gram of `seed_words` words in an item is a seed.
    A document is aligned with an item if they share at least `min_seeds` seeds, or all of the
    item's seeds. A match thus depends only on that pair, not on word frequencies in other texts.

    An alignment's `score` is its points divided by those of a verbatim copy. A match needs the
    points of `passage_words` verbatim words, or those of `min_words` and a score of at least
    `min_score`. Items shorter than `min_words`, including null and empty ones, never match, since
    any overlap could be due to chance. Items are deduplicated by text, keeping the smallest id.

    Null and empty documents are uncontaminated. Documents are deduplicated by id, null ids are
    dropped, and extra columns are ignored. Either DataFrame may be empty.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_score: float = 0.5
    min_words: int = 6
    passage_words: int = 13

    def screen(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `contaminated`, match count `n_items` and best match.

        The best match uses the columns of `matches`, null if there is none. The smallest `item_id`
        breaks ties.
        """
        texts = select_texts(docs)
        match = struct("item_id", "score", "start_word", "end_word")
        by_document = self._matches(texts, benchmark).groupBy("doc_id")
        match_summary = by_document.agg(
            count("*").alias("n_items"),
            min_by(match, struct(-col("score"), match)).alias("best"),
        )
        return (
            texts.select("doc_id")
            .join(match_summary, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "n_items IS NOT NULL AS contaminated",
                "coalesce(n_items, 0) AS n_items",
                "best.*",
            )
        )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `score`, `start_word` and `end_word` for each match.

        Word offsets are zero-based, and `end_word` is exclusive.
        """
        return self._matches(select_texts(docs), benchmark)

    def _matches(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        with scratch_folder(texts.sparkSession) as scratch:
            items = materialise(self._items(benchmark), scratch)
            candidates = materialise(
                self._seeded_passages(texts, items, scratch), scratch
            )
            extracted = texts.join(candidates, "doc_id").mapInArrow(
                _extract_passages,
                "doc_id long, item long, offset long, passage array<long>, digest binary",
            )
            # Materialise, as two Python steps in a task would double an executor's Python workers.
            passages = materialise(extracted, scratch)
            alignments = materialise(self._verdicts(passages, items), scratch)
            locations = passages.select("doc_id", "offset", "digest")
            return materialise(
                salted_join(locations, alignments, "digest", ["doc_id"]).selectExpr(
                    "doc_id",
                    "item_id",
                    "score",
                    "offset + start AS start_word",
                    "offset + end AS end_word",
                )
            )

    def _verdicts(self, passages: DataFrame, items: DataFrame) -> DataFrame:
        """Return `item_id`, `score` and passage offsets `start` and `end` per matching `digest`."""
        aligned = (
            passages.select("digest", "item", "passage")
            .dropDuplicates(["digest"])
            .join(items.select("item", "words"), "item")
            .mapInArrow(
                _align_batches,
                "digest binary, item long, points long, start long, end long",
            )
        )
        points = col("points")
        score = col("points") / (MATCH * size("words"))
        return (
            aligned.filter(points >= MATCH * self.min_words)
            .join(items, "item")
            .filter((score >= self.min_score) | (points >= MATCH * self.passage_words))
            .select("digest", "item_id", score.alias("score"), "start", "end")
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return the join key `item`, `item_id`, `words` and distinct `grams` per distinct text."""

        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                words = arrays.split_words(batch["text"], str.isalnum)
                ngrams, bounds = arrays.hash_word_ngrams(words, self.seed_words)
                yield pa.record_batch(
                    {
                        "item": batch["item"],
                        "item_id": batch["item_id"],
                        "words": arrays.to_list_array(
                            words.hashes.view(np.int64), words.bounds
                        ),
                        "grams": arrays.to_list_array(ngrams.view(np.int64), bounds),
                    }
                )

        id_type = benchmark.schema["item_id"].dataType.simpleString()
        schema = f"item long, item_id {id_type}, words array<long>, grams array<long>"
        return (
            benchmark.filter("text IS NOT NULL")
            .groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
            .withColumn("item", xxhash64("text"))
            .mapInArrow(tokenise, schema)
            .filter(size("words") >= self.min_words)
            .withColumn("grams", array_distinct("grams"))
        )

    def _seeded_passages(
        self, texts: DataFrame, items: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Return candidate `passages` for each document that shares enough seeds with an item."""
        seeds = materialise(_build_seed_index(items), scratch)
        seed_hits = materialise(self._sightings(texts, seeds), scratch)
        # Gap penalties limit how far an alignment can extend beyond its seeds.
        max_extension = col("length") * (1 + MATCH // -GAP)
        return (
            salted_join(seed_hits, seeds, "gram", ["doc_id"])
            .select("doc_id", "first", "last", inline("holders"))
            .groupBy("doc_id", "item", "length", "seeds")
            .agg(
                count("*").alias("found"),
                greatest(F.min("first") - max_extension, lit(0)).alias("start"),
                (F.max("last") + max_extension).alias("end"),
            )
            .filter(col("found") >= least("seeds", lit(self.min_seeds)))
            .groupBy("doc_id")
            .agg(collect_list(struct("item", "start", "end")).alias("passages"))
        )

    def _sightings(self, texts: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return the `first` and `last` position of each candidate seed `gram` per document.

        N-grams are checked against a bitmap filter of `seeds`, so false positives are possible.
        """
        broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(
            _build_bitmap_filter(seeds)
        )

        def find_seed_hits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bitmap = broadcast_bitmap.value
            for batch in arrays.slice_batches(batches):
                words = arrays.split_words(batch["text"], str.isalnum)
                hashes, bounds = arrays.hash_word_ngrams(words, self.seed_words)
                hashes = hashes.view(np.int64)
                hits = np.flatnonzero(
                    bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1
                )
                hits = hits[np.argsort(hashes[hits], kind="stable")]
                rows = np.searchsorted(bounds, hits, "right") - 1
                is_run_start = arrays.run_start_mask(
                    hashes[hits]
                ) | arrays.run_start_mask(rows)
                positions = hits - bounds[rows]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows[is_run_start]),
                        "gram": hashes[hits[is_run_start]],
                        "first": positions[is_run_start],
                        "last": positions[np.roll(is_run_start, -1)],
                    }
                )

        return texts.mapInArrow(
            find_seed_hits, "doc_id long, gram long, first long, last long"
        )


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Build an inverted index from `gram` to `holders`: `item`, `length` and number of `seeds`."""
    posting = struct(
        "item", size("words").alias("length"), size("grams").alias("seeds")
    )
    return (
        items.select(posting.alias("holder"), "grams")
        .select("holder", explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(collect_list("holder").alias("holders"))
    )


def _build_bitmap_filter(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit cells, setting the bit indexed by the low bits of each `gram`."""
    num_bits = min(_FILTER_BITS_PER_GRAM << seeds.count().bit_length(), MAX_FILTER_BITS)
    bitmap = np.zeros(num_bits // 64, np.int64)
    cells = (
        seeds.groupBy(shiftright("gram", 6).bitwiseAND(len(bitmap) - 1).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, CAST(gram & 63 AS int)))").alias("bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage, with its word hashes and a `digest` of the item and the hashes."""
    for batch in arrays.slice_batches(batches):
        words = arrays.split_words(batch["text"], str.isalnum)
        rows = arrays.bounds_to_group_ids(batch["passages"].offsets.to_numpy())
        items, starts, ends = (
            field.to_numpy() for field in batch["passages"].flatten().flatten()
        )
        counts = np.minimum(ends, np.diff(words.bounds)[rows]) - starts
        splits = np.flatnonzero(
            arrays.run_start_mask(np.cumsum(counts) // arrays.SLICE_BYTES)
        )
        for part in np.split(np.arange(len(rows)), splits[1:]):
            idx = arrays.concat_ranges(
                words.bounds[rows[part]] + starts[part], counts[part]
            )
            hashes, bounds = words.hashes[idx].view(np.int64), arrays.counts_to_bounds(
                counts[part]
            )
            digests = [
                hashlib.sha256(item.tobytes() + passage.tobytes()).digest()
                for item, passage in zip(items[part], np.split(hashes, bounds[1:-1]))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[part]),
                    "item": items[part],
                    "offset": starts[part],
                    "passage": arrays.to_list_array(hashes, bounds),
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alignments = [
            align(item.values.to_numpy(), passage.values.to_numpy())
            for item, passage in zip(batch["words"], batch["passage"])
        ]
        points, starts, ends = np.array(alignments, np.int64).reshape(-1, 3).T
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "item": batch["item"],
                "points": points,
                "start": starts,
                "end": ends,
            }
        )
