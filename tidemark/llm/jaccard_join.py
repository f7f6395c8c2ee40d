"""Self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Compute one hash per band of each text's MinHash signature. Texts with identical words are
   deduplicated to a single *representative*.
2. Bucket the representatives by band hash. Large buckets are split into blocks, and each pair of
   blocks forms a *tile*, so no task holds more than two blocks.
3. Compare the full n-gram sets within each tile. A pair is assigned to the first band in which it
   collides, so it is verified exactly once and candidate pairs are never materialised as rows.

Tiles within a *group*, whose pairs are already resolved, are skipped. When counting links, a group
is a clique: texts so close to a common n-gram set that every pair must be similar. When only
cluster membership is needed, a group can be any connected set of texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bit_xor,
    ceil,
    coalesce,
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
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tidemark.llm import arrays
from tidemark.llm.frames import salted_join, materialise, select_texts
from tidemark.operators.components import connected_components
from tidemark.storage import Folder, scratch_folder

_SIGNATURE_SCHEMA = "doc_id long, wording binary, grams long, bands array<long>"
_LINK_SCHEMA = "representative long, leader long, links long"
_CENTRE_SCHEMA = "doc_id long, copies long, centre binary"
_MATRIX_CELLS = 1 << 22


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band that achieve `recall` for pairs at the threshold.

    Picks the layout with the most rows within `max_hashes`, which minimises false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Text is lower-cased and split on whitespace, and n-grams are compared as 64-bit hashes. A pair
    exactly at the threshold is found with probability `recall`; more similar pairs are more likely
    to be found. The two block limits bound per-task memory and do not affect the result.

    A text with fewer than `ngram` words is a single n-gram. Null, empty and blank texts are never
    linked. Rows with a null id are dropped, duplicate ids count once, extra columns are ignored,
    and empty input produces empty output.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    texts_per_block: int = 256
    grams_per_block: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `class_id` and `n_links` (count of similar documents).

        A class is a connected component of the similarity graph, identified by its smallest
        `doc_id`. Link counts within a clique are derived from its size, so only the *outliers*
        outside a bucket's largest clique are compared against the whole bucket.
        """
        texts = select_texts(docs)
        with scratch_folder(docs.sparkSession) as scratch:
            members, bucketed = self._prepare(texts, scratch)
            cliques = materialise(
                self._cliques(texts, _filter_large_buckets(bucketed), scratch), scratch
            )
            unresolved = materialise(
                self._unsettled(bucketed, cliques, "leader", scratch), scratch
            )
            edges = materialise(
                self._link(_outlier_tiles(texts, unresolved)), scratch
            ).unionByName(cliques)
            link_counts = edges.groupBy("representative").agg(
                F.sum("links").alias("links")
            )
            clusters = materialise(
                link_counts.join(_connected_components(edges), "representative"),
                scratch,
            )
            return materialise(
                salted_join(
                    members, clusters, "representative", ["doc_id"], "left"
                ).selectExpr(
                    "doc_id",
                    "coalesce(class_id, representative) AS class_id",
                    "copies - 1 + coalesce(links, 0) AS n_links",
                )
            )

    def membership(self, docs: DataFrame) -> DataFrame:
        """Return only `doc_id` and `class_id`; cheaper than `classes` for loose clusters.

        Each block is first compared only with its two neighbours, which connects a group of
        near-duplicates in linear time. Outliers left outside their bucket's largest class are then
        compared against the whole bucket, so a pair is skipped only if known to share a class.
        """
        texts = select_texts(docs)
        with scratch_folder(docs.sparkSession) as scratch:
            members, bucketed = self._prepare(texts, scratch)
            edges = materialise(self._link(_neighbour_tiles(texts, bucketed)), scratch)
            clusters = materialise(_connected_components(edges), scratch)
            large_bucket_docs = _filter_large_buckets(bucketed)
            unresolved = materialise(
                self._unsettled(large_bucket_docs, clusters, "class_id", scratch),
                scratch,
            )
            if not unresolved.isEmpty():
                outlier_edges = materialise(
                    self._link(_outlier_tiles(texts, unresolved)), scratch
                )
                clusters = materialise(
                    _connected_components(edges.unionByName(outlier_edges)), scratch
                )
            return materialise(
                salted_join(
                    members, clusters, "representative", ["doc_id"], "left"
                ).selectExpr("doc_id", "coalesce(class_id, representative) AS class_id")
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the similar pairs of representatives and each `doc_id`'s representative.

        Pairs have columns `a`, `b` and `jaccard`, with `a` < `b`. A large group of near-duplicates
        produces quadratically many pairs; `classes` only counts them.
        """
        texts = select_texts(docs)
        with scratch_folder(docs.sparkSession) as scratch:
            members, bucketed = self._prepare(texts, scratch)
            links = _all_pair_tiles(texts, bucketed).applyInArrow(
                lambda tile: self._list_links(tile), "a long, b long, jaccard double"
            )
            return materialise(links), materialise(members.drop("copies"))

    def _prepare(
        self, texts: DataFrame, scratch: Folder
    ) -> tuple[DataFrame, DataFrame]:
        """Return each document's `representative` and `copies`, and the representatives' `buckets`.

        Each representative starts in its own singleton `group`.
        """
        signatures = materialise(
            texts.mapInArrow(lambda batches: self._sign(batches), _SIGNATURE_SCHEMA),
            scratch,
        )
        digests = signatures.select("doc_id", "wording")
        duplicate_groups = digests.groupBy("wording").agg(
            F.min("doc_id").alias("representative"), count("*").alias("copies")
        )
        members = salted_join(digests, duplicate_groups, "wording", ["doc_id"]).drop(
            "wording"
        )
        members = materialise(members, scratch)
        representatives = materialise(
            signatures.filter("grams > 0")
            .join(members.filter("doc_id = representative"), "doc_id")
            .select("doc_id", "copies", "grams", "bands"),
            scratch,
        )
        bucketed = representatives.join(
            self._buckets(representatives, scratch), "doc_id"
        )
        return members, materialise(bucketed, scratch).withColumn(
            "group", col("doc_id")
        )

    def _buckets(self, representatives: DataFrame, scratch: Folder) -> DataFrame:
        """Return each `doc_id`'s non-singleton `buckets`, with the number of `blocks` in each.

        Buckets with identical members are deduplicated to the earliest band, which owns the pairs.
        """
        band_entries = representatives.select(
            "doc_id", "grams", posexplode("bands").alias("band", "bucket")
        )
        # Materialise so that adaptive query execution can split skewed buckets in the join below.
        buckets = materialise(
            band_entries.groupBy("band", "bucket")
            .agg(
                count("*").alias("texts"),
                F.sum("grams").alias("grams"),
                F.min("doc_id").alias("first"),
                bit_xor(xxhash64("doc_id")).alias("members"),
            )
            .filter("texts > 1")
            .groupBy("texts", "grams", "first", "members")
            .agg(min_by("bucket", "band").alias("bucket"))
            .select("bucket", self._blocks(col("texts"), col("grams")).alias("blocks")),
            scratch,
        )
        return (
            band_entries.join(buckets, "bucket")
            .groupBy("doc_id")
            .agg(collect_list(struct("blocks", "bucket", "band")).alias("buckets"))
        )

    def _cliques(
        self, texts: DataFrame, large_bucket_docs: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Return the `leader` and intra-clique `links` count of each `representative` in a clique.

        Each text is assigned to one block of its largest bucket. Blocks of the same near-duplicates
        compute the same centre, so a clique can span any number of blocks and buckets.
        """
        largest_bucket = array_max("buckets")["bucket"]
        bucket_assignments = large_bucket_docs.select(
            "doc_id", "copies", "grams", largest_bucket.alias("bucket")
        )
        block_counts = bucket_assignments.groupBy("bucket").agg(
            self._blocks(count("*"), F.sum("grams")).alias("blocks")
        )
        block_assignments = salted_join(
            bucket_assignments, block_counts, "bucket", ["doc_id"]
        ).select("doc_id", "copies", "bucket", _assign_block("blocks").alias("block"))
        blocks = texts.join(materialise(block_assignments, scratch), "doc_id").groupBy(
            "bucket", "block"
        )
        members = materialise(
            blocks.applyInArrow(lambda block: self._centre(block), _CENTRE_SCHEMA),
            scratch,
        )
        cliques = members.groupBy("centre").agg(
            F.min("doc_id").alias("leader"), F.sum("copies").alias("documents")
        )
        return (
            salted_join(members, cliques, "centre", ["doc_id"])
            .filter("documents > copies")
            .selectExpr(
                "doc_id AS representative", "leader", "documents - copies AS links"
            )
        )

    def _unsettled(
        self, bucketed: DataFrame, resolved: DataFrame, group_col: str, scratch: Folder
    ) -> DataFrame:
        """Update each text's `group` from `resolved`, keeping only buckets with multiple groups.

        Each bucket gets `main_blocks` for its largest group and `stray_blocks` for the outliers,
        flagged by `is_stray`. If splitting off that group saves no blocks, all texts are outliers.
        """
        groups = resolved.select(col("representative").alias("doc_id"), group_col)
        bucketed = materialise(
            bucketed.join(groups, "doc_id", "left")
            .withColumn("group", coalesce(group_col, "group"))
            .drop(group_col),
            scratch,
        )
        bucket_entries = bucketed.select("doc_id", "grams", "group", inline("buckets"))
        outlier_blocks = self._blocks(
            expr("texts - main.texts"), expr("grams - main.grams")
        )
        multi_group_buckets = (
            bucket_entries.groupBy("bucket", "group")
            .agg(count("*").alias("texts"), F.sum("grams").alias("grams"))
            .groupBy("bucket")
            .agg(
                F.max(struct("texts", "grams", "group")).alias("main"),
                F.sum("texts").alias("texts"),
                F.sum("grams").alias("grams"),
            )
            .filter("texts > main.texts")
            .select("bucket", "main", outlier_blocks.alias("stray_blocks"))
        )
        should_split = col("stray_blocks") < col("blocks")
        main_blocks = self._blocks(col("main.texts"), col("main.grams"))
        assignment = struct(
            "band",
            "bucket",
            "stray_blocks",
            when(should_split, main_blocks).otherwise(0).alias("main_blocks"),
            (~should_split | (col("group") != col("main.group"))).alias("is_stray"),
        )
        return (
            salted_join(bucket_entries, multi_group_buckets, "bucket", ["doc_id"])
            .groupBy("doc_id")
            .agg(collect_list(assignment).alias("buckets"))
            .join(bucketed.drop("buckets"), "doc_id")
        )

    def _blocks(self, num_texts: Column, num_ngrams: Column) -> Column:
        """Return the number of blocks needed for the given text and n-gram counts."""
        load = greatest(
            num_texts / self.texts_per_block, num_ngrams / self.grams_per_block
        )
        return least(ceil(load), num_texts)

    def _link(self, tiles: GroupedData) -> DataFrame:
        return tiles.applyInArrow(lambda tile: self._summarise(tile), _LINK_SCHEMA)

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_bands, rows_per_band = choose_banding(
            self.threshold, self.recall, self.max_hashes
        )
        seeds = arrays.mix64(
            np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64) * arrays.GOLDEN
        )
        for batch in arrays.slice_batches(batches):
            ngrams, bounds = self._grams(batch["text"])
            ngram_counts = np.diff(bounds)
            non_empty = np.flatnonzero(ngram_counts)
            values = ngrams.astype(np.uint32)
            starts = bounds[non_empty]
            minhashes = np.zeros((len(seeds), len(ngram_counts)), np.uint64)
            for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
                minhashes[i, non_empty] = np.minimum.reduceat(
                    values * multiplier, starts
                )
            band_hashes = seeds[:num_bands, None]
            for row in minhashes.reshape(rows_per_band, num_bands, -1):
                band_hashes = arrays.mix64(band_hashes + row)
            # Texts without words must not count as duplicates, so use the id as their digest.
            digests = [
                (
                    blake2b(ngrams[start:end], digest_size=16).digest()
                    if end > start
                    else doc_id.tobytes()
                )
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_numpy(), pairwise(bounds)
                )
            ]
            hashes_by_text = band_hashes.T.ravel().view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "wording": digests,
                    "grams": ngram_counts,
                    "bands": arrays.to_list_array(
                        hashes_by_text, num_bands * np.arange(len(bounds))
                    ),
                }
            )

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.split_words(texts, lambda char: not char.isspace())
        return arrays.hash_word_ngrams(words, self.ngram)

    def _centre(self, block: pa.Table) -> pa.Table:
        """Return the texts near a block's centre (its majority n-grams), with the centre's digest.

        The intersection of two texts is at least the centre minus their missing n-grams, and their
        union is at most the centre plus their extra n-grams. That ratio is no lower than the worse
        text would get with a partner that deviates as much as itself, which is the bound tested.
        """
        vocab, ngram_ids, text_ids = _build_incidence(
            *self._grams(block["text"].combine_chunks())
        )
        is_central = 2 * np.bincount(ngram_ids) > len(block)
        centre_size = is_central.sum()
        overlap = np.bincount(text_ids, is_central[ngram_ids])
        missing = centre_size - overlap
        extra = np.bincount(text_ids) - overlap
        is_close = (centre_size - 2 * missing) / (
            centre_size + 2 * extra
        ) >= self.threshold
        members = block.select(["doc_id", "copies"]).filter(is_close)
        digest = blake2b(vocab[is_central], digest_size=16).digest()
        return members.append_column("centre", pa.repeat(digest, len(members)))

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both row indices and the similarity of each matching pair this tile owns."""
        band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
        blocks = tile["block"].to_numpy()
        groups = tile["group"].to_numpy()
        is_candidate = (
            (blocks == low)[:, None] & (blocks == high) & (groups[:, None] != groups)
        )
        if low == high:
            is_candidate = np.triu(is_candidate, 1)
        band_hashes = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(blocks), -1)
        for earlier_band in band_hashes.T[:band]:
            is_candidate &= earlier_band[:, None] != earlier_band
        left, right = np.nonzero(is_candidate)
        if not len(left):
            return left, right, np.zeros(0)
        sizes, overlaps = _count_overlaps(*self._grams(tile["text"].combine_chunks()))
        intersection = overlaps[left, right]
        similarity = intersection / (sizes[left] + sizes[right] - intersection)
        is_similar = similarity >= self.threshold
        return left[is_similar], right[is_similar], similarity[is_similar]

    def _list_links(self, tile: pa.Table) -> pa.Table:
        left, right, similarity = self._verify(tile)
        a, b = np.sort(tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
        return pa.table({"a": a, "b": b, "jaccard": similarity})

    def _summarise(self, tile: pa.Table) -> pa.Table:
        """Return each linked text's similar-document count and component root within this tile."""
        left, right, _ = self._verify(tile)
        doc_ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
        roots = np.arange(len(doc_ids))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        is_linked = link_counts > 0
        return pa.table(
            {
                "representative": doc_ids[is_linked],
                "leader": doc_ids[roots[is_linked]],
                "links": link_counts[is_linked],
            }
        )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked `representative` with the smallest id in its component as `class_id`."""
    components = connected_components(
        edges.selectExpr("representative AS a", "leader AS b")
    )
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return salted_join(components, class_ids, "component", ["node"]).selectExpr(
        "node AS representative", "class_id"
    )


def _filter_large_buckets(bucketed: DataFrame) -> DataFrame:
    """Keep only `buckets` with more than one block, dropping documents that have none."""
    large_buckets = F.filter("buckets", lambda bucket: bucket["blocks"] > 1)
    return bucketed.withColumn("buckets", large_buckets).filter(size("buckets") > 0)


def _all_pair_tiles(texts: DataFrame, bucketed: DataFrame) -> GroupedData:
    """Pair each block with every block in its bucket."""
    return _group_into_tiles(
        texts, bucketed, _assign_block("blocks"), expr("sequence(0, blocks - 1)")
    )


def _neighbour_tiles(texts: DataFrame, bucketed: DataFrame) -> GroupedData:
    """Pair each block with its two ring neighbours, or with itself in a single-block bucket."""
    neighbours = expr("array(pmod(block - 1, blocks), pmod(block + 1, blocks))")
    return _group_into_tiles(
        texts, bucketed, _assign_block("blocks"), array_distinct(neighbours)
    )


def _outlier_tiles(texts: DataFrame, unresolved: DataFrame) -> GroupedData:
    """Pair the outlier blocks (numbered first) with all blocks, skipping main-to-main pairs."""
    is_outlier = col("is_stray")
    outlier_blocks = col("stray_blocks")
    block = when(is_outlier, _assign_block("stray_blocks")).otherwise(
        outlier_blocks + _assign_block("main_blocks")
    )
    num_paired_blocks = when(is_outlier, outlier_blocks + col("main_blocks")).otherwise(
        outlier_blocks
    )
    return _group_into_tiles(
        texts, unresolved, block, sequence(lit(0), num_paired_blocks - 1)
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), col(num_blocks_col))


def _group_into_tiles(
    texts: DataFrame, bucketed: DataFrame, block: Column, paired_blocks: Column
) -> GroupedData:
    """Replicate each text, per bucket, to the tiles that pair its `block` with `paired_blocks`."""
    passthrough_cols = ("doc_id", "text", "copies", "group", "bands")
    return (
        texts.join(bucketed, "doc_id")
        .select(*passthrough_cols, inline("buckets"))
        .withColumn("block", block)
        .withColumn("other", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*passthrough_cols, "band", "bucket", "block", "low", "high")
        .groupBy("bucket", "low", "high")
    )


def _build_incidence(ngrams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct n-grams and the incidence matrix's (n-gram, text) indices."""
    num_texts = len(bounds) - 1
    order = np.argsort(ngrams)
    is_run_start = arrays.run_start_mask(ngrams[order])
    flat_indices = np.sort(
        (np.cumsum(is_run_start) - 1) * num_texts
        + arrays.bounds_to_group_ids(bounds)[order]
    )
    return ngrams[order[is_run_start]], *np.divmod(
        flat_indices[arrays.run_start_mask(flat_indices)], num_texts
    )


def _count_overlaps(
    ngrams: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct n-grams in each text and those shared by each pair of different texts."""
    num_texts = len(bounds) - 1
    _, ngram_ids, text_ids = _build_incidence(ngrams, bounds)
    sizes = np.bincount(text_ids, minlength=num_texts)
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    ngram_ids = np.cumsum(arrays.run_start_mask(ngram_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]
    overlaps = np.zeros((num_texts, num_texts))
    chunk_width = math.ceil(_MATRIX_CELLS / num_texts)
    for start, end in pairwise(
        [
            *np.flatnonzero(arrays.run_start_mask(ngram_ids // chunk_width)),
            len(ngram_ids),
        ]
    ):
        matrix = np.zeros((num_texts, ngram_ids[end - 1] % chunk_width + 1), np.float32)
        matrix[text_ids[start:end], ngram_ids[start:end] % chunk_width] = 1
        overlaps += matrix @ matrix.T
    return sizes, overlaps
