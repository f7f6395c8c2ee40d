"""Find and remove long duplicate substrings by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer: the minimum hash of its shorter fixed-length substrings. Equal windows therefore have
equal anchors. A *segment* is a span of text whose windows all have the same anchor.

1. Segments are hash-partitioned into small buckets by anchor. This co-locates equal windows, so no
   corpus-wide suffix sort is needed. A segment whose anchor occurs only once cannot contain a
   duplicate, so its bytes are not shuffled.
2. A BWT is built for each shard of a bucket. Only the BWTs are shuffled to the next stage.
3. Each bucket's BWTs are merged to a depth of one window. The resulting intervals that contain
   more than one suffix are the duplicates.

Hashes are used only for partitioning; the merge compares the actual bytes. Two steps limit bucket
skew. Identical texts are processed once and marked as duplicates in full. The segments of a hot
anchor, one too frequent for a single bucket, are reprocessed as separate texts with longer anchors
to split them further.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidemark.llm import arrays, bwt
from tidemark.llm.frames import salted_join, sha256, materialise, select_texts
from tidemark.storage import Folder, scratch_folder

SHARDS_PER_BUCKET = 4
WINDOWS_PER_SEGMENT = 256

_SCAN_BYTES = 1 << 15
_PIECE_KEY = ["doc_id", "offset"]
_SEGMENT_INDEX_SCHEMA = (
    "doc_id long, offset int, size int, digest binary, "
    "segments array<struct<anchor: long, recurs: boolean, start: int, length: int>>"
)
_SEGMENT_SCHEMA = "doc_id long, offset int, anchor long, uses long, data binary"
_SHARD_SCHEMA = (
    "bucket long, preceding binary, heads array<int>, lengths array<int>, "
    "places array<struct<string: int, doc_id: long, offset: int>>"
)
_SPAN_SCHEMA = "doc_id long, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 200,
    *,
    segments_per_bucket: int = 1024,
    segments_per_anchor: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Texts are processed as UTF-8. Substrings never cross document boundaries, but may overlap or
    repeat within one document. All occurrences are removed. Returns one row per document with
    `doc_id`, `n_bytes`, the maximal `removed` spans (zero-based `start`, exclusive `end`) and the
    `kept` bytes, which may contain partial characters. `segments_per_bucket` and
    `segments_per_anchor` bound task memory and do not affect the result.

    Texts shorter than `window`, including null and empty ones, are kept in full. Rows with a null
    ID are dropped, rows are deduplicated by ID, other columns are ignored, and empty input yields
    empty output.
    """
    if window < 8:
        raise ValueError("a window must have at least 8 bytes")
    texts = select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        duplicate_piece_spans, segments = _segment_texts(
            texts, window, segments_per_anchor, scratch
        )
        n_buckets = segments.count() // segments_per_bucket + 1
        duplicate_window_spans = (
            segments.withColumn("bucket", pmod(xxhash64("anchor"), lit(n_buckets)))
            .withColumn("shard", _assign_shard(segments_per_bucket / SHARDS_PER_BUCKET))
            .drop("anchor", "uses")
            .groupBy("bucket", "shard")
            .applyInArrow(lambda shard: _transform_shard(shard), _SHARD_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(lambda shards: _merge_shards(shards, window), _SPAN_SCHEMA)
        )
        spans = materialise(
            duplicate_window_spans.unionByName(duplicate_piece_spans)
            .groupBy("doc_id")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _assign_shard(segments_per_shard: float) -> Column:
    """Assign shards by content hash so that identical segments are transformed only once.

    If an anchor is frequent enough to overflow a shard, its segments are hashed by position
    instead and spread over as many shards as needed.
    """
    required_shards = ceil(col("uses") / segments_per_shard)
    shard_key = when(required_shards > 1, xxhash64(*_PIECE_KEY)).otherwise(
        xxhash64("data")
    )
    return pmod(shard_key, greatest(required_shards, lit(SHARDS_PER_BUCKET)))


def _segment_texts(
    texts: DataFrame, window: int, segments_per_anchor: int, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of pieces that are exact duplicates, and the segments to merge.

    A piece is the `data` at an `offset` in a document: the full text in the first pass, and a
    segment with a hot anchor in later passes.
    """
    pieces = texts.withColumn("offset", lit(0)).filter(F.length("data") >= window)
    anchor_lengths = [max(window // 4, 8), max(window * 4 // 5, 8), window, window]
    span_dfs, segment_dfs = [], []
    for pass_number, anchor_bytes in enumerate(anchor_lengths, 1):
        build_index = partial(_index_segments, window=window, anchor_bytes=anchor_bytes)
        segment_index = pieces.withColumn("digest", sha256("data")).mapInArrow(
            build_index, _SEGMENT_INDEX_SCHEMA
        )
        segment_index = materialise(segment_index, scratch)
        duplicates = materialise(_find_duplicate_pieces(segment_index), scratch)
        span_dfs.append(
            duplicates.selectExpr("doc_id", "offset AS start", "offset + size AS end")
        )
        deduplicated = segment_index.join(
            duplicates.filter("NOT is_first"), _PIECE_KEY, "left_anti"
        )
        segments = materialise(
            _extract_shared_segments(pieces, deduplicated, scratch), scratch
        )
        # In the final pass, pieces are distinct single windows and cannot be split further.
        is_hot = (col("uses") > segments_per_anchor) & lit(
            pass_number < len(anchor_lengths)
        )
        segment_dfs.append(segments.filter(~is_hot))
        pieces = segments.filter(is_hot).select(*_PIECE_KEY, "data")
        if pieces.isEmpty():
            break
    return tuple(reduce(DataFrame.unionByName, dfs) for dfs in (span_dfs, segment_dfs))


def _find_duplicate_pieces(segment_index: DataFrame) -> DataFrame:
    """Return the pieces that occur more than once; `is_first` marks the first for each digest."""
    pieces = segment_index.select(*_PIECE_KEY, "size", "digest")
    duplicate_groups = (
        pieces.groupBy("digest")
        .agg(F.min(struct(*_PIECE_KEY)).alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return salted_join(pieces, duplicate_groups, "digest", _PIECE_KEY).select(
        *_PIECE_KEY, "size", (struct(*_PIECE_KEY) == col("first")).alias("is_first")
    )


def _extract_shared_segments(
    pieces: DataFrame, segment_index: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the segments whose anchor has two or more `uses`, along with their bytes."""
    segments = segment_index.select(*_PIECE_KEY, inline("segments"))
    # Materialise so that adaptive query execution can split skewed partitions in the join below.
    shared_anchors = materialise(
        segments.groupBy("anchor")
        .agg(F.sum(col("recurs").cast("int") + 1).alias("uses"))
        .filter("uses > 1"),
        scratch,
    )
    segments_by_piece = (
        segments.join(shared_anchors, "anchor")
        .groupBy(*_PIECE_KEY)
        .agg(
            collect_list(struct("anchor", "uses", "start", "length")).alias("segments")
        )
    )
    return pieces.join(segments_by_piece, _PIECE_KEY).mapInArrow(
        _slice_segments, _SEGMENT_SCHEMA
    )


def _slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment. Spark's `substring` would copy the whole piece for each one."""
    for batch in arrays.slice_batches(batches, "data"):
        segment_lists, pieces = batch["segments"], batch["data"].to_pylist()
        row_indices = arrays.bounds_to_group_ids(segment_lists.offsets.to_numpy())
        anchors, anchor_counts, starts, lengths = segment_lists.flatten().flatten()
        spans = zip(
            row_indices.tolist(),
            starts.to_numpy().tolist(),
            lengths.to_numpy().tolist(),
        )
        data = [
            pieces[row_index][start : start + length]
            for row_index, start, length in spans
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "offset": pc.add(batch["offset"].take(row_indices), starts),
                "anchor": anchors,
                "uses": anchor_counts,
                "data": pa.array(data, pa.binary()),
            }
        )


def _index_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit the segment metadata for each piece, without the segment bytes."""
    for batch in arrays.slice_batches(batches, "data", 1 << 22):
        data, bounds = arrays.flatten_bytes(batch["data"])
        chunk_results = [
            _scan_segments(data, bounds, start, window, anchor_bytes)
            for start in range(0, len(data) - window + 1, _SCAN_BYTES)
        ]
        anchors, recurs, starts, window_counts = map(
            np.concatenate, zip(*chunk_results)
        )
        segment_bounds = np.searchsorted(starts, bounds)
        starts -= bounds[arrays.bounds_to_group_ids(segment_bounds)]
        segments = pa.StructArray.from_arrays(
            [
                anchors.view(np.int64),
                recurs,
                np.int32(starts),
                np.int32(window_counts + window - 1),
            ],
            ["anchor", "recurs", "start", "length"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "offset": batch["offset"],
                "size": np.int32(np.diff(bounds)),
                "digest": batch["digest"],
                "segments": arrays.to_list_array(segments, segment_bounds),
            }
        )


def _scan_segments(
    data: np.ndarray, bounds: np.ndarray, start: int, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split the next `_SCAN_BYTES` windows into segments.

    Returns each segment's anchor, whether that anchor recurs, its start and its window count. An
    anchor that recurs nearby may indicate a duplicate within the segment itself.
    """
    chunk = data[start : start + _SCAN_BYTES + window - 1]
    hashes = _sliding_hashes(chunk, anchor_bytes)
    anchors = _sliding_minima(hashes, window - anchor_bytes + 1)
    is_start = arrays.run_start_mask(anchors)
    split_points = np.concatenate([bounds, bounds - window + 1]) - start
    is_start[split_points[(split_points >= 0) & (split_points < len(is_start))]] = True
    offsets = np.flatnonzero(is_start)
    ends = np.append(offsets[1:], len(is_start))
    in_bounds = (
        start + offsets + window
        <= bounds[np.searchsorted(bounds, start + offsets, "right")]
    )
    n_segments = in_bounds * -((offsets - ends) // WINDOWS_PER_SEGMENT)
    offsets = np.repeat(
        offsets, n_segments
    ) + WINDOWS_PER_SEGMENT * arrays.concat_ranges(0, n_segments)
    window_counts = np.minimum(
        np.repeat(ends, n_segments) - offsets, WINDOWS_PER_SEGMENT
    )
    anchors = anchors[offsets]
    candidates = np.sort(hashes[hashes <= anchors.max(initial=0)])
    recurs = (
        np.searchsorted(candidates, anchors, "right")
        - np.searchsorted(candidates, anchors)
        > 1
    )
    return anchors, recurs, start + offsets, window_counts


def _sliding_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every `length`-byte substring, starting from 8-byte hashes and doubling the width."""
    hashes = arrays.mix64(arrays.sliding_uint64(data)[:-7].copy())
    width = 8
    while step := min(width, length - width):
        left = hashes[:-step]
        hashes = (left ^ (left >> 29)) * arrays.GOLDEN + hashes[step:]
        width = width + step
    return hashes


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of `length` values."""
    width = 1
    while step := min(width, length - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _transform_shard(segments: pa.Table) -> pa.Table:
    """Return one row with the BWT of a shard's distinct segments and the locations of each."""
    strings = pc.dictionary_encode(segments["data"].combine_chunks())
    data, bounds = arrays.flatten_bytes(strings.dictionary)
    preceding, heads = bwt.transform(data, bounds)
    locations = pa.StructArray.from_arrays(
        [strings.indices, *(segments[name].combine_chunks() for name in _PIECE_KEY)],
        ["string", *_PIECE_KEY],
    )
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "preceding": [preceding.tobytes()],
            "heads": [np.int32(heads)],
            "lengths": [np.int32(np.diff(bounds))],
            "places": arrays.to_list_array(locations, np.array([0, len(locations)])),
        }
    )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's BWTs and return the spans of all windows that occur more than once."""
    transforms = [
        bwt.Transform(
            np.frombuffer(preceding.as_buffer(), np.uint8), heads.values.to_numpy()
        )
        for preceding, heads in zip(shards["preceding"], shards["heads"])
    ]
    merged = bwt.merge(transforms, window)
    locations = shards["places"].combine_chunks()
    string_ids, doc_ids, offsets = (
        field.to_numpy() for field in locations.flatten().flatten()
    )
    shard_bounds = arrays.counts_to_bounds(
        [len(transform.heads) for transform in transforms]
    )
    string_ids = string_ids + shard_bounds[locations.value_parent_indices().to_numpy()]

    window_counts = pc.list_flatten(shards["lengths"]).to_numpy() - window + 1
    intervals = merged.block[bwt.walk_suffixes(merged, window_counts)]
    occurrences = np.bincount(
        intervals, np.repeat(np.bincount(string_ids), window_counts)
    )
    bounds = arrays.counts_to_bounds(window_counts)
    is_duplicate = np.insert(occurrences[intervals] > 1, bounds[1:], False)

    bounds += np.arange(len(bounds))
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    run_bounds = np.searchsorted(run_starts, bounds)
    run_counts = np.diff(run_bounds)[string_ids]
    run_indices = arrays.concat_ranges(run_bounds[string_ids], run_counts)
    shift = np.repeat(offsets - bounds[string_ids], run_counts)
    return pa.table(
        {
            "doc_id": np.repeat(doc_ids, run_counts),
            "start": np.int32(shift + run_starts[run_indices]),
            "end": np.int32(shift + run_ends[run_indices] + window - 1),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans where they overlap or touch, and remove those bytes."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in arrays.slice_batches(batches, "data", 1 << 22):
        removed_spans, kept_bytes = [], []
        for data, spans in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
            endpoints = []
            for span in spans or ():
                if endpoints and span["start"] <= endpoints[-1]:
                    endpoints[-1] = max(endpoints[-1], span["end"])
                else:
                    endpoints += span["start"], span["end"]
            removed_spans.append(list(zip(endpoints[::2], endpoints[1::2])))
            gaps = zip([0, *endpoints[1::2]], [*endpoints[::2], len(data)])
            kept_bytes.append(b"".join(data[start:end] for start, end in gaps))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["data"]).cast(pa.int64()),
                "removed": pa.array(removed_spans, spans_type),
                "kept": pa.array(kept_bytes, batch["data"].type),
            }
        )
