"""Bytes, words and n-grams of many texts at once, as flat NumPy arrays inside a task.

`bounds` arrays have one more entry than there are texts: text i owns `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from so much text stay within the processor's caches.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part holds about `size` bytes of a column."""
    for batch in batches:
        if batch.num_rows:
            part = (
                np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
                // size
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(part)), batch.num_rows]
            ):
                yield batch.slice(start, end - start)
    # Workers outlive their tasks, and would otherwise sit idle on Arrow's freed memory.
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list of values per text."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal ones."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups of these sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, in a row."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words(NamedTuple):
    """Lower-cased words: `data[starts[k]:ends[k]]` is the k-th, `hashes[k]` its 64-bit hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, in_word: Callable[[str], bool]) -> Words:
    """The maximal runs of characters that satisfy `in_word`, in texts that are not null."""
    data, text_bounds = flatten_bytes(_lowercase(texts))
    data = np.insert(data, text_bounds[1:], ord(" "))
    ascii_table = bytes(in_word(chr(code)) for code in range(128)).ljust(256, b"\0")
    inside = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    if len(high := np.flatnonzero(data >= 0x80)):
        codes = np.frombuffer(data[high].tobytes().decode().encode("utf-32-le"), "<u4")
        table = np.zeros(codes.max() + 1, bool)
        table[[code for code in np.unique(codes).tolist() if in_word(chr(code))]] = True
        inside[high] = np.repeat(
            table[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    bounds = np.searchsorted(starts, text_bounds + np.arange(len(text_bounds)))
    return Words(data, starts, ends, _hash_spans(data, starts, ends), bounds)


def _lowercase(texts: pa.Array) -> pa.Array:
    """Lower-case texts. Bytes that are not UTF-8 become replacement characters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    return pc.utf8_lower(texts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans eight bytes at a time. Most words need only the first step."""
    eight = sliding_uint64(data)
    masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
    hashes = mix64((eight[starts] & masks[np.minimum(ends - starts, 8)]) + GOLDEN)
    if len(long := np.flatnonzero(ends - starts > 8)):
        counts = (ends[long] - starts[long] - 1) // 8
        steps = concat_ranges(1, counts)
        at = np.repeat(starts[long], counts) + 8 * steps
        rest = eight[at] & masks[np.minimum(np.repeat(ends[long], counts) - at, 8)]
        rest = mix64(rest + (steps.view(np.uint64) + 1) * GOLDEN)
        hashes[long] += np.add.reduceat(rest, counts_to_bounds(counts)[:-1])
    return hashes + (ends - starts).view(np.uint64)


def hash_word_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every `n` consecutive words, and their bounds.

    A text of fewer words has one n-gram, made of all of them. A text without words has none.
    """
    lengths = np.diff(words.bounds)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], n - 1), 0)
    grams = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        grams *= GOLDEN
        grams += padded[shift : shift + len(grams)]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    firsts = words.bounds[:-1] + (n - 1) * np.arange(len(lengths))
    return mix64(grams[concat_ranges(firsts, counts)]), counts_to_bounds(counts)
