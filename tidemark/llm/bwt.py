"""Burrows-Wheeler transforms (BWTs) of byte string collections, merged by interleave refinement.

A BWT has one row per suffix, in sorted order. Merging preserves the row order within each BWT and
only computes how their rows interleave (Holt and McMillan, 2014). Rows that are still tied form a
block, and the current depth is the length of their common prefix (Egidi and Manzini, 2017). Those
papers increase the depth by one symbol per pass. This implementation also uses prefix doubling,
so a 200-byte common prefix is resolved in nine passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tidemark.llm.arrays import counts_to_bounds, run_start_mask

# A symbol is a byte value plus one, or 0 for the string terminator.
_SYMBOL_BITS = 9
_KEY_BITS = 63


class Transform(NamedTuple):
    """A BWT: the byte preceding each sorted suffix, and the row index of each full string."""

    preceding: np.ndarray
    heads: np.ndarray


class MergedTransform(NamedTuple):
    """The merged rows of several BWTs, indexed in concatenation order.

    `block` is a row's rank in the interleave, `following` is the row of the suffix that is one byte
    shorter, and `heads` holds the row of each full string.
    """

    block: np.ndarray
    following: np.ndarray
    heads: np.ndarray


def transform(data: np.ndarray, bounds: np.ndarray) -> Transform:
    """Compute the BWT of one shard, whose strings are `data[bounds[i]:bounds[i + 1]]`."""
    symbols = np.insert(data.astype(np.int64) + 1, bounds[1:], 0)
    ranks = _suffix_ranks(symbols)
    preceding = np.zeros(len(symbols), np.uint8)
    preceding[ranks[1:]] = symbols[:-1] - 1
    return Transform(preceding, ranks[bounds[:-1] + np.arange(len(bounds) - 1)])


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank all suffixes by prefix doubling; each pass sorts only those that are still tied."""
    count = len(symbols)
    depth = _KEY_BITS // _SYMBOL_BITS
    padded = np.concatenate([symbols + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(count, np.int64)
    for shift in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + count]
    ranks = np.zeros(count + 1, np.int64)
    tied = np.arange(count)
    positions = np.arange(1, count + 1)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        run_ranks = np.maximum.accumulate(positions * is_run_start)
        ranks[tied] = run_ranks
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[unresolved]
        positions = positions[unresolved]
        keys = run_ranks[unresolved] << 32 | ranks.take(tied + depth, mode="clip")
        depth *= 2
    return ranks[:count] - 1


def merge(transforms: Sequence[Transform], depth: int) -> MergedTransform:
    """Merge BWTs so that rows share a block only if their first `depth` symbols match.

    Blocks are numbered in lexicographic order of those symbols. A suffix shorter than `depth`
    shares its block only with identical suffixes.
    """
    offsets = counts_to_bounds([len(shard.preceding) for shard in transforms])
    first, following, heads = map(
        np.concatenate, zip(*map(_decode_shard, transforms, offsets))
    )
    # `keys` orders rows up to the current depth; `jump` points to the row that many symbols ahead.
    keys, bits, jump = first, _SYMBOL_BITS, following
    for digit in f"{depth:b}"[1:]:
        if 2 * bits + _SYMBOL_BITS > _KEY_BITS:
            keys, bits = _rank_keys(keys), len(keys).bit_length()
            if 2 * bits + _SYMBOL_BITS > _KEY_BITS:
                raise ValueError(f"{len(keys)} rows are too many for one merge")
        keys = keys << bits | keys[jump]
        bits = 2 * bits
        jump = jump[jump]
        if digit == "1":
            keys = first << bits | keys[following]
            jump = jump[following]
            bits += _SYMBOL_BITS
    return MergedTransform(_rank_keys(keys), following, heads)


def _decode_shard(
    shard: Transform, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's first symbol and next row, and the heads. Terminators map to themselves."""
    symbols = shard.preceding.astype(np.uint16) + 1
    symbols[shard.heads] = 0
    following = np.argsort(symbols, kind="stable")
    first = symbols[following].astype(np.int64)
    following[: len(shard.heads)] = np.arange(len(shard.heads))
    return first, following + offset, shard.heads + offset


def _rank_keys(keys: np.ndarray) -> np.ndarray:
    """Dense-rank the keys. They are sorted within each BWT, so Timsort only has to merge runs."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.int64) - 1
    return ranks


def walk_suffixes(merged: MergedTransform, counts: np.ndarray) -> np.ndarray:
    """Return the rows of the `counts[i]` longest suffixes of each string i, grouped by string."""
    rows_by_step = [merged.heads]
    for _ in range(1, counts.max()):
        rows_by_step.append(merged.following[rows_by_step[-1]])
    return np.stack(rows_by_step, axis=1)[
        np.arange(len(rows_by_step)) < counts[:, None]
    ]
