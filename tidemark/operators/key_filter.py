"""A split-block Bloom filter over a table's keys, itself stored as a table.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. The filter is
built with a grouped `bit_or` and probed with an equi-join, so it never has to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tidemark.functions.rows import all_of

# 72 bytes for 40 keys is 1.8 bytes per key, with a false positive rate of about 0.3%.
KEYS_PER_BLOCK = 40
_WORDS = [f"word_{index}" for index in range(8)]


def block_count(key_count: int) -> int:
    """Return the number of blocks needed for `key_count` keys."""
    return key_count // KEYS_PER_BLOCK + 1


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block."""
    return df.groupBy(_block_index(keys, num_blocks).alias("block")).agg(
        *(bit_or(_bit_mask(keys, word)).alias(word) for word in _WORDS)
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add `maybe_stored`, which is false only for keys that are definitely not in the filter."""
    all_bits_set = all_of(
        col(word).bitwiseAND(_bit_mask(keys, word)) != 0 for word in _WORDS
    )
    probed = df.withColumn("block", _block_index(keys, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    return probed.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias("maybe_stored")
    )


def _block_index(keys: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_blocks))


def _bit_mask(keys: Sequence[str], word: str) -> Column:
    bit_index = shiftright(xxhash64(lit(1), *keys), 6 * _WORDS.index(word)).bitwiseAND(
        63
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
