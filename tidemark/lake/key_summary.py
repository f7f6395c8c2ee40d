"""A persisted Bloom filter over a table's keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.lake.table import LakeTable
from tidemark.operators.key_filter import (
    block_count,
    build_bloom_filter,
    probe_bloom_filter,
)


class KeySummary:
    """Distinguishes definite inserts from possible updates using under two bytes per stored key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = LakeTable(spark, path, sort_by=["block"])
        self.keys = list(keys)

    def rebuild(self, df: DataFrame) -> None:
        """Rebuild the Bloom filter from the keys in `df`."""
        num_blocks = block_count(df.count())
        bloom_df = build_bloom_filter(df, self.keys, num_blocks)
        self.table.overwrite(bloom_df, blocks=num_blocks, key_types=self._key_types(df))

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a `maybe_stored` column using only the Bloom filter."""
        snapshot = self.table.written_snapshot()
        if self._key_types(df) != (stored_types := snapshot.notes["key_types"]):
            raise TypeError(
                f"keys hash by their type, and the summary is of {stored_types}"
            )
        return probe_bloom_filter(
            df, self.table.read(snapshot), self.keys, snapshot.notes["blocks"]
        )

    def _key_types(self, df: DataFrame) -> str:
        return df.select(*self.keys).schema.simpleString()
