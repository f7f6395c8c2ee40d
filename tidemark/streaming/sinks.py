"""Sink tables for streaming jobs. Writing the same micro-batch twice is safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.lake.replica import Replica
from tidemark.operators.shape import DELETED, as_batch, with_partition_day
from tidemark.spec import TableSpec
from tidemark.storage import Folder

BATCH_ID = "batch_id"

# Each trigger adds only a small batch, so compaction can run less often than for a replica.
_COMPACT_EVERY = 10
_DAY = "state_day"


def append_batch(df: DataFrame, batch_id: int, folder: Folder) -> None:
    """Append to a table partitioned by `BATCH_ID`. Readers must ignore duplicate rows."""
    df.write.parquet(
        folder.child(f"{BATCH_ID}={batch_id}").path, "append", compression="zstd"
    )


class ResultTable:
    """A table with one row per key, partitioned by the date of `time_col`. The last write wins."""

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        time_col: str,
        keys_move: bool = False,
    ):
        spec = TableSpec(
            tuple(keys), None, _DAY, time_col, load_time=None, keys_move=keys_move
        )
        self.replica = Replica(folder.spark, folder.path, spec, _COMPACT_EVERY)

    def read(self) -> DataFrame:
        """Return the current rows, without the partition column."""
        return self.replica.read().drop(_DAY)

    def put(self, df: DataFrame) -> None:
        """Upsert rows with unique keys. If `df` has a delete marker, tombstones delete their keys."""
        batch_df = df if DELETED in df.columns else as_batch(df)
        batch_df = with_partition_day(batch_df, self.replica.spec)
        if not self.replica.exists():
            self.replica.base.create(batch_df.drop(DELETED).schema)
        self.replica.upsert(batch_df)
