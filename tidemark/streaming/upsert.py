"""Streaming upserts that keep a replica up to date from out-of-order change events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, sha2, struct, unhex, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.lake.replica import Replica
from tidemark.operators.keyed import filter_by_key_ranges, join_as_structs, semi_join
from tidemark.operators.shape import DELETED, as_batch, add_batch_columns
from tidemark.sources.feed import decode
from tidemark.storage import Folder, materialize, scratch_folder
from tidemark.streaming.job import deduplicate_stream, for_each_batch, start_query
from tidemark.streaming.sinks import BATCH_ID, append_batch


def track_latest_per_key(
    stream_df: DataFrame, keys: Sequence[str], ordering: Sequence[Column | str]
) -> DataFrame:
    """Emit the latest row seen so far, by `ordering`, for each key in a micro-batch.

    Tombstones are retained in state, so an older row that arrives after a delete has no effect.
    """
    latest_row = max_by(struct(*stream_df.columns), struct(*ordering))
    return stream_df.groupBy(*keys).agg(latest_row.alias("newest")).select("newest.*")


@dataclass(frozen=True)
class RowUpsert:
    """Upserts a stream of full row images into a replica.

    The `arrival` columns break ties between equal versions and are not stored.
    """

    folder: Folder
    replica: Replica
    arrival: Sequence[str] = ()

    def start(self, rows: DataFrame, **trigger) -> list[StreamingQuery]:
        spec = self.replica.spec
        latest_df = track_latest_per_key(
            rows, spec.keys, [*spec.ordering, *self.arrival]
        )
        return [
            for_each_batch(
                latest_df, self._merge, self.folder.child("progress"), **trigger
            )
        ]

    def read(self) -> DataFrame:
        return self.replica.read()

    def _merge(self, latest_df: DataFrame, _batch_id: int) -> None:
        self.replica.upsert(
            add_batch_columns(latest_df.drop(*self.arrival), self.replica.spec)
        )


@dataclass(frozen=True)
class FeedUpsert:
    """Applies a raw CDC feed, including hard deletes, to a replica bootstrapped from `snapshot`.

    Messages are applied in feed order (last write wins), so the replica's spec must not define a
    version. The feed may start before the snapshot was taken, so a snapshot row takes precedence
    while its watermark column is greater than that of the latest message for its key. Each
    micro-batch reads only the snapshot key ranges that its messages fall in.
    """

    folder: Folder
    replica: Replica
    snapshot: DataFrame
    image: StructType

    def __post_init__(self):
        if self.replica.spec.ordering:
            raise ValueError(
                "a replica fed in commit order needs a spec without a version"
            )

    def start(self, messages_df: DataFrame, **trigger) -> list[StreamingQuery]:
        keys = self.replica.spec.keys
        ordering = ["change_id", "message_id"]
        decoded_df = decode(messages_df, self.image, exact_scale=False)
        # Give each invalid message its own key so a single query can parse and route all messages.
        invalid = when(col("outcome") != "ok", struct(*messages_df.columns, "outcome"))
        df = decoded_df.select(
            *keys, *ordering, "op", *self.image.names, invalid.alias("unusable")
        )
        latest_df = track_latest_per_key(
            df, [*keys, "unusable.message_id"], ordering
        ).drop(*ordering)
        return [
            for_each_batch(
                latest_df, self._merge, self.folder.child("progress"), **trigger
            )
        ]

    def read(self) -> DataFrame:
        return self.replica.read()

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined messages with their `outcome`."""
        quarantine_df = self.folder.spark.read.parquet(
            self.folder.child("quarantine").path
        )
        return quarantine_df.drop(BATCH_ID).distinct()

    def _merge(self, latest_df: DataFrame, batch_id: int) -> None:
        spec = self.replica.spec
        ts_col = spec.watermark_column
        with scratch_folder(self.folder.spark) as scratch:
            latest_df = materialize(latest_df, scratch)
            invalid_df = latest_df.filter("unusable IS NOT NULL").select("unusable.*")
            append_batch(invalid_df, batch_id, self.folder.child("quarantine"))

            valid_df = add_batch_columns(
                latest_df.filter("unusable IS NULL").drop("unusable"), spec
            )
            feed_df = valid_df.withColumn(DELETED, expr(f"{DELETED} OR op = 'd'")).drop(
                "op"
            )
            snapshot_df = semi_join(
                filter_by_key_ranges(self.snapshot, feed_df, spec.keys),
                feed_df,
                spec.keys,
            )
            snapshot_df = as_batch(snapshot_df).select(*feed_df.columns)
            joined_df = join_as_structs(
                spec.keys, "left", fed=feed_df, original=snapshot_df
            )
            resolved_df = joined_df.selectExpr(
                f"IF(original.{ts_col} > fed.{ts_col}, original, fed) AS row"
            )
            self.replica.upsert(resolved_df.select("row.*"))


@dataclass(frozen=True)
class FeedDedupe:
    """Deduplicates an at-least-once feed, appending each message to a table exactly once.

    Messages are duplicates if their `identity` columns and payloads match. The state store holds
    a hash of the payload rather than the payload itself.
    """

    folder: Folder
    identity: Sequence[str]

    def start(self, messages_df: DataFrame, **trigger) -> list[StreamingQuery]:
        hashed_df = messages_df.withColumn("_digest", unhex(sha2("payload", 256)))
        deduped_df = deduplicate_stream(hashed_df, [*self.identity, "_digest"]).drop(
            "_digest"
        )
        writer = deduped_df.writeStream.format("parquet").options(
            path=self._table, compression="zstd"
        )
        return [start_query(writer, self.folder.child("progress"), **trigger)]

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self._table)

    @property
    def _table(self) -> str:
        return self.folder.child("messages").path
