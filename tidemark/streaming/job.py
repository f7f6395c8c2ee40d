"""Start streaming queries and replay stored tables through them."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.keyed import estimated_bytes
from tidemark.session import scoped_settings
from tidemark.storage import Folder, create_work_folder

_DELIVERY = "delivery"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_STATE_PARTITION = 2**30
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local file system, renames are atomic and Hadoop already writes checksums. The default file
# manager would spawn several processes for each state file there.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(Protocol):
    """A job that checkpoints to a folder and resumes from it on restart."""

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job on `streams` with `start_query` options. Runs until caught up by default."""

    def read(self) -> DataFrame:
        """Return the job's current result."""


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def start_query(
    writer: DataStreamWriter,
    checkpoint: Folder,
    state_partitions: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start a query that saves its progress and state in `checkpoint`.

    The first run permanently fixes the number of `state_partitions`. It defaults to the session's
    shuffle partitions, and never depends on the number of running executors.
    """
    spark = checkpoint.spark
    query_conf = _STATE_STORE_CONF | (
        _LOCAL_CHECKPOINT_CONF if checkpoint.is_local else {}
    )
    partition_conf = (
        {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
    )
    writer = writer.option("checkpointLocation", checkpoint.path)
    with scoped_settings(spark, query_conf), scoped_settings(
        spark, partition_conf, override=True
    ):
        return writer.trigger(**trigger or {"availableNow": True}).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: Folder,
    **trigger,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `handler`, which must be idempotent."""
    return start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(handler),
        checkpoint,
        **trigger,
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row for each key, no matter how late a duplicate arrives.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. To limit skew, each Arrow batch is deduplicated first.
    """
    keys = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            row_indices = pa.array(np.arange(batch.num_rows))
            key_table = pa.Table.from_batches([batch.select(keys)]).append_column(
                "place", row_indices
            )
            first_indices = key_table.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def replay(
    job: StreamJob, *tables: tuple[DataFrame, str], deliveries: int = 3
) -> DataFrame:
    """Backfill a job from stored tables, and return its result.

    Each table is paired with an integer arrival-order column, used to split it into `deliveries`
    of roughly equal size. For each delivery, the job resumes from its checkpoint, processes the
    new data and stops. Unless the session sets its shuffle partitions, the number of state
    partitions is derived from the size of the tables.
    """
    sources = [
        (_write_deliveries(df, arrival_col, deliveries), df.schema)
        for df, arrival_col in tables
    ]
    spark = tables[0][0].sparkSession
    total_bytes = sum(
        estimated_bytes(spark.read.schema(s).parquet(folder.path))
        for folder, s in sources
    )
    num_partitions = max(
        total_bytes // _BYTES_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    for count in range(1, deliveries + 1):
        partition_glob = f"{_DELIVERY}={{{','.join(map(str, range(count)))}}}"
        streams = [
            read_parquet_stream(folder.spark, f"{folder.path}/{partition_glob}", schema)
            for folder, schema in sources
        ]
        with scoped_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            queries = job.start(*streams)
        await_all(queries)
    return job.read()


def deal(df: DataFrame, arrival_col: str, deliveries: int) -> DataFrame:
    """Add a zero-based `delivery` index by bucketing on approximate quantiles of `arrival_col`."""
    probabilities = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        df.approxQuantile(arrival_col, probabilities, 0.01) if probabilities else []
    )
    delivery_index = sum(
        (when(col(arrival_col) > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    return df.withColumn(_DELIVERY, delivery_index)


def _write_deliveries(df: DataFrame, arrival_col: str, deliveries: int) -> Folder:
    """Write `df` to a staging folder in one pass, partitioned by delivery."""
    staging_folder = create_work_folder(df.sparkSession)
    deal(df, arrival_col, deliveries).write.partitionBy(_DELIVERY).parquet(
        staging_folder.path
    )
    if not staging_folder.names():
        # An empty file still triggers a micro-batch, in which the job creates its tables.
        df.write.parquet(staging_folder.child(f"{_DELIVERY}=0").path)
    return staging_folder


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
