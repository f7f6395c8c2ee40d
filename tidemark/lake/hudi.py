"""Apache Hudi sink for table syncs. Requires the Hudi bundle on Spark's classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.lake.file_sizes import SMALL_FILE_BYTES
from tidemark.lake.replica import COMPACT_EVERY
from tidemark.lake.table import RETAINED_COMMITS, TARGET_FILE_BYTES
from tidemark.operators.shape import DELETED
from tidemark.spec import TableSpec
from tidemark.storage import Folder

# Spark settings required by Hudi. These must be set before the session starts.
SESSION_SETTINGS = {
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.extensions": "org.apache.spark.sql.hudi.HoodieSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.hudi.catalog.HoodieCatalog",
}

_FORMAT = "hudi"
_META_PREFIX = "_hoodie_"
_DELETE_MARKER = "_hoodie_is_deleted"


@dataclass(frozen=True)
class HudiTable:
    """A sink that accepts the same prepared batches as `Replica` and delegates merging to Hudi."""

    spark: SparkSession
    path: str
    spec: TableSpec
    name: str
    table_type: str = "MERGE_ON_READ"
    compact_every: int = COMPACT_EVERY
    parallelism: int = 8

    def __post_init__(self):
        if len(self.spec.ordering) != 1:
            raise ValueError("Hudi ranks the images of a key by exactly one column")

    def exists(self) -> bool:
        """Return whether a Hudi table exists at the path."""
        return Folder(self.spark, self.path).has(".hoodie")

    def check(self, batch: DataFrame) -> None:
        """Skip schema validation, since Hudi applies its own schema evolution rules on write."""

    def load(self, batch: DataFrame) -> None:
        """Overwrite the table, dropping tombstones, which a bulk insert would store as rows."""
        self._write(batch.filter(f"NOT {DELETED}"), "bulk_insert", "overwrite")

    def upsert(self, batch: DataFrame) -> None:
        """Insert, update and delete by key."""
        self._write(batch, "upsert", "append")

    def read(self) -> DataFrame:
        """Return the current rows without Hudi's metadata columns."""
        df = self.spark.read.format(_FORMAT).load(self.path)
        return df.drop(*(name for name in df.columns if name.startswith(_META_PREFIX)))

    def writer_options(self, operation: str) -> dict[str, str]:
        """Return the Hudi write options for table layout, maintenance and file sizing."""
        spec = self.spec
        options = {
            "hoodie.table.name": self.name,
            "hoodie.datasource.write.table.type": self.table_type,
            "hoodie.datasource.write.operation": operation,
            "hoodie.datasource.write.recordkey.field": ",".join(spec.keys),
            "hoodie.datasource.write.precombine.field": spec.ordering[0],
            "hoodie.datasource.write.partitionpath.field": spec.partition,
            "hoodie.datasource.write.hive_style_partitioning": "true",
            "hoodie.index.type": "GLOBAL_SIMPLE" if spec.keys_move else "SIMPLE",
            "hoodie.cleaner.commits.retained": RETAINED_COMMITS,
            "hoodie.parquet.compression.codec": "zstd",
            "hoodie.parquet.max.file.size": TARGET_FILE_BYTES,
            "hoodie.parquet.small.file.limit": SMALL_FILE_BYTES,
            "hoodie.upsert.shuffle.parallelism": self.parallelism,
            "hoodie.bulkinsert.shuffle.parallelism": self.parallelism,
        }
        if spec.keys_move:
            options["hoodie.simple.index.update.partition.path"] = "true"
        if self.table_type == "MERGE_ON_READ":
            options["hoodie.compact.inline"] = "true"
            options["hoodie.compact.inline.max.delta.commits"] = self.compact_every
        return {name: str(value) for name, value in options.items()}

    def _write(self, batch: DataFrame, operation: str, mode: str) -> None:
        hudi_df = batch.withColumnRenamed(DELETED, _DELETE_MARKER)
        hudi_df.write.save(self.path, _FORMAT, mode, **self.writer_options(operation))
