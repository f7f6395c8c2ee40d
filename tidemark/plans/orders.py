"""Specs and schemas for the order tables, and helpers that set up each job's initial state.

source_orders    the current state of the operational table
lake_orders      its lake replica after the last committed run
sync_runs        the ledger of past runs
order_batches    change batches that have landed but are not merged yet
order_history    the source's commit log
order_feed       raw CDC messages
order_export     a text dump of an older order table
parcel_changes   row images of a second table, with a composite key and nested values
lake_files       a storage listing
events           user activity, as an example of a table whose keys move between partitions
"""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.lake.plain import PlainReplica
from tidemark.lake.replica import COMPACT_EVERY, Replica
from tidemark.lake.table import LakeTable
from tidemark.operators.schedule import last_watermark
from tidemark.operators.shape import prepare_batch
from tidemark.sources.frame import FrameSource
from tidemark.spec import TableSpec
from tidemark.storage import create_work_folder
from tidemark.sync.batches import BATCH_NO, ROW_ID
from tidemark.sync.ledger import RunLedger
from tidemark.sync.run import Sync

ORDERS = TableSpec(
    keys=("order_id",),
    version="updated_at",
    partition="order_date",
    partition_from="created_at",
    delete_flag="is_deleted",
    casts={"amount": "decimal(12,2)"},
)
ORDERS_IN_FEED_ORDER = replace(
    ORDERS, version=None, watermark="updated_at", load_time=None
)
PARCELS = TableSpec(
    keys=("order_id", "parcel_no"),
    version="revised_at",
    partition="booked_date",
    partition_from="booked_at",
    tiebreak=("revision_id",),
    delete_flag="voided",
    load_time=None,
)

BUSINESS_COLUMNS = ("customer_id", "city", "category", "amount", "status", "created_at")
VALUE_COLUMNS = (
    "customer_id",
    "city",
    "category",
    "amount",
    "status",
    "is_deleted",
    "created_at",
)
ORDER_COLUMNS = ("order_id", *VALUE_COLUMNS, "updated_at")
LAKE_COLUMNS = (*ORDER_COLUMNS, "order_date", "ingested_at")
FEED_IMAGE = (
    StructType()
    .add("customer_id", "long")
    .add("city", "string")
    .add("category", "string")
    .add("amount", "decimal(12,2)")
    .add("status", "string")
    .add("is_deleted", "integer")
    .add("created_at", "timestamp_ntz")
    .add("updated_at", "timestamp_ntz")
)

_ORDER = """
    order_id bigint, customer_id bigint, city string, category string, amount decimal(12,2),
    status string, is_deleted int, created_at timestamp_ntz, updated_at timestamp_ntz
"""
SCHEMAS = {
    "source_orders": _ORDER,
    "lake_orders": f"{_ORDER}, order_date string, ingested_at timestamp_ltz",
    "sync_runs": """
        run_id bigint, source_table string, run_mode string, started_at timestamp_ntz,
        last_watermark string, rows_last_run bigint, updated_at string
    """,
    "order_batches": f"row_id bigint, batch_no int, {_ORDER}",
    "order_history": f"""
        change_id bigint, op string, {_ORDER}, committed_at timestamp_ntz, txn_id bigint,
        actor string
    """,
    "order_feed": """
        message_id bigint, change_id bigint, order_id bigint, received_at timestamp_ntz,
        payload string
    """,
    "order_export": "line_id bigint, "
    + ", ".join(f"{name} string" for name in ORDER_COLUMNS),
    "parcel_changes": """
        revision_id bigint, order_id bigint, parcel_no int, stage string, carrier string,
        weight_kg double, box struct<length_cm: int, width_cm: int, height_cm: int>,
        handling array<string>, remark string, voided boolean, booked_at timestamp_ntz,
        revised_at timestamp_ntz
    """,
    "lake_files": """
        file_path string, lake_table string, folder_day string, size_bytes bigint,
        modified_at timestamp_ntz
    """,
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string
    """,
}

SOURCE_TABLE = "orders"
SOURCE_UTC_OFFSET = timedelta(hours=5, minutes=30)
LOAD_TIME = datetime(2026, 4, 5, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def order_source(spark: SparkSession, data_dir: str) -> FrameSource:
    """Return the operational table as a sync source."""
    return FrameSource(
        read_table(spark, data_dir, "source_orders"), ORDERS, unique_keys=True
    )


def stored_watermark(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the watermark that `lake_orders` was last synced to."""
    return last_watermark(read_table(spark, data_dir, "sync_runs"), SOURCE_TABLE)


def landed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all landed batches into a single batch prepared for merging."""
    landed = read_table(spark, data_dir, "order_batches")
    return prepare_batch(landed, ORDERS, LOAD_TIME, arrival=[BATCH_NO, ROW_ID])


def new_table(spark: SparkSession, partition_column: str | None = None) -> LakeTable:
    """Create an empty lake table in a new work folder."""
    return LakeTable(spark, create_work_folder(spark).path, partition_column)


def new_replica(
    spark: SparkSession,
    spec: TableSpec = ORDERS,
    compact_every: int | None = COMPACT_EVERY,
) -> Replica:
    """Create an empty replica in a new work folder."""
    return Replica(spark, create_work_folder(spark).path, spec, compact_every)


def new_plain_replica(spark: SparkSession) -> PlainReplica:
    """Create an empty replica stored as plain daily partition directories."""
    return PlainReplica(spark, create_work_folder(spark).path, ORDERS)


def new_ledger(spark: SparkSession, table_name: str = SOURCE_TABLE) -> RunLedger:
    """Create an empty run ledger."""
    return RunLedger(spark, create_work_folder(spark).path, table_name)


def stored_replica(
    spark: SparkSession, data_dir: str, compact_every: int | None = COMPACT_EVERY
) -> Replica:
    """Create a replica seeded with an exact copy of `lake_orders`."""
    replica = new_replica(spark, ORDERS, compact_every)
    replica.base.overwrite(read_table(spark, data_dir, "lake_orders"))
    return replica


def stored_ledger(spark: SparkSession, data_dir: str) -> RunLedger:
    """Create a ledger that resumes from the last watermark in `sync_runs`, if any."""
    ledger = new_ledger(spark)
    if watermark := stored_watermark(spark, data_dir):
        ledger.adopt(watermark)
    return ledger


def stored_sync(
    spark: SparkSession, data_dir: str, compact_every: int | None = COMPACT_EVERY
) -> Sync:
    """Build the sync from `source_orders` to `lake_orders`, ready for its next run."""
    replica = stored_replica(spark, data_dir, compact_every)
    return Sync(order_source(spark, data_dir), replica, stored_ledger(spark, data_dir))
