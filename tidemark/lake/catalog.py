"""Register a replica as an external table in the Spark catalog."""

from collections import Counter

from pyspark.sql import SparkSession

from tidemark.functions.rows import quoted
from tidemark.lake.replica import Replica
from tidemark.lake.table import (
    EMPTY_PARTITION,
    NULL_PARTITION,
    LakeTable,
    Snapshot,
    partition_value,
)

_COMMIT_PROPERTY = "tidemark.commit"
_PATH_PROPERTY = "tidemark.path"


def register(replica: Replica, name: str) -> None:
    """Create or refresh an external table that points at the replica's current partitions.

    The catalog requires a single directory per partition, so pending changes are compacted and
    partitions spanning multiple paths are rewritten first. Only partitions changed since the last
    call are altered, and no data files are moved or deleted. An empty-string partition value is
    registered as `EMPTY_PARTITION`.
    """
    spark, base = replica.spark, replica.base
    snapshot = _consolidate_partitions(base, replica.compact())
    locations = _get_partition_locations(snapshot)
    data_path = base.data.qualified_path
    table = ".".join(map(quoted, name.split(".")))
    properties = (
        _get_table_properties(spark, table)
        if spark.catalog.tableExists(table)
        else None
    )
    if properties is not None and properties.get(_PATH_PROPERTY) != base.root.path:
        raise ValueError(f"{name} already names another table than {base.root.path}")

    published = (
        base.snapshot(int(properties[_COMMIT_PROPERTY])) if properties else Snapshot()
    )
    if published.number == snapshot.number:
        return
    if published.schema != snapshot.schema:
        published = Snapshot()
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({snapshot.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({quoted(base.partition)}) "
            f"LOCATION {_quote_sql_string(data_path)} TBLPROPERTIES "
            f"('{_PATH_PROPERTY}' = {_quote_sql_string(base.root.path)}, '{_COMMIT_PROPERTY}' = '0')"
        )

    def partition_clause(partition: str | None) -> str:
        value = {None: NULL_PARTITION, "": EMPTY_PARTITION}.get(partition, partition)
        return f"PARTITION ({quoted(base.partition)} = {_quote_sql_string(value)})"

    def location_clause(partition: str | None) -> str:
        return f"LOCATION {_quote_sql_string(f'{data_path}/{locations[partition]}')}"

    registered = list_catalog_partitions(spark, name)
    old_locations = _get_partition_locations(published)
    if added := locations.keys() - registered:
        clauses = " ".join(f"{partition_clause(p)} {location_clause(p)}" for p in added)
        spark.sql(f"ALTER TABLE {table} ADD {clauses}")
    for value in locations.keys() & registered:
        if old_locations.get(value) != locations[value]:
            spark.sql(
                f"ALTER TABLE {table} {partition_clause(value)} SET {location_clause(value)}"
            )
    if removed := registered - locations.keys():
        spark.sql(
            f"ALTER TABLE {table} DROP " + ", ".join(map(partition_clause, removed))
        )
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_COMMIT_PROPERTY}' = '{snapshot.number}')"
    )
    spark.catalog.refreshTable(table)


def list_catalog_partitions(spark: SparkSession, name: str) -> set[str | None]:
    """Return the partition values registered in the catalog for a table."""
    table = ".".join(map(quoted, name.split(".")))
    return {
        partition_value(row[0])
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }


def _consolidate_partitions(table: LakeTable, snapshot: Snapshot) -> Snapshot:
    path_counts = Counter(map(partition_value, snapshot.folders))
    fragmented = {partition for partition, count in path_counts.items() if count > 1}
    if not fragmented:
        return snapshot
    return table.replace(snapshot, fragmented, table.read(snapshot, fragmented))


def _get_partition_locations(snapshot: Snapshot) -> dict[str | None, str]:
    return {partition_value(folder): folder for folder in snapshot.folders}


def _get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
