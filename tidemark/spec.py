"""Column configuration for a replicated table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


@dataclass(frozen=True)
class TableSpec:
    """Replication settings for a table. Columns not named here are treated as payload.

    Attributes:
        keys: The primary key columns. Null is a valid key value.
        version: The column that orders the images of a key. The highest version wins and null
            sorts lowest. Without a version column, the last write wins.
        partition: The lake's partition column, a `yyyy-MM-dd` string.
        partition_from: The timestamp column from which the partition date is derived.
        tiebreak: Columns that break ties between equal versions, in priority order.
        watermark: The timestamp column that bounds change windows. Defaults to `version`.
        delete_flag: The soft-delete column, if there is one.
        delete_value: The string in `delete_flag` that marks a delete. If unset, 1 or true does.
        load_time: The name of the column that records when a row was loaded, or `None`.
        casts: Columns to cast on ingestion, mapped to their SQL types.
        keys_move: Whether a key can change partition. If false, a merge only scans the partitions
            in its batch, so a key that does move is duplicated across partitions.
    """

    keys: tuple[str, ...]
    version: str | None
    partition: str
    partition_from: str
    tiebreak: tuple[str, ...] = ()
    watermark: str | None = None
    delete_flag: str | None = None
    delete_value: str | None = None
    load_time: str | None = "ingested_at"
    casts: Mapping[str, str] = field(default_factory=dict)
    keys_move: bool = True

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError(
                f"keys must be a non-empty tuple of column names, not {self.keys!r}"
            )

    @property
    def ordering(self) -> tuple[str, ...]:
        """The columns that rank the images of a key."""
        return self.tiebreak if self.version is None else (self.version, *self.tiebreak)

    @property
    def identity(self) -> tuple[str, ...]:
        """The merge key columns that match an incoming row to the stored row it replaces."""
        return self.keys if self.keys_move else (*self.keys, self.partition)

    @property
    def watermark_column(self) -> str:
        """The column that bounds change windows."""
        name = self.watermark or self.version
        if name is None:
            raise ValueError(
                "a table needs a version or watermark column to be read by windows"
            )
        return name

    def is_deleted(self) -> Column:
        """Return whether a row is soft-deleted. Never null: a null flag means not deleted."""
        if self.delete_flag is None:
            return lit(False)
        if self.delete_value is not None:
            return col(self.delete_flag).eqNullSafe(self.delete_value)
        return col(self.delete_flag).cast("int").eqNullSafe(1)

    def is_active(self) -> Column:
        """Return whether validation expects a row in the lake: its flag is 0, false or null.

        A row with an unknown flag such as 2 is loaded but not expected, so it shows up as a
        mismatch instead of passing unnoticed.
        """
        if self.delete_flag is None or self.delete_value is not None:
            return ~self.is_deleted()
        return coalesce(col(self.delete_flag).cast("int"), lit(0)) == 0
