"""The interface that sync sources must implement."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from tidemark.operators.capture import ChangeWindow


@dataclass(frozen=True)
class Extract:
    """A change window's lazily evaluated rows, with row and delete counts from the source.

    The counts come from an aggregate, because scan counters double-count if an executor is lost.
    """

    rows: DataFrame
    row_count: int
    deletes: int


class Source(Protocol):
    """A source table whose data may change between any two calls."""

    unique_keys: bool
    """Whether the table has one row per key, which lets a sync skip the deduplication shuffle."""

    def high_watermark(self) -> datetime | None:
        """Return the maximum watermark, including deleted rows, or `None` for an empty table."""

    def extract(self, window: ChangeWindow) -> Extract:
        """Extract the rows changed within the window."""

    def active_count(self, upper: datetime) -> int:
        """Return the expected row count of a lake table synced up to `upper`."""
