"""A sync source backed by any DataFrame."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from tidemark.operators import capture
from tidemark.operators.capture import ChangeWindow
from tidemark.operators.shape import get_latest_images
from tidemark.sources.base import Extract
from tidemark.spec import TableSpec


class FrameSource:
    """A DataFrame source with one current row per key if `unique_keys`, else multiple images."""

    def __init__(self, rows: DataFrame, spec: TableSpec, unique_keys: bool = False):
        if not isinstance(
            rows.select(spec.watermark_column).schema[0].dataType, TimestampNTZType
        ):
            raise TypeError(
                f"{spec.watermark_column} must be timestamp_ntz, or the watermark would depend on "
                "the session's time zone; `tidemark.functions.clock.on_clock` converts an instant"
            )
        self.rows = rows
        self.spec = spec
        self.unique_keys = unique_keys

    def high_watermark(self) -> datetime | None:
        return capture.high_watermark(self.rows, self.spec).first().watermark

    def extract(self, window: ChangeWindow) -> Extract:
        stats_df = capture.window_stats(self.rows, self.spec, window)
        counts = stats_df.select("row_count", "deletes").first()
        return Extract(capture.filter_to_window(self.rows, self.spec, window), *counts)

    def active_count(self, upper_bound: datetime) -> int:
        df = capture.filter_to_window(
            self.rows, self.spec, ChangeWindow(None, upper_bound)
        )
        if not self.unique_keys:
            df = get_latest_images(df, self.spec)
        return capture.active_rows(df, self.spec, upper_bound).count()
