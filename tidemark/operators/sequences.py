"""Skew-tolerant ordered scans per key: lag, lead and running aggregates.

A plain window sends all rows of a key to one task. `Sequences` samples the input first and splits
every key that is too large for one task into segments of consecutive rows. Window functions then
run per segment, and their results are combined with one-row summaries of the other segments. The
sample only determines the split points; results are exact for any choice of them. An input without
hot keys uses a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tidemark.functions.rows import as_column, quoted
from tidemark.operators.keyed import join_on_keys, latest_per_key

MIN_SEGMENT_ROWS = "spark.tidemark.minSegmentRows"

_DEFAULT_MIN_SEGMENT_ROWS = 10_000
_MAX_SEGMENTS = 32_768
_SEGMENTS_PER_PARTITION = 4
_SAMPLES_PER_SEGMENT = 32
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class Scan:
    """A window computation over each key's ordered rows.

    Attributes:
        value: The input expression, evaluated per row.
        over: Computes the result within one segment.
        summarise: Aggregates a segment's values and their sort positions into one value.
        carry: Computes the carry-over from the summaries of the key's other segments.
        combine: Merges the segment-local result with the carry-over.
    """

    value: Column
    over: _WindowFunction
    summarise: Callable[[Column, Column], Column]
    carry: _WindowFunction
    combine: Callable[[Column, Column], Column] = coalesce


def _make_lead_fn(offset: int) -> _WindowFunction:
    return lambda value, window: lead(value, offset).over(window)


def _make_cumulative_fn(
    offset: int, agg_fn: Callable[[Column], Column]
) -> _WindowFunction:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, offset)
    )


def previous(*columns: Column | str) -> Scan:
    """Build a lag scan: `columns` of the previous row as a struct, null for a key's first row."""
    return Scan(struct(*columns), _make_lead_fn(-1), max_by, _make_lead_fn(-1))


def following(*columns: Column | str) -> Scan:
    """Build a lead scan: `columns` of the next row as a struct, null for a key's last row."""
    return Scan(struct(*columns), _make_lead_fn(1), min_by, _make_lead_fn(1))


def last_non_null(column: Column | str) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    last_ignoring_nulls = partial(last, ignorenulls=True)
    return Scan(
        as_column(column),
        over=_make_cumulative_fn(0, last_ignoring_nulls),
        summarise=lambda value, position: max_by(
            value, when(isnotnull(value), position)
        ),
        carry=_make_cumulative_fn(-1, last_ignoring_nulls),
    )


def max_preceding(column: Column | str) -> Scan:
    """Build a scan for the running maximum, excluding the current row."""
    return Scan(
        as_column(column),
        over=_make_cumulative_fn(-1, F.max),
        summarise=lambda value, _: F.max(value),
        carry=_make_cumulative_fn(-1, F.max),
        combine=greatest,
    )


def running_sum(column: Column | str) -> Scan:
    """Build a scan for the running sum, including the current row."""
    return Scan(
        as_column(column),
        over=_make_cumulative_fn(0, F.sum),
        summarise=lambda value, _: F.sum(value),
        carry=_make_cumulative_fn(-1, F.sum),
        combine=lambda local, carried: coalesce(local + carried, local, carried),
    )


class Sequences:
    """Per-key row sequences in ascending `order`. Without keys, all rows form one sequence.

    The constructor counts and samples `reference_df`, reading only its key and order columns. Any
    DataFrame with these columns can then be scanned; the work is balanced if its distribution
    matches that of `reference_df`.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self.keys, self.order = list(keys), list(order)
        positions = reference_df.select(*self.keys, *self.order)
        self._position_type = positions.schema.toNullable()
        key_hash = f"xxhash64({', '.join(map(quoted, self.keys)) or 0})"
        splits = self._find_cuts(positions, key_hash)
        self._cuts = [split.position for split in splits]
        # A split point selected more than once has more duplicate rows than fit in one segment.
        self._flooded = any(split.picks > 1 for split in splits)
        hot_key_hashes = ", ".join(sorted({f"{split.key_hash}L" for split in splits}))
        self._in_cut_key = expr(
            f"{key_hash} IN ({hot_key_hashes})" if splits else "false"
        )
        self._segment = "_".join(["_segment", *self.keys, *self.order])
        self._part = [*self.keys, self._segment] if splits else self.keys

    def distinct(self, df: DataFrame, prefer: Sequence[Column | str] = ()) -> DataFrame:
        """Deduplicate by key and sort position, keeping the greatest row by `prefer` (any if tied).

        This reuses the shuffle that a scan needs anyway. Only heavily duplicated input gets a
        separate shuffle, with map-side deduplication before it.
        """
        if self._flooded:
            return latest_per_key(df, [*self.keys, *self.order], prefer or self.order)
        position = struct(*self.order)
        window = Window.partitionBy(*self._part).orderBy(*self.order, *prefer)
        is_duplicate = equal_null(lead(position).over(window), position)
        flagged = self._with_segment(df).withColumn("_repeat", is_duplicate)
        return flagged.filter("NOT _repeat").drop("_repeat")

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. Sort positions must be unique within each key.

        If any keys were split, the segment column stays in the result so that scanning it again
        does not need another shuffle.
        """
        df = self._with_segment(df)
        window = Window.partitionBy(*self._part).orderBy(*self.order)
        local_results = df.withColumns(
            {name: s.over(s.value, window) for name, s in scans.items()}
        )
        if not self._cuts:
            return local_results
        # Safe to broadcast: at most two rows per split point, and _MAX_SEGMENTS bounds the splits.
        carried = broadcast(self._carried_values(df, scans))
        combined = {
            n: s.combine(col(n), col(f"_carried.{n}")) for n, s in scans.items()
        }
        return (
            join_on_keys(local_results, carried, self._part, "left")
            .withColumns(combined)
            .drop("_carried")
        )

    def _find_cuts(self, positions: DataFrame, key_hash: str) -> list[Row]:
        """Return the split points of hot keys in ascending order, with each position as JSON."""
        conf = positions.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_segment_rows = int(
            conf.get(MIN_SEGMENT_ROWS, str(_DEFAULT_MIN_SEGMENT_ROWS))
        )
        row_count = positions.count()
        num_segments = min(num_partitions * _SEGMENTS_PER_PARTITION, _MAX_SEGMENTS)
        segment_rows = max(min_segment_rows, row_count // num_segments)
        if row_count <= segment_rows:
            return []
        stride = min(_SAMPLES_PER_SEGMENT, segment_rows)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return (
            positions.sample(stride / segment_rows, seed=0)
            # The sample has a fixed number of rows per segment, so one task can sort it.
            .repartition(1)
            .withColumn("_place", row_number().over(window))
            .filter(col("_place") % stride == 0)
            .groupBy(
                struct(*positions.columns).alias("cut"),
                expr(key_hash).alias("key_hash"),
            )
            .agg(count("*").alias("picks"))
            .sortWithinPartitions("cut")
            .select(
                to_json("cut", _JSON_TIMESTAMP_OPTIONS).alias("position"),
                "key_hash",
                "picks",
            )
            .collect()
        )

    def _with_segment(self, df: DataFrame) -> DataFrame:
        """Add the segment ID: the number of splits at or before a row, or null for unsplit keys.

        This is a binary search, with one projection per bit of the ID.
        """
        if not self._cuts or self._segment in df.columns:
            return df
        position = struct(*self.keys, *self.order)
        df = df.withColumns(
            {"_position": position, self._segment: when(self._in_cut_key, 0)}
        )
        segment_bits = col(self._segment)
        for level in reversed(range(len(self._cuts).bit_length())):
            step = 1 << level
            pivots_json = lit(f"[{','.join(self._cuts[step - 1 :: 2 * step])}]")
            pivots = from_json(
                pivots_json, ArrayType(self._position_type), _JSON_TIMESTAMP_OPTIONS
            )
            next_bit = when(get(pivots, segment_bits) <= col("_position"), 1).otherwise(
                0
            )
            df = df.withColumn(self._segment, segment_bits * 2 + next_bit)
        return df.drop("_position")

    def _carried_values(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each segment of a split key, compute each scan's carry-over from its other segments."""
        position = struct(*self.order)
        summaries = (
            df.filter(self._in_cut_key)
            .groupBy(*self._part)
            .agg(
                *(
                    s.summarise(s.value, position).alias(name)
                    for name, s in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(self._segment)
        carried = (s.carry(col(name), window).alias(name) for name, s in scans.items())
        return summaries.select(*self._part, struct(*carried).alias("_carried"))
