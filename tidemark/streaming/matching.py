"""A stream-stream outer join in which either side may arrive first, with unbounded lateness.

Spark's built-in outer stream join needs a watermark to emit unmatched rows. Here an unmatched row
is written immediately instead, and retracted if its match arrives later.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.clock import clock_literal, to_epoch_hour, interval
from tidemark.functions.numbers import floor_div
from tidemark.operators.keyed import broadcast_if_small, filter_by_key_ranges
from tidemark.operators.shape import as_batch
from tidemark.storage import Folder, materialize, scratch_folder
from tidemark.streaming.job import for_each_batch
from tidemark.streaming.sinks import BATCH_ID, ResultTable, append_batch

PAIRS_PER_TASK = 1_000_000

_MAX_TASKS = 100_000


@dataclass(frozen=True)
class JoinSide:
    """One stream's row ID column, which identifies duplicates, and its event-time column."""

    row_id: str
    time: str


class FollowUpMatch:
    """Joins each follow-up row to origin rows with the same key from up to `within` earlier.

    An unmatched follow-up appears once, with null origin columns. Apart from the join `keys`, the
    two streams must not share column names.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        follow_up: JoinSide,
        origin: JoinSide,
        within: timedelta,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.within = within
        self.follow_up, self.origin = follow_up, origin
        result_keys = follow_up.row_id, origin.row_id
        self._joined = ResultTable(folder.child("joined"), result_keys, follow_up.time)

    def start(
        self, follow_ups_df: DataFrame, origins_df: DataFrame, **trigger
    ) -> list[StreamingQuery]:
        combined_df = follow_ups_df.selectExpr("struct(*) AS follow_up").unionByName(
            origins_df.selectExpr("struct(*) AS origin"), allowMissingColumns=True
        )
        return [
            for_each_batch(
                combined_df, self._apply, self.folder.child("progress"), **trigger
            )
        ]

    def read(self) -> DataFrame:
        return self._joined.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_folder = self.folder.child("arrivals")
        append_batch(batch_df.distinct(), batch_id, arrivals_folder)
        stored_df = self.folder.spark.read.schema(batch_df.schema).parquet(
            arrivals_folder.path
        )
        with scratch_folder(self.folder.spark) as scratch:
            follow_ups_df, origins_df = (
                materialize(df, scratch)
                for df in self._within_reach(stored_df, batch_id)
            )
            self._joined.put(self.edits(follow_ups_df, origins_df, scratch))

    def _within_reach(self, stored_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield each side's deduplicated join candidates for this batch, with a `_new` flag.

        Key ranges and time bounds are pushed down to the scan, so a job that is caught up reads
        only recent files.
        """
        follow_ups_df, origins_df = (
            _select_side(stored_df, side) for side in ("follow_up", "origin")
        )
        sides = (follow_ups_df, self.follow_up.time), (origins_df, self.origin.time)
        is_new = col(BATCH_ID) == batch_id
        left_df, right_df = (
            df.filter(is_new).select(*self.keys, time_col) for df, time_col in sides
        )
        new_df, time_col = left_df.union(right_df), self.follow_up.time
        min_time, max_time = map(
            clock_literal, new_df.agg(F.min(time_col), F.max(time_col)).first()
        )
        time_bounds = min_time - interval(self.within), max_time + interval(self.within)
        for df, time_col in sides:
            candidates_df = filter_by_key_ranges(
                df.filter(col(time_col).between(*time_bounds)), new_df, self.keys
            )
            yield candidates_df.groupBy(*df.drop(BATCH_ID).columns).agg(
                F.min(is_new).alias("_new")
            )

    def edits(
        self, follow_ups_df: DataFrame, origins_df: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Return the batch of upserts and retractions caused by the `_new` rows of both sides.

        The join is on bins of key and time period (`_cell`), so only rows that are close in time
        are compared.
        """
        window_start = col(self.origin.time)
        follow_up_time = col(self.follow_up.time)
        window_end = window_start + interval(self.within)
        window_periods = explode(
            sequence(self._period(window_start), self._period(window_end))
        )
        follow_ups_df = self._in_cells(follow_ups_df, self._period(follow_up_time))
        origins_df = self._in_cells(origins_df, window_periods).drop(*self.keys)
        follow_ups_df, origins_df = self._spread(follow_ups_df, origins_df, scratch)
        origins_df = origins_df.withColumnsRenamed(
            {"_cell": "_origin_cell", "_new": "_new_origin"}
        )
        is_new_pair = expr("_cell = _origin_cell AND (_new OR _new_origin)")
        join_condition = is_new_pair & follow_up_time.between(window_start, window_end)

        upserts_df = follow_ups_df.join(origins_df, join_condition, "left").filter(
            "_new OR _new_origin"
        )
        # A late match retracts the unmatched row that was written earlier.
        retractions_df = follow_ups_df.filter("NOT _new").join(
            origins_df, join_condition, "left_semi"
        )
        changes_df = as_batch(upserts_df).unionByName(
            as_batch(retractions_df, True), allowMissingColumns=True
        )
        return changes_df.drop("_cell", "_origin_cell", "_new", "_new_origin")

    def _in_cells(self, df: DataFrame, period: Column) -> DataFrame:
        bin_key = struct(*self.keys, "_period")
        return (
            df.withColumn("_period", period)
            .withColumn("_cell", bin_key)
            .drop("_period")
        )

    def _spread(
        self, follow_ups_df: DataFrame, origins_df: DataFrame, scratch: Folder
    ) -> list[DataFrame]:
        """Split bins that exceed `PAIRS_PER_TASK` by salting follow-ups and replicating origins.

        Adaptive query execution misses this skew because it uses join input size, which stays small.
        """
        combined_df = follow_ups_df.selectExpr("_cell", "true AS follows").union(
            origins_df.selectExpr("_cell", "false")
        )
        pair_count = expr("count_if(follows) * double(count_if(NOT follows))")
        salt_counts_df = combined_df.groupBy("_cell").agg(
            ceil(pair_count / PAIRS_PER_TASK).alias("_parts")
        )
        skewed_df = materialize(salt_counts_df.filter("_parts > 1"), scratch)
        skewed_count, extra_tasks = skewed_df.agg(count("*"), F.sum("_parts")).first()
        if not skewed_count:
            return [follow_ups_df, origins_df]
        num_tasks = (
            int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
            + extra_tasks
        )
        salt_count = coalesce("_parts", lit(1))
        row_salt = pmod(xxhash64(self.follow_up.row_id), salt_count)
        all_salts = explode(sequence(lit(0), salt_count - 1))
        return [
            df.join(broadcast_if_small(skewed_df, skewed_count), "_cell", "left")
            .withColumn("_part", salt)
            .withColumn("_cell", struct("_cell", "_part"))
            .drop("_parts", "_part")
            .repartition(min(num_tasks, _MAX_TASKS), "_cell")
            for df, salt in ((follow_ups_df, row_salt), (origins_df, all_salts))
        ]

    def _period(self, timestamp: Column) -> Column:
        return floor_div(
            to_epoch_hour(timestamp), self.within // timedelta(hours=1) + 1
        )


def _select_side(combined_df: DataFrame, side: str) -> DataFrame:
    return combined_df.filter(isnotnull(side)).select(f"{side}.*", BATCH_ID)
