"""The run ledger: one record per committed run. The next run resumes from the latest record."""

import posixpath
from datetime import UTC, datetime, tzinfo

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import format_time, parse_formatted_time
from tidemark.operators.constants import create_literal_df
from tidemark.storage import Folder, Journal

# Timestamps are stored as strings with microsecond precision. Window bounds use the source's local
# time; `started_at` and `updated_at` (the commit time) use the ledger's time zone.
RECORD_SCHEMA = """
    run_id bigint, source_table string, run_mode string, started_at timestamp_ntz,
    lower_bound string, last_watermark string, rows_last_run bigint, deletes bigint,
    table_commit bigint, updated_at string
"""


class RunLedger:
    """Run history for one table. Each record is an atomically written JSON file.

    A `path` ending in `.json` refers to a legacy watermark file with a `last_watermark` field. The
    first run resumes from that file if it exists, and records are written to a sibling folder. Set
    `clock` to the source's time zone to compare run times with the source's commit times.
    """

    def __init__(
        self, spark: SparkSession, path: str, source_table: str, clock: tzinfo = UTC
    ):
        self.spark = spark
        self.source_table = source_table
        self.clock = clock
        self.path, self._inherited = path, {}
        if path.endswith(".json"):
            self.path = path.removesuffix(".json") + "_runs"
            parent = Folder(spark, posixpath.dirname(path) or ".")
            name = posixpath.basename(path)
            self._inherited = parent.read_record(name) if parent.has(name) else {}
        self._journal = Journal(Folder(spark, self.path))

    def now(self) -> datetime:
        """Return the current time in the ledger's time zone as a naive datetime."""
        return datetime.now(self.clock).replace(tzinfo=None)

    def last_run(self) -> dict:
        """Return the latest run record, or an empty dict if there is none."""
        run_id = self._journal.last_number()
        return self._journal.read(run_id) if run_id else self._inherited

    def watermark(self) -> datetime | None:
        """Return the last committed watermark to resume from, even if an earlier one is higher."""
        return parse_formatted_time(self.last_run().get("last_watermark"))

    def commit(
        self,
        mode: str,
        watermark: datetime | None,
        *,
        lower_bound: datetime | None = None,
        started_at: datetime | None = None,
        rows: int = 0,
        deletes: int = 0,
        table_commit: int | None = None,
        **metadata,
    ) -> None:
        """Record a run after its write has succeeded."""
        run_id = self._journal.last_number() + 1
        now = self.now()
        record = {
            "run_id": run_id,
            "source_table": self.source_table,
            "run_mode": mode,
            "started_at": format_time(started_at or now),
            "lower_bound": format_time(lower_bound),
            "last_watermark": format_time(watermark),
            "rows_last_run": rows,
            "deletes": deletes,
            "table_commit": table_commit,
            "updated_at": format_time(now),
        }
        self._journal.write(run_id, record | metadata)

    def adopt(self, watermark: datetime) -> None:
        """Record the watermark of an externally loaded table."""
        self.commit("adopted", watermark, table_commit=0)

    def rewind(self, table_commit: int) -> None:
        """Record a rollback that resets the watermark to its value before `table_commit`."""
        runs_desc = map(self._journal.read, range(self._journal.last_number(), 0, -1))
        write_runs = (run for run in runs_desc if run["table_commit"] is not None)
        prior_run = next(
            (run for run in write_runs if run["table_commit"] < table_commit),
            self._inherited,
        )
        watermark = parse_formatted_time(prior_run.get("last_watermark"))
        self.commit(
            "rollback", watermark, table_commit=prior_run.get("table_commit", 0)
        )

    def runs(self) -> DataFrame:
        """Return all run records in the schema expected by `tidemark.operators.schedule`."""
        if not self._journal.last_number():
            return create_literal_df(self.spark, [], RECORD_SCHEMA)
        reader = self.spark.read.schema(RECORD_SCHEMA)
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return reader.json(self.path)
