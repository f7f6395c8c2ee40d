"""Helpers that run predefined jobs concurrently, since a job on small tables is mostly idle."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from types import ModuleType

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import get_physical_plan
from tidemark.plans.runner import Job


@dataclass(frozen=True)
class Result:
    """A job's output rows and the physical plan that produced them."""

    rows: pa.Table
    plan: str


class JobPool:
    """Runs each job once per dataset, in a separate Spark session."""

    def __init__(self, spark: SparkSession, data_dirs: dict[str, str]):
        self.spark, self.data_dirs = spark, data_dirs
        self._threads = ThreadPoolExecutor(4)
        self._runs = {}

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._threads.shutdown(cancel_futures=True)

    def start(self, job: Job, data: str) -> Future:
        if (job, data) not in self._runs:
            self._runs[job, data] = self._threads.submit(self._run, job, data)
        return self._runs[job, data]

    def result(self, job: Job, data: str) -> Result:
        return self.start(job, data).result()

    def _run(self, job: Job, data: str) -> Result:
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "3")
        if data == "awkward":
            # Use a time zone whose DST gap covers test timestamps; split the hot key into segments.
            session.conf.set("spark.sql.session.timeZone", "America/New_York")
            session.conf.set("spark.tidemark.minSegmentRows", "10")
        result_df = job(session, self.data_dirs[data])
        return Result(result_df.toArrow(), get_physical_plan(result_df))


def jobs_with_sql(*modules: ModuleType) -> list:
    """Return a pytest parameter set for each job in `modules` with a matching `<JOB>_SQL`."""
    return [
        pytest.param(job, statement, id=job.__name__)
        for module in modules
        for name, statement in vars(module).items()
        if name.endswith("_SQL")
        for job in [getattr(module, name.removesuffix("_SQL").lower())]
    ]
