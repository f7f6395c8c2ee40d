"""Tests that streaming jobs produce the same results under out-of-order and duplicate delivery."""

import pytest
from pyspark.sql.functions import array, explode, lit, pmod, xxhash64

from tests.jobs import JobPool
from tests.oracle import assert_tables_equal, to_multiset, run_sql
from tidemark.plans import sql, streams
from tidemark.streaming.job import deal

JOBS = [job for name, job in vars(streams).items() if name.startswith("stream_")]


def backwards(rows, arrival, deliveries):
    assigned_df = deal(rows, arrival, deliveries)
    return assigned_df.withColumn("delivery", deliveries - 1 - assigned_df["delivery"])


def at_random_and_twice(rows, arrival, deliveries):
    delivery_ids = (
        pmod(xxhash64(arrival, lit(salt)), lit(deliveries)) for salt in range(2)
    )
    return rows.withColumn("delivery", explode(array(*delivery_ids)))


@pytest.fixture(scope="module", params=[backwards, at_random_and_twice])
def disordered(request, spark, data_dirs):
    with pytest.MonkeyPatch.context() as patch, JobPool(spark, data_dirs) as pool:
        patch.setattr("tidemark.streaming.job.deal", request.param)
        for job in JOBS:
            pool.start(job, "awkward")
        yield pool


@pytest.mark.parametrize("job", JOBS)
def test_result_is_independent_of_delivery_order(disordered, data_dirs, job):
    actual = disordered.result(job, "awkward").rows
    data_dir = data_dirs["awkward"]
    if job is streams.stream_feed_dedupe:
        assert to_multiset(actual) <= to_multiset(
            run_sql(data_dir, "FROM order_feed").select(actual.column_names)
        )
        actual = actual.select(["change_id", "order_id", "payload"])
        statement = "SELECT DISTINCT change_id, order_id, payload FROM order_feed"
    elif job is streams.stream_batch_upsert:
        actual = actual.drop_columns("ingested_at")
        statement = (
            f"SELECT {sql.ORDER_ROW}, order_date FROM {sql.merge_batch(sql.LANDED)}"
        )
    else:
        statement = getattr(streams, f"{job.__name__.upper()}_SQL")
    assert_tables_equal(actual, run_sql(data_dir, statement))
