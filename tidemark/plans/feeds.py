"""Jobs that decode and validate the raw CDC feed of the order table."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import orders, sql
from tidemark.plans.orders import FEED_IMAGE, ORDER_COLUMNS, ORDERS, read_table
from tidemark.sources import feed

_DOCUMENTS = """(
    SELECT *, CASE WHEN json_type(doc, '$.op') = 'VARCHAR' THEN doc ->> '$.op' END AS raw_op
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM order_feed)
)"""


def _after_field_sql(name: str, *json_types: str) -> str:
    path = f"'$.after.{name}'"
    return f"(CASE WHEN json_type(doc, {path}) IN {list(json_types)} THEN doc ->> {path} END)"


def decoded_feed_sql(amount_pattern: str) -> str:
    """Build a subquery that decodes each message into a validation outcome and typed columns.

    Amounts must fully match the regex `amount_pattern`.
    """
    amount = _after_field_sql("amount", "VARCHAR")
    has_null_field = " OR ".join(f"{name} IS NULL" for name in FEED_IMAGE.names)
    return f"""(
        SELECT message_id, change_id, raw_op, order_id,
               TRY_CAST({_after_field_sql("customer_id", "BIGINT", "UBIGINT")} AS BIGINT) AS customer_id,
               {_after_field_sql("city", "VARCHAR")} AS city, {_after_field_sql("category", "VARCHAR")} AS category,
               CASE WHEN regexp_full_match({amount}, '{amount_pattern}')
                    THEN TRY_CAST({amount} AS DECIMAL(12,2)) END AS amount,
               {_after_field_sql("status", "VARCHAR")} AS status,
               TRY_CAST({_after_field_sql("is_deleted", "BIGINT", "UBIGINT")} AS INT) AS is_deleted,
               {sql.try_parse_timestamp(_after_field_sql("created_at", "VARCHAR"))} AS created_at,
               {sql.try_parse_timestamp(_after_field_sql("updated_at", "VARCHAR"))} AS updated_at,
               CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                    WHEN coalesce(raw_op, '') NOT IN ('c', 'u', 'd') THEN 'bad_op'
                    WHEN raw_op = 'd' THEN 'ok'
                    WHEN {has_null_field} THEN 'bad_row'
                    ELSE 'ok' END AS outcome
        FROM {_DOCUMENTS}
    )"""


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into a typed table and a quarantine table, and return their union.

    `outcome` gives the reason a message was rejected. Only `ok` messages have decoded values.
    """
    accepted = orders.new_table(spark)
    quarantine = orders.new_table(spark)
    feed.store_decoded(
        read_table(spark, data_dir, "order_feed"), FEED_IMAGE, accepted, quarantine
    )
    combined = accepted.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return combined.select("message_id", "change_id", "outcome", "op", *ORDER_COLUMNS)


_SOUND_VALUES = ", ".join(
    f"CASE WHEN outcome = 'ok' AND raw_op <> 'd' THEN {name} END AS {name}"
    for name in FEED_IMAGE.names
)
_TWO_DECIMALS = r"-?\d{1,10}\.\d\d"
FEED_DECODE_SQL = f"""
SELECT message_id, change_id, outcome, CASE WHEN outcome = 'ok' THEN raw_op END AS op, order_id,
       {_SOUND_VALUES}
FROM {decoded_feed_sql(_TWO_DECIMALS)}
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in the feed, and when each first appeared.

    Decoding ignores unknown fields, so source schema drift shows up here first.
    """
    return feed.profile_fields(
        read_table(spark, data_dir, "order_feed"), FEED_IMAGE.names
    )


FEED_SCHEMA_DRIFT_SQL = f"""
SELECT member.key AS field_name,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
       member.key IN {FEED_IMAGE.names} AS expected
FROM (FROM {_DOCUMENTS} WHERE json_type(doc, '$.after') = 'OBJECT'),
     json_each(doc, '$.after') member
GROUP BY ALL
"""


def feed_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that follow a missing message for the same order.

    A gap is detected when a message's before image differs from the previous message's after image.
    """
    messages = read_table(spark, data_dir, "order_feed")
    return feed.find_chain_breaks(messages, ORDERS.keys, FEED_IMAGE.names)


_BROKEN_FIELDS = ", ".join(
    f"""CASE WHEN nullif((doc -> '$.before.{name}')::VARCHAR, 'null')
             IS DISTINCT FROM nullif((earlier -> '$.after.{name}')::VARCHAR, 'null')
        THEN '{name}' END""" for name in FEED_IMAGE.names
)
FEED_CHAIN_BREAKS_SQL = f"""
WITH firsts AS (
    FROM {_DOCUMENTS} WHERE raw_op IN ('c', 'u', 'd')
    QUALIFY message_id = min(message_id) OVER (PARTITION BY order_id, change_id)
), chained AS (
    SELECT *, lag(change_id) OVER chain AS previous_change_id, lag(doc) OVER chain AS earlier
    FROM firsts WINDOW chain AS (PARTITION BY order_id ORDER BY change_id)
)
SELECT order_id, change_id, previous_change_id, concat_ws(',', {_BROKEN_FIELDS}) AS differing_fields
FROM chained WHERE previous_change_id IS NOT NULL AND differing_fields <> ''
"""
