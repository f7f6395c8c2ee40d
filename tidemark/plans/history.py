"""Jobs that reconstruct the history of the order table from its commit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.text import normalise_label
from tidemark.operators import change_log
from tidemark.operators.shape import with_partition_day
from tidemark.plans import orders, sql
from tidemark.plans.orders import (
    BUSINESS_COLUMNS,
    ORDER_COLUMNS,
    ORDERS,
    VALUE_COLUMNS,
    read_table,
)

_BUSINESS = ", ".join(BUSINESS_COLUMNS)
_VALUES = ", ".join(VALUE_COLUMNS)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 3, 15)
) -> DataFrame:
    """Write a point-in-time snapshot of live orders to a table partitioned by day.

    Rows are selected by commit time rather than version, so the snapshot matches what a reader of
    the source would have seen at `moment`.
    """
    rows = change_log.rows_as_of(
        read_table(spark, data_dir, "order_history"), ORDERS, moment
    )
    live_orders = with_partition_day(rows.filter(~ORDERS.is_deleted()), ORDERS)
    snapshot = orders.new_table(spark, ORDERS.partition)
    snapshot.overwrite(live_orders.select(*ORDER_COLUMNS, "order_date", "change_id"))
    return snapshot.read()


SNAPSHOT_AS_OF_SQL = f"""
SELECT {sql.ORDER_ROW}, {sql.ORDER_DATE} AS order_date, change_id
FROM {sql.states_at("committed_at <= '2026-03-15'")} WHERE {sql.LIVE}
"""


def order_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with one validity interval per order state.

    Changes that alter no business column do not start a new interval, and periods when an order
    was deleted appear as gaps. `valid_to` is exclusive, and null for the current state.
    """
    log = read_table(spark, data_dir, "order_history")
    history = orders.new_table(spark)
    history.overwrite(change_log.validity_history(log, ORDERS, BUSINESS_COLUMNS))
    return history.read()


ORDER_VALIDITY_HISTORY_SQL = f"""
WITH moments AS (
    SELECT *, CASE WHEN {sql.LIVE} THEN struct_pack({_BUSINESS}) END AS state
    FROM {sql.newest("order_history", "change_id", keys="order_id, committed_at")}
), edges AS (
    FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER ({sql.COMMIT_WINDOW})
)
SELECT order_id, row_number() OVER ({sql.COMMIT_WINDOW})::INT AS version_no, {_BUSINESS},
       committed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(committed_at) OVER ({sql.COMMIT_WINDOW}) AS valid_to FROM edges) WHERE {sql.LIVE}
"""


def net_changes(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2026, 3, 1),
    new: datetime = datetime(2026, 3, 8),
) -> DataFrame:
    """Return net inserts, updates and deletes between two timestamps for downstream consumers.

    Changes that cancel out are omitted. A soft delete counts as a delete.
    """
    log = read_table(spark, data_dir, "order_history")
    return change_log.net_changes(log, ORDERS, BUSINESS_COLUMNS, old, new).selectExpr(
        "order_id",
        "change_type",
        *(
            f"coalesce(new, old).{name} AS {name}"
            for name in (*BUSINESS_COLUMNS, "updated_at")
        ),
        "old.amount AS old_amount",
        "old.status AS old_status",
    )


NET_CHANGES_SQL = f"""
WITH was AS (
    SELECT order_id, struct_pack({_BUSINESS}) AS state, updated_at
    FROM {sql.states_at("committed_at <= '2026-03-01'")} WHERE {sql.LIVE}
), now AS (
    SELECT order_id, struct_pack({_BUSINESS}) AS state, updated_at
    FROM {sql.states_at("committed_at <= '2026-03-08'")} WHERE {sql.LIVE}
)
SELECT order_id,
       CASE WHEN was.state IS NULL THEN 'insert' WHEN now.state IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       unnest(coalesce(now.state, was.state)),
       coalesce(now.updated_at, was.updated_at) AS updated_at,
       was.state.amount AS old_amount, was.state.status AS old_status
FROM was FULL JOIN now USING (order_id) WHERE was.state IS DISTINCT FROM now.state
"""


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail with old and new values, commit time and actor.

    Each change is compared with the previous change to the same order. Values are cast to strings
    so that all columns share one output schema.
    """
    log = read_table(spark, data_dir, "order_history")
    return change_log.column_changes(log, ORDERS, VALUE_COLUMNS).select(
        "change_id",
        "column_name",
        "order_id",
        "old_value",
        "new_value",
        "committed_at",
        "actor",
    )


COLUMN_CHANGE_LOG_SQL = " UNION ALL ".join(
    f"""
    SELECT change_id, '{name}' AS column_name, order_id,
           lag({text}) OVER ({sql.COMMIT_WINDOW}) AS old_value, {text} AS new_value, committed_at, actor
    FROM {sql.CHANGES} QUALIFY old_value <> new_value
    """
    for name in VALUE_COLUMNS
    for text in [
        sql.format_timestamp(name) if name == "created_at" else f"{name}::VARCHAR"
    ]
)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes with tied or out-of-order versions, which can make a merge keep the wrong row.

    Each is paired with the highest-version earlier change (the `rival_*` columns), whose values
    differ. Frequent conflicts indicate a source version column that is too coarse, or clock skew.
    """
    log = read_table(spark, data_dir, "order_history")
    return change_log.version_conflicts(log, ORDERS, VALUE_COLUMNS)


VERSION_CONFLICTS_SQL = f"""
WITH changes AS (SELECT *, struct_pack({_VALUES}) AS image FROM {sql.CHANGES} WHERE op <> 'D')
SELECT c.change_id, order_id, if(c.updated_at = r.updated_at, 'tie', 'backwards') AS kind,
       c.updated_at, r.change_id AS rival_change_id, r.updated_at AS rival_updated_at
FROM changes c JOIN changes r USING (order_id)
WHERE (r.committed_at, r.change_id) < (c.committed_at, c.change_id) AND r.updated_at >= c.updated_at
QUALIFY c.image <> r.image AND 1 = row_number() OVER (
    PARTITION BY c.change_id ORDER BY r.updated_at DESC, r.committed_at DESC, r.change_id DESC
)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order status transitions and the time spent in the preceding status.

    Statuses are normalised for case and padding. The median is exact.
    """
    log = read_table(spark, data_dir, "order_history")
    transitions = change_log.transitions(log, ORDERS, normalise_label("status"))
    return transitions.withColumnsRenamed(
        {"from_label": "from_status", "to_label": "to_status"}
    )


STATUS_TRANSITIONS_SQL = f"""
WITH arrivals AS (
    FROM (SELECT *, {sql.CANONICAL_STATUS} AS label FROM {sql.CHANGES})
    QUALIFY label IS DISTINCT FROM lag(label) OVER ({sql.COMMIT_WINDOW})
), moves AS (
    SELECT lag(label) OVER stays AS from_status, label AS to_status,
           {sql.millis_between("lag(committed_at) OVER stays", "committed_at")} AS ms
    FROM arrivals WINDOW stays AS ({sql.COMMIT_WINDOW}) QUALIFY from_status IS NOT NULL
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms, max(ms) AS max_ms
FROM moves GROUP BY from_status, to_status
"""


def daily_status_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and total amount of live orders per status.

    The lake stores only the current status. This shows the backlog over time, including days with
    no changes.
    """
    log = read_table(spark, data_dir, "order_history")
    balances = change_log.daily_balances(log, ORDERS, "status", "amount")
    return balances.withColumnRenamed("row_count", "order_count")


DAILY_STATUS_BALANCE_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(committed_at)::DATE, max(committed_at)::DATE, INTERVAL 1 DAY))
               ::DATE AS balance_day
    FROM order_history
), states AS (
    SELECT *, lead(committed_at::DATE, 1, 'infinity') OVER ({sql.COMMIT_WINDOW}) AS replaced_on
    FROM {sql.CHANGES}
)
SELECT balance_day, status, count(*) AS order_count, {sql.total()} AS total_amount
FROM days JOIN states ON committed_at::DATE <= balance_day AND balance_day < replaced_on
WHERE {sql.LIVE} GROUP BY ALL
"""


def customer_running_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running count and amount of live orders after each of their changes.

    A point-in-time balance then takes a single lookup. An order reassigned to another customer no
    longer counts towards the previous one.
    """
    log = read_table(spark, data_dir, "order_history")
    balances = change_log.running_balances(log, ORDERS, "customer_id", "amount")
    return balances.withColumnRenamed("live_rows", "live_orders")


CUSTOMER_RUNNING_AMOUNT_SQL = f"""
WITH bookings AS (
    SELECT customer_id, committed_at, change_id, true AS is_own, {sql.LIVE}::INT AS sign, amount
    FROM {sql.CHANGES}
    UNION ALL
    SELECT customer_id, lead(committed_at) OVER later, lead(change_id) OVER later AS ended_by,
           false, -{sql.LIVE}::INT, amount
    FROM {sql.CHANGES} WINDOW later AS ({sql.COMMIT_WINDOW}) QUALIFY ended_by IS NOT NULL
)
SELECT change_id, customer_id, committed_at, sum(sign) OVER so_far::BIGINT AS live_orders,
       sum(sign * amount) OVER so_far::DECIMAL(22,2) AS live_amount
FROM bookings WINDOW so_far AS (PARTITION BY customer_id ORDER BY committed_at, change_id)
QUALIFY is_own
"""


def parcel_order_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each parcel revision to its order's state as of the revision time.

    Joining to the current order would leak later changes into the result. Revisions that predate
    their order or have no timestamp get the state `unknown`.
    """
    columns = ["status", "city", "amount"]
    revisions = read_table(spark, data_dir, "parcel_changes").select(
        "revision_id", "order_id", "parcel_no", "revised_at"
    )
    log = read_table(spark, data_dir, "order_history")
    matched = change_log.join_as_of(
        revisions, "revised_at", "revision_id", log, ORDERS, columns
    )
    return matched.selectExpr(
        *revisions.columns,
        """CASE WHEN match IS NULL THEN 'unknown' WHEN match.live THEN 'live'
           ELSE 'deleted' END AS order_state""",
        *(f"match.{name} AS {name}" for name in ("change_id", *columns)),
    )


PARCEL_ORDER_AS_OF_SQL = f"""
SELECT revision_id, p.order_id, parcel_no, revised_at,
       CASE WHEN change_id IS NULL THEN 'unknown' WHEN {sql.LIVE} THEN 'live'
            ELSE 'deleted' END AS order_state,
       change_id, status, city, amount
FROM parcel_changes p
LEFT JOIN order_history h ON h.order_id = p.order_id AND committed_at <= revised_at
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY committed_at DESC, change_id DESC) = 1
"""


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that can be replayed or rolled back without splitting a transaction.

    Groups are the connected components of orders linked by shared transactions. Each group is
    identified by its minimum order id.
    """
    groups = change_log.replay_groups(
        read_table(spark, data_dir, "order_history"), "order_id"
    )
    return groups.withColumnRenamed("group_keys", "group_orders")


REPLAY_GROUPS_SQL = """
WITH RECURSIVE
members AS (SELECT DISTINCT order_id, txn_id FROM order_history),
labels(order_id, group_id) USING KEY (order_id) AS (
    SELECT DISTINCT order_id, order_id FROM members
    UNION
    SELECT partner.order_id, min(fresh.group_id)
    FROM labels fresh JOIN members own USING (order_id)
    JOIN members partner ON partner.txn_id = own.txn_id
    JOIN recurring.labels known ON known.order_id = partner.order_id
    WHERE fresh.group_id < known.group_id GROUP BY partner.order_id
)
SELECT order_id, group_id, group_orders, group_txns
FROM labels JOIN (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT txn_id) AS group_txns
    FROM labels JOIN members USING (order_id) GROUP BY group_id
) USING (group_id)
"""
