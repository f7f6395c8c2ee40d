"""DuckDB SQL fragments shared by the jobs' queries."""

from tidemark.plans.orders import ORDER_COLUMNS

ORDER_ROW = ", ".join(ORDER_COLUMNS)
ORDER_DATE = "strftime(created_at, '%Y-%m-%d')"
LOADED = "TIMESTAMPTZ '2026-04-05 00:00:00+00'"
LAKE_ROW = f"{ORDER_ROW}, {ORDER_DATE} AS order_date, {LOADED} AS ingested_at"
LIVE = "(op <> 'D' AND is_deleted <> 1)"
CHANGES = "(SELECT DISTINCT * FROM order_history)"
COMMIT_WINDOW = "PARTITION BY order_id ORDER BY committed_at, change_id"
CANONICAL_STATUS = "translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def total(amount: str = "amount") -> str:
    """Return SQL for the exact decimal sum of a monetary column, or 0 for empty input."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(22,2))"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching `condition`."""
    return f"count(*) FILTER (WHERE {condition})"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a string with microsecond precision."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f')"


def try_parse_timestamp(text: str, fraction_pattern: str = r"\.\d{6}") -> str:
    """Return SQL that parses a timestamp, yielding null for invalid or malformed input."""
    pattern = rf"\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction_pattern}"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS TIMESTAMP) END"


def millis_between(start: str, end: str) -> str:
    """Return SQL for `end - start` in milliseconds, rounded towards negative infinity."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000) AS BIGINT)"


def newest(relation: str, *sort_columns: str, keys: str = "order_id") -> str:
    """Build a subquery that deduplicates on `keys`, keeping the latest row by `sort_columns`."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def states_at(condition: str) -> str:
    """Build a subquery for each order's latest change among those matching `condition`."""
    return newest(
        f"(FROM order_history WHERE {condition})", "committed_at", "change_id"
    )


def merge_batch(batch: str) -> str:
    """Build a subquery for `lake_orders` merged with `batch`.

    The batch must have one row per order. `fresh` flags the rows that came from the batch.
    """
    combined = f"""(
        SELECT *, false AS fresh FROM lake_orders UNION ALL SELECT {LAKE_ROW}, true FROM {batch}
    )"""
    return f"(FROM {newest(combined, 'updated_at', 'fresh')} WHERE NOT (fresh AND is_deleted = 1))"


RUNS = f"""(
    SELECT *, {try_parse_timestamp("last_watermark")} AS watermark FROM sync_runs
    WHERE source_table = 'orders' AND watermark IS NOT NULL
)"""
WATERMARK = f"(SELECT arg_max(watermark, run_id) FROM {RUNS})"
NEXT_WINDOW = (
    f"(FROM source_orders WHERE updated_at > {WATERMARK} - INTERVAL 10 MINUTE)"
)
LANDED = newest("order_batches", "updated_at", "batch_no", "row_id")
LANDED_PER_BATCH = newest(
    "order_batches", "updated_at", "row_id", keys="batch_no, order_id"
)
