"""Operators that derive table state and history from a source's change log.

A change log has one full row image per change, plus `change_id`, `committed_at` and `op`: I for
an insert, U for an update and D for a hard delete. Rows with the same `change_id` are duplicates.
Some reports also read `actor` (the service that wrote the change) and `txn_id`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    equal_null,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.clock import (
    clock_literal,
    to_calendar_date,
    interval,
    millis_between,
    time_text,
)
from tidemark.functions.numbers import TOTAL_TYPE
from tidemark.operators.capture import DEFAULT_OVERLAP
from tidemark.operators.components import connected_components
from tidemark.operators.keyed import join_group_stats, join_on_keys, latest_per_key
from tidemark.operators.quantiles import exact_percentiles
from tidemark.operators.sequences import (
    Sequences,
    following,
    max_preceding,
    last_non_null,
    previous,
    running_sum,
)
from tidemark.spec import TableSpec
from tidemark.storage import materialize

COMMIT_ORDER = ("committed_at", "change_id")


def is_hard_delete() -> Column:
    """Return whether a change is a hard delete, which change windows cannot capture."""
    return expr("op = 'D'")


def is_live(spec: TableSpec) -> Column:
    """Return whether the row is neither hard- nor soft-deleted after a change."""
    return ~(is_hard_delete() | spec.is_deleted())


def is_late(spec: TableSpec, overlap: timedelta = DEFAULT_OVERLAP) -> Column:
    """Return whether a change was committed more than `overlap` after its watermark timestamp."""
    delay = col("committed_at") - col(spec.watermark_column)
    return ~is_hard_delete() & (delay > interval(overlap))


def deduplicate_changes(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct `change_id` and `columns`, with map-side deduplication before the shuffle."""
    return log.select("change_id", *columns).distinct()


def with_previous(
    log: DataFrame,
    spec: TableSpec,
    lag_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate changes and add the `lag_columns` of the key's previous change as `before`."""
    changes = log.select(*spec.keys, *COMMIT_ORDER, *lag_columns, *extra_columns)
    sequences = Sequences(changes, spec.keys, COMMIT_ORDER)
    return sequences.scan(sequences.distinct(changes), before=previous(*lag_columns))


def rows_as_of(log: DataFrame, spec: TableSpec, timestamp: datetime) -> DataFrame:
    """Return the source snapshot at `timestamp`, including soft deletes but not hard deletes."""
    visible = log.filter(col("committed_at") <= clock_literal(timestamp))
    return latest_per_key(visible, spec.keys, COMMIT_ORDER).filter(~is_hard_delete())


def rows_as_of_timestamps(
    log: DataFrame, spec: TableSpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute `rows_as_of` for several ascending timestamps in one pass.

    Each row version is returned once. `first_moment` and `last_moment` are the indexes of the
    first and last timestamps at which it was visible.
    """
    committed_at = col("committed_at")
    first_index = sum(
        (committed_at > clock_literal(ts)).cast("int") for ts in timestamps
    )
    visible = log.filter(committed_at <= clock_literal(timestamps[-1])).withColumn(
        "first_moment", first_index
    )
    states = latest_per_key(visible, [*spec.keys, "first_moment"], COMMIT_ORDER)
    key_window = Window.partitionBy(*spec.keys).orderBy("first_moment")
    last_index = lead("first_moment", default=len(timestamps)).over(key_window) - 1
    return states.withColumn("last_moment", last_index).filter(~is_hard_delete())


def net_changes(
    log: DataFrame,
    spec: TableSpec,
    tracked_columns: Sequence[str],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the keys whose `tracked_columns` differ between the snapshots at `start` and `end`.

    Each row has a `change_type` and the structs `old` and `new`, null where the key is not live.
    """
    row_image = when(is_live(spec), struct(*tracked_columns, spec.version))

    def get_state_at(timestamp: datetime) -> Column:
        is_visible = col("committed_at") <= clock_literal(timestamp)
        return max_by(row_image, when(is_visible, struct(*COMMIT_ORDER)))

    old_values, new_values = (
        col(state).dropFields(spec.version) for state in ("old", "new")
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        log.filter(col("committed_at") <= clock_literal(max(start, end)))
        .groupBy(*spec.keys)
        .agg(get_state_at(start).alias("old"), get_state_at(end).alias("new"))
        .filter(~equal_null(old_values, new_values))
        .withColumn("change_type", change_type)
    )


def validity_history(
    log: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per live key and period of unchanged `tracked_columns`."""
    state = when(is_live(spec), struct(*tracked_columns)).alias("state")
    changes = log.select(*spec.keys, *COMMIT_ORDER, state)
    sequences = Sequences(changes, spec.keys, ["committed_at"])
    lagged = sequences.scan(
        sequences.distinct(changes, ["change_id"]), before=previous("state")
    )
    periods = sequences.scan(
        lagged.filter("NOT state <=> before.state"),
        after=following("committed_at"),
        version_no=running_sum(expr("IF(state IS NULL, 0, 1)")),
    )
    return periods.filter("state IS NOT NULL").selectExpr(
        *spec.keys,
        "CAST(version_no AS int) AS version_no",
        "state.*",
        "committed_at AS valid_from",
        "after.committed_at AS valid_to",
        "after IS NULL AS is_current",
    )


def column_changes(
    log: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an audit trail: one row per change and modified tracked column, values as strings."""

    def build_audit_entry(name: str) -> Column:
        old, new = col(f"before.{name}"), col(name)
        is_timestamp = isinstance(log.schema[name].dataType, TimestampNTZType)
        strings = [
            time_text(value) if is_timestamp else value.cast("string")
            for value in (old, new)
        ]
        fields = zip([lit(name), *strings], ["column_name", "old_value", "new_value"])
        return when(
            ~equal_null(old, new),
            struct(*(value.alias(alias) for value, alias in fields)),
        )

    return (
        with_previous(log, spec, tracked_columns, ["actor"])
        .filter("before IS NOT NULL")
        .select(
            *spec.keys,
            *COMMIT_ORDER,
            "actor",
            inline(array(*map(build_audit_entry, tracked_columns))),
        )
        .filter("column_name IS NOT NULL")
    )


def version_conflicts(
    log: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Find changes that a merge could discard for an earlier, different change to the same key."""
    changes = log.filter(~is_hard_delete()).select(
        *spec.keys, *COMMIT_ORDER, spec.version, struct(*tracked_columns).alias("image")
    )
    sequences = Sequences(changes, spec.keys, COMMIT_ORDER)
    prior_max = max_preceding(struct(spec.version, *COMMIT_ORDER, "image"))
    version = col(spec.version)
    prior_max_version = col(f"rival.{spec.version}")
    return (
        sequences.scan(sequences.distinct(changes), rival=prior_max)
        .filter((version <= prior_max_version) & expr("image <> rival.image"))
        .select(
            "change_id",
            *spec.keys,
            when(version == prior_max_version, "tie")
            .otherwise("backwards")
            .alias("kind"),
            version,
            col("rival.change_id").alias("rival_change_id"),
            prior_max_version.alias(f"rival_{spec.version}"),
        )
    )


def transitions(log: DataFrame, spec: TableSpec, label: Column) -> DataFrame:
    """Count transitions between `label` values and summarize the dwell time before each."""
    changes = log.select(*spec.keys, *COMMIT_ORDER, label.alias("label"))
    sequences = Sequences(changes, spec.keys, COMMIT_ORDER)
    lagged = sequences.scan(sequences.distinct(changes), before=previous("label"))
    label_changes = lagged.filter("before IS NULL OR NOT label <=> before.label")
    transition_events = sequences.scan(
        label_changes, stay=previous("label", "committed_at")
    )
    dwell_histogram = materialize(
        transition_events.filter("stay IS NOT NULL")
        .groupBy(
            col("stay.label").alias("from_label"),
            col("label").alias("to_label"),
            millis_between("stay.committed_at", "committed_at").alias("stay_ms"),
        )
        .count()
    )
    pair_keys = ["from_label", "to_label"]
    counts = dwell_histogram.groupBy(*pair_keys).agg(
        F.sum("count").alias("transitions"), F.max("stay_ms").alias("max_ms")
    )
    outgoing_counts = dwell_histogram.groupBy("from_label").agg(
        F.sum("count").alias("departures")
    )
    medians = exact_percentiles(
        dwell_histogram, pair_keys, "stay_ms", {"median_ms": 50}
    )
    return join_on_keys(
        join_on_keys(counts, medians, pair_keys), outgoing_counts, ["from_label"]
    ).selectExpr(
        *pair_keys,
        "transitions",
        "transitions / departures AS share",
        "median_ms",
        "max_ms",
    )


def daily_balances(
    log: DataFrame, spec: TableSpec, group_key: str, amount_column: str
) -> DataFrame:
    """Compute each group's end-of-day `row_count` and `total_amount` over the log's date range.

    Each state adds a positive delta on its first day and a negative one on the day of the next
    state. Only net deltas are accumulated, so both windows hold at most one row per calendar day.
    """
    changes = log.select(
        *spec.keys, *COMMIT_ORDER, group_key, amount_column, is_live(spec).alias("live")
    ).withColumn("day", to_calendar_date("committed_at"))
    end_of_day_states = latest_per_key(changes, [*spec.keys, "day"], COMMIT_ORDER)
    next_change_day = lead("day").over(Window.partitionBy(*spec.keys).orderBy("day"))
    deltas = (
        end_of_day_states.withColumn("until", next_change_day)
        .filter("live")
        .selectExpr(
            group_key, amount_column, "stack(2, day, 1, until, -1) AS (booked, sign)"
        )
        .filter("booked IS NOT NULL")
        .groupBy(group_key, "booked")
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(col(amount_column) * col("sign")).alias("net"),
        )
    )
    group_window = Window.partitionBy(group_key).orderBy("booked")
    balances = deltas.withColumns(
        {
            "row_count": F.sum("rows").over(group_window),
            "total_amount": F.sum("net").over(group_window).cast(TOTAL_TYPE),
            "through": date_sub(lead("booked").over(group_window), 1),
        }
    )
    last_day = changes.agg(F.max("day")).scalar()
    return (
        balances.filter("row_count > 0")
        .withColumn("through", coalesce("through", last_day))
        .withColumn("balance_day", explode(sequence("booked", "through")))
        .select("balance_day", group_key, "row_count", "total_amount")
    )


def running_balances(
    log: DataFrame, spec: TableSpec, owner_key: str, amount_column: str
) -> DataFrame:
    """Compute the owner's running `live_rows` and `live_amount` after each change.

    A change adds its new state to the current owner and subtracts the key's previous state from
    the previous owner. Owners with many rows are summed in segments across several tasks.
    """
    changes = with_previous(
        log.withColumn("live", is_live(spec)), spec, [owner_key, amount_column, "live"]
    )
    deltas = changes.selectExpr(
        *COMMIT_ORDER,
        f"""stack(
            2,
            before.{owner_key}, false, IF(before.live, -1, 0), before.{amount_column},
            {owner_key}, true, IF(live, 1, 0), {amount_column}
        ) AS ({owner_key}, is_own, sign, {amount_column})""",
    )
    deltas = materialize(deltas.filter("is_own OR sign <> 0"))
    balances = Sequences(deltas, [owner_key], [*COMMIT_ORDER, "is_own"]).scan(
        deltas,
        live_rows=running_sum("sign"),
        live_amount=running_sum(col(amount_column) * col("sign").cast("decimal(1,0)")),
    )
    return balances.filter("is_own").select(
        "change_id",
        owner_key,
        "committed_at",
        "live_rows",
        col("live_amount").cast(TOTAL_TYPE),
    )


def join_as_of(
    df: DataFrame,
    time_column: str,
    id_column: str,
    log: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
) -> DataFrame:
    """As-of join each deduplicated row to its key's latest change at or before `time_column`.

    Adds the struct `match` with `change_id`, `live` and `columns`, or null if there is no change.
    Rows and changes are unioned into one timeline per key and the latest change is forward-filled,
    which avoids join fan-out.
    """
    ordering = ["_time", "_asks", "_id"]
    changes = log.select(
        *spec.keys,
        col("committed_at").alias("_time"),
        lit(False).alias("_asks"),
        col("change_id").alias("_id"),
        struct("change_id", is_live(spec).alias("live"), *columns).alias("_change"),
    )
    probe_rows = df.withColumns(
        {"_time": col(time_column), "_asks": lit(True), "_id": col(id_column)}
    )
    timeline = probe_rows.unionByName(changes, allowMissingColumns=True)
    sequences = Sequences(timeline, spec.keys, ordering)
    filled = sequences.scan(
        sequences.distinct(timeline), match=last_non_null("_change")
    )
    return filled.filter("_asks").select(*df.columns, "match")


def replay_groups(log: DataFrame, key: str) -> DataFrame:
    """Group integer keys that are transitively connected by shared transactions.

    Each key gets its group's minimum key as `group_id`, plus `group_keys` and `group_txns`. A
    transaction's keys are linked to its minimum key rather than pairwise.
    """
    txn_keys = materialize(
        log.filter("txn_id IS NOT NULL").select("txn_id", key).distinct()
    )
    txn_stats = materialize(
        txn_keys.groupBy("txn_id").agg(
            F.min(key).alias("node"), count("*").alias("size")
        )
    )
    edges = join_group_stats(txn_keys, txn_stats, ["txn_id"], "size")
    components = connected_components(edges.selectExpr(f"{key} AS a", "node AS b"))
    # Count each transaction at its minimum key. Isolated keys have no component, so join in full.
    nodes = materialize(
        components.join(txn_stats.groupBy("node").count(), "node", "full").selectExpr(
            "node",
            "coalesce(component, node) AS component",
            "coalesce(count, 0) AS txns",
        )
    )
    group_stats = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_keys"),
        F.sum("txns").alias("group_txns"),
    )
    node_groups = join_group_stats(
        nodes, materialize(group_stats), ["component"], "group_keys"
    )
    all_keys = log.selectExpr(f"{key} AS node").distinct()
    return all_keys.join(node_groups, "node", "left").selectExpr(
        f"node AS {key}",
        "coalesce(group_id, node) AS group_id",
        "coalesce(group_keys, 1) AS group_keys",
        "coalesce(group_txns, 0) AS group_txns",
    )
