"""Mix data sources to target weights using Efraimidis-Spirakis weighted sampling.

Each source's target is filled with full epochs first. The remainder is sampled without
replacement: each document gets an exponentially distributed key divided by its quality, and
documents are selected in key order until their cumulative size reaches the remainder.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tidemark.llm.frames import deduplicate_by_id, materialise, select_texts
from tidemark.operators.keyed import broadcast_if_small
from tidemark.operators.sequences import Sequences, running_sum

ROWS_PER_KEY_RANGE = 100_000

_MIN_RANGES_PER_UNIT = 64
_LEAST_QUALITY, _MOST_QUALITY = 1e-100, 1e100

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def round_robin_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by name (code point order, nulls last).

    Ranking is segmented so that many sources, such as crawl hosts, are not sorted in a single task.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("unnamed", isnull("source"))
        by_name = Sequences(sources, [], ["unnamed", "source"])
        ranked = by_name.scan(sources, place=running_sum(lit(1)))
        weight_index = ((col("place") - 1) % len(pattern)).cast("int")
        return ranked.withColumn("weight", get(lit([*pattern]), weight_index))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | str | None = None,
    quality: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    The budget is `budget_share` times the total size. It is split across the values of `source`
    according to `weights`: a mapping, or a function that adds `weight` to a DataFrame with one row
    per `source`. Each target is capped at `max_epochs` times the source's size, and the excess is
    redistributed to the other sources by weight. `size` defaults to the text's `word_count` and
    `quality` to 1. Documents are never split, so a source can miss its target by up to half a
    document.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (the total
    size of the copies). Null is treated as a regular source, and sources without a positive weight
    get no budget. A null size, e.g. from a null text, counts as 0. Documents without a positive
    quality are sampled last, and ties are broken by ID. Rows with a null ID are dropped, rows are
    deduplicated by ID, other columns are ignored, and empty input yields empty output. The
    randomness depends only on the IDs and `seed`.
    """
    if budget_share < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "budget_share must not be negative, and max_epochs positive and finite"
        )
    texts = select_texts(
        docs,
        source=col("source").cast("string"),
        size=word_count("text") if size is None else size,
        quality=lit(1.0) if quality is None else quality,
    )
    # Wrap the source in a struct to get a null-safe join key.
    keyed_docs = materialise(
        texts.select(
            "doc_id",
            struct("source").alias("group"),
            greatest(col("size").cast("long"), lit(0)).alias("size"),
            _log_key(col("doc_id"), col("quality"), seed).alias("key"),
        )
    )
    sources = materialise(
        _compute_source_targets(keyed_docs, weights, budget_share, max_epochs)
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = col("size_before") + col("size") / 2 < remainder
    return (
        _add_preceding_size(
            keyed_docs.join(broadcast_if_small(sources, sources.count()), "group")
        )
        .withColumn("copies", full_epochs + is_sampled.cast("long"))
        .select("doc_id", "group.source", "size", "source_size", "target", "copies")
        .withColumn("taken", col("copies") * col("size"))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per copy planned by `plan_mix`, adding or replacing a zero-based `epoch`."""
    selected = plan.filter("copies > 0").select("doc_id", "copies")
    packed = deduplicate_by_id(docs).select(
        "doc_id", struct("*").dropFields("epoch").alias("row")
    )
    epochs = sequence(lit(0), col("copies") - 1)
    return packed.join(selected, "doc_id").select(
        "row.*", explode(epochs).alias("epoch")
    )


def _log_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Return the sampling key: the log of an exponential variate with rate `quality`."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), doc_id), 12) + 0.5) / 2.0**52
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY))
    return log(-log(uniform)) - log(least(rate, lit(_MOST_QUALITY)))


def _compute_source_targets(
    docs: DataFrame, weights: Weights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute `source_rows`, `source_size` and `target` for each source."""
    source_totals = materialise(
        docs.groupBy("group")
        .agg(count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn("source", col("group.source"))
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weighted = _add_weights(source_totals, weights).withColumn("weight", weight)
    sources = materialise(
        weighted.select("group", "source_rows", "source_size", "weight")
    )
    cap = col("source_size") * float(max_epochs)
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * size_per_weight > cap
        totals = sources.agg(
            count_if(is_capped).alias("full_sources"),
            (
                F.sum("source_size") * budget_share - F.sum(is_capped.cast("int") * cap)
            ).alias("budget"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.full_sources <= n_capped or not totals.weight:
            return sources.withColumn(
                "target", least(col("weight") * size_per_weight, cap)
            )
        size_per_weight = totals.budget / totals.weight
        n_capped = totals.full_sources


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    lookup = map_from_arrays(
        lit([*by_name]).cast("array<string>"), lit([*by_name.values()])
    )
    null_case = when(isnull("source"), weights.get(None))
    return sources.withColumn(
        "weight", null_case.otherwise(try_element_at(lookup, "source"))
    )


def _add_preceding_size(docs: DataFrame) -> DataFrame:
    """Add `size_before`, the cumulative size of the source's preceding documents in key order.

    The sum is partitioned by key range so that no source is sorted in a single task. The density
    of log keys is at most 1/e regardless of quality, so each fixed-width range holds at most about
    `ROWS_PER_KEY_RANGE` rows.
    """
    ranges_per_unit = ceil(col("source_rows") / (math.e * ROWS_PER_KEY_RANGE))
    key_range = floor(col("key") * greatest(ranges_per_unit, lit(_MIN_RANGES_PER_UNIT)))
    docs = docs.withColumn("key_range", key_range)
    source_window = Window.partitionBy("group").orderBy("key_range")
    range_window = Window.partitionBy("group", "key_range").orderBy("key", "doc_id")
    offsets = (
        docs.groupBy("group", "key_range")
        .agg(F.sum("size").alias("size"))
        .select(
            "group",
            "key_range",
            (F.sum("size").over(source_window) - col("size")).alias("offset"),
        )
    )
    return docs.join(offsets, ["group", "key_range"]).withColumn(
        "size_before", col("offset") + F.sum("size").over(range_window) - col("size")
    )
