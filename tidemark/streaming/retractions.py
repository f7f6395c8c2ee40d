"""Convert a change stream into additions and retractions using Spark's keyed state."""

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, shiftright, struct, to_json
from pyspark.sql.types import IntegralType

from tidemark.operators.merge import SIGN

# Integer keys that differ only in this many low bits share a state entry, and thus one Python call.
_KEY_BUCKET_BITS = 9
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_retract_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    rank_cols: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Emit a key's old and new `value_cols` whenever a row with higher integer `rank_cols` arrives.

    Old values have `SIGN` -1 and new values 1. A micro-batch only accesses the state of its own
    keys, and hot keys are partially deduplicated before the shuffle.
    """
    rank_names = [f"rank_{i}" for i in range(len(rank_cols))]
    key = state_key = to_json(struct(*keys), _JSON_TIMESTAMP_OPTIONS)
    if len(keys) == 1 and isinstance(stream_df.schema[keys[0]].dataType, IntegralType):
        state_key = shiftright(keys[0], _KEY_BUCKET_BITS)
    serialized_df = stream_df.select(
        state_key.alias("entry"),
        key.alias("key"),
        *(rank.alias(name) for rank, name in zip(rank_cols, rank_names)),
        to_json(struct(*value_cols), _JSON_TIMESTAMP_OPTIONS).alias("row"),
    )

    def deduplicate_batches(batches):
        for pdf in batches:
            yield pdf.sort_values(rank_names).drop_duplicates("key", keep="last")

    def update_state(_state_key, batches, state):
        latest_by_key = json.loads(state.get[0]) if state.exists else {}
        replaced_by_key = {}
        for pdf in batches:
            for key, *candidate in zip(
                *(pdf[name].tolist() for name in ["key", *rank_names, "row"])
            ):
                if key not in latest_by_key or candidate > latest_by_key[key]:
                    replaced_by_key.setdefault(key, latest_by_key.get(key))
                    latest_by_key[key] = candidate
        if replaced_by_key:
            state.update((json.dumps(latest_by_key),))
            retractions = [(old[-1], -1) for old in replaced_by_key.values() if old]
            additions = [(latest_by_key[key][-1], 1) for key in replaced_by_key]
            yield pd.DataFrame(retractions + additions, columns=["row", SIGN])

    output_schema = f"row string, {SIGN} int"
    return (
        serialized_df.mapInPandas(deduplicate_batches, serialized_df.schema)
        .groupBy("entry")
        .applyInPandasWithState(
            update_state, output_schema, "held string", "update", "NoTimeout"
        )
        .select(
            from_json(
                "row", stream_df.select(*value_cols).schema, _JSON_TIMESTAMP_OPTIONS
            ).alias("row"),
            SIGN,
        )
        .select("row.*", SIGN)
    )
