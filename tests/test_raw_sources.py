"""Tests for validating and quarantining text dumps and change feeds. All invalid input is synthetic."""

import json

from pyspark.sql.types import StructType

from tests.support import ITEM_SPEC, at_minute, collect_sorted, values
from tidemark import LakeTable, Replica
from tidemark.functions import text
from tidemark.operators.constants import create_literal_df
from tidemark.sources import feed
from tidemark.sources.dump import DumpReport, load_dump

PARSERS = {
    "id": text.parse_id,
    "gone": text.parse_flag,
    "created": text.parse_time_any_fraction,
    "changed": text.parse_time_any_fraction,
}


def make_messages(spark, *payloads):
    """Build one message per payload, all with the same key. Dict payloads are serialized to JSON."""
    serialized = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    rows = [(index, index, 1, payload) for index, payload in enumerate(serialized)]
    schema = "message_id bigint, change_id bigint, id bigint, payload string"
    return create_literal_df(spark, rows, schema)


def test_load_dump_accounts_for_every_input_row(spark, tmp_path):
    header = ("id", "value", "gone", "created", "changed")
    invalid_date_row = ("1", "newest", "0", "2026-02-30 00:00:00", str(at_minute(9)))
    raw_df = create_literal_df(
        spark,
        [
            header,
            invalid_date_row,
            ("1", "superseded", "0", at_minute(0), at_minute(1)),
            ("01", "loaded", None, at_minute(0), at_minute(2)),
            ("2", "deleted", "TRUE", at_minute(0), at_minute(1)),
        ],
        ", ".join(f"{name} string" for name in header),
    )
    replica = Replica(spark, f"{tmp_path}/t", ITEM_SPEC)
    quarantine = LakeTable(spark, f"{tmp_path}/q")
    assert load_dump(raw_df, PARSERS, replica, quarantine) == DumpReport(1, 1, 1, 2)
    assert values(replica.read()) == {1: "loaded"}
    assert collect_sorted(quarantine.read()) == [
        (*invalid_date_row, ["created"]),
        (*header, ["id", "created", "changed"]),
    ]


def test_invalid_messages_are_quarantined_with_payload(spark, tmp_path):
    accepted = LakeTable(spark, f"{tmp_path}/a")
    quarantine = LakeTable(spark, f"{tmp_path}/q")
    invalid = {
        None: "empty",
        '{"op": "d"} and more': "malformed",
        '{"op": "D"}': "bad_op",
        '{"op": "u", "after": {"size": "5"}}': "bad_row",
        '{"op": "u", "after": {"size": 5.0}}': "bad_row",
        '{"op": "u", "after": {"size": 2147483648}}': "bad_row",
    }
    valid = {"op": "c", "after": {"new": [], "size": 5}}, {
        "op": "d",
        "after": {"size": 6},
    }
    row_schema = StructType().add("size", "integer")
    feed.store_decoded(
        make_messages(spark, *valid, *invalid), row_schema, accepted, quarantine
    )
    assert collect_sorted(accepted.read().select("op", "size")) == [
        ("c", 5),
        ("d", None),
    ]
    assert (
        dict(collect_sorted(quarantine.read().select("payload", "outcome"))) == invalid
    )


def test_find_chain_breaks_compares_parsed_values_not_raw_json(spark):
    messages_df = make_messages(
        spark,
        '{"op": "c", "after": {"a": "é", "b": null}}',
        '{"op": "u", "before": {"other": 1, "a": "\\u00e9"}, "after": {"a": "x", "b": 1}}',
        "cut off",
        '{"op": "d", "before": {"a": "x", "b": 2}}',
    )
    assert collect_sorted(feed.find_chain_breaks(messages_df, ["id"], ["a", "b"])) == [
        (1, 3, 1, "b")
    ]
