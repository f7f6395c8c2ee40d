"""Small synthetic order tables that are dense in edge cases.

They include tied and out-of-order versions, duplicate rows, a hot key with a third of the changes,
timestamps exactly on the boundaries that jobs use, and deliberately malformed strings and messages.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.clock import format_time
from tidemark.plans.orders import ORDER_COLUMNS, SCHEMAS

HOT_ORDER_ID = 7
# The last batch redelivers this order unchanged, which only moves it to the correct date partition.
WRONG_PARTITION_ORDER_ID = 50
ORDER_IDS = [
    -17,
    -16,
    0,
    *range(3, 40),
    255,
    256,
    1_048_576,
    2**53 + 1,
    2**53 + 2,
    2**62,
]
WATERMARK = datetime(2026, 3, 8, 2, 30)
BOUNDARY_TIMESTAMPS = [
    WATERMARK,
    datetime(2026, 2, 28, 23, 50),
    *(datetime(2026, 3, day) for day in (1, 3, 4, 5, 6, 8, 15, 24, 25)),
]
TIME_OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(),
    timedelta(),
    timedelta(microseconds=1),
    timedelta(minutes=-10),
    timedelta(minutes=-5),
    timedelta(hours=2),
]
CREATED_TIMESTAMPS = [
    datetime(2026, 1, 31, 23, 59, 59, 999_999),
    datetime(2026, 2, 1),
    datetime(2026, 2, 7, 23, 59),
    datetime(2026, 3, 8, 2, 15),
]
COLUMN_VALUES = {
    "customer_id": [1, 1, 1, 2, 3, -4, 2**40],
    "city": ["Agra", "agra", "Agra ", "", "Mahé", "Mahé", "\U0001f3d9", "～"],
    "category": ["toys", 'it\'s "odd"\\', ""],
    "amount": [
        Decimal(text) for text in ("0.00", "0.50", "-12.30", "19.99", "9999999999.99")
    ],
    "status": ["OPENED", "PAID", " paid ", "PAID", "DISPATCHED", "refunded", "paıd"],
    "is_deleted": [0, 0, 0, 0, 0, 1, 1, 2],
    "created_at": CREATED_TIMESTAMPS,
}
INVALID_TIMESTAMPS = [
    "",
    "0000-00-00 00:00:00.000000",
    "2026-02-30 10:00:00.000000",
    "2026-03-01 24:00:00.000000",
    "2026-03-01 10:00:60.000000",
    "2026-03-01T10:00:00.000000",
    "2026-03-01 10:00:00.0000000",
    "2026-03-01 10:00:00.000000\n",
]


class _TableGenerator(random.Random):
    def time(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def order_id(self) -> int:
        return HOT_ORDER_ID if self.random() < 1 / 3 else self.choice(ORDER_IDS)

    def or_null(self, value):
        return None if self.random() < 0.15 else value

    def order(self, order_id: int) -> dict:
        values = {name: self.choice(choices) for name, choices in COLUMN_VALUES.items()}
        return {"order_id": order_id, **values, "updated_at": self.time()}

    def altered(self, order: dict) -> dict:
        updates = self.order(order["order_id"])
        return order | {
            name: updates[name]
            for name in self.sample(ORDER_COLUMNS, self.randrange(4))
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def lake_orders(self, source: list[dict]) -> list[dict]:
        source_by_id = {order["order_id"]: order for order in source}
        rows = []
        for order_id in self.sample(ORDER_IDS, 34):
            row = source_by_id.get(order_id) or self.order(order_id)
            if self.random() < 0.5:
                row = self.altered(row)
            if self.random() < 0.2:
                shift = timedelta(minutes=self.choice([-330, 330, 840, 855, 7]))
                row = row | {
                    name: row[name] + shift for name in ("created_at", "updated_at")
                }
            day = str(row["created_at"].date())
            day = self.choice(
                [day] * 12 + ["2026-02-03", "2026-03-14", "007", "a=b/c %41", ""]
            )
            rows.append(
                row
                | {"order_date": day, "ingested_at": self.time().replace(tzinfo=UTC)}
            )
        wrong_partition = {
            "order_id": WRONG_PARTITION_ORDER_ID,
            "is_deleted": 0,
            "order_date": "2026-02-03",
        }
        return [*rows, rows[0] | wrong_partition]

    def sync_runs(self) -> list[dict]:
        watermarks = [
            self.choice([format_time(self.time())] * 20 + INVALID_TIMESTAMPS)
            for _ in range(30)
        ]
        tables = [
            self.choice(["orders", "orders", "orders", "Orders", ""])
            for _ in watermarks
        ]
        watermarks += [format_time(WATERMARK), None, INVALID_TIMESTAMPS[2], None]
        tables += ["orders", "orders", "orders", "never_loaded"]
        return [
            {
                "run_id": run_id,
                "source_table": table,
                "run_mode": "incremental",
                "started_at": min(self.time(), datetime(2026, 3, 24)),
                "last_watermark": watermark,
                "rows_last_run": self.or_null(run_id),
                "updated_at": self.or_null(format_time(self.time())),
            }
            for run_id, (table, watermark) in enumerate(zip(tables, watermarks))
        ]

    def order_batches(self, lake_rows: list[dict]) -> list[dict]:
        lake_by_id = {order["order_id"]: order for order in lake_rows}
        rows = []
        for row_id in range(150):
            order_id = self.order_id()
            image = self.altered(
                self.altered(lake_by_id.get(order_id) or self.order(order_id))
            )
            rows.append(
                image | {"row_id": row_id, "batch_no": self.choice([-1, 0, 2, 9, 10])}
            )
        rows.append(
            lake_by_id[WRONG_PARTITION_ORDER_ID] | {"row_id": len(rows), "batch_no": 10}
        )
        return self.with_copies(rows)

    def order_history(self) -> list[dict]:
        rows, latest_by_id = [], {}
        for change_id in range(420):
            order_id = self.order_id()
            committed_at = self.time()
            latest_by_id[order_id] = self.altered(
                latest_by_id.get(order_id) or self.order(order_id)
            )
            change = {
                "change_id": change_id,
                "op": self.choice("IIUUUUUD"),
                "updated_at": committed_at
                + self.choice([*TIME_OFFSETS[:-1], timedelta(minutes=-45)]),
                "committed_at": committed_at,
                "txn_id": self.randrange(45) if self.random() < 0.15 else None,
                "actor": self.or_null(self.choice(["web", "Web", ""])),
            }
            rows.append(latest_by_id[order_id] | change)
        return self.with_copies(rows)

    def image(self, order: dict) -> dict:
        image = {name: order[name] for name in ORDER_COLUMNS[1:]} | {
            "amount": str(order["amount"])
        }
        image |= {
            name: format_time(order[name]) for name in ("created_at", "updated_at")
        }
        if self.random() < 0.3:
            edge_cases = [
                None,
                "5",
                5,
                2**31,
                2**63,
                1.5,
                True,
                [],
                {"a": 1},
                "1.5",
                "1.234",
                "1e2",
            ]
            name = self.choice([*image, "City", "new field", "a.b"])
            image[name] = self.choice(edge_cases + INVALID_TIMESTAMPS[:4])
        if self.random() < 0.05:
            del image[self.choice(list(image))]
        return dict(self.sample(list(image.items()), len(image)))

    def order_feed(self) -> list[dict]:
        messages, latest_by_id = [], {}
        for change_id in range(200):
            order_id = self.order_id()
            before = latest_by_id.get(order_id) or self.order(order_id)
            latest_by_id[order_id] = self.altered(before)
            op = self.choice([*"ccuuuuuuuuuuddU", None, 1, ["c"]])
            after = (
                None
                if op == "d"
                else self.choice([self.image(latest_by_id[order_id])] * 20 + [3, []])
            )
            envelope = {"op": op, "before": self.image(before), "after": after}
            encoded = json.dumps(envelope, ensure_ascii=self.random() < 0.5)
            malformed = [
                None,
                "",
                " ",
                encoded[:-1],
                encoded + "}",
                f"{encoded},1",
                f"[{encoded}]",
                "null",
            ]
            for _ in range(self.choice([1, 1, 2, 3])):
                payload = self.choice(
                    [encoded] * 30 + [f" \n{encoded}\t"] * 2 + malformed
                )
                messages.append(
                    {"change_id": change_id, "order_id": order_id, "payload": payload}
                )
        self.shuffle(messages)
        return [
            m | {"message_id": n, "received_at": self.time()}
            for n, m in enumerate(messages)
        ]

    def order_export(self) -> list[dict]:
        edge_cases = [
            None,
            "",
            "  ",
            " 12 ",
            "007",
            "+7",
            "1e3",
            "٧",
            "9" * 19,
            "x" * 41,
            "TRUE",
        ]
        edge_cases += [
            "1,50",
            "1.005",
            "-1.005",
            ".5",
            "9999999999.995",
            "2026-03-08 02:30:00.5 ",
        ]
        lines = []
        for line_id in range(240):
            line = {
                name: str(value) for name, value in self.order(self.order_id()).items()
            }
            if self.random() < 0.7:
                line[self.choice(ORDER_COLUMNS)] = self.choice(
                    edge_cases + INVALID_TIMESTAMPS
                )
            lines.append(line | {"line_id": line_id})
        return lines

    def parcel_changes(self) -> list[dict]:
        rows = [
            {
                "revision_id": revision_id,
                "order_id": self.order_id(),
                "parcel_no": self.randrange(2),
                "stage": self.or_null(
                    self.choice(["booked", "booked", "Booked", "loaded"])
                ),
                "carrier": self.or_null("post"),
                "weight_kg": self.or_null(
                    self.choice([1.5, float("nan"), float("inf")])
                ),
                "box": self.or_null(
                    {"length_cm": 1, "width_cm": None, "height_cm": revision_id}
                ),
                "handling": self.or_null(self.choice([[], ["up", None, "dry"]])),
                "remark": self.or_null("long " * self.choice([0, 1, 7000])),
                "voided": self.or_null(self.random() < 0.2),
                "booked_at": self.or_null(self.choice(CREATED_TIMESTAMPS)),
                "revised_at": self.or_null(
                    self.time() + timedelta(days=self.choice([0, 0, 1, 4]))
                ),
            }
            for revision_id in range(200)
        ]
        return self.with_copies(rows) + rows[:1] * 200

    def lake_files(self) -> list[dict]:
        sizes = [
            0,
            5,
            *(
                limit_mib * 2**20 + delta
                for limit_mib in (100, 128)
                for delta in (-1, 0, 1)
            ),
        ]
        return [
            {
                "file_path": f"part-{index}"
                + self.choice([".parquet"] * 5 + [".parquet.crc"]),
                "lake_table": self.choice(["a", "A", "b", "c"]),
                "folder_day": self.or_null(str(self.time().date())),
                "size_bytes": self.choice(sizes),
                "modified_at": self.time(),
            }
            for index in range(150)
        ]

    def events(self) -> list[dict]:
        return [
            {
                "event_id": self.randrange(2),
                "ts": self.or_null(
                    datetime(2024, 1, self.choice([14, 15, 15, 16, 17]))
                ),
                "user_id": self.or_null(self.randrange(50)),
                "event_type": self.or_null(self.choice(["error", "Error", "view"])),
                "value": self.or_null(self.choice([1.0, float("nan"), float("inf")])),
                "props": self.or_null(self.choice(COLUMN_VALUES["city"])),
            }
            for _ in range(200)
        ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    generator = _TableGenerator(seed)
    source_rows = [
        generator.order(order_id) for order_id in generator.sample(ORDER_IDS, 38)
    ]
    lake_rows = generator.lake_orders(source_rows)
    return {
        "source_orders": source_rows,
        "lake_orders": lake_rows,
        "sync_runs": generator.sync_runs(),
        "order_batches": generator.order_batches(lake_rows),
        "order_history": generator.order_history(),
        "order_feed": generator.order_feed(),
        "order_export": generator.order_export(),
        "parcel_changes": generator.parcel_changes(),
        "lake_files": generator.lake_files(),
        "events": generator.events(),
    }


def write(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write one Parquet file per table and return the folder. Requires an active Spark session."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
