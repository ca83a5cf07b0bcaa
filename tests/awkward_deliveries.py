"""Generators for small source tables dominated by edge cases.

All data, including the contact details and the malformed JSON, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierline.functions.columns import as_schema
from tierline.sources.deliveries import SCHEMAS

BATCH_NUMBERS = (1, 2, 5, 6, 11)
NEW_YEAR_EPOCH = 1_704_067_200
SECONDS_PER_DAY = 86_400

EPOCHS = [
    NEW_YEAR_EPOCH + offset
    for offset in (
        -40 * SECONDS_PER_DAY,
        -SECONDS_PER_DAY,
        -1,
        0,
        1800,
        3600,
        5401,
        SECONDS_PER_DAY,
        31 * SECONDS_PER_DAY,
        335 * SECONDS_PER_DAY,
    )
]
EDGE_CASE_EPOCHS = [
    0,
    -1,
    NEW_YEAR_EPOCH * 1000,
    9_000_000_000_000,
    9_223_372_036_855,
    2**63 - 1,
    -(2**63),
    -99_999_999_999,
]
EDGE_CASE_FRACTIONAL_EPOCHS = [-1.5, -0.5, 1e300, math.nan, math.inf, -math.inf]
STAY_DATES = [
    "2024-01-30",
    "2024-1-31",
    " 2024-02-01 ",
    "2024-02-29T15:00:00Z",
    "2024-03-01 11:00",
    "2024-04",
    "2024",
]
BAD_DATES = [
    "",
    "tbd",
    "2023-02-29",
    "17/08/2024",
    "12024-01-01",
    "2024-01T",
    "\t2024-01-05",
    "2024-01-05\n",
    "2024-",
]
TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi"',
    "back\\slash\\",
    "a,b",
    "one\r\ntwo\rthree\n",
    "é",
    "é",
    "😀",
    "\\N",
    "007",
]
AMOUNTS = [0.0, -20.5, 0.125, 100.0, 100.0, 250.75, 1.005, 2.675]
STATUSES = [
    "pending",
    "confirmed",
    "completed",
    "cancelled",
    " Cancelled ",
    "",
    "deleted",
]
REVIEW_TIMES = [
    *(
        "2024-01-31T23:30:00.000Z",
        "2024-01-31T23:30:00.000-08:00",
        "2024-02-01T01:00:00+05:30",
        "2024-02-01",
    ),
    *(" 2024-02-29T23:59:59 ", "2024-02-30T00:00:00Z", "", "unknown", "2024"),
]
JSON_FIELDS = {
    "booking_id": ["1", "2", "3", "null", '"4"', "5.0", "9223372036854775808", "[1]"],
    "user_id": ["7", "8", "-9223372036854775808", '"U-7"', "true"],
    "property_id": ["1", "2", "null", '{"booking_id": 99}'],
    "guests_count": ["2", "2.5", '"two"', '""'],
    "total_amount": [
        "10",
        "99.5",
        "1e2",
        '"12.5"',
        '"NaN"',
        "null",
        "123456789012345678901234567890",
    ],
    "created_at": [
        str(NEW_YEAR_EPOCH),
        str(NEW_YEAR_EPOCH - 1),
        f"{NEW_YEAR_EPOCH}000",
        f"{NEW_YEAR_EPOCH}.5",
        "9223372036854775807",
    ],
    "check_in": ['"2024-01-30"', '"bad"', "20240130", "null"],
    "status": [
        '"confirmed"',
        '"caf\\u00e9 \\"x\\""',
        "true",
        "1.5",
        "[1,2]",
        '{"a":1}',
    ],
}
EVOLVED_JSON_FIELDS = {
    "promo_code": (1, ["null"]),
    "empty": (1, ["{}", "[]"]),
    "settings": (1, ["{}"]),
    "Status": (2, ['"other"', "3"]),
    "Booking_id": (6, ["77"]),
    "file_path": (2, ['"mine"']),
    "odd name.`x`": (2, ["1", "2.5"]),
    "scores": (2, ["[1, 2]", "[]"]),
    "affiliate_id": (5, ["700", "null", '"x"']),
    "confirmed_at": (5, [f"{NEW_YEAR_EPOCH}.75", "-1.5", "1e300", '"soon"']),
    "is_refundable": (6, ["true", "false"]),
    "extras": (6, ["[]", '["cot", null]', '[1, {"a": 2}]', '"cot"']),
    "device": (
        6,
        [
            "{}",
            '{"kind": "phone", "build": 4}',
            '{"kind": 7, "build": "4"}',
            '{"Kind": "x"}',
            "5",
            "null",
        ],
    ),
}
LAST_BATCH_JSON_VALUES = {
    "device": ['{"locale": "de", "build": 1.5}', '{"locale": false}'],
    "scores": ['["x", {"y": [1]}, 3]', "4"],
    "settings": ['{"dark": true}'],
    "is_refundable": ['"true"', "1"],
    "promo_code": ['"007"', "15"],
}
MALFORMED_LINES = [
    *(
        "",
        "   ",
        "\t",
        "42",
        "null",
        '"text"',
        "not json",
        "{}",
        " { } ",
        '[{"booking_id": 1}]',
        '{"booking_id": 1',
    ),
    *(
        '{"booking_id": 1} x',
        '{"booking_id": 1}{"booking_id": 2}',
        '{"booking_id": 1},"user_id": 2',
    ),
    "{'booking_id': 1}",
    f'{{"created_at": {NEW_YEAR_EPOCH}, "total_amount": 5, "status": oops}}',
]


def write_source_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(as_schema(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _TableGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def key(self, num_keys: int):
        """Return a skewed key: about a third of the values are one hot key, and some are null or unmatched."""
        return 1 if self.random() < 0.33 else self.maybe(range(1, num_keys + 3))

    def epoch(self):
        return self.maybe(EPOCHS * 4 + EDGE_CASE_EPOCHS)

    def fractional_epoch(self):
        return self.maybe(
            [seconds + fraction for seconds in EPOCHS for fraction in (0.0, 0.0, 0.5)]
            + EDGE_CASE_FRACTIONAL_EPOCHS
        )

    def delivery(self, batch_no: int | None = None) -> dict:
        batch_no = self.choice(BATCH_NUMBERS) if batch_no is None else batch_no
        base_time = datetime(2024, 7, 25, tzinfo=timezone.utc)
        return {
            "batch_no": batch_no,
            "landed_at": base_time
            + timedelta(days=14 * batch_no + self.choice((-1, 0, 0, 6))),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 4), k=len(rows) + len(rows) // 4
        )

    def booking(self) -> dict:
        batch_metadata = self.delivery()
        dates = STAY_DATES * 3 + (
            BAD_DATES if batch_metadata["batch_no"] in (2, 6) else []
        )
        return batch_metadata | {
            "booking_id": self.key(90),
            "user_id": self.key(40),
            "property_id": self.key(12),
            "check_in": self.maybe(dates),
            "check_out": self.maybe(dates),
            "guests_count": self.maybe([0, 1, 2, 2**53 + 1, 2**53]),
            "total_amount": self.maybe(AMOUNTS),
            "status": self.maybe(STATUSES),
            "channel": self.maybe(["web", "Web", "app", ""]),
            "promo_code": self.maybe(TEXTS) if batch_metadata["batch_no"] > 2 else None,
            "special_requests": self.maybe(TEXTS),
            "created_at": self.epoch(),
            "updated_at": self.fractional_epoch(),
        }

    def bookings(self) -> list[dict]:
        rows = [self.booking() for _ in range(300)]
        tied_rows = [
            row | {"special_requests": self.maybe(TEXTS), "created_at": self.epoch()}
            for row in rows[:40]
        ]
        return self.with_copies(
            rows + tied_rows + [row | self.delivery(6) for row in rows[40:70]]
        )

    def booking_updates(self) -> list[dict]:
        changes = [
            {"update_id": n**3 - 50, "is_deleted": self.maybe([True, False, False])}
            for n in range(300)
        ]
        return self.with_copies([self.booking() | change for change in changes])

    def payments(self) -> list[dict]:
        rows = []
        for payment_id in range(150):
            row = {
                "payment_id": payment_id,
                "booking_id": self.key(90),
                "amount": self.maybe(AMOUNTS),
            }
            for batch_no in self.sample(BATCH_NUMBERS, self.randint(1, 3)):
                if "status" not in row or self.random() < 0.7:
                    row["payment_method"] = self.maybe(["card", "CARD", ""])
                    row["status"] = self.maybe(
                        ["completed", "completed", "completed", "Completed", "failed"]
                    )
                    row["payment_time"] = self.fractional_epoch()
                rows.append(row | self.delivery(batch_no))
        return self.with_copies(rows)

    def reviews(self) -> list[dict]:
        rows = [
            self.booking()
            | self.delivery(batch_no)
            | {
                "review_id": review_id,
                "rating": self.maybe([0.0, 1.0, 3.5, 5.0, 10.0]),
                "review_text": self.maybe(TEXTS),
                "is_deleted": self.maybe([True, False, False, False]),
                "created_at": self.maybe(REVIEW_TIMES),
            }
            for review_id in range(80)
            for batch_no in self.sample(BATCH_NUMBERS, self.randint(1, 3))
        ]
        return self.with_copies(rows)

    def users(self) -> list[dict]:
        rows = [
            {
                "user_id": user_id,
                "email": self.maybe(
                    [
                        f" Guest{self.randrange(25)}@example.com",
                        " ",
                        "123",
                        "guest1@example.com",
                    ]
                ),
                "phone": self.maybe(
                    [
                        f"+1 555-01{self.randrange(40):02d}",
                        f"155501{user_id:02d}",
                        "none",
                        "1 2 3",
                    ]
                ),
                "country": self.maybe(TEXTS),
                "referred_by": self.maybe(
                    [user_id - 1] * 6 + [user_id, user_id + 2, 99]
                ),
                "created_at": self.maybe([-(2**31), 2**31 - 1, NEW_YEAR_EPOCH]),
                "closed_at": self.choice([None, None, NEW_YEAR_EPOCH, 2**63 - 1]),
            }
            for user_id in range(1, 41)
        ]
        return self.with_copies(rows)

    def hosts(self) -> list[dict]:
        joined_at = datetime(2022, 3, 13, 6, 30, 0, 123456, tzinfo=timezone.utc)
        return [
            {
                "host_id": n,
                "host_name": self.maybe(TEXTS),
                "is_verified": self.maybe([True, False]),
            }
            | {"joined_at": joined_at}
            for n in range(1, 8)
        ]

    def rental_properties(self) -> list[dict]:
        return [
            {
                "property_id": property_id,
                "host_id": self.key(7),
                "destination_id": self.key(14),
                "description": self.maybe(TEXTS),
                "property_type": self.maybe(["room", "villa", ""]),
                "base_price": self.maybe(AMOUNTS),
                "max_guests": self.maybe([0, 2, 2**62]),
                "amenities": self.maybe([[], [None], ["wifi", None, "", "pool"]]),
                "geo": self.maybe(
                    [{}, {"latitude": 1.5}, {"latitude": -3.0, "longitude": 4.25}]
                ),
                "created_at": self.epoch(),
                "batch_no": self.choice((*BATCH_NUMBERS, 12)),
            }
            for property_id in range(1, 13)
        ]

    def destinations(self) -> list[dict]:
        parents = [None, 1, 2, 3, 4, 5, 9, 7, 8, 9, 11, 99, 12, 1]
        return [
            {"destination_id": n, "parent_destination": parent}
            for n, parent in enumerate(parents, start=1)
        ]

    def property_snapshots(self) -> list[dict]:
        return [
            {
                "property_id": property_id,
                "snapshot_date": snapshot_date,
                "host_id": self.maybe([1]),
                "base_price": self.maybe([100.0]),
                "listing_status": self.choice(["active"] * 6 + ["Active"]),
            }
            for snapshot_date in (
                date(2023, 12, 31),
                date(2024, 1, 1),
                date(2024, 1, 2),
                date(2024, 6, 1),
                date(2025, 1, 1),
            )
            for property_id in range(1, 13)
            if self.random() < 0.8
        ]

    def json_line(self, batch_no: int) -> str:
        if self.random() < 0.25:
            return self.choice(MALFORMED_LINES)
        field_values = JSON_FIELDS | {
            name: values
            for name, (first_batch, values) in EVOLVED_JSON_FIELDS.items()
            if first_batch <= batch_no
        }
        if batch_no == BATCH_NUMBERS[-1]:
            field_values = field_values | {
                name: field_values[name] + extra_values
                for name, extra_values in LAST_BATCH_JSON_VALUES.items()
            }
        field_names = [
            name
            for name in field_values
            if self.random() < 0.85 and (name, batch_no) != ("status", 5)
        ]
        field_names += self.choices(field_names, k=self.choice((0, 0, 2)))
        indent = self.choice(("", " "))
        return (
            indent
            + "{"
            + ", ".join(
                f'"{name}": {self.choice(field_values[name])}' for name in field_names
            )
            + "}"
        )

    def landing_lines(self) -> list[dict]:
        files = {
            (batch_no, name): [self.json_line(batch_no) for _ in range(30)]
            for batch_no in BATCH_NUMBERS
            for name in ("chunk-0.json", "odd name+50%=é.json")
        }
        files[6, "again.json"] = files[2, "chunk-0.json"][::-1]
        files[3, "twice.json"], files[3, "other.json"], files[4, "blank.json"] = (
            ["a", "a", "b"],
            ["a", "b", "b"],
            [""],
        )
        return [
            {
                "file_name": f"batch_{batch_no:02d}.json/{name}",
                "line_no": n,
                "line_text": line,
            }
            | self.delivery(batch_no)
            for (batch_no, name), lines in files.items()
            for n, line in enumerate(lines, start=1)
        ]
