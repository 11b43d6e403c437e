"""Generate a small synthetic test dataset with far more data quality issues than real data.

Low-cardinality values produce duplicate keys and ties. Customer, order, product and line IDs are skewed, each
with a hot key covering a third of the rows. Every column has nulls, and some text is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from typing import Any

from starhaul.schema import (
    EXTRACT_HEADERS,
    STAGING_COLUMNS,
    STAGING_TYPES,
    TABLE_SCHEMAS,
)
from tests.builders import make_extract_rows, csv_line

LABELS = (
    ["North"] * 8
    + ["South"] * 5
    + ["north", "North ", "", " ", "Zoé", "Zoé", 'a,"b"', "\\", "#", "𝒳"]
)
BAD_DATES = [
    "",
    "2/30/2023 1:00",
    "3/7/23 9:05",
    "3/7/2023",
    " 3/7/2023 9:05",
    "3/7/2023 9:05:00",
    "3/7/2023 24:00",
    "3/7/2023 9:5",
    "2023-03-07 09:05",
]
# Timestamps in New York's DST gap and overlap, at year boundaries, and on a leap day.
EDGE_DATES = [
    "3/12/2023 2:30",
    "11/5/2023 1:30",
    "01/01/2024 00:00",
    "12/31/2023 23:59",
    "2/29/2024 12:00",
]
BAD_NUMBERS = [
    "n/a",
    "$9.95",
    " 7",
    "7 ",
    "1.5",
    "1e3",
    "+07",
    "-0",
    ".5",
    "5.",
    "NaN",
    "1d",
    "99999999999",
]


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def day(self) -> date:
        start_date = self.random.choice(
            [date(2022, 12, 10), date(2023, 12, 1), date(2024, 6, 10)]
        )
        return start_date + timedelta(days=self.random.randrange(70))

    def value(self, name: str, data_type: str) -> Any:
        choice = self.random.choice
        if self.chance(0.07):
            return None
        if data_type == "date":
            return self.day()
        if name.endswith("_date"):
            day = self.day()
            timestamp_text = f"{day.month}/{day.day}/{day.year} {choice([0, 9, 23])}:{choice(['00', '59'])}"
            return (
                choice(BAD_DATES + EDGE_DATES) if self.chance(0.15) else timestamp_text
            )
        if name in ("customer_email", "customer_street"):
            return choice(["", " ", "Ä{}", "ä{}", " A{}", "a{} "]).format(
                self.random.randrange(4000)
            )
        if name == "late_delivery_risk":
            return choice([0, 1, 1, 1, 1, 2])
        if data_type == "bigint":
            upper_bound = {
                "order_item_id": 400,
                "order_id": 150,
                "customer_id": 60,
                "product_id": 9,
            }.get(name, 5)
            return 1 if self.chance(1 / 3) else self.random.randrange(-1, upper_bound)
        if data_type == "int":
            return self.random.randrange(-1, 5)
        if data_type == "double":
            return choice([0.0, -0.01, 0.1, 0.2, 5.0, -5.0, 5.01, 19.99, 1234.56])
        return choice(LABELS)

    def row(self, table_name: str) -> dict[str, Any]:
        return {
            name: self.value(name, data_type)
            for name, data_type in map(str.split, TABLE_SCHEMAS[table_name].split(","))
        }

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def rows(self, table_name: str, count: int) -> list[dict[str, Any]]:
        return self.with_repeats([self.row(table_name) for _ in range(count)])

    def members(self, table_name: str, count: int) -> list[dict[str, Any]]:
        key_column = TABLE_SCHEMAS[table_name].split()[0]
        key_values = [None, None, 1, *range(count)]
        return self.with_repeats(
            [self.row(table_name) | {key_column: value} for value in key_values]
        )

    def change(self, change_id: int) -> dict[str, Any]:
        # The CDC feed spans New York's spring DST transition.
        minutes = 15 * self.random.randrange(24) + 1440 * self.random.randrange(9)
        changed_at = datetime(2025, 3, 5, 23) + timedelta(
            minutes=minutes, seconds=self.random.choice([0, 0, 1])
        )
        sparse_id = self.random.choice([1, 2**24, -(2**40)]) * self.random.randrange(40)
        return self.row("line_changes") | {
            "change_id": change_id,
            "op": self.random.choice("IIIUUD"),
            "order_item_id": 1 if self.chance(1 / 3) else sparse_id,
            "delivery_status": self.random.choice([None, None, None, "Late"]),
            "changed_at": changed_at,
            "arrived_at": changed_at
            + timedelta(hours=self.random.choice([0, 1, 24, 25, 200])),
        }

    def arrival(self, arrival_id: int) -> dict[str, Any]:
        arrived_at = datetime(2025, 3, 9, 2, 30) + timedelta(
            days=self.random.randrange(6)
        )
        return self.row("member_arrivals") | {
            "arrival_id": arrival_id,
            "arrived_at": arrived_at,
        }

    def offer(self, rate_id: int) -> dict[str, Any]:
        lane = {
            name: self.random.choice(LABELS)
            for name in ("order_country", "shipping_mode")
        }
        return {
            "rate_id": rate_id,
            "base_charge": 5.0,
            "unit_charge": rate_id / 10,
            "late_cost": 20.0,
            **lane,
        }

    def fields(self) -> list[Any]:
        fields = [
            self.value(name, data_type) for name, data_type in STAGING_TYPES.items()
        ]
        if self.chance(0.4):
            corrupt_column = self.random.choice(
                ["sales", "order_id", "customer_zipcode", "order_item_quantity"]
            )
            fields[STAGING_COLUMNS.index(corrupt_column)] = self.random.choice(
                BAD_NUMBERS
            )
        return fields

    def line(self) -> str:
        fields = self.fields()
        malformed_lines = [
            csv_line(fields[:9]),
            csv_line(fields[:-1]),
            csv_line([*fields, ""]),
            "",
            "  ",
            " \t",
            '""',
            ",",
        ]
        return (
            self.random.choice(malformed_lines)
            if self.chance(0.15)
            else csv_line(fields)
        )


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    days = sorted({generator.day() for _ in range(400)})
    lines_by_file = {
        name: generator.with_repeats([generator.line() for _ in range(60)])
        for name in ("a.csv", "dé pot/1+1=%" * 20)
    }
    csv_bytes = "\n".join(
        map(csv_line, [EXTRACT_HEADERS, generator.fields(), generator.fields()])
    ).encode()
    return {
        "staged_lines": generator.rows("staged_lines", 600),
        "line_changes": generator.with_repeats(
            [generator.change(change_id) for change_id in range(400)]
        ),
        "extract_lines": make_extract_rows(lines_by_file | {"only_header.csv": []}),
        "extract_files": [
            {
                "file_id": 1,
                "file_name": "a.csv",
                "charset": "UTF-8",
                "content": csv_bytes,
            }
        ],
        "stored_facts": generator.rows("stored_facts", 800),
        "stored_customers": generator.members("stored_customers", 50),
        "stored_products": generator.members("stored_products", 7),
        "stored_categories": generator.members("stored_categories", 4),
        "stored_shipping": generator.members("stored_shipping", 4),
        "stored_regions": generator.members("stored_regions", 7),
        "stored_dates": generator.with_repeats([_calendar_row(day) for day in days]),
        "member_arrivals": generator.with_repeats(
            [generator.arrival(arrival_id) for arrival_id in range(40)]
        ),
        "customer_accounts": generator.rows("customer_accounts", 100),
        "freight_rates": [generator.offer(rate_id) for rate_id in range(12)],
    }


def _calendar_row(day: date) -> dict[str, Any]:
    return {
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "day": day.day,
    }
