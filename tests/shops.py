"""Input tables for the tests. All names, logins, passwords and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.plans.model import ROLE_NAMES, SHEETS
from tablewright.sources.sheets import Sheet

ADMIN, MANAGER, CLIENT = ROLE_NAMES.values()
PASSWORD = "made-up-secret"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TABLES = (
    {sheet.table: sheet.staged_types for sheet in SHEETS}
    | {sheet.feed: sheet.feed_types for sheet in SHEETS if sheet.feed}
    | {"export_lines": {"line_id": "bigint", "file_name": "string", "line": "string"}}
    | {"part": {"p_partkey": "bigint", "p_brand": "string", "p_type": "string"}}
)


def write_shop(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in _TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_product(
    article, price="10", category="Kites", maker="Acme", discount="0"
) -> tuple:
    return (
        article,
        f"Toy {article}",
        "piece",
        price,
        "Depot",
        maker,
        category,
        discount,
        "5",
        None,
        None,
    )


def make_order(
    order_no, items, client="Ann Lee", status="New", placed="1.2.2024", point="1"
) -> tuple:
    return order_no, items, placed, "05.02.2024", point, client, "100", status


SMALL_SHOP = {
    "stg_points": [
        (9, "000002", " Southam", " Low St", " 2"),
        (4, "000001", " Northam", " High St", " 1"),
    ],
    "stg_users": [
        (1, ADMIN, "Ann Lee", "boss@shop.test", PASSWORD),
        (2, f" {CLIENT.upper()} ", " Ann Lee ", "ann@shop.test", PASSWORD),
        (3, "Guest", "Gus Poe", "gus@shop.test", PASSWORD),
        (5, CLIENT, "Bo Kim", "bo@shop.test", PASSWORD),
        (8, CLIENT, "BO KIM", "kim@shop.test", PASSWORD),
    ],
    "stg_products": [
        (1, *make_product("A", price="1 414")),
        (2, *make_product("B", category=" kites")),
        (3, *make_product("B", price="12.505", category="Balls")),
        (4, *make_product("C", price="ten")),
        (5, *make_product("D", category=None)),
    ],
    "stg_orders": [
        (1, *make_order("1", "A, 2, B, 3")),
        (2, *make_order("2", "a, 1, C, 1", client="bo kim")),
        (3, *make_order("3", "B, 4", client="Cy Ito", point="2")),
        (4, *make_order("4", "A, 5", status=None)),
        (5, *make_order("001", "B, 6", placed="2.2.2024")),
        (6, *make_order("70000", "A, 7", client=None)),
    ],
    "user_feed": [
        (10, timestamp_at_hour(1), CLIENT, "Cy Ito", "cy@shop.test", PASSWORD),
        (10, timestamp_at_hour(1), CLIENT, "Cy Ito", "cy@shop.test", PASSWORD),
        (20, timestamp_at_hour(2), None, "No Role", "none@shop.test", PASSWORD),
        (30, timestamp_at_hour(3), MANAGER, "Di Orr", "di@shop.test", PASSWORD),
    ],
    "product_feed": [
        (10, timestamp_at_hour(5), *make_product("a", price="20", maker="Zenith")),
        (20, timestamp_at_hour(1), *make_product("A", price="15", maker="Borealis")),
        (30, timestamp_at_hour(6), *make_product("E", category="Drums")),
        (40, timestamp_at_hour(7), *make_product("B", price="1,5")),
        (50, timestamp_at_hour(8), *make_product(None)),
    ],
    "order_feed": [
        (10, timestamp_at_hour(4), *make_order("1", "", status="Done")),
        (20, timestamp_at_hour(2), *make_order("1", "A, 9")),
        (30, timestamp_at_hour(7), *make_order("5", "E, 1, A, 2", client="Cy Ito")),
        (30, timestamp_at_hour(7), *make_order("5", "E, 1, A, 2", client="Cy Ito")),
        (40, timestamp_at_hour(9), *make_order("3", "A, 1", placed="30.02.2024")),
    ],
}

_DIRTY_TEXT = [
    None,
    None,
    "",
    "  ",
    "\t",
    "\xa0 x",
    "a;b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
]
_DIRTY_TEXT += [
    "end\r",
    "#hash",
    "nul\0",
    "🧸 bear",
    "e\u0301",
    "zero\u200bwidth",
    "\U000e0001",
    "null",
    "long " * 40,
]
_DIRTY_NUMBERS = [
    None,
    "",
    " ",
    " 7 ",
    "007",
    "+7",
    "-7",
    "-0",
    "7.5",
    "1e2",
    "\t7",
    "7\n",
    "٧",
    "1 200",
    "15%",
]
_DIRTY_NUMBERS += [
    "0" * 30 + "5",
    "2147483647",
    "2147483648",
    "-2147483648",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
_DIRTY_PRICES = _DIRTY_NUMBERS + [
    "2\xa0350",
    "2\u202f350.5",
    "7.125",
    "-7.125",
    "1,5",
    ".5",
    "5.",
    "- 5",
    "9" * 16 + ".99",
]
_DIRTY_PRICES += ["9" * 16 + ".995", "0.004", "0.01"]
_DIRTY_DATES = [
    None,
    None,
    "",
    " 4.1.2023 ",
    "29.02.2024",
    "29.02.2023",
    "1.13.2023",
    "2023-01-04",
    "04.01.23",
]
_DIRTY_DATES += [
    "1.1.0000",
    "1.1.0001",
    "10.10.1582",
    "31.12.9999",
    "004.01.2023",
    "4.1.2023\n",
]
_NAMES = ["Ада Волк"] * 8 + [
    "Ада Волкк",
    "Ада Вол",
    "Ада Толк",
    "Аад Волк",
    "Ян Рысь",
    "Ия Лось",
    "Ия Лос",
    "Лев Кит",
]
_ARTICLES = (
    ["AAA111"] * 8
    + [f"ART{number:03d}" for number in range(14)]
    + ["123456", "X" * 100]
)
_COMPANY_NAMES = [
    "Ромашка",
    "Ромашк",
    "Ромашки",
    "Ромашкин",
    "Рoмашка",
    "Лютик",
    "Лютк",
    "Acme",
    "Acmes",
    "Acmex",
]


class _DirtyDataGenerator(random.Random):
    def text(
        self,
        base_values: Sequence[str],
        dirty_values: Sequence[str | None] = _DIRTY_TEXT,
        dirty_rate: float = 0.15,
    ) -> str | None:
        if self.random() < dirty_rate:
            return self.choice(dirty_values)
        value = self.choice(base_values)
        return self.choice([value] * 5 + [value.upper(), value.lower(), f" {value}  "])

    def number(self, base_values: Sequence[int]) -> str | None:
        return self.text([str(value) for value in base_values], _DIRTY_NUMBERS, 0.08)

    def date(self) -> str | None:
        return self.text(
            [f"{day}.0{month}.2024" for day in range(1, 9) for month in (1, 2)],
            _DIRTY_DATES,
            0.1,
        )

    def items(self) -> str | None:
        tokens = []
        for _ in range(self.choice([0, 1, 1, 2, 2, 3, 3, 12])):
            tokens += [
                self.text([*_ARTICLES, "X" * 103, "A&<B"]),
                self.number(range(1, 6)),
            ]
        return self.choice(
            [", ".join(token for token in tokens if token is not None)] * 15
            + [None, ",", "ART001,"]
        )

    def record(self, sheet: Sheet) -> tuple:
        generators = {
            "postal_code": lambda: self.text(["001122", "334455"]),
            "city": lambda: self.text(
                ["г. Ерёма", "г.\xa0Ерёма", "г. \tЕрёма", "Ерёма"]
            ),
            "role_name": lambda: self.text([CLIENT] * 5 + [ADMIN, MANAGER, "Гость"]),
            "full_name": lambda: self.text(
                _NAMES[6:9] + _NAMES[12:14] + [f"Имя {number}" for number in range(12)]
            ),
            "login": lambda: self.text(
                [f"user{number}@shop.test" for number in range(70)]
            ),
            "password": lambda: PASSWORD,
            "article": lambda: self.text(_ARTICLES),
            "price": lambda: self.text(
                ["100", "150", "99.90", "2 350", "5"], _DIRTY_PRICES
            ),
            "supplier": lambda: self.text(_COMPANY_NAMES),
            "manufacturer": lambda: self.text(_COMPANY_NAMES),
            "category": lambda: self.text(["Куклы", "Кукла", "Мячи"]),
            "discount": lambda: self.number([0, 0, 15, 120]),
            "stock": lambda: self.number([0, 3, 500, -2]),
            "order_no": lambda: self.number([20] * 40 + list(range(80)) + [70_000, -3]),
            "items": self.items,
            "order_date": self.date,
            "delivery_date": self.date,
            "pickup_point": lambda: self.number([1] * 12 + list(range(30))),
            "client_name": lambda: self.text(_NAMES + ["Имя 3", "Имя 33", "Имя"]),
            "receive_code": lambda: self.number(range(100, 140)),
            "status": lambda: self.text(["Оформлен", "Собирается", "Выдан"]),
        }
        return tuple(
            generators.get(column, lambda: self.text(["один", "два"]))()
            for column in sheet.columns
        )

    def staged(self, sheet: Sheet, count: int) -> list[tuple]:
        row_numbers = self.sample([*range(-3, 2 * count), 2**40, 2**62], count)
        return [(row_number, *self.record(sheet)) for row_number in row_numbers]

    def feed(self, sheet: Sheet, count: int) -> list[tuple]:
        timestamps = [
            timestamp_at_hour(step * 12) + timedelta(microseconds=offset)
            for step in range(10)
            for offset in (0, 0, 1)
        ]
        rows = [
            (number * 7, self.choice(timestamps), *self.record(sheet))
            for number in range(count)
        ]
        rows += self.choices(rows, k=count // 5)
        return self.sample(rows, len(rows))

    def file(self, sheet: Sheet, separator: str, headers: Sequence[str]) -> list[str]:
        def format_line(fields: Sequence[str | None]) -> str:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")

        lines = [self.choice(["\ufeff", ""]) + format_line(headers)]
        for _ in range(25):
            record = dict(zip(sheet.headers.values(), self.record(sheet)))
            fields = [record.get(header.strip()) for header in headers]
            dirty_lines = [
                "",
                "  ",
                separator * (len(fields) - 1),
                format_line(fields[1:]),
                format_line([*fields, "x"]),
                lines[0],
            ]
            lines.append(self.choice([format_line(fields)] * 25 + dirty_lines))
        return [line + self.choice(["\r", "\r", ""]) for line in lines]

    def archive(self) -> list[tuple]:
        files = {"notes_1.csv": ["a;b", "1;2", "3"], "orders_blank.csv": [""]}
        for sheet in SHEETS:
            headers = list(sheet.headers.values())
            reordered_headers = ["Note", *(f" {name}" for name in reversed(headers))]
            files |= {
                f"{sheet.name}_2.csv": self.file(sheet, ";", headers),
                f"{sheet.name}_10 (100%+).csv": self.file(
                    sheet, ",", reordered_headers
                ),
                f"{sheet.name}_lacking.csv": self.file(sheet, ";", headers[1:]),
                f"{sheet.name}_twice.csv": self.file(sheet, ";", headers + headers[:1]),
                f"{sheet.name}_bare.csv": self.file(sheet, ";", headers)[:1],
            }
        lines = [(name, line) for name, content in files.items() for line in content]
        rows = [(3 * number, name, line) for number, (name, line) in enumerate(lines)]
        return self.sample(rows, len(rows))


def generate_dirty_shop(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a few hundred rows in which any field may be dirty and one hot key covers a third of the rows."""
    generator = _DirtyDataGenerator(seed)
    tables = {
        sheet.table: generator.staged(sheet, count)
        for sheet, count in zip(SHEETS, (25, 50, 90, 260))
    }
    tables |= {
        sheet.feed: generator.feed(sheet, count)
        for sheet, count in zip(SHEETS[1:], (40, 120, 160))
    }
    tables["user_feed"].append(
        (999, timestamp_at_hour(5), CLIENT, "Лев Кит", "late@shop.test", PASSWORD)
    )
    tables["product_feed"].append(
        (999, timestamp_at_hour(60), *make_product("A&<B", maker="Новая"))
    )
    tables["part"] = [
        (part_key, generator.text(_COMPANY_NAMES), generator.text(["Big", "Small"]))
        for part_key in range(60)
    ]
    return tables | {"export_lines": generator.archive()}
