"""Generate a small set of tables dominated by edge cases. All data, including invalid values, is synthetic.

Only the schema constraints hold: unique keys and non-null required columns. The data is skewed: a third of the rows
belong to one customer, and a third of the adjustments, reviews and feed lines to one operation. Low-cardinality
columns produce many ties.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path
from random import Random

from feeproof import schemas
from feeproof.schemas import TARIFF_KEY, Table
from tests.rows import make_feed_line, write_table

OPERATION_TYPES = {
    "monthly_plan_fee": "plans",
    "wire": "payments",
    "cash": "payments",
    "": ' cards,"é"',
}
CHANNELS = ["app", "App"]
SEGMENTS = ["retail", "retail "]
BRANCHES = ["b1", "b1", "", "007", "a/b=ü"]

# These characters make ids sort differently in UTF-8 byte, UTF-16 code unit and case-insensitive order.
ID_EDGE_CASE_CHARS = ["a", "Z", "é", "～", "😀", " "]
TEXTS = [
    "plain",
    "",
    " padded ",
    "NA",
    "null",
    'say "hi", \\ twice',
    "two\nlines",
    "return\r\nhere",
    "#1",
    "😀",
]
AMOUNTS = [
    "0",
    "-250.50",
    "12.50",
    "0.01",
    "100",
    "100",
    "100",
    "267.50",
    "10000",
    "99999999999.99",
]
INVALID_DATES = [None, "", "2025-02-30", "0000-01-01", "17.10.2025", "2025-1-5"]
INVALID_DATES += ["\t2025-01-05", "2025-01-05x", "2025-01-05\n"]
INVALID_DATES += [
    " 2025-01-05 ",
    "2025-01-05T25:61",
    "2025-01-05 at\nnoon",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
INVALID_NUMBERS = [None, "", "NaN", "Infinity", "1,204.50", "1 204,50"]
INVALID_NUMBERS += ["-", ".", "1e", "1d", "0x10", "٣", "\t5", "5\n", "1e30"]
INVALID_NUMBERS += ["+4", ".5", "5.", " 7.255 ", "-0.005", "1.25e0", "125E-3", "0"]

CENT = Decimal("0.01")


def write_edge_case_tables(
    output_dir: Path, num_operations: int = 900, seed: int = 1
) -> None:
    """Write all twelve tables to `output_dir`."""
    generator = _EdgeCaseDataGenerator(Random(seed), num_operations)
    tables = {
        schemas.TARIFF_RULES: generator.rules,
        schemas.OPERATIONS: generator.operations,
        schemas.CHARGES: generator.charges(
            generator.operations + generator.new_operations[:20]
        ),
        schemas.CUSTOMERS: generator.customers(),
        schemas.ADJUSTMENTS: generator.adjustments(),
        schemas.INCIDENTS: generator.incidents(),
        schemas.BILLING_RESULTS: generator.billing_results(),
        schemas.BASE_PRICES: generator.base_prices(),
        schemas.PRICE_FACTORS: generator.price_factors(),
        schemas.OPERATION_FEED: generator.feed(
            schemas.OPERATIONS, generator.exported_operations()
        ),
        schemas.CHARGE_FEED: generator.feed(
            schemas.CHARGES, generator.charges(generator.exported_operations())
        ),
        schemas.TARIFF_FEED: generator.feed(
            schemas.TARIFF_RULES, generator.exported_rules()
        ),
    }
    for table, rows in tables.items():
        write_table(output_dir, table, rows)


def _make_row(table: Table, *values: object) -> dict:
    return dict(zip(table.columns, values, strict=True))


def _key(row: dict) -> tuple:
    return tuple(row[column] for column in TARIFF_KEY)


class _EdgeCaseDataGenerator:
    def __init__(self, random: Random, size: int) -> None:
        self.random = random
        self.pick = random.choice
        self.size = size
        self.keys = [
            (OPERATION_TYPES[t], t, c, s)
            for t, c, s in product(OPERATION_TYPES, CHANNELS, SEGMENTS)
        ]
        self.rules = [
            self.rule(self.id("r", index), self.pick(self.keys[:-1]))
            for index in range(110)
        ]
        self.operations = [
            self.operation(self.id("op", index)) for index in range(size)
        ]
        self.new_operations = [
            self.operation(self.id("new", index)) for index in range(size // 3)
        ]

    def id(self, prefix: str, index: int) -> str:
        return f"{prefix}{self.pick(ID_EDGE_CASE_CHARS)}{index}"

    def day(self) -> date:
        start = self.pick(
            [date(2024, 2, 15), date(2024, 12, 20), date(2025, 2, 15), date(2025, 6, 1)]
        )
        return start + timedelta(self.random.randrange(24))

    def operation_id(self) -> str:
        candidates = [
            self.operations[0],
            self.pick(self.operations),
            self.pick(self.operations + self.new_operations),
        ]
        return self.pick(candidates)["operation_id"]

    def price(self) -> list:
        fee_type = self.pick(
            ["rate_min_max"] * 6 + ["fixed", "fixed", "free", "Fixed", "banded"]
        )
        rate = self.pick(["0.01", "0.01", "0.00333333", "0", "-0.002", "0.00000001"])
        fee_bounds = self.pick(["0", "0", "1.50", "-2", "90"]), self.pick(
            ["0", "-1", "2.68", "80"]
        )
        return [
            fee_type,
            *map(Decimal, (rate, self.pick(["0", "0.50", "3"]), *fee_bounds)),
        ]

    def rule(self, rule_id: str, key: tuple) -> dict:
        start = self.pick(
            [date(2024, 1, 1), date(2024, 1, 1), date(2025, 1, 1), self.day()]
        )
        end = self.pick([date(2024, 12, 31), date(2025, 12, 31), start, self.day()])
        version = self.pick(["v2024", "v2025", "campaign"])
        return _make_row(
            schemas.TARIFF_RULES, rule_id, *key, start, end, version, *self.price()
        )

    def operation(self, operation_id: str) -> dict:
        product_type, operation_type, channel, segment = self.pick(
            self.keys + self.keys[4:5] * 8
        )
        customer_id = self.pick(
            ["c0", f"c{self.random.randrange(30)}", f"c{self.random.randrange(60)}"]
        )
        status = self.pick(
            ["posted"] * 12 + ["reversed", "failed", "Posted", "posted ", ""]
        )
        customer_fields = customer_id, segment, self.pick(TEXTS), self.pick(BRANCHES)
        product_fields = product_type, operation_type, channel
        return _make_row(
            schemas.OPERATIONS,
            operation_id,
            *customer_fields,
            self.day(),
            *product_fields,
            Decimal(self.pick(AMOUNTS)),
            status,
        )

    def charges(self, operations: list[dict]) -> list[dict]:
        return [
            self.charge(operation)
            for operation in operations
            if self.random.random() < 0.93
        ]

    def charge(self, operation: dict) -> dict:
        operation_date = operation["operation_date"]
        matching_rules = (rule for rule in self.rules if _key(rule) == _key(operation))
        effective_rules = [
            rule
            for rule in matching_rules
            if rule["effective_from"] <= operation_date <= rule["effective_to"]
        ]
        if effective_rules and self.random.random() < 0.85:
            rule = min(
                effective_rules,
                key=lambda r: (
                    operation_date - r["effective_from"],
                    r["tariff_rule_id"],
                ),
            )
        else:
            rule = self.pick(
                [
                    r
                    for r in self.rules
                    if r["operation_type"] == operation["operation_type"]
                ]
            )
        fee = max(
            operation["amount"] * rule["rate"] + rule["fixed_fee"], rule["min_fee"]
        )
        fee = min(fee, rule["max_fee"]) if rule["max_fee"] > 0 else fee
        fee = {"rate_min_max": fee, "fixed": rule["fixed_fee"]}.get(
            rule["fee_type"], Decimal(0)
        )
        fee = self.pick(
            [fee] * 14
            + [fee * 0, fee * 2, fee / 2, fee + CENT, fee - 2 * CENT, fee + 5, -fee]
        )
        fee = fee.quantize(CENT, ROUND_HALF_UP)
        income = self.pick([fee] * 8 + [fee + CENT, fee - 3])
        applied_rule_id = self.pick(
            [rule["tariff_rule_id"]] * 8 + [None, "", "unknown"]
        )
        status = self.pick(["charged"] * 5 + ["not_charged"])
        engine = self.pick(["engine_v1", "engine_v2"])
        return _make_row(
            schemas.CHARGES,
            operation["operation_id"],
            fee,
            income,
            applied_rule_id,
            status,
            engine,
        )

    def customers(self) -> list[dict]:
        profiles = (
            (self.pick(SEGMENTS), self.pick(TEXTS), self.pick(BRANCHES))
            for _ in range(50)
        )
        return [
            _make_row(
                schemas.CUSTOMERS,
                f"c{index}",
                *profile,
                self.day(),
                self.pick(["low", "high", ""]),
            )
            for index, profile in enumerate(profiles)
        ]

    def adjustments(self) -> list[dict]:
        def generate_fields() -> tuple:
            amounts = ["-0.50", "-0.99", "-1", "-90", "0", "2"]
            return (
                self.operation_id(),
                self.day(),
                self.pick(amounts),
                self.pick(TEXTS),
                self.pick([0, 1, 1, 2]),
            )

        return [
            _make_row(schemas.ADJUSTMENTS, self.id("adj", i), *generate_fields())
            for i in range(self.size // 2)
        ]

    def incidents(self) -> list[dict]:
        def generate_fields() -> tuple:
            issue_fields = self.pick([0, 1, 1, 2]), self.pick(
                ["short_fee", "Short_fee", "no_issue", ""]
            )
            return (
                self.day(),
                *issue_fields,
                self.pick(["0", "0.75", "-1", "500"]),
                self.pick(["confirmed", "reopened"]),
            )

        indices = range(self.size // 2)
        return [
            _make_row(
                schemas.INCIDENTS,
                self.id("case", i),
                self.operation_id(),
                *generate_fields(),
            )
            for i in indices
        ]

    def billing_results(self) -> list[dict]:
        def generate_fields() -> tuple:
            fee_fields = self.pick(
                ["2.6750", "0.0050", "0.0049", "-3.2000", "100"]
            ), self.pick([None, "r1"])
            issue_type = self.pick(
                [None, None, None, "", "short_fee", "manual_fee_waiver_without_reason"]
            )
            flags = self.random.choices([0, 0, 1, 2], k=2)
            lags = self.random.choices([-3, 0, 14], k=2)
            return (
                *fee_fields,
                issue_type,
                *flags,
                *lags,
                self.pick(TEXTS),
                self.pick([0, 1, 2]),
            )

        billed = self.operations[::2] + self.new_operations[:9]
        return [
            _make_row(
                schemas.BILLING_RESULTS, operation["operation_id"], *generate_fields()
            )
            for operation in billed
        ]

    def base_prices(self) -> list[dict]:
        channel_lists = [
            ["app", "app", "App"],
            ["app", None, "fax", "retail"],
            [],
            ["App"],
        ]
        return [
            _make_row(schemas.BASE_PRICES, *product_fields, channels, *self.price())
            for product_fields, channels in zip(OPERATION_TYPES.items(), channel_lists)
        ]

    def price_factors(self) -> list[dict]:
        factors = [
            ("retail", "segment", "1.0050", None, None),
            ("retail ", "segment", "0.3333", None, None),
            ("app", "channel", "1.0000", None, None),
            ("App", "channel", "-0.7777", None, None),
            ("fax", "Channel", "2", None, None),
            ("v2026", "period", "1.0000", "2026-01-01", "2026-12-31"),
            ("v2027", "period", "1234.5678", None, None),
        ]
        return [_make_row(schemas.PRICE_FACTORS, *factor) for factor in factors]

    def exported_operations(self) -> list[dict]:
        corrections = [
            self.operation(self.operation_id()) for _ in range(self.size // 2)
        ]
        return self.new_operations + self.operations[1::10] + corrections

    def exported_rules(self) -> list[dict]:
        updated_rules = [
            self.rule(rule["tariff_rule_id"], self.pick(self.keys))
            for rule in self.rules[::12]
        ]
        return self.rules[5:] + updated_rules + [self.rule("added", self.keys[-1])]

    def feed(self, table: Table, rows: list[dict]) -> list[dict]:
        def serialize_or_corrupt(value: object) -> str | None:
            if self.random.random() < 0.96:
                return None if value is None else str(value)
            return self.pick(
                {date: INVALID_DATES, Decimal: INVALID_NUMBERS}.get(
                    type(value), [None, ""]
                )
            )

        line_numbers = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        lines = [
            make_feed_line(
                line_number,
                {column: serialize_or_corrupt(row[column]) for column in table.columns},
                hours=6 * self.random.randrange(40),
            )
            for line_number, row in zip(line_numbers, rows)
        ]
        lines += self.random.choices(lines, k=len(lines) // 10)
        return self.random.sample(lines, len(lines))
