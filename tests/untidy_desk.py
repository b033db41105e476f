"""Generate small test extracts with data quality issues. All names and addresses are synthetic.

Values have low cardinality, so ties, duplicates and key collisions are common. Keys are skewed: one
account, case, customer and order each appear in about a third of the rows that can reference them.
"""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from pathlib import Path

from grainkeeper.sources.schemas import SCHEMAS
from tests.support import write_extract

TEXT_DATES = [
    *(
        "2025-01-10",
        "2025-02-01",
        "2025-02-28",
        "2025-03-01",
        "2025-06-30",
        "1969-12-31",
    ),
    *(
        "2025-02-30",
        "2025-3-7",
        " 2025-02-01",
        "2025-02-01\n",
        "20250809",
        "n/a",
        "",
        None,
    ),
]
NAMES = ["Ana Berg", "ana berg", " Ana Berg", "Berg, Ana", "Zoë Öst", "Zoë Öst"]
NAMES += ["～", "\U0001f600", "", "  ", "\t", None]
EMAILS = [f"user{i}@mail.test" for i in range(25)]
EMAILS += [
    " USER1@mail.test ",
    "user2@mail.test\t",
    "Ü@mail.test",
    "ü@mail.test",
    "",
    " ",
    None,
]
BINDINGS = [
    ("crm_cases", "detect_fanout", ["case_id"], None, None),
    ("crm_cases", "detect_fanout", ["case_id", "case_id"], "gone", 99.0),
    ("crm_cases", "detect_fanout", ["status", "priority"], None, 1.0),
    ("crm_cases", "detect_fanout", ["CASE_ID"], None, None),
    ("crm_cases", "detect_fanout", ["case_id", None], None, None),
    ("crm_cases", "detect_fanout", [], None, None),
    ("crm_cases", "detect_fanout", None, None, None),
    ("crm_cases", "no_fanout", ["unknown"], "crm_cases", None),
    ("crm_cases", "no_fanout", None, "crm_accounts", 1000.0),
    ("crm_accounts", "no_fanout", None, "crm_cases", None),
    ("crm_accounts", "no_fanout", None, "account_plans", None),
    ("crm_accounts", "no_fanout", None, None, None),
    ("gone", "no_fanout", None, "crm_cases", None),
    ("gone", "not_null", ["case_id"], None, None),
    ("crm_users", "not_null", ["user_id"], None, None),
    ("crm_users", "not_null", ["email", "created_at"], None, None),
    ("crm_users", "NOT_NULL", ["email"], None, None),
]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    base_dates = [
        (1, 1),
        (1, 8),
        (3, 9),
        (6, 23),
        (6, 30),
        (7, 1),
        (9, 30),
        (10, 1),
        (11, 2),
        (12, 31),
    ]

    def rand_ts() -> datetime.datetime:
        micros = choice(
            [0, 0, 1, 9_000_000_000, 86_399_999_999, rng.randrange(200_000_000)]
        )
        return datetime.datetime(2025, *choice(base_dates)) + datetime.timedelta(
            microseconds=micros
        )

    def rand_date() -> datetime.date | None:
        offset = choice([-30_000, -400, 0, 9, 10, 31, 32, 58, 59, 180, 181, 2000, None])
        return (
            None
            if offset is None
            else datetime.date(2025, 1, 1) + datetime.timedelta(offset)
        )

    def rand_skewed_int(cardinality: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)

    def rand_id(prefix: str, cardinality: int) -> str:
        return (
            f"{choice([prefix] * 9 + [prefix.lower()])}{rand_skewed_int(cardinality)}"
        )

    def rand_fk(prefix: str, cardinality: int) -> str | None:
        return choice(
            [*[rand_id(prefix, cardinality)] * 12, f"{prefix}1 ", "gone", "", None]
        )

    def add_duplicates(rows: list[tuple], *key_indices: int) -> list[tuple]:
        if key_indices:
            rows = list(
                {tuple(row[i] for i in key_indices): row for row in rows}.values()
            )
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    amounts = [
        Decimal("100.00"),
        Decimal("100.00"),
        Decimal("0.00"),
        Decimal("999999999999.99"),
    ]
    accounts = [
        (
            rand_id("A", 40),
            choice(["North", "north", None]),
            choice(["retail", "", None]),
        )
        + (
            choice(["small", "large", None]),
            rand_fk("A", 30),
            choice([*amounts, None]),
            rand_ts(),
        )
        for _ in range(50)
    ]
    contacts = [
        (rand_id("P", 60), rand_fk("A", 20), choice(NAMES), choice(EMAILS), rand_ts())
        for _ in range(80)
    ]
    cases = [
        (
            rand_id("C", 70),
            rand_fk("A", 20),
            rand_fk("P", 40),
            choice(["Login (site 1)", "ЛОГИН", None]),
        )
        + (
            choice(["urgent", "minor", None]),
            choice(["new", "NEW", None]),
            choice(TEXT_DATES),
            rand_ts(),
        )
        for _ in range(110)
    ]
    comments = [
        (
            choice([rand_id("M", 150)] * 9 + [None]),
            rand_fk("C", 45),
            choice(NAMES),
            choice(TEXT_DATES),
        )
        + (rand_ts(),)
        for _ in range(260)
    ]
    comments += [(*row[:-1], rand_ts()) for row in rng.choices(comments, k=30)]
    users = [
        (i, choice([rand_skewed_int(70)] * 9 + [None]), choice(NAMES), choice(EMAILS))
        + (choice([rand_ts(), None]), rand_ts())
        for i in rng.sample(range(1000), 90)
    ]
    plans = [
        (i, rand_fk("A", 15), choice(["basic", "full", None]), rand_date(), rand_date())
        for i in range(90)
    ]
    reviews = [
        (i, rand_id("P", 70), rand_id("P", 70), choice([True, False, None]), rand_ts())
        for i in range(40)
    ]
    line_items = [
        (
            rand_skewed_int(45),
            choice([*range(60), None]),
            choice([*range(60), None]),
            choice([1, 2, 3, None]),
        )
        + (choice(["A", "N", None]), choice(["F", "O"]), rand_ts())
        for _ in range(120)
    ]
    return {
        "crm_accounts": add_duplicates(accounts, 0, -1),
        "crm_contacts": add_duplicates(contacts, 0, -1),
        "crm_cases": add_duplicates(cases, 0, -1),
        "crm_case_comments": add_duplicates(comments),
        "crm_users": add_duplicates(users),
        "account_plans": plans,
        "contact_reviews": reviews,
        "check_bindings": [(i, *binding) for i, binding in enumerate(BINDINGS)],
        "customer": [(i,) for i in range(20)],
        "orders": [
            (i, choice([rand_skewed_int(25), None]), choice([10.0, 0.1, None]))
            for i in range(40)
        ],
        "lineitem": line_items,
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write a Parquet extract per table in SCHEMAS. Those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        write_extract(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return output_dir
