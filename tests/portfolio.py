"""Builders for small test portfolios. All customers, statements and tickets are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.schemas import INPUT_TABLES, SCHEMAS

HOT_CUSTOMER_ID = 9_000_000_000
NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
FEED_DAY = datetime(2026, 2, 1, tzinfo=timezone.utc)

# Synthetic strings that deliberately cover edge cases and malformed input.
CARD_TYPES = (
    ["Gold"] * 8
    + ["Green"] * 5
    + ["gold", "Gold ", "Épure", "a.b`c'd", "\uff21", "\U0001f4b3", "", None]
)
TEXTS = [
    "fees",
    "Fees",
    " fees ",
    "",
    None,
    "caf\u00e9",
    "cafe\u0301",
    'said "no",\r\nthen \\left\n',
    "再連絡",
]
BAD_MONTHS = [
    None,
    "",
    "2025-02-30",
    "2025-11",
    "01/11/2025",
    "2025-11-01x",
    "\t2025-11-01",
    "2025-11-01\n",
]
BAD_AMOUNTS = [
    "",
    "$5",
    "1,200.00",
    "12.345",
    "1e3",
    "+4",
    ".5",
    "5.",
    "7\n",
    "1" * 17,
    "\u0663",
]


def make_statement(
    statement_id: int, customer_id: int, month: int | date | None, spend, **values
) -> dict:
    """Build a statement row. An integer ``month`` means the first day of that month in 2025."""
    return {
        "statement_id": statement_id,
        "customer_id": customer_id,
        "activity_month": date(2025, month, 1) if isinstance(month, int) else month,
        "total_spend": None if spend is None else Decimal(str(spend)),
        "transaction_count": 1,
        "rewards_redeemed_flag": 0,
        "customer_support_calls": 0,
        "late_payment_flag": 0,
        "posted_at": NEW_YEAR,
        **values,
    }


def make_feed_row(
    feed_id: int, statement_id, customer_id, spend="10", minute: int = 0, **values
) -> dict:
    """Build a feed row for one version of a statement, sent ``minute`` minutes after ``FEED_DAY``."""
    statement = make_statement(statement_id, customer_id, None, None)
    sent_at = FEED_DAY + timedelta(minutes=minute)
    feed_fields = {
        "activity_month": "2026-01-01",
        "total_spend": spend,
        "voided_flag": 0,
        "sent_at": sent_at,
    }
    return {"feed_id": feed_id, **statement, **feed_fields, **values}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the declared schema of ``table_name``. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_portfolio(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all six tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in (*INPUT_TABLES, "activity_feed", "retention_offers"):
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_portfolio(seed: int = 0, size: int = 160) -> dict[str, list[dict]]:
    """Generate tables with many nulls, ties, duplicates, outlier dates and unmatched ids.

    The data is skewed: one customer id accounts for about a third of the activity rows.
    """
    rng = random.Random(seed)
    ids = [HOT_CUSTOMER_ID, -7, 0, *rng.sample(range(1, 10**12), size)]

    def maybe_null(value, null_rate: float = 0.08):
        return None if rng.random() < null_rate else value

    def random_date() -> date:
        year = rng.choices([2024, 2025, 2026], [1, 30, 1])[0]
        return date(
            year,
            rng.randint(1, 2 if year == 2026 else 12),
            rng.choice([1] * 8 + [15, 28]),
        )

    def random_timestamp() -> datetime:
        return NEW_YEAR + timedelta(
            days=rng.choice([5, 6, 59, 90, 181, 365]), microseconds=rng.choice([-1, 0])
        )

    def random_amount() -> Decimal:
        cents = rng.choice(
            [
                0,
                -2500,
                10_000,
                25_000,
                50_000,
                rng.randint(1, 40_000),
                rng.randint(1, 90_000),
            ]
        )
        return Decimal(cents) / 100

    def random_measures(null_rate: float) -> dict:
        return {
            "transaction_count": maybe_null(rng.randint(0, 5), null_rate),
            "rewards_redeemed_flag": maybe_null(int(rng.random() < 0.15), null_rate),
            "customer_support_calls": maybe_null(rng.choice([0, 0, 1, 2]), null_rate),
            "late_payment_flag": maybe_null(int(rng.random() < 0.2), null_rate),
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 12)
        return rng.sample(all_rows, len(all_rows))

    def random_flag() -> int | None:
        return maybe_null(int(rng.random() < 0.35))

    def make_offer(index: int) -> dict:
        fields = {
            "customer_id": maybe_null(rng.choice(ids)),
            "offered_at": maybe_null(random_timestamp()),
        }
        return {
            "offer_id": -index,
            **fields,
            "is_control": rng.choice([0, 0, 0, 1, 1, 9, None]),
        }

    customers = [
        {
            "customer_id": customer_id,
            "age": maybe_null(rng.choice([-1, 0, 19, 20, 47, 125])),
            "card_type": rng.choice(CARD_TYPES),
            "home_state": rng.choice(TEXTS),
            "is_churned": random_flag(),
            "signup_date": maybe_null(
                random_date().replace(year=rng.choice([2019, 2025, 2026]))
            ),
        }
        for customer_id in ids[:-8]
    ]
    labels = [
        {
            "customer_id": customer_id,
            "is_churned": random_flag(),
            "churn_month": maybe_null(random_date(), 0.3),
        }
        for customer_id in ids[:-16] + ids[-8:]
    ]

    activity = []
    for customer_id in ids:
        null_rate = (
            rng.choice([0, 0, 0, 0.1, 0.6, 1])
            if customer_id != HOT_CUSTOMER_ID
            else 0.05
        )
        for _ in range(
            3 * size
            if customer_id == HOT_CUSTOMER_ID
            else rng.choice([0, 1, 2, 3, 4, 6, 7, 12, 15])
        ):
            spend = maybe_null(random_amount(), null_rate)
            activity.append(
                make_statement(
                    len(activity),
                    customer_id,
                    maybe_null(random_date()),
                    spend,
                    **random_measures(null_rate),
                )
            )
            activity[-1]["posted_at"] = random_timestamp()

    tickets = [
        {
            "ticket_id": ticket_id,
            "customer_id": maybe_null(
                rng.choice([HOT_CUSTOMER_ID, 404, *rng.choices(ids, k=3)])
            ),
            "reason": rng.choice(TEXTS),
            "resolved_flag": random_flag(),
            "opened_at": maybe_null(random_timestamp()),
        }
        for ticket_id in range(3 * size)
    ]

    feed = []
    for feed_id in rng.sample(range(10**6), 2 * size):
        month = rng.choice(
            ["{}", " {} ", "{} 00:00:00", "{}T23:30:00-05:00", "{} a\nb"]
        ).format(random_date())
        statement_id = rng.choice(
            [rng.randrange(40), rng.randrange(len(activity) + 300)]
        )
        row = make_feed_row(
            feed_id,
            maybe_null(statement_id, 0.03),
            maybe_null(rng.choice([*ids, 505]), 0.03),
            minute=rng.randrange(3),
        )
        row.update(
            random_measures(0.05),
            activity_month=month,
            total_spend=maybe_null(f" {random_amount()}"),
            voided_flag=random_flag(),
        )
        invalid_values = {
            "activity_month": rng.choice(BAD_MONTHS),
            "total_spend": rng.choice(BAD_AMOUNTS),
            rng.choice(["transaction_count", "customer_support_calls"]): -1,
            rng.choice(
                ["rewards_redeemed_flag", "late_payment_flag", "voided_flag"]
            ): rng.choice([-1, 9]),
        }
        feed.append(
            {
                **row,
                **{
                    name: value
                    for name, value in invalid_values.items()
                    if rng.random() < 0.08
                },
            }
        )
    rows_to_void = (row for row in activity if row["customer_id"] in ids[10:14])
    feed += [
        make_feed_row(
            -1 - row["statement_id"], row["statement_id"], 1, minute=9, voided_flag=1
        )
        for row in rows_to_void
    ]

    return {
        "customers": customers,
        "churn_labels": labels,
        "monthly_activity": with_duplicates(activity),
        "support_tickets": with_duplicates(tickets),
        "activity_feed": with_duplicates(feed),
        "retention_offers": with_duplicates(
            [make_offer(index) for index in range(size)]
        ),
    }
