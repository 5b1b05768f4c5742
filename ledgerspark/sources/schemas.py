"""Explicit schemas of the landed feeds, so scans never infer types."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
REF = StructType([StructField("id", StringType()), StructField("name", StringType())])
REFS = ArrayType(REF)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


_INSTALLMENT_COMMON = [
    ("id", StringType()),
    ("description", StringType()),
    ("status", StringType()),
    ("due_date", StringType()),
    ("accrual_date", StringType()),
    ("paid_date", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("total", MONEY),
    ("paid", MONEY),
    ("unpaid", MONEY),
    (
        "composition",
        _s(("gross", MONEY), ("net", MONEY), ("discount", MONEY), ("interest", MONEY), ("fine", MONEY)),
    ),
    ("value", MONEY),
    ("categories", REFS),
    ("cost_centers", REFS),
]

FEED_SCHEMAS: dict[str, StructType] = {
    "receivables": _s(*_INSTALLMENT_COMMON, ("customer", REF)),
    "payables": _s(*_INSTALLMENT_COMMON, ("supplier", REF)),
    "settlements": _s(
        ("id", StringType()),
        ("installment_id", StringType()),
        ("event_type", StringType()),
        ("paid_date", StringType()),
        ("settlement_date", StringType()),
        ("composition", _s(("gross", MONEY), ("net", MONEY))),
        ("value", MONEY),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "contract_sales": _s(
        ("id", StringType()),
        ("contract_id", StringType()),
        ("sale_date", StringType()),
        ("total", MONEY),
        ("customer", REF),
    ),
    "contracts": _s(
        ("id", StringType()),
        ("number", IntegerType()),
        ("status", StringType()),
        ("start_date", StringType()),
        ("next_due_date", StringType()),
        ("customer", REF),
    ),
    "transfers": _s(
        ("id", StringType()),
        ("transfer_date", StringType()),
        ("amount", MONEY),
        ("from_account", REF),
        ("to_account", REF),
        ("description", StringType()),
        ("slice_start", StringType()),
    ),
    "feed_pages": _s(
        ("feed", StringType()),
        ("batch_id", StringType()),
        ("page", IntegerType()),
        ("fetched_at", TimestampNTZType()),
        ("payload", StringType()),
    ),
    "categories": _s(
        ("id", StringType()), ("name", StringType()), ("kind", StringType()), ("pnl_entry", StringType())
    ),
    "pnl_tree": _s(
        ("description", StringType()),
        (
            "subitems",
            ArrayType(
                _s(
                    ("description", StringType()),
                    ("categories", ArrayType(_s(("id", StringType())))),
                )
            ),
        ),
    ),
    "cost_centers": _s(("id", StringType()), ("name", StringType()), ("active", BooleanType())),
    "account_balances": _s(
        ("account_id", StringType()),
        ("account_name", StringType()),
        ("account_type", StringType()),
        ("active", BooleanType()),
        ("balance", MONEY),
        ("fetched_at", TimestampNTZType()),
    ),
    "scenario_changes": _s(
        ("change_id", LongType()),
        ("changed_at", TimestampNTZType()),
        ("action", StringType()),
        (
            "projection",
            _s(
                ("id", StringType()),
                ("name", StringType()),
                ("type", StringType()),
                ("start_month", StringType()),
                ("end_month", StringType()),
                ("monthly_value", MONEY),
            ),
        ),
        ("renewal_active", BooleanType()),
        ("contract_id", StringType()),
    ),
    "installment_companies": _s(("installment_id", StringType()), ("company_id", LongType())),
    "company_accounts": _s(("account_id", StringType()), ("company_id", LongType()), ("balance", MONEY)),
}
