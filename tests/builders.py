"""Small landed folders built by tests: rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from decimal import Decimal

from ledgerspark.sources.schemas import FEED_SCHEMAS

_ids = itertools.count(1)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def installment(id=None, status="PENDING", due="2025-06-20", accrual="2025-06-01", paid_date=None,
                total=0, paid=0, unpaid=None, gross=None, categories=None, cost_centers=None,
                party=("c1", "Customer One"), updated=None, created=None, description="made-up item"):
    """One landed installment version; ``unpaid`` defaults to total − paid."""
    n = next(_ids)
    unpaid = (Decimal(str(total)) - Decimal(str(paid))) if unpaid is None else unpaid
    gross = total if gross is None else gross
    return {
        "id": id or f"i{n}", "description": description, "status": status, "due_date": due,
        "accrual_date": accrual, "paid_date": paid_date,
        "created_at": created or dt.datetime(2025, 1, 1), "updated_at": updated or dt.datetime(2025, 1, 2),
        "total": money(total), "paid": money(paid), "unpaid": money(unpaid),
        "composition": {"gross": money(gross), "net": money(gross), "discount": None, "interest": None, "fine": None},
        "value": None,
        "categories": [{"id": c[0], "name": c[1]} for c in (categories or [])],
        "cost_centers": [{"id": c[0], "name": c[1]} for c in (cost_centers or [])],
        "party": None if party is None else {"id": party[0], "name": party[1]},
    }


def settlement(installment_id, paid_date, net, gross=None, event_type=None, id=None):
    n = next(_ids)
    return {
        "id": id or f"s{n}", "installment_id": installment_id, "event_type": event_type,
        "paid_date": paid_date, "settlement_date": None,
        "composition": {"gross": money(net if gross is None else gross), "net": money(net)},
        "value": None, "created_at": dt.datetime(2025, 1, 1), "updated_at": dt.datetime(2025, 1, 1),
    }


def land(spark, **tables) -> str:
    """Write the given feeds (lists of dicts) as Parquet under a new folder; returns it."""
    root = tempfile.mkdtemp(prefix="landed-")
    for name, rows in tables.items():
        schema = FEED_SCHEMAS[name]
        fixed = []
        for r in rows:
            r = dict(r)
            if name in ("receivables", "payables"):
                r["customer" if name == "receivables" else "supplier"] = r.pop("party")
            fixed.append({f.name: r.get(f.name) for f in schema.fields})
        spark.createDataFrame(fixed, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def balances(*amounts):
    return [
        {"account_id": f"a{i}", "account_name": f"Account {i}", "account_type": "CHECKING", "active": True,
         "balance": money(a), "fetched_at": dt.datetime(2025, 6, 15)}
        for i, a in enumerate(amounts)
    ]
