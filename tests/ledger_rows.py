"""Builders of small ledger tables for hand-derived test cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lotledger import schemas

T0 = dt.datetime(2024, 7, 1, 2, 0, 0)  # 09:00 local


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def products(spark, rows):
    """rows: (id, margin, fixed price, active, reorder level)."""
    data = [(pid, f"Product {pid}", "Roses", "stem", D(reorder), D(margin), D(fixed), active, T0)
            for pid, margin, fixed, active, reorder in rows]
    return spark.createDataFrame(data, schemas.PRODUCTS)


def no_lots(spark):
    return spark.createDataFrame([], schemas.STOCK_LOTS)


def commands(spark, rows):
    """rows: dicts with kind and the command's fields; posted one minute apart in list order."""
    data = []
    for i, r in enumerate(rows):
        t = T0 + dt.timedelta(minutes=i)
        data.append((r.get("id", f"c{i:03d}"), r.get("group_id", f"g{i:03d}"), 1, t, t, r["kind"],
                     r.get("product_id"), None, D(r.get("quantity")), D(r.get("unit_cost")), r.get("supplier"),
                     D(r.get("target_margin")), D(r.get("vat_rate")), D(r.get("nrv_unit")), D(r.get("amount")),
                     r.get("description"), r.get("occurred_at")))
    return spark.createDataFrame(data, schemas.LEDGER_COMMANDS)
