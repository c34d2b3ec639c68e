"""Closing the books on a small invented shop: snapshot, rejects, suppliers, slices and month ends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lotledger import schemas
from lotledger.sources import tables
from tests.ledger_rows import T0, D, commands, no_lots, products

AUGUST = dt.datetime(2024, 7, 31, 17)  # local midnight


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Two months of an invented shop, one purchase of it far too large to book."""
    folder = str(tmp_path_factory.mktemp("shop"))
    july = commands(spark, [
        {"kind": "purchase", "product_id": "rose", "quantity": 10, "unit_cost": 1000, "supplier": " Green Farm "},
        {"kind": "purchase", "product_id": "rose", "quantity": 1000000, "unit_cost": 10 ** 12, "supplier": "Giant"},
        {"kind": "sale", "product_id": "rose", "quantity": 4, "target_margin": 0.5, "vat_rate": 0.11},
        {"kind": "nrv", "product_id": "rose", "nrv_unit": 600},
        {"kind": "expense", "amount": 500, "description": "Ribbon"}])
    august = commands(spark, [
        {"id": "a0", "kind": "purchase", "product_id": "fern", "quantity": 3, "unit_cost": 200, "supplier": "GREEN FARM"},
        {"id": "a1", "kind": "purchase", "product_id": "rose", "quantity": 2, "unit_cost": 900, "supplier": "Old Mill"},
        {"id": "a2", "kind": "sale", "product_id": "rose", "quantity": 7, "target_margin": 0.5},
        {"id": "a3", "kind": "sale", "product_id": "rose", "quantity": 7, "target_margin": 0.5}]).selectExpr(
        *(f"{c} + interval 31 days as {c}" if c in ("posted_at", "received_at") else c for c in schemas.LEDGER_COMMANDS.names))
    item = ("fern", None, D(1), None, D("0.5"))
    order = ("order", T0 + dt.timedelta(days=40), T0 + dt.timedelta(days=40), "sale", None, D(0), "wedding", [item, item])
    written = {
        "products": products(spark, [("rose", 0.5, None, True, 0), ("fern", 0.5, None, True, 0)]),
        "suppliers": spark.createDataFrame([("s1", "Old Mill", T0)], schemas.SUPPLIERS),
        "stock_lots": no_lots(spark), "ledger_commands": july.unionByName(august),
        "ledger_entries": spark.createDataFrame([], schemas.LEDGER_ENTRIES),
        "order_requests": spark.createDataFrame([order], schemas.ORDER_REQUESTS)}
    for name, df in written.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def months(report) -> dict:
    return {r.month: (r.revenue, r.cogs, r.expenses, r.adjustments, r.vat, r.purchases) for r in report.collect()}


#: July: 4 of 10 roses sold at cost 1000 and price 2000, the rest written down by 400 each.
#: August: 6 roses at 600 and 1 at 900 (price 1300, rounded up), and two ferns at 200 (400).
WANTED = {"2024-07": tuple(map(Decimal, ("8000", "4000", "500", "-2400", "880", "10000"))),
          "2024-08": tuple(map(Decimal, ("9900", "4900", "0", "0", "0", "2400")))}


def test_copies_leave_one_whole_row(spark):
    rows = [("a", 1, None), ("a", 1, None), (None, 2, "x"), ("b", 3, "y")]
    kept = tables.distinct_rows(spark.createDataFrame(rows, "id string, n int, note string"), "id")
    assert kept.columns == ["id", "n", "note"] and {tuple(r) for r in kept.collect()} == set(rows) and kept.count() == 3
