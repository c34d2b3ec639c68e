"""Merged products, corrected costs, migrated shops, demand and drafted orders, on small invented shops and past sales."""

from __future__ import annotations

import datetime as dt

import pytest

from lotledger import schemas
from lotledger.plans import reporting
from lotledger.plans import upkeep as jobs
from lotledger.sources.tables import LedgerTables
from tests.ledger_rows import T0, D

DAY = dt.date(2024, 7, 1)


def row(schema, **values):
    return tuple((dict.fromkeys(schema.names) | values).values())


def product(pid, name, unit="stem", active=True, minute=0, reorder=0):
    return row(schemas.PRODUCTS, id=pid, name=name, category="Roses", unit=unit, reorder_level=D(reorder), target_margin=D("0.5"),
               is_active=active, created_at=T0 + dt.timedelta(minutes=minute))


def lot(lid, pid, left=1, cost=100, carrying=None, **more):
    return row(schemas.STOCK_LOTS, **({"id": lid, "product_id": pid, "purchase_date": DAY, "quantity_in": D(10), "quantity_remaining": D(left),
                                       "unit_cost": D(cost), "carrying_unit_cost": D(carrying), "created_at": T0} | more))


def entry(eid, kind, pid, quantity=1, price=0, cogs=0, trail=(), at=T0, **more):
    parts = [(batch, DAY, D(q), D(cost), D(carrying)) for batch, q, cost, carrying in trail]
    return row(schemas.LEDGER_ENTRIES, **({
        "id": eid, "group_id": eid, "product_id": pid, "type": kind, "description": "x", "quantity": D(quantity), "unit_price": D(price),
        "subtotal": D(price * quantity), "cogs": D(cogs), "gross_profit": D(price * quantity - cogs), "vat_rate": D(0), "vat_amount": D(0),
        "fifo_allocations": parts, "occurred_at": at, "created_at": at} | more))


@pytest.fixture
def shop(spark, tmp_path):
    def write(**tables):
        for name in ("products", "suppliers", "stock_lots", "ledger_entries", "ledger_patches"):
            spark.createDataFrame(tables.get(name, []), schemas.TABLES[name]).write.parquet(f"{tmp_path}/shop/{name}.parquet")
        return f"{tmp_path}/shop"
    return write


def by_first(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_merging_keeps_every_total_and_is_done_after_once(spark, shop, scratch):
    folder = shop(
        products=[product("a", "Red Rose", active=False), product("b", " red rose ", minute=2), product("c", "RED ROSE", "STEM ", minute=1),
                  product("d", "red rose", "bunch"), product("e", "red  rose"), product("f", " "), product("g", "")],
        stock_lots=[lot("l1", "a", 2), lot("l2", "b", 3), lot("l3", "f"), lot("broken", "a", 99), lot("stray", "gone")],
        ledger_entries=[entry("t1", "sale", "a"), entry("t2", "sale", "c"), entry("t2", "sale", "c"), entry("t3", "expense", None),
                        entry("t4", "sale", "gone")])
    merged = by_first(jobs.merge_products(spark, folder, scratch))
    nothing = (0, 0, 0, 0)
    assert merged == {"c": (2, 5, 500, 2), "d": nothing, "e": nothing, "f": (0, 1, 100, 0), "g": nothing}
    after = LedgerTables(spark, f"{scratch}/merge_products")
    assert {r.id: r.product_id for r in after.stock_lots.collect()} == {"l1": "c", "l2": "c", "l3": "f", "broken": "c", "stray": "gone"}
    assert {r.id: r.product_id for r in after.ledger_entries.collect()} == {"t1": "c", "t2": "c", "t3": None, "t4": "gone"}
    assert by_first(spark.read.parquet(f"{scratch}/merge_products/merged_products.parquet")) == {"a": ("c",), "b": ("c",)}
    again = by_first(jobs.merge_products(spark, f"{scratch}/merge_products", f"{scratch}/again"))
    assert again == {pid: (0, *held[1:]) for pid, held in merged.items()}
    assert {r.product_id for r in reporting.inventory_position(spark, f"{scratch}/merge_products").collect()} == set(merged)


def test_corrected_costs_reach_the_sales_that_used_them(spark, shop, scratch):
    def asks(i, target, cost, kind="transaction"):
        return (f"e{i}", kind, target, T0 + dt.timedelta(minutes=i), {"unit_cost": cost, "colour": "red"})

    folder = shop(
        stock_lots=[lot("l1", "rose", 0, 100, source_transaction_id="p1"), lot("l2", "rose", 5, 100, 60, source_transaction_id="p2"),
                    lot("l3", "rose", 5, 100, source_transaction_id="p3")],
        ledger_entries=[entry("p1", "purchase", "rose", 10, 100), entry("p2", "purchase", "rose", 10, 100), entry("p3", "purchase", "rose"),
                        entry("s1", "sale", "rose", 3, 200, 260, [("l1", 2, 100, 100), ("l2", 1, 100, 60)]),
                        entry("s2", "sale", "rose", 1, 200, 100, [("l3", 1, 100, 100)]),
                        entry("s3", "sale", "rose", 2, 200, 50, [("l1", None, 100, 100), ("l1", 1, 100, 50), ("l3", 1, 100, None)])],
        ledger_patches=[asks(1, "p1", "70"), asks(2, "p1", "80.005"), asks(3, "p1", "0"), asks(4, "p1", "cheap"), asks(5, "p2", "90"),
                        asks(6, "s2", "1"), asks(7, "p3", "5", "product"), asks(8, "p3", "1000000000000.01")])
    restated = by_first(jobs.restate_costs(spark, folder, scratch))
    assert restated == {"s1": ("2024-07", 260, D("220.02"), D("379.98")), "s3": ("2024-07", 50, 50, 350)}

    def table(name):
        return spark.read.parquet(f"{scratch}/restate_costs/{name}.parquet")
    assert by_first(table("stock_lots").select("id", "unit_cost", "carrying_unit_cost")) == {"l1": (D("80.01"), D("80.01")), "l2": (90, 60)}
    assert by_first(table("purchases").select("id", "unit_price", "subtotal")) == {"p1": (D("80.01"), D("800.1")), "p2": (90, 900)}
    assert by_first(table("gross_profit_change")) == {"2024-07": (2, D("39.98"))}
    trail = next(r.fifo_allocations for r in table("sales").collect() if r.id == "s1")
    assert [(a.batch_id, a.unit_cost, a.carrying_unit_cost) for a in trail] == [("l1", D("80.01"), D("80.01")), ("l2", 90, 60)]


def test_migration_leaves_one_supplier_per_name_and_one_lot_per_purchase(spark, shop, scratch):
    folder = shop(
        suppliers=[("s2", "GREEN farm", T0), ("s1", "Green Farm ", T0), ("s3", " ", T0)],
        stock_lots=[lot("l1", "rose", supplier_id="s2", source_transaction_id="p1"), lot("l2", "rose", supplier=" Mill", source_transaction_id="p1"),
                    lot("l3", "rose", supplier_id="lost", supplier="mill", source_transaction_id="lost"), lot("l4", "fern", supplier_id="s3", supplier="Mill"),
                    lot("l5", "fern", 11)],
        ledger_entries=[entry("p1", "purchase", "rose", 10, 100), entry("p2", "purchase", "fern", 10, 100), entry("p1", "purchase", "rose", 10, 100)])
    lots = by_first(jobs.migrate_ledger(spark, folder, scratch).select("lot_id", "supplier", "source_transaction_id"))
    assert lots == {"l1": ("Green Farm", "p1"), "l2": ("Mill", None), "l3": ("Mill", None), "l4": (None, None)}
    after = LedgerTables(spark, f"{scratch}/migrate_ledger")
    names = {r.id: r.name for r in after.suppliers.collect()}
    assert sorted(names.values()) == ["Green Farm", "Mill"] and names["s1"] == "Green Farm"
    assert {r.id: names.get(r.supplier_id) for r in after.stock_lots.collect()} == {i: s for i, (s, _) in lots.items()}
    assert after.ledger_entries.count() == 2
    rejected = spark.read.parquet(f"{scratch}/migrate_ledger/rejected_lots.parquet").select("id", "reasons")
    assert by_first(rejected) == {"l5": (["bad_remaining"],)}
