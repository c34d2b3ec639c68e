"""What the posting, intake and editing jobs store, read back from their snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.plans import editing, intake, ordering, reporting
from lotledger.sources import sinks
from lotledger.sources.tables import LedgerTables
from tests.ledger_rows import T0, D, commands, products

HUGE = 10 ** 12


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A small invented shop with something to refuse in every table."""
    folder = str(tmp_path_factory.mktemp("shop"))
    log = commands(spark, [
        {"id": "buy", "kind": "purchase", "product_id": "rose", "quantity": 10, "unit_cost": 1000, "supplier": " Green Farm "},
        {"id": "giant", "kind": "purchase", "product_id": "fern", "quantity": 1000000, "unit_cost": HUGE},
        {"id": "sell", "kind": "sale", "product_id": "rose", "quantity": 6, "target_margin": 0.5, "description": " for Ana "},
        {"id": "short", "kind": "sale", "product_id": "rose", "quantity": 9, "target_margin": 0.5},
        {"id": "lower", "kind": "nrv", "product_id": "rose", "nrv_unit": 600},
        {"id": "none", "kind": "nrv", "product_id": "moss", "nrv_unit": 600},
        {"id": "bad", "kind": "sale", "product_id": "rose", "quantity": -1, "target_margin": 0.5}])
    described = log.where("command_id = 'buy'").withColumns({
        "command_id": F.lit("new"), "product_id": F.lit(None).cast("string"),
        "new_product": F.struct(F.lit(" Tulip ").alias("name"), F.lit("Tulips").alias("category"), F.lit(None).cast("string").alias("unit"),
                                F.lit(None).cast(schemas.QTY).alias("reorder_level"),
                                F.lit(None).cast(schemas.MARGIN).alias("target_margin"))})
    lot = ("old", "rose", None, "Old Mill", dt.date(2024, 1, 2), D(4), None, D(2), None, None, D(500), None, None, T0)
    broken = ("broken", "rose", None, "OLD MILL ", dt.date(2024, 1, 2), D(4), None, D(9), None, None, D(500), None, None, T0)
    tulip = ("Iris", "Irises", None, None, None)
    orders = [("o1", T0, T0, "purchase", "Old Mill", None, None, [("rose", None, D(2), D(700), None), (None, tulip, D(3), D(50), None)]),
              ("o2", T0, T0, "sale", None, D(0), None, [("fern", None, D(5), None, D("0.5"))]),
              ("o3", T0, T0, "purchase", None, None, None, [("rose", None, D(1), D(5), None), ("rose", None, D(1000000), D(HUGE), None)]),
              ("o4", T0, T0, "sale", None, None, None, [])]
    entry = dict.fromkeys(schemas.LEDGER_ENTRIES.names) | {
        "quantity": D(1), "unit_price": D(10), "subtotal": D(10), "cogs": D(0), "gross_profit": D(0), "vat_rate": D(0), "vat_amount": D(0),
        "fifo_allocations": [], "occurred_at": T0, "created_at": T0, "description": "x", "product_id": "rose"}
    entries = [entry | {"id": "p1", "group_id": "g1", "type": "purchase"}, entry | {"id": "s1", "group_id": "g2", "type": "sale"}]
    linked = ("linked", "fern", None, None, dt.date(2024, 7, 1), D(1), None, D(1), None, None, D(10), None, "p1", T0)
    patches = [("e1", "transaction", "p1", T0, {"supplier": " New Farm"}), ("e2", "transaction", "s1", T0, {"unit_price": "-1"}),
               ("e3", "transaction", "gone", T0, {"description": "y"}), ("e4", "product", "rose", T0, {"name": "Red rose"}),
               ("e5", "product", "rose", T0, {"colour": "red"})]
    links = [("l1", "p1", T0, "g1/supplier-invoice.pdf", "bill.pdf"), ("l2", "s1", T0, "g2/supplier-invoice.pdf", "bill.pdf")]
    files = [(f"{g}/supplier-invoice.pdf", T0, 4, b"%PDF", "application/pdf", "bill.pdf") for g in ("g1", "lost")]
    written = {
        "products": products(spark, [("rose", 0.5, None, True, 0), ("fern", 0.5, None, True, 0), ("moss", 0.5, None, True, 0)]),
        "suppliers": spark.createDataFrame([("s1", "Green Farm", T0)], schemas.SUPPLIERS),
        "stock_lots": spark.createDataFrame([lot, broken, linked], schemas.STOCK_LOTS),
        "ledger_commands": log.unionByName(described),
        "ledger_entries": spark.createDataFrame([tuple(e.values()) for e in entries], schemas.LEDGER_ENTRIES),
        "order_requests": spark.createDataFrame(orders, schemas.ORDER_REQUESTS),
        "ledger_patches": spark.createDataFrame(patches, schemas.LEDGER_PATCHES),
        "invoice_links": spark.createDataFrame(links, schemas.INVOICE_LINKS),
        "invoice_files": spark.createDataFrame(files, schemas.INVOICE_FILES)}
    for name, df in written.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def table(spark, scratch):
    """Rows of a stored table by their first column."""
    return lambda job, name: {r[0]: r for r in spark.read.parquet(f"{scratch}/{job}/{name}.parquet").collect()}


def test_commands_are_kept_by_month_and_quarantined(spark, shop, scratch):
    first = {r.command_id: r for r in intake.ingest_commands(spark, shop, scratch).collect()}
    folder = f"{scratch}/ingest_commands/commands"
    assert {r.command_id for r in spark.read.parquet(f"{folder}/valid=true/local_month=2024-07").collect()} == set(first) - {"bad"}
    assert [(r.command_id, r.reasons) for r in spark.read.parquet(f"{folder}/valid=false").collect()] == [("bad", ["bad_quantity"])]
    assert {r.command_id: r for r in intake.ingest_commands(spark, shop, scratch).collect()} == first


def test_intake_stores_new_products_lots_and_suppliers(spark, shop, scratch, table):
    intake.explode_orders(spark, shop, scratch)
    assert set(table("explode_orders", "malformed_orders")) == {"o4"}
    assert [r.name for r in intake.register_products(spark, shop, scratch).collect()] == ["Tulip"]
    catalogue = LedgerTables(spark, f"{scratch}/register_products").products
    assert sorted(r.name for r in catalogue.collect()) == ["Product fern", "Product moss", "Product rose", "Tulip"]
    intake.backfill_lots(spark, shop, scratch)
    assert table("backfill_lots", "stock_lots")["old"].carrying_unit_cost == 500
    assert {i: r.reasons for i, r in table("backfill_lots", "rejected_lots").items()} == {"broken": ["bad_remaining"]}
    intake.dedupe_suppliers(spark, shop, scratch)
    assert sorted(r.name for r in table("dedupe_suppliers", "suppliers").values()) == ["Green Farm", "OLD MILL"]


def test_purchases_store_lots_with_transactions(spark, shop, scratch, table):
    assert intake.post_purchases(spark, shop, scratch).count() == 2
    lots, entries = table("post_purchases", "stock_lots"), table("post_purchases", "ledger_entries")
    assert set(lots) == set(entries) == {"buy"} and lots["buy"].supplier_id == "s1"
    assert (entries["buy"].subtotal, entries["buy"].description) == (10000, "Purchase Product rose from Green Farm")
    assert {i: r.reason for i, r in table("post_purchases", "rejects").items()} == {"giant": "amount_too_large"}


def test_orders_store_refusals_lots_and_summaries(spark, shop, scratch, table):
    ordering.admit_orders(spark, shop, scratch)
    assert {i: r.reason for i, r in table("admit_orders", "refused_orders").items()} == {"o2": "short_stock", "o4": "invalid"}
    ordering.post_purchase_orders(spark, shop, scratch)
    new = table("post_purchase_orders", "new_products")
    assert [r.name for r in new.values()] == ["Iris"]
    lots = table("post_purchase_orders", "stock_lots")
    assert {i: r.product_id for i, r in lots.items()} == {"o1#1": "rose", "o1#2": next(iter(new))}
    assert set(table("post_purchase_orders", "ledger_entries")) == set(lots)
    summary = table("post_purchase_orders", "order_summary")
    assert {i: (r.lines, r.total, [x.lot_id for x in r["items"]]) for i, r in summary.items()} == {"o1": (2, 1550, ["o1#1", "o1#2"])}
    assert set(table("post_purchase_orders", "rejects")) == {"o3#1", "o3#2"}


def test_edits_store_refusals_and_new_suppliers(spark, shop, scratch, table):
    editing.patch_products(spark, shop, scratch)
    assert table("patch_products", "products")["rose"].name == "Red rose"
    assert set(table("patch_products", "rejected_patches")) == {"e5"}
    editing.patch_sales(spark, shop, scratch)
    assert {i: r.reason for i, r in table("patch_sales", "rejected_patches").items()} == {"e2": "bad_unit_price", "e3": "unknown_target"}
    edited = editing.patch_purchases(spark, shop, scratch).collect()
    names = {i: r.name for i, r in table("patch_purchases", "suppliers").items()}
    assert [names[r.supplier_id] for r in edited] == ["New Farm"]
    editing.apply_patches(spark, shop, scratch)
    lots = {r.id: r for r in spark.read.parquet(f"{scratch}/patched/stock_lots").collect()}
    assert names[lots["linked"].supplier_id] == "New Farm"


def test_invoices_are_stored_with_their_purchases(spark, shop, scratch, table):
    reporting.link_invoices(spark, shop, scratch)
    paths = {i: r.supplier_invoice_path for i, r in table("link_invoices", "ledger_entries").items()}
    assert paths == {"p1": "g1/supplier-invoice.pdf", "s1": None}
    assert {i: r.reason for i, r in table("link_invoices", "rejected_links").items()} == {"l2": "not_a_purchase"}
    reporting.invoice_ownership(spark, shop, scratch)
    assert set(table("invoice_ownership", "orphans")) == {"lost/supplier-invoice.pdf"}


def test_notes_keep_their_line_ends_in_csv(spark, scratch):
    notes = ["one\ntwo", "three\r\nfour", 'say "x"\r\n', "\n", "five\rsix", "a,b"]
    rows = [(i, f"s{i}", T0, "rose", "stem", *[Decimal(1)] * 7, note) for i, note in enumerate(notes, 1)]
    report = spark.createDataFrame(rows, "row_no long, id string, occurred_at timestamp, product_name string, unit string, "
                                   "quantity decimal(14,3), unit_price decimal(16,2), subtotal decimal(16,2), vat_rate decimal(6,5), "
                                   "vat_amount decimal(16,2), cogs decimal(16,2), gross_profit decimal(16,2), description string")
    sinks.export_sales_csv(report, f"{scratch}/csv")
    assert [r.note for r in sinks.read_back_csv(spark, f"{scratch}/csv").orderBy("row_no").collect()] == notes
