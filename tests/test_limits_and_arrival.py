"""Prices at the limit in edit requests, and the order in which changed rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.operators import patches
from lotledger.streaming.dashboard import dashboard_stream
from tests.ledger_rows import T0, D, no_lots, products


def test_the_highest_price_is_applied_and_a_total_without_room_is_refused(spark):
    """Two invented sales get the same price; only the small one's total can be booked."""
    sale = {"type": "sale", "description": "x", "unit_price": D(5), "subtotal": D(5), "cogs": D(0), "gross_profit": D(5),
            "vat_rate": D(0), "vat_amount": D(0), "occurred_at": T0, "created_at": T0}
    rows = [{**dict.fromkeys(schemas.LEDGER_ENTRIES.names), **sale, "id": i, "quantity": D(q)} for i, q in (("one", 1), ("many", 1000))]
    ledger = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.LEDGER_ENTRIES)
    edits = spark.createDataFrame([(f"p-{i}", "transaction", i, T0, {"unit_price": str(10 ** 12)}) for i in ("one", "many")],
                                  "patch_id string, target_type string, target_id string, requested_at timestamp, changes map<string,string>")
    checked = patches.check_transaction_patches(edits, ledger)
    assert {r.target_id: r.reason for r in checked.collect()} == {"one": None, "many": "bad_unit_price"}
    assert [(r.id, r.unit_price, r.subtotal) for r in patches.patch_sales(checked, ledger).collect()] == [("one", 10 ** 12, 10 ** 12)]


def test_the_row_that_arrives_last_wins(spark, scratch):
    """The later file is the larger one, which is read first."""
    old = products(spark, [("rose", 0.5, None, True, 0)])
    new = old.withColumn("name", F.lit("renamed " * 100)).unionByName(products(spark, [("fern", 0.5, None, True, 0)]))
    for version in (old, new):
        version.coalesce(1).write.mode("append").parquet(f"{scratch}/in/products.parquet")
    no_lots(spark).write.parquet(f"{scratch}/in/stock_lots.parquet")
    spark.createDataFrame([], schemas.LEDGER_ENTRIES).write.parquet(f"{scratch}/in/ledger_entries.parquet")
    suppliers = spark.createDataFrame([], schemas.SUPPLIERS)
    dashboard_stream(spark, f"{scratch}/in", suppliers, f"{scratch}/out", dt.date(2024, 7, 1))
    names = {r.id: r.name for r in spark.read.parquet(f"{scratch}/out/state/products/batch_id=0").collect()}
    assert names["rose"].startswith("renamed") and len(names) == 2
