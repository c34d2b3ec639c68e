"""Whole-ledger posting: resuming from a snapshot equals one run; engines agree."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lotledger.operators.lots import accepted_lots
from lotledger.plans import posting
from lotledger.sources.tables import LedgerTables
from tests.ledger_rows import commands

COLS = ["id", "group_id", "product_id", "type", "description", "quantity", "unit_price", "subtotal", "cogs",
        "gross_profit", "vat_rate", "vat_amount", "occurred_at"]


def _rows(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        trail = sorted((a.batch_id, a.quantity, a.carrying_unit_cost) for a in (d["fifo_allocations"] or []))
        out[d["id"]] = (tuple(d[c] for c in COLS), trail)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("cut", [dt.date(2024, 8, 15), dt.date(2024, 11, 1)])
def test_resume_equals_one_run(spark, sf_small, odd_dir, scratch, which, cut):
    tables = sf_small if which == "small" else odd_dir
    whole = _rows(posting.post_ledger(spark, tables, out_root=f"{scratch}/one"))
    resumed = _rows(posting.resume_posting(spark, tables, out_root=f"{scratch}/two", resume_at=cut))
    assert resumed == whole


def test_every_purchase_is_posted_or_rejected_and_lots_name_theirs(spark, sf_small, scratch):
    t = LedgerTables(spark, sf_small)
    some = t.ledger_commands.where("kind = 'purchase' and new_product is not null and product_id is null").limit(1)
    nameless = some.withColumn("command_id", F.lit("nameless")).withColumn("quantity", F.lit(2).cast("decimal(14,3)")) \
        .withColumn("unit_cost", F.lit(500).cast("decimal(16,2)")).withColumn("supplier", F.lit(" Green Farm ")) \
        .withColumn("new_product", F.col("new_product").withField("name", F.lit(" ")))
    named = nameless.withColumn("command_id", F.lit("named")).withColumn(
        "new_product", F.expr("named_struct('name', 'Fern', 'category', 'Greens', 'unit', 'stem', "
                              "'reorder_level', cast(1 as decimal(14,3)), 'target_margin', cast(0.4 as decimal(5,4)))"))
    commands = t.ledger_commands.where("kind = 'purchase'").unionByName(nameless).unionByName(named)
    root = f"{scratch}/complete"
    snap = posting.post_slice(spark, commands, t.order_requests.limit(0), accepted_lots(t.stock_lots), t.products,
                              root, "one")
    posted = {r.id for r in spark.read.parquet(f"{snap}/ledger_entries").select("id").collect()}
    rejected = {r.id: r.reasons for r in spark.read.parquet(f"{snap}/rejects").collect()}
    assert posted | set(rejected) == {r.command_id for r in commands.select("command_id").distinct().collect()}
    assert not posted & set(rejected)
    assert rejected["nameless"] == ["bad_new_product"]
    lots = {r.lot_id: r for r in spark.read.parquet(f"{snap}/lots").collect()}
    assert (lots["named"].source_transaction_id, lots["named"].supplier) == ("named", "Green Farm")
    opening = {r.id: r.source_transaction_id for r in accepted_lots(t.stock_lots).collect()}
    assert all(lots[i].source_transaction_id == link for i, link in opening.items() if i in lots)
