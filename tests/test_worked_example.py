"""A hand-derived day of business and the edge cases of admission and pricing."""

from __future__ import annotations

from decimal import Decimal

from lotledger.operators.fifo import fifo_run
from ledger_rows import commands, no_lots, products


def _run(spark, cmds, prods):
    return fifo_run(cmds, no_lots(spark), prods)


def test_refused_sale_does_not_block_a_smaller_one(spark):
    prods = products(spark, [("p", "0.5", None, True, "0")])
    cmds = commands(spark, [
        dict(kind="purchase", product_id="p", quantity=10, unit_cost=100),
        dict(kind="sale", product_id="p", quantity=8, target_margin="0.5"),
        dict(kind="sale", product_id="p", quantity=5, target_margin="0.5"),
        dict(kind="sale", product_id="p", quantity=2, target_margin="0.5"),
        dict(kind="sale", product_id="q", quantity=1, target_margin="0.5"),
    ])
    adm = {r.command_id: r.admitted for r in _run(spark, cmds, products(spark, [
        ("p", "0.5", None, True, "0"), ("q", "0.5", None, True, "0")])).admission.collect()}
    assert adm == {"c001": True, "c002": False, "c003": True, "c004": False}


def test_sale_before_purchase_is_refused(spark):
    prods = products(spark, [("p", "0.5", None, True, "0")])
    cmds = commands(spark, [
        dict(kind="sale", product_id="p", quantity=1, target_margin="0.5"),
        dict(kind="purchase", product_id="p", quantity=10, unit_cost=100),
    ])
    assert [r.admitted for r in _run(spark, cmds, prods).admission.collect()] == [False]


def test_exact_ceiling_price_and_zero_carrying(spark):
    prods = products(spark, [("p", "0.55", None, True, "0")])
    cmds = commands(spark, [
        dict(kind="purchase", product_id="p", quantity=1, unit_cost=4500),
        dict(kind="sale", product_id="p", quantity=1, target_margin="0.55"),
        dict(kind="purchase", product_id="p", quantity=1, unit_cost=100),
        dict(kind="nrv", product_id="p", nrv_unit=0),
        dict(kind="sale", product_id="p", quantity=1, target_margin="0.55"),
    ])
    prices = {r.command_id: (r.cogs, r.unit_price) for r in _run(spark, cmds, prods).cost_sales().collect()}
    assert prices == {"c001": (Decimal("4500.00"), Decimal("10000.00")),
                      "c004": (Decimal("0.00"), Decimal("0.00"))}


def test_assessment_without_stock_is_rejected_and_equal_nrv_posts_nothing(spark):
    prods = products(spark, [("p", "0.5", None, True, "0")])
    cmds = commands(spark, [
        dict(kind="nrv", product_id="p", nrv_unit=50),
        dict(kind="purchase", product_id="p", quantity=1, unit_cost=100),
        dict(kind="nrv", product_id="p", nrv_unit=60),
        dict(kind="purchase", product_id="p", quantity=1, unit_cost=100),
        dict(kind="nrv", product_id="p", nrv_unit=80),
        dict(kind="nrv", product_id="p", nrv_unit=80),
    ])
    rows = {r.command_id: (r.quantity, r.adjustment, r.rejected, r.posted)
            for r in _run(spark, cmds, prods).nrv_adjustments.collect()}
    assert rows["c000"] == (Decimal("0.000"), None, True, False)
    # Lot 1 carried at 60 rises to 80, lot 2 at 100 falls to 80: +20 - 20 = 0, no row posted.
    assert rows["c004"] == (Decimal("2.000"), Decimal("0.00"), False, False)
    assert rows["c005"] == (Decimal("2.000"), Decimal("0.00"), False, False)
