"""The log is folded once per product, wherever its rows come from."""

from __future__ import annotations

from decimal import Decimal

from ledger_rows import commands, no_lots, products
from lotledger.operators.fifo import fifo_run


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_costs_are_read_off_the_stored_log(spark):
    """Neither the lots that sales drew on nor their costs need another shuffle of the log."""
    log = [dict(id="a", kind="purchase", product_id="p", quantity=2, unit_cost=100),
           dict(id="b", kind="purchase", product_id="p", quantity=2, unit_cost=130),
           dict(id="s", kind="sale", product_id="p", quantity=3, target_margin="0.5")]
    run = fifo_run(commands(spark, log), no_lots(spark), products(spark, [("p", "0.5", None, True, 0)]))
    assert "Exchange" not in plan(run.allocations) + plan(run.sale_costs)
    assert sorted((r.sale_id, r.lot_id, r.quantity) for r in run.allocations.collect()) == [("s", "a", 2), ("s", "b", 1)]
    assert [r.cogs for r in run.sale_costs.collect()] == [Decimal(330)]
