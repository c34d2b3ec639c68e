"""Assessments over long ranges of lots."""

from __future__ import annotations

from decimal import Decimal

from ledger_rows import commands, no_lots, products
from lotledger.config import LedgerConfig
from lotledger.operators.fifo import fifo_run, position_stream


def test_assessments_of_many_lots(spark):
    """Every assessment revalues all 40 lots, the first of them partly sold, up to their own cost."""
    log = [dict(kind="purchase", product_id="p", quantity=2, unit_cost=100 + 7 * i % 40) for i in range(40)]
    log.append(dict(kind="sale", product_id="p", quantity="0.5", target_margin="0.5"))
    values = [110, 90, 125, 300]
    log += [dict(kind="nrv", product_id="p", nrv_unit=v) for v in values]
    run = fifo_run(commands(spark, log), no_lots(spark), products(spark, [("p", "0.5", None, True, 0)]))
    lots = [[Decimal("1.5") if i == 0 else Decimal(2), 100 + 7 * i % 40] for i in range(40)]
    worth = [sum(q * min(c, v) for q, c in lots) for v in (10**6, *values)]
    got = {r.command_id: (r.quantity, r.adjustment) for r in run.nrv_adjustments.collect()}
    assert got == {f"c{41 + i:03d}": (Decimal("79.5"), worth[i + 1] - worth[i]) for i in range(4)}


def test_lots_keep_the_last_value_they_had_in_stock(spark):
    """A lot emptied before an assessment isn't revalued, one emptied later is, and a new lot keeps its cost."""
    log = [dict(id="a", kind="purchase", product_id="p", quantity=2, unit_cost=100),
           dict(id="b", kind="purchase", product_id="p", quantity=2, unit_cost=100),
           dict(kind="sale", product_id="p", quantity=2, target_margin="0.5"),
           dict(kind="nrv", product_id="p", nrv_unit=80),
           dict(kind="sale", product_id="p", quantity=2, target_margin="0.5"),
           dict(kind="nrv", product_id="p", nrv_unit=50),
           dict(id="c", kind="purchase", product_id="p", quantity=2, unit_cost=100)]
    run = fifo_run(commands(spark, log), no_lots(spark), products(spark, [("p", "0.5", None, True, 0)]))
    got = {r.lot_id: (r.quantity_remaining, r.carrying_unit_cost, r.fifo_index) for r in run.lots_in_line.collect()}
    assert got == {"a": (0, 100, 0), "b": (0, 80, 1), "c": (2, 100, 2)}


def test_admission_gives_the_positions(spark):
    """The log is stored once, with positions equal to those that chunked running sums give."""
    kinds = ["purchase", "nrv", "sale", "sale"]
    log = [dict(kind=kinds[i * i % 7 % 4], product_id="pq"[i % 3 % 2], quantity=1 + i % 4, unit_cost=100 + i, nrv_unit=90 + i,
                target_margin="0.5") for i in range(60)]
    run = fifo_run(commands(spark, log), no_lots(spark), products(spark, [("p", "0.5", None, True, 0), ("q", "0.5", None, True, 0)]))
    assert run.positioned is run.decided
    places = ["pos", "cum_in", "cum_out", "lots_upto", "last_nrv"]
    chunked = position_stream(run.decided.drop(*places), LedgerConfig(scan_chunk_seconds=600))
    assert {tuple(r) for r in chunked.select("row_id", *places).collect()} == {
        tuple(r) for r in run.positioned.select("row_id", *places).collect()}
