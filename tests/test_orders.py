"""All-or-nothing order admission and order pricing against the sequential model."""

from __future__ import annotations

import pytest

from lotledger.plans import ordering
from sequential_model import load_orders, run_orders


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, sf_small, odd_dir):
    tables = sf_small if request.param == "small" else odd_dir
    return tables, run_orders(*load_orders(tables))


def test_admit_orders_matches_model(spark, case):
    tables, (decisions, _priced) = case
    got = {r.request_id: (r.kind, r.lines, r.admitted, r.reason)
           for r in ordering.admit_orders(spark, tables).collect()}
    assert got == decisions


def test_price_order_lines_matches_model(spark, case):
    tables, (_decisions, priced) = case
    rows = ordering.price_order_lines(spark, tables).collect()
    got = {r.request_id: dict(cogs=r.cogs, subtotal=r.subtotal, vat=r.vat) for r in rows}
    assert got == priced
    for r in rows:
        assert r.total == r.subtotal + r.vat and r.gross_profit == r.subtotal - r.cogs


def test_post_purchase_orders_lines(spark, case):
    tables, (decisions, _priced) = case
    rows = ordering.post_purchase_orders(spark, tables).collect()
    expected = sum(n for (kind, n, ok, _r) in decisions.values() if kind == "purchase" and ok)
    assert len(rows) == expected
    for r in rows:
        assert r.quantity_in == r.quantity_remaining and r.unit_cost == r.carrying_unit_cost
        assert (r.product_id is None) == (r.new_product_name is not None)
