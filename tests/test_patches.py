"""Edit requests checked against sequential application, plus hand-derived cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotledger.operators import patches as P
from lotledger.plans import editing
from patch_model import apply_products, apply_transactions, load


@pytest.fixture(scope="module", params=["small", "mid", "odd"])
def case(request, sf_small, sf_mid, odd_dir):
    tables = {"small": sf_small, "mid": sf_mid, "odd": odd_dir}[request.param]
    return tables, load(tables)


def test_patch_products_matches_sequential(spark, case):
    tables, (patches, products, tx) = case
    expected = apply_products(patches, products, tx)
    rows = editing.patch_products(spark, tables).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[r.id]
        for c in ("name", "category", "unit", "reorder_level", "target_margin", "selling_price_override",
                  "patches_applied"):
            assert getattr(r, c) == e[c], (r.id, c)


@pytest.mark.parametrize("kind,job,cols", [
    ("sale", editing.patch_sales, ("description", "occurred_at", "unit_price", "vat_rate", "subtotal",
                                   "vat_amount", "gross_profit", "patches_applied")),
    ("expense", editing.patch_expenses, ("description", "occurred_at", "unit_price", "subtotal",
                                         "patches_applied")),
    ("adjustment", editing.patch_adjustments, ("description", "occurred_at", "patches_applied")),
])
def test_transaction_patches_match_sequential(spark, case, kind, job, cols):
    tables, (patches, _products, tx) = case
    expected = apply_transactions(patches, tx, kind)
    rows = job(spark, tables).collect()
    assert {r.id for r in rows} == set(expected)
    for r in rows:
        for c in cols:
            got = getattr(r, c)
            want = expected[r.id][c]
            if isinstance(want, dt.datetime):
                got = got.replace(tzinfo=dt.timezone.utc) if got.tzinfo is None else got
                want = want.astimezone(dt.timezone.utc)
            assert got == want, (r.id, c)


def test_price_edit_recomputes_vat_on_unrounded_total(spark):
    # Fixed price 0.09, quantity 0.5, VAT 10 %: posted VAT 0.01; after a description edit, 0.00.
    tx = spark.createDataFrame(
        [("s1", "sale", Decimal("0.500"), Decimal("0.09"), Decimal("0.05"), Decimal("0.00"),
          Decimal("0.05"), Decimal("0.10000"), Decimal("0.01"), dt.datetime(2024, 6, 1))],
        "id string, type string, quantity decimal(14,3), unit_price decimal(16,2), subtotal decimal(16,2), "
        "cogs decimal(16,2), gross_profit decimal(16,2), vat_rate decimal(6,5), vat_amount decimal(16,2), "
        "occurred_at timestamp").withColumn("description", F.lit("note"))
    patches = spark.createDataFrame(
        [("p1", "transaction", "s1", dt.datetime(2024, 6, 2), {"description": "new note"})],
        "patch_id string, target_type string, target_id string, requested_at timestamp, changes map<string,string>")
    checked = P.check_transaction_patches(patches, tx)
    r = P.patch_sales(checked, tx).collect()[0]
    assert (r.subtotal, r.vat_amount, r.description) == (Decimal("0.05"), Decimal("0.00"), "new note")

