"""Edit-request jobs: apply patches to products and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import patches as P
from lotledger.operators.audit import edit_eligibility
from lotledger.plans.output import output_folder, store
from lotledger.sources import sinks
from lotledger.sources.checkpoints import materialize
from lotledger.sources.tables import LedgerTables


def _t(spark: SparkSession, tables_dir: str) -> LedgerTables:
    return LedgerTables(spark, tables_dir)


def _checked_tx(t: LedgerTables) -> DataFrame:
    el = edit_eligibility(t.transactions, t.stock_lots)
    return P.check_transaction_patches(t.ledger_patches, t.transactions, el)


def patch_products(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every catalogue product after its accepted edit requests.

    Writes the catalogue to ``products`` and refused requests with their reason to ``rejected_patches``.
    """
    t = _t(spark, tables_dir)
    out, checked = P.patch_products(t.ledger_patches, t.products, t.transactions)
    out = materialize(out)
    store(spark, "patch_products", out_root, products=out.drop("patches_applied"),
          rejected_patches=checked.where("not accepted").select(P.REJECTED_COLUMNS))
    return out


def _checked_and_stored(spark: SparkSession, t: LedgerTables, kind: str, out_root: str | None) -> DataFrame:
    """All transaction edits with their decision; writes the refused ones that concern ``kind``."""
    checked = materialize(_checked_tx(t))
    store(spark, f"patch_{kind}s", out_root, rejected_patches=P.rejected_for(checked, kind))
    return checked


def patch_sales(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Sales changed by accepted edits, with totals recomputed; refused edits are written with their reason."""
    t = _t(spark, tables_dir)
    return P.patch_sales(_checked_and_stored(spark, t, "sale", out_root), t.transactions)


def patch_expenses(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Expenses changed by accepted edits; refused edits are written with their reason."""
    t = _t(spark, tables_dir)
    return P.patch_expenses(_checked_and_stored(spark, t, "expense", out_root), t.transactions)


def patch_adjustments(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Revaluation adjustments changed by accepted edits (description and date only); refused edits are written."""
    t = _t(spark, tables_dir)
    return P.patch_adjustments(_checked_and_stored(spark, t, "adjustment", out_root), t.transactions)


def patch_purchases(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Purchases and their lots changed by accepted, guarded edits.

    Writes refused edits with their reason, and the supplier list with the suppliers that edits name
    for the first time; the lots carry these suppliers' ids.
    """
    t = _t(spark, tables_dir)
    checked = materialize(_checked_tx(t))
    suppliers = P.suppliers_with_edits(checked, t.suppliers)
    store(spark, "patch_purchases", out_root, suppliers=suppliers, rejected_patches=P.rejected_for(checked, "purchase"))
    return P.patch_purchases(checked, t.transactions, t.stock_lots, suppliers)


def _overlay(base: DataFrame, patched: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Replace columns of ``base`` rows found in ``patched`` (matched on ``key``)."""
    sel = patched.select(F.col(key).alias("_k"), *[F.col(src).alias(f"_n_{dst}") for dst, src in cols.items()],
                         F.lit(True).alias("_hit"))
    j = base.join(sel, base[key] == F.col("_k"), "left")
    out = [F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).cast(base.schema[c].dataType).alias(c)
           if c in cols else F.col(c) for c in base.columns]
    return j.select(*out)


def apply_patches(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                  name: str = "patched") -> DataFrame:
    """Route every edit request, write a new snapshot plus rejects, and return each request's decision."""
    t = _t(spark, tables_dir)
    products, prod_checked = P.patch_products(t.ledger_patches, t.products, t.transactions)
    tx_checked = materialize(_checked_tx(t))
    suppliers = P.suppliers_with_edits(tx_checked, t.suppliers)
    tx = t.transactions
    tx = _overlay(tx, P.patch_sales(tx_checked, t.transactions), "id", {
        c: c for c in ("description", "occurred_at", "unit_price", "vat_rate", "subtotal", "vat_amount",
                       "gross_profit")})
    tx = _overlay(tx, P.patch_expenses(tx_checked, t.transactions), "id", {
        c: c for c in ("description", "occurred_at", "unit_price", "subtotal")})
    tx = _overlay(tx, P.patch_adjustments(tx_checked, t.transactions), "id", {
        c: c for c in ("description", "occurred_at")})
    purchases = P.patch_purchases(tx_checked, t.transactions, t.stock_lots, suppliers)
    tx = _overlay(tx, purchases, "id", {c: c for c in ("description", "occurred_at", "quantity", "unit_price",
                                                       "subtotal")})
    lot_rows = purchases.where(F.col("lot_id").isNotNull()).drop("id").withColumnRenamed("lot_id", "id")
    lots = _overlay(t.stock_lots, lot_rows, "id", {
        "quantity_in": "lot_quantity_in", "quantity_remaining": "lot_quantity_remaining",
        "unit_cost": "lot_unit_cost", "carrying_unit_cost": "lot_carrying_unit_cost",
        "purchase_date": "purchase_date", "supplier_id": "supplier_id"})
    decisions = (prod_checked.select("patch_id", "target_type", "target_id", F.lit("product").alias("target_kind"),
                                     "accepted", "reason")
                 .unionByName(tx_checked.select("patch_id", "target_type", "target_id", "target_kind",
                                                "accepted", "reason")))
    others = t.ledger_patches.where(~F.col("target_type").isin("product", "transaction")).select(
        "patch_id", "target_type", "target_id", F.lit(None).cast("string").alias("target_kind"),
        F.lit(False).alias("accepted"), F.lit("unknown_target_type").alias("reason"))
    decisions = decisions.unionByName(others)
    root = out_root or output_folder(spark, "apply_patches")
    snap = sinks.write_snapshot(spark, root, name, {
        "products": (products.drop("patches_applied"), []),
        "ledger_entries": (tx.withColumn("month", sinks.ledger_month()), ["month"]),
        "stock_lots": (lots, []),
        "suppliers": (suppliers, []),
        "rejected_patches": (decisions.where(~F.col("accepted")), []),
    })
    return spark.read.parquet(f"{snap}/rejected_patches").unionByName(decisions.where(F.col("accepted")))
