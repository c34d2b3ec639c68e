"""Jobs that keep a ledger in order: merge twin products, carry corrected costs through, migrate older shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import upkeep
from lotledger.operators.books import as_declared
from lotledger.operators.lots import conform_lots
from lotledger.plans.output import store, stored
from lotledger.sources.checkpoints import materialize
from lotledger.sources.tables import LedgerTables


def merge_products(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge catalogue entries that are one product, and total what each that stays now holds.

    Writes the shop with the products that stay (``products``, ``suppliers``, ``stock_lots``, ``ledger_entries``), which reports can
    read, and ``merged_products``, from each merged id to the one that stays. Merging that shop again changes nothing.
    """
    t = LedgerTables(spark, tables_dir)
    staying = materialize(upkeep.staying_products(t.products))
    store(spark, "merge_products", out_root,
          products=t.products.join(staying.where("id = stays").select("id"), "id", "left_semi"), suppliers=t.suppliers,
          stock_lots=upkeep.with_staying_product(t.stock_lots, staying),
          ledger_entries=upkeep.with_staying_product(t.transactions, staying),
          merged_products=staying.where("id <> stays"))
    return upkeep.merged_totals(staying, t.stock_lots, t.transactions)


def restate_costs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Sales that used stock whose purchase cost was corrected since, with the cost and gross profit they should have had.

    Writes ``sales`` with their corrected trail, the corrected ``purchases`` and ``stock_lots``, and
    ``gross_profit_change`` per month. Selling prices stay.
    """
    t = LedgerTables(spark, tables_dir)
    corrections = materialize(upkeep.cost_corrections(t.ledger_patches, t.transactions))
    lots = materialize(upkeep.corrected_lots(t.stock_lots, corrections))
    sales = materialize(upkeep.restated_sales(t.transactions, lots))
    written = store(spark, "restate_costs", out_root, sales=sales, purchases=upkeep.corrected_purchases(t.transactions, corrections),
                    stock_lots=lots, gross_profit_change=upkeep.gross_profit_change(sales))
    return stored(spark, written, "sales").select(
        F.col("id").alias("sale_id"), "month", "old_cogs", F.col("cogs").alias("new_cogs"), F.col("gross_profit").alias("new_gross_profit"))


def migrate_ledger(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Upgrade a shop kept in the older layout, and return its lots as they are kept from now on.

    Writes ``suppliers`` (one per name), ``stock_lots`` with their supplier and purchase, ``ledger_entries`` without
    repeated copies, and ``rejected_lots`` with the rules they break.
    """
    t = LedgerTables(spark, tables_dir)
    suppliers = materialize(upkeep.one_supplier_per_name(t.suppliers, t.stock_lots))
    written = store(spark, "migrate_ledger", out_root, suppliers=as_declared(suppliers, "suppliers"),
                    stock_lots=upkeep.migrated_lots(t.stock_lots, t.suppliers, suppliers, t.transactions),
                    ledger_entries=t.transactions, rejected_lots=conform_lots(t.stock_lots).where("rejected").drop("rejected"))
    return stored(spark, written, "stock_lots").select(
        F.col("id").alias("lot_id"), "product_id", "supplier", "purchase_date", "quantity_in", "quantity_remaining", "unit_cost",
        "carrying_unit_cost", "source_transaction_id")
