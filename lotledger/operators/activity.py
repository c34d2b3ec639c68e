"""Transaction views: enrichment, activity list, receipts and order summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.time import local_date, local_month
from lotledger.operators.lots import lot_per_transaction, supplier_display
from lotledger.schemas import MONEY_SUM, QTY_SUM

ENRICH_COLS = ["id", "type", "product_name", "unit", "lot_quantity_in", "lot_quantity_remaining",
               "supplier", "has_invoice"]


def _names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"),
                           "unit").dropDuplicates(["_pid"])


def enrich_transactions(transactions: DataFrame, products: DataFrame, stock_lots: DataFrame,
                        suppliers: DataFrame) -> DataFrame:
    """Every transaction with product name and unit, its lot's quantities, supplier and invoice flag."""
    lots = supplier_display(lot_per_transaction(stock_lots), suppliers).select(
        F.col("source_transaction_id").alias("_tid"),
        F.col("quantity_in").alias("lot_quantity_in"),
        F.col("quantity_remaining").alias("lot_quantity_remaining"),
        F.col("supplier_name").alias("_supplier"))
    j = (transactions.join(_names(products), transactions["product_id"] == F.col("_pid"), "left")
         .join(lots, transactions["id"] == F.col("_tid"), "left"))
    return j.select(*[c for c in transactions.columns],
                    "product_name", "unit", "lot_quantity_in", "lot_quantity_remaining",
                    F.coalesce(F.col("_supplier"), F.lit("")).alias("supplier"),
                    F.col("supplier_invoice_path").isNotNull().alias("has_invoice"))


def recent_transactions(transactions: DataFrame, products: DataFrame, stock_lots: DataFrame,
                        suppliers: DataFrame, n: int = 100) -> DataFrame:
    """The newest n (1..100) transactions by reporting time, enriched.

    The top n is taken first (a bounded top-k per partition, then a merge),
    so the enrichment joins see at most n rows.
    """
    n = max(1, min(100, int(n)))
    top = transactions.orderBy(F.col("occurred_at").desc(), F.col("id").asc()).limit(n)
    e = enrich_transactions(top, products, stock_lots, suppliers)
    w = Window.orderBy(F.col("occurred_at").desc(), F.col("id").asc())
    return e.select(F.row_number().over(w).cast("int").alias("rank"), "id", "type", "occurred_at",
                    "description", "subtotal", "vat_amount", "gross_profit", "product_name", "unit",
                    "lot_quantity_in", "lot_quantity_remaining", "supplier", "has_invoice")


def activity_feed(transactions: DataFrame, products: DataFrame,
                  cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Display title, type label and signed display amount of each transaction."""
    j = transactions.join(_names(products), transactions["product_id"] == F.col("_pid"), "left")
    t = F.col("type")
    has_desc = F.col("description").isNotNull() & (F.col("description") != "")
    title = (F.when(has_desc, F.col("description"))
             .when(t == "sale", F.coalesce(F.col("product_name"), F.lit("Sale")))
             .when(t == "purchase", F.when(F.col("product_name").isNotNull(),
                                           F.concat(F.lit("Purchase "), F.col("product_name")))
                   .otherwise(F.lit("Purchase flowers")))
             .otherwise(F.lit("Operating expense")))
    label = t
    for k, v in reversed(list(cfg.type_labels.items())):
        label = F.when(t == k, F.lit(v)).otherwise(label)
    amount = F.when(t == "adjustment", F.col("gross_profit")).otherwise(
        F.col("subtotal") + F.col("vat_amount")).cast("decimal(17,2)")
    return j.select("id", "type", title.alias("title"), label.alias("label"),
                    amount.alias("amount"), "occurred_at")


def sale_receipts(transactions: DataFrame, products: DataFrame, prefix: str,
                  cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """One receipt record per sale line."""
    sales = transactions.where(F.col("type") == "sale")
    j = sales.join(_names(products), sales["product_id"] == F.col("_pid"), "left")
    number = F.concat_ws("-", F.lit(prefix), F.date_format(local_date("occurred_at", cfg), "yyyyMMdd"),
                         F.upper(F.substring("id", 1, 8)))
    note = F.when(F.col("product_name").isNull() | (F.col("description") != F.col("product_name")),
                  F.col("description"))
    return j.select("id", number.alias("receipt_no"), "occurred_at", "product_name", "unit",
                    "quantity", "unit_price", "subtotal",
                    (F.col("vat_rate") * 100).cast("decimal(9,5)").alias("vat_pct"), "vat_amount",
                    (F.col("subtotal") + F.col("vat_amount")).cast("decimal(17,2)").alias("total"),
                    note.alias("note"))


def _ordered_items(fields: list) -> F.Column:
    """Items of a group ordered by (created_at, id)."""
    items = F.collect_list(F.struct(F.col("created_at").alias("_c"), F.col("id").alias("_i"), *fields))
    return F.transform(F.array_sort(items), lambda x: x.dropFields("_c", "_i"))


def sale_order_totals(transactions: DataFrame) -> DataFrame:
    """Per sale order: lines, subtotal, VAT, total, cost, gross profit and ordered lines."""
    sales = transactions.where(F.col("type") == "sale")
    agg = sales.groupBy("group_id").agg(
        F.count("*").alias("lines"),
        F.sum("subtotal").cast(MONEY_SUM).alias("subtotal"),
        F.sum("vat_amount").cast(MONEY_SUM).alias("vat"),
        F.sum("cogs").cast(MONEY_SUM).alias("cogs"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("gross_profit"),
        _ordered_items([F.col("id"), F.col("product_id"), F.col("quantity"), F.col("unit_price"),
                        F.col("subtotal")]).alias("items"))
    return agg.select("group_id", "lines", "subtotal", "vat",
                      (F.col("subtotal") + F.col("vat")).cast(MONEY_SUM).alias("total"),
                      "cogs", "gross_profit", "items")


def purchase_order_summary(transactions: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """Per purchase order: lines, total cost and ordered lines with their lots."""
    lots = lot_per_transaction(stock_lots).select(F.col("source_transaction_id").alias("_tid"),
                                                  F.col("id").alias("lot_id"))
    p = transactions.where(F.col("type") == "purchase")
    j = p.join(lots, p["id"] == lots["_tid"], "left")
    return j.groupBy("group_id").agg(
        F.count("*").alias("lines"),
        F.sum("subtotal").cast(MONEY_SUM).alias("total"),
        _ordered_items([F.col("id"), F.col("lot_id"), F.col("product_id"), F.col("quantity"),
                        F.col("unit_price").alias("unit_cost")]).alias("items"))


def supplier_spend(transactions: DataFrame, stock_lots: DataFrame, suppliers: DataFrame,
                   cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Purchase spending per local month and supplier resolved through each purchase's lot."""
    lots = supplier_display(lot_per_transaction(stock_lots), suppliers).select(
        F.col("source_transaction_id").alias("_tid"), F.col("supplier_name").alias("_s"))
    p = transactions.where(F.col("type") == "purchase")
    j = p.join(lots, p["id"] == lots["_tid"], "left")
    sup = F.coalesce(F.lower(F.trim(F.col("_s"))), F.lit(""))
    return j.groupBy(local_month("occurred_at", cfg).alias("month"), sup.alias("supplier")).agg(
        F.count("*").alias("purchases"), F.sum("quantity").cast(QTY_SUM).alias("quantity"),
        F.sum("subtotal").cast(MONEY_SUM).alias("spend"))
