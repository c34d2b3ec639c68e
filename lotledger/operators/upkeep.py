"""Upkeep of a ledger: twin products, corrected purchase costs, and shops kept in the older layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.text import blank_to_empty_key, name_key
from lotledger.functions.time import local_month
from lotledger.operators.audit import match_lots_to_purchases
from lotledger.operators.books import as_declared, new_supplier_id
from lotledger.operators.lots import accepted_lots, dedupe_suppliers
from lotledger.operators.patches import num
from lotledger.schemas import MONEY, QTY_SUM, VALUE_SUM

#: Restated amounts: a corrected cost times a quantity may pass what a ledger column holds.
WIDE_MONEY = "decimal(38,2)"


# Twin products --------------------------------------------------------------

def staying_products(products: DataFrame) -> DataFrame:
    """Each product ``id`` with the id that ``stays`` for it.

    Products are the same when name and unit agree but for case and outer spaces. Active ones stay
    before inactive ones, then the earliest. A product without a name is like no other.
    """
    rank = F.struct((~F.coalesce("is_active", F.lit(False))).alias("inactive"), "created_at", "id")
    keyed = products.select("id", name_key("name").alias("_name"), blank_to_empty_key("unit").alias("_unit"), rank.alias("_rank"))
    first = keyed.where(F.col("_name").isNotNull()).groupBy("_name", "_unit").agg(F.min("_rank")["id"].alias("_first"))
    return keyed.join(first, ["_name", "_unit"], "left").select("id", F.coalesce("_first", "id").alias("stays"))


def merged_totals(staying: DataFrame, stock_lots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per product that stays: how many others it takes in, and the stock, value and transactions of them all.

    Lots and transactions are summed per product before they meet the catalogue, so a busy product costs no more than others.
    """
    stock = accepted_lots(stock_lots).groupBy("product_id").agg(
        F.sum("quantity_remaining").alias("_stock"),
        F.sum(F.col("quantity_remaining") * F.col("carrying_unit_cost")).alias("_value"))
    entries = transactions.groupBy("product_id").agg(F.count("*").alias("_entries"))
    own = (staying.withColumnRenamed("id", "product_id").join(stock, "product_id", "left").join(entries, "product_id", "left"))
    return own.groupBy(F.col("stays").alias("product_id")).agg(
        (F.count("*") - 1).alias("merged"),
        F.coalesce(F.sum("_stock"), F.lit(0)).cast(QTY_SUM).alias("stock"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(VALUE_SUM).alias("value"),
        F.coalesce(F.sum("_entries"), F.lit(0)).alias("transactions"))


def with_staying_product(rows: DataFrame, staying: DataFrame) -> DataFrame:
    """``rows`` with the product that stays; those of products outside the catalogue are left as they are."""
    moved = staying.where("id <> stays").select(F.col("id").alias("_from"), F.col("stays").alias("_to"))
    return (rows.join(moved, F.col("product_id") == F.col("_from"), "left")
            .withColumn("product_id", F.coalesce("_to", "product_id")).drop("_from", "_to"))


# Corrected costs ------------------------------------------------------------

def cost_corrections(patches: DataFrame, transactions: DataFrame) -> DataFrame:
    """The last usable unit cost that edit requests give each purchase, as ``purchase_id`` and ``new_cost``.

    The request's other changes don't matter, nor does whether the purchase's stock has been sold since.
    """
    cost = num("unit_cost")
    asked = patches.where((F.col("target_type") == "transaction") & (cost > 0) & (cost <= 10 ** 12))
    last = asked.groupBy(F.col("target_id").alias("purchase_id")).agg(
        F.max_by(F.round(cost, 2).cast(MONEY), F.struct("requested_at", "patch_id")).alias("new_cost"))
    purchases = transactions.where("type = 'purchase'").select(F.col("id").alias("purchase_id"))
    return last.join(purchases, "purchase_id", "left_semi")


def corrected_carrying(new_cost: Column, carrying: Column, unit_cost: Column) -> Column:
    """Carrying cost after a correction: a written-down lot is never written up by it."""
    written_down = ~F.coalesce(carrying == unit_cost, F.lit(False))
    return F.when(carrying.isNotNull(), F.when(written_down, F.least(carrying, new_cost)).otherwise(new_cost)).cast(MONEY)


def corrected_lots(stock_lots: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lots of corrected purchases at their new cost, sold out or not."""
    lots = stock_lots.join(corrections, F.col("source_transaction_id") == F.col("purchase_id"))
    carrying = F.coalesce("carrying_unit_cost", "unit_cost")
    return (lots.withColumn("carrying_unit_cost", corrected_carrying(F.col("new_cost"), carrying, F.col("unit_cost")))
            .withColumn("unit_cost", F.col("new_cost")).select(stock_lots.columns))


def corrected_purchases(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    purchases = transactions.where("type = 'purchase'").join(corrections, F.col("id") == F.col("purchase_id"))
    return purchases.withColumns({
        "unit_price": F.col("new_cost"),
        "subtotal": F.round(F.col("quantity") * F.col("new_cost"), 2).cast(WIDE_MONEY)}).select(transactions.columns)


def restated_sales(transactions: DataFrame, lots: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Sales that drew on the corrected ``lots``, with trail, cost and gross profit as they should have been.

    Adds ``month`` (local), ``old_cogs`` and ``old_gross_profit``. Only the lots' new costs travel to a
    sale, as a map no longer than its own trail; the trail is then recomputed within the row.
    """
    sales = transactions.where("type = 'sale'")
    costs = lots.select(F.col("id").alias("batch_id"), F.col("unit_cost").alias("new_cost"))
    drawn = sales.select("id", F.explode("fifo_allocations.batch_id").alias("batch_id")).join(costs, "batch_id")
    per_sale = drawn.groupBy("id").agg(F.map_from_entries(F.collect_set(F.struct("batch_id", "new_cost"))).alias("_costs"))

    def corrected(part: Column) -> Column:
        new = F.try_element_at(F.col("_costs"), part["batch_id"])
        carrying = F.when(new.isNull(), part["carrying_unit_cost"]).otherwise(
            corrected_carrying(new, part["carrying_unit_cost"], part["unit_cost"]))
        return part.withField("carrying_unit_cost", carrying).withField("unit_cost", F.coalesce(new, part["unit_cost"]))

    def add(total: Column, part: Column) -> Column:
        return (total + F.coalesce(part["quantity"] * part["carrying_unit_cost"], F.lit(0))).cast(VALUE_SUM)

    cogs = F.round(F.aggregate("fifo_allocations", F.lit(0).cast(VALUE_SUM), add), 2).cast(WIDE_MONEY)
    return (sales.join(per_sale, "id")
            .withColumns({"month": local_month("occurred_at", cfg), "old_cogs": F.col("cogs"), "old_gross_profit": F.col("gross_profit"),
                          "fifo_allocations": F.transform("fifo_allocations", corrected)})
            .withColumn("cogs", cogs)
            .withColumn("gross_profit", (F.col("subtotal") - F.col("cogs")).cast(WIDE_MONEY)).drop("_costs"))


def gross_profit_change(restated: DataFrame) -> DataFrame:
    """Per local month, how many sales were restated and by how much their gross profit changed."""
    return restated.groupBy("month").agg(
        F.count("*").alias("sales"),
        F.sum(F.col("gross_profit") - F.col("old_gross_profit")).cast(WIDE_MONEY).alias("gross_profit_change"))


# Shops in the older layout --------------------------------------------------

def one_supplier_per_name(suppliers: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """Suppliers without twins, those named only on lots included; ``name_key`` finds each by its name."""
    found = dedupe_suppliers(suppliers, stock_lots)
    known = suppliers.select(F.col("id").alias("supplier_id"), F.col("created_at").alias("_known"))
    named = stock_lots.groupBy(name_key("supplier").alias("name_key")).agg(F.min("created_at").alias("_named"))
    return (found.join(known, "supplier_id", "left").join(named, "name_key", "left")
            .select(F.coalesce("supplier_id", new_supplier_id(F.col("name_key"))).alias("id"), "name",
                    F.coalesce("_known", "_named").alias("created_at"), "name_key"))


def lot_purchases(stock_lots: DataFrame, transactions: DataFrame) -> DataFrame:
    """The transaction behind each lot, as ``id`` and ``transaction_id``; none stands behind two accepted lots.

    A lot keeps the one it names if that exists, the smallest lot id first; one that names none gets its unambiguous match.
    """
    ids = transactions.select(F.col("id").alias("source_transaction_id"))
    own = (accepted_lots(stock_lots).join(ids, "source_transaction_id", "left_semi")
           .groupBy(F.col("source_transaction_id").alias("transaction_id")).agg(F.min("id").alias("id")))
    matched = match_lots_to_purchases(stock_lots, transactions).where("status = 'linked'")
    return own.select("id", "transaction_id").union(matched.select("lot_id", "transaction_id"))


def migrated_lots(stock_lots: DataFrame, suppliers: DataFrame, merged_suppliers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accepted lots in the current layout, with the supplier that is kept and the purchase behind them.

    ``suppliers`` are those the lots refer to, ``merged_suppliers`` what ``one_supplier_per_name`` made of them.
    """
    named = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("_master"), F.lit(True).alias("_known"))
    kept = merged_suppliers.select(F.col("name_key").alias("_key"), F.col("id").alias("_kept_id"), F.col("name").alias("_kept_name"))
    lots = (accepted_lots(stock_lots).drop("source_transaction_id").join(named, "supplier_id", "left")
            .withColumn("_key", name_key(F.when(F.col("_known"), F.col("_master")).otherwise(F.col("supplier"))))
            .join(kept, "_key", "left").join(lot_purchases(stock_lots, transactions), "id", "left"))
    return as_declared(lots.withColumns({"supplier_id": F.col("_kept_id"), "supplier": F.col("_kept_name"),
                                         "source_transaction_id": F.col("transaction_id")}), "stock_lots")
