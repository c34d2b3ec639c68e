"""Reports on whole orders of the posted ledger: what sells together, and how long purchases take to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.text import blank_to_empty_key
from lotledger.functions.time import local_date
from lotledger.operators.lots import supplier_display


def products_bought_together(transactions: DataFrame) -> DataFrame:
    """Pairs of products in one sale order, and how much more often they meet than by chance.

    An order has at most a few dozen lines, so its pairs are made within its own row.
    """
    sales = transactions.where("type = 'sale' and product_id is not null").select("group_id", "product_id")
    baskets = sales.groupBy("group_id").agg(F.array_sort(F.collect_set("product_id")).alias("ids"))
    per_product = sales.distinct().groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = F.expr("flatten(transform(ids, (a, i) -> transform(slice(ids, i + 2, size(ids)), b -> (a as a, b as b))))")
    together = (baskets.where(F.size("ids") > 1).select(F.explode(pairs).alias("p"))
                .groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(F.count("*").alias("orders")))
    total = baskets.agg(F.count("*").alias("total"))
    chance = F.col("orders_a") * F.col("orders_b")
    return (together.join(per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .join(F.broadcast(total))
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.col("total") / chance).cast("double").alias("lift")))


def supplier_lead_times(transactions: DataFrame, stock_lots: DataFrame, suppliers: DataFrame,
                        cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per supplier, local days from a purchase order to the first later sale that draws on its lots.

    An order with lots of several suppliers counts for each, by that supplier's lots alone. Lots
    whose purchase is unknown are left out; orders not sold from yet count in ``orders`` only.
    """
    purchases = transactions.where("type = 'purchase'")
    ordered = purchases.groupBy("group_id").agg(F.min("created_at").alias("ordered_at"))
    lots = supplier_display(stock_lots.dropDuplicates(["id"]), suppliers).select(
        F.col("id").alias("lot_id"), F.col("source_transaction_id").alias("purchase_id"),
        blank_to_empty_key("supplier_name").alias("supplier"))
    of_order = (lots.join(purchases.select(F.col("id").alias("purchase_id"), "group_id"), "purchase_id")
                .join(ordered, "group_id").select("lot_id", "supplier", "group_id", "ordered_at"))
    drawn = transactions.where("type = 'sale'").select("created_at", F.explode("fifo_allocations.batch_id").alias("lot_id"))
    first = (of_order.join(drawn.distinct(), "lot_id", "left").groupBy("supplier", "group_id", "ordered_at")
             .agg(F.min(F.when(F.col("created_at") >= F.col("ordered_at"), F.col("created_at"))).alias("sold_at")))
    days = F.datediff(local_date("sold_at", cfg), local_date("ordered_at", cfg))
    return first.groupBy("supplier").agg(
        F.count("*").alias("orders"), F.count("sold_at").alias("sold_orders"), F.mean(days).alias("mean_days"),
        F.median(days).alias("median_days"), F.max(days).alias("max_days"))
