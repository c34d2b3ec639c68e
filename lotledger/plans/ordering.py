"""Order jobs: all-or-nothing admission, pricing of sale orders, posting of purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import orders, records
from lotledger.plans.output import rejected, store
from lotledger.sources.checkpoints import materialize
from lotledger.sources.tables import LedgerTables


def _decide(spark: SparkSession, tables_dir: str):
    t = LedgerTables(spark, tables_dir)
    decisions, lines = orders.admit_orders(t.order_requests, t.products, t.stock_lots)
    return t, decisions, lines


def admit_orders(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Each distinct order request: admitted whole, or refused as invalid or short of stock.

    Writes the refused requests as they came, with their reason, to ``refused_orders``.
    """
    t, decisions, _lines = _decide(spark, tables_dir)
    store(spark, "admit_orders", out_root,
          refused_orders=t.orders.join(rejected(decisions, "request_id"), "request_id"))
    return decisions


def price_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted sale orders with FIFO cost, line prices, order VAT and totals."""
    t, decisions, lines = _decide(spark, tables_dir)
    return orders.price_order_lines(lines, decisions, t.stock_lots, t.products)


def post_purchase_orders(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Lines of admitted purchase orders as lots with the order's supplier.

    Writes lots, purchase transactions, new products and a summary of each order together. An order
    with a cost too large for an amount is refused whole.
    """
    t, decisions, lines = _decide(spark, tables_dir)
    posted = materialize(orders.post_purchase_orders(lines, decisions, t.suppliers))
    store(spark, "post_purchase_orders", out_root, **records.purchase_order_records(posted, lines, t.products))
    return posted.select(orders.ORDERED_LOT_COLUMNS)
