"""The dashboard: one nested row assembled from one-row aggregates.

Every part is an aggregate of bounded size (one row, at most k restock rows
and at most 90 chart days), so the cross joins below join single rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.operators import inventory, reports


def dashboard(transactions: DataFrame, products: DataFrame, stock_lots: DataFrame,
              as_of: dt.date, days=7, k: int = 6, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    day = reports.pnl_day(transactions, as_of, cfg).select(
        F.struct("revenue", "cogs", "gross_profit", "expenses", "adjustments").alias("today"))
    month = reports.pnl_month(transactions, as_of, cfg).select(
        F.struct("revenue", "cogs", "gross_profit", "expenses", "adjustments", "vat").alias("month"))
    inv = inventory.inventory_summary(products, stock_lots).select(
        F.struct(F.col("inventory_value").alias("value"), "product_count", "low_stock_count").alias("inventory"))
    low = inventory.low_stock_top(products, stock_lots, k).agg(
        F.collect_list(F.struct("rank", F.struct(
            F.col("product_id").alias("id"), "name", "category", "unit", "reorder_level", "stock").alias("v")))
        .alias("_l")).select(F.transform(F.array_sort("_l"), lambda x: x["v"]).alias("low_stock"))
    chart = reports.daily_series(transactions, as_of, days, cfg).agg(
        F.collect_list(F.struct("date", "label", "revenue", "gross_profit")).alias("_c")
    ).select(F.array_sort("_c").alias("chart"))
    return day.crossJoin(month).crossJoin(inv).crossJoin(low).crossJoin(chart)
