"""Reports over posted transactions.

``transactions`` is the distinct transaction table (one row per id). Day and
month filters compare the raw ``occurred_at`` column with constant instants,
so they reach the Parquet scan; grouping keys use the local date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.time import instant, local_date, local_month
from lotledger.schemas import MONEY_SUM, QTY_SUM



def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _sum_type(t: str, col: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("type") == t, F.col(col))), _zero()).cast(MONEY_SUM)


def pnl_columns(with_vat: bool = False, with_purchases: bool = False) -> list[Column]:
    cols = [
        _sum_type("sale", "subtotal").alias("revenue"),
        _sum_type("sale", "cogs").alias("cogs"),
        _sum_type("sale", "gross_profit").alias("gross_profit"),
        _sum_type("expense", "subtotal").alias("expenses"),
        _sum_type("adjustment", "gross_profit").alias("adjustments"),
    ]
    if with_vat:
        cols.append(_sum_type("sale", "vat_amount").alias("vat"))
    if with_purchases:
        cols.append(_sum_type("purchase", "subtotal").alias("purchases"))
    return cols


def _operating(df: DataFrame, order: list[str]) -> DataFrame:
    op = (F.col("gross_profit") - F.col("expenses") + F.col("adjustments")).cast(MONEY_SUM)
    return df.withColumn("operating_profit", op).select(*order)


PNL = ["revenue", "cogs", "gross_profit", "expenses", "adjustments", "operating_profit"]


def in_local_days(first: dt.date, last: dt.date, cfg: LedgerConfig = DEFAULT) -> Column:
    """occurred_at within local days first..last inclusive (half-open instants)."""
    lo = cfg.local_midnight_epoch(first)
    hi = cfg.local_midnight_epoch(last + dt.timedelta(days=1))
    return (F.col("occurred_at") >= instant(lo)) & (F.col("occurred_at") < instant(hi))


def pnl_day(transactions: DataFrame, as_of: dt.date, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Profit and loss of one local day; zeros when nothing happened."""
    day = transactions.where(in_local_days(as_of, as_of, cfg)).agg(*pnl_columns())
    return _operating(day, PNL)


def pnl_month(transactions: DataFrame, as_of: dt.date, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Month to date, up to the end of local day ``as_of``, with VAT collected."""
    first = as_of.replace(day=1)
    m = transactions.where(in_local_days(first, as_of, cfg)).agg(*pnl_columns(with_vat=True))
    return _operating(m, PNL + ["vat"])


def tax_estimate(transactions: DataFrame, as_of: dt.date, rate: str = "0.005",
                 enabled: bool = False, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Final turnover tax on month-to-date revenue, beside VAT collected."""
    m = pnl_month(transactions, as_of, cfg)
    r = F.lit(rate).cast("decimal(6,5)")
    tax = F.round(F.col("revenue") * r, 2) if enabled else F.lit(0)
    return m.select("revenue", "vat", r.alias("rate"), tax.cast(MONEY_SUM).alias("turnover_tax"))


def clamp_days(days) -> int:
    if days is None:
        return 7
    return max(1, min(90, int(days)))


def daily_series(transactions: DataFrame, as_of: dt.date, days=7,
                 cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Revenue and gross profit of each of the last N local days, zero-filled."""
    n = clamp_days(days)
    first = as_of - dt.timedelta(days=n - 1)
    spark = transactions.sparkSession
    sales = (transactions.where((F.col("type") == "sale") & in_local_days(first, as_of, cfg))
             .groupBy(local_date("occurred_at", cfg).alias("date"))
             .agg(F.sum("subtotal").alias("_rev"), F.sum("gross_profit").alias("_gp")))
    cal = spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    j = cal.join(sales, "date", "left")
    return j.select(
        "date", F.date_format("date", "dd MMM").alias("label"),
        F.coalesce(F.col("_rev"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.col("_gp"), _zero()).cast(MONEY_SUM).alias("gross_profit"))


def monthly_pnl_history(transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Profit and loss, VAT and purchases for every local month with any transaction."""
    m = transactions.groupBy(local_month("occurred_at", cfg).alias("month")).agg(
        *pnl_columns(with_vat=True, with_purchases=True))
    return _operating(m, ["month"] + PNL + ["vat", "purchases"])


def product_profitability(transactions: DataFrame, products: DataFrame, start: dt.date,
                          end: dt.date, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per product over local dates start..end: sales, cost, profit, margin, revaluations."""
    t = transactions.where(in_local_days(start, end, cfg) & F.col("product_id").isNotNull()
                           & F.col("type").isin("sale", "adjustment"))
    sale = F.col("type") == "sale"
    agg = t.groupBy("product_id").agg(
        F.count(F.when(sale, 1)).alias("sales"),
        F.coalesce(F.sum(F.when(sale, F.col("quantity"))), F.lit(0)).cast(QTY_SUM).alias("quantity"),
        _sum_type("sale", "subtotal").alias("revenue"),
        _sum_type("sale", "cogs").alias("cogs"),
        _sum_type("sale", "gross_profit").alias("gross_profit"),
        _sum_type("adjustment", "gross_profit").alias("adjustments"))
    names = products.select(F.col("id").alias("product_id"), "name").dropDuplicates(["product_id"])
    margin = F.when(F.col("revenue") != 0,
                    F.col("gross_profit").cast("double") / F.col("revenue").cast("double"))
    return agg.join(names, "product_id", "left").select(
        "product_id", "name", "sales", "quantity", "revenue", "cogs", "gross_profit",
        "adjustments", margin.alias("margin"))


def sales_by_category_month(transactions: DataFrame, products: DataFrame,
                            cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Sales revenue and gross profit per local month and normalised category."""
    sales = transactions.where(F.col("type") == "sale")
    cats = products.select(F.col("id").alias("_pid"), F.lower(F.trim("category")).alias("_cat")) \
        .dropDuplicates(["_pid"])
    j = sales.join(cats, sales["product_id"] == cats["_pid"], "left")
    return j.groupBy(local_month("occurred_at", cfg).alias("month"),
                     F.coalesce(F.col("_cat"), F.lit("unknown")).alias("category")).agg(
        F.count("*").alias("sales"),
        F.sum("quantity").cast(QTY_SUM).alias("quantity"),
        F.sum("subtotal").cast(MONEY_SUM).alias("revenue"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("gross_profit"))


def write_down_history(transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per product and local month: write-downs, reversals and their net."""
    adj = transactions.where(F.col("type") == "adjustment")
    gp = F.col("gross_profit")
    return adj.groupBy("product_id", local_month("occurred_at", cfg).alias("month")).agg(
        F.coalesce(F.sum(F.when(gp < 0, gp)), _zero()).cast(MONEY_SUM).alias("write_downs"),
        F.coalesce(F.sum(F.when(gp > 0, gp)), _zero()).cast(MONEY_SUM).alias("reversals"),
        F.count("*").alias("assessments")
    ).select("product_id", "month", "write_downs", "reversals",
             (F.col("write_downs") + F.col("reversals")).cast(MONEY_SUM).alias("net"), "assessments")


def expense_breakdown(transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Operating expenses per local month and normalised description, with monthly share."""
    exp = transactions.where(F.col("type") == "expense")
    per = exp.groupBy(local_month("occurred_at", cfg).alias("month"),
                      F.coalesce(F.lower(F.trim("description")), F.lit("")).alias("label")).agg(
        F.count("*").alias("expenses"), F.sum("subtotal").cast(MONEY_SUM).alias("amount"))
    w = Window.partitionBy("month")
    total = F.sum("amount").over(w)
    return per.select("month", "label", "expenses", "amount",
                      F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share"))


def stock_movements(transactions: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per product and local day: quantities bought and sold and the net movement."""
    t = transactions.where(F.col("type").isin("purchase", "sale") & F.col("product_id").isNotNull())
    z = F.lit(0).cast(QTY_SUM)
    agg = t.groupBy("product_id", local_date("occurred_at", cfg).alias("local_date")).agg(
        F.coalesce(F.sum(F.when(F.col("type") == "purchase", F.col("quantity"))), z).cast(QTY_SUM).alias("bought"),
        F.coalesce(F.sum(F.when(F.col("type") == "sale", F.col("quantity"))), z).cast(QTY_SUM).alias("sold"),
        F.count("*").alias("lines"))
    return agg.select("product_id", "local_date", "bought", "sold",
                      (F.col("bought") - F.col("sold")).cast("decimal(25,3)").alias("net"), "lines")


SALES_REPORT_COLS = ["row_no", "id", "occurred_at", "product_name", "unit", "quantity",
                     "unit_price", "subtotal", "vat_rate", "vat_amount", "cogs", "gross_profit",
                     "description"]


def sales_in_range(transactions: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                   cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Sales between two local dates with product name and unit (unnumbered)."""
    if start > end:
        raise ValueError(f"report start {start} is after end {end}")
    sales = transactions.where((F.col("type") == "sale") & in_local_days(start, end, cfg))
    names = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"),
                            "unit").dropDuplicates(["_pid"])
    return sales.join(names, sales["product_id"] == names["_pid"], "left").drop("_pid")


def number_rows(df: DataFrame, order: list[str], cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """1-based row numbers in (occurred_at, id) order without a one-partition window.

    Rows are numbered within each minute of ``occurred_at`` (a busy day is
    still spread over many tasks), and each minute is offset by the count of
    rows in earlier minutes, from a small per-minute table.
    """
    d = df.withColumn("_minute", F.floor(F.unix_seconds("occurred_at") / 60))
    counts = d.groupBy("_minute").agg(F.count("*").alias("_n"))
    offsets = counts.select("_minute", (F.sum("_n").over(Window.orderBy("_minute")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("_minute").orderBy(*order)
    numbered = d.withColumn("_rn", F.row_number().over(w)).join(offsets, "_minute")
    return numbered.withColumn("row_no", (F.col("_off") + F.col("_rn")).cast("long")).drop("_minute", "_rn", "_off")


def sales_report(transactions: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                 cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Sales between two local dates, numbered in (occurred_at, id) order. No row cap."""
    rows = sales_in_range(transactions, products, start, end, cfg)
    return number_rows(rows, ["occurred_at", "id"], cfg).select(SALES_REPORT_COLS)


def sales_totals(report: DataFrame) -> DataFrame:
    """Line count and sums under the sales report; zeros when it is empty."""
    return report.agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(QTY_SUM).alias("quantity"),
        F.coalesce(F.sum("subtotal"), _zero()).cast(MONEY_SUM).alias("net_sales"),
        F.coalesce(F.sum("vat_amount"), _zero()).cast(MONEY_SUM).alias("vat"),
        F.coalesce(F.sum("cogs"), _zero()).cast(MONEY_SUM).alias("cogs"),
        F.coalesce(F.sum("gross_profit"), _zero()).cast(MONEY_SUM).alias("gross_profit"))


def margin_drift(transactions: DataFrame, products: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per product and local month: realised margin of posted sales against the target margin.

    A negative drift means sales earned less than the catalogue margin, for
    example because costs rose faster than fixed prices.
    """
    sales = transactions.where((F.col("type") == "sale") & F.col("product_id").isNotNull())
    per = sales.groupBy("product_id", local_month("occurred_at", cfg).alias("month")).agg(
        F.count("*").alias("sales"),
        F.sum("subtotal").cast(MONEY_SUM).alias("revenue"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("gross_profit"))
    targets = products.select(F.col("id").alias("product_id"), "target_margin").dropDuplicates(["product_id"])
    realised = F.when(F.col("revenue") != 0,
                      F.col("gross_profit").cast("double") / F.col("revenue").cast("double"))
    return per.join(targets, "product_id", "left").select(
        "product_id", "month", "sales", "revenue", "gross_profit", realised.alias("realised_margin"),
        "target_margin", (realised - F.col("target_margin").cast("double")).alias("drift"))
