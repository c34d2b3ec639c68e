"""Report and inventory jobs over the ledger tables.

Each job takes (spark, tables_dir, **parameters) and returns a lazy
DataFrame. Defaults follow the ledger's reporting conventions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.time import parse_date
from lotledger.operators import activity, audit, catalogue, inventory, invoices, orders_report, reports
from lotledger.operators.ingest import explode_orders as explode_order_requests
from lotledger.plans.output import store
from lotledger.sources.archive import read_invoice_folder
from lotledger.sources.checkpoints import materialize
from lotledger.sources.tables import LedgerTables

AS_OF = dt.date(2024, 6, 30)
HISTORY_START = dt.date(2023, 1, 1)
REPORT_START = dt.date(2024, 6, 1)


def _t(spark: SparkSession, tables_dir: str) -> LedgerTables:
    return LedgerTables(spark, tables_dir)


# Inventory ----------------------------------------------------------------

def inventory_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active product: stock, carrying value and the next FIFO lot's costs."""
    t = _t(spark, tables_dir)
    return inventory.inventory_position(t.products, t.stock_lots).select(inventory.POSITION_COLS)


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total carrying value, active product count and low-stock count."""
    t = _t(spark, tables_dir)
    return inventory.inventory_summary(t.products, t.stock_lots)


def low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products at or below their reorder level."""
    t = _t(spark, tables_dir)
    return inventory.low_stock(t.products, t.stock_lots)


def low_stock_top(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The k low-stock products with the least stock."""
    t = _t(spark, tables_dir)
    return inventory.low_stock_top(t.products, t.stock_lots, k)


def price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed or suggested price of each active product with restock and sellable flags."""
    t = _t(spark, tables_dir)
    return inventory.price_list(t.products, t.stock_lots)


def estimate_nrv(spark: SparkSession, tables_dir: str, selling_cost=Decimal(0)) -> DataFrame:
    """Proposed net realisable value per stocked product and the change it would post."""
    t = _t(spark, tables_dir)
    return inventory.estimate_nrv(t.products, t.stock_lots, selling_cost)


def quote_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale order lines priced against current stock without consuming it."""
    t = _t(spark, tables_dir)
    lines = explode_order_requests(t.order_requests)
    return inventory.quote_sales(lines, t.products, t.stock_lots)


def aged_stock(spark: SparkSession, tables_dir: str, as_of=AS_OF, min_age: int = 14) -> DataFrame:
    """Open stock per product bought at least ``min_age`` days before ``as_of``."""
    t = _t(spark, tables_dir)
    return inventory.aged_stock(t.products, t.stock_lots, parse_date(as_of), min_age)


# Catalogue -----------------------------------------------------------------

def classify_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flower family (and rose colour) of every catalogue product."""
    return catalogue.classify_products(_t(spark, tables_dir).products)


def duplicate_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sharing a name once case and outer spaces are ignored."""
    return catalogue.duplicate_product_names(_t(spark, tables_dir).products)


# Profit and loss -------------------------------------------------------------

def pnl_day(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Profit and loss of one local business day."""
    return reports.pnl_day(_t(spark, tables_dir).transactions, parse_date(as_of))


def pnl_month(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Month-to-date profit and loss up to the end of a local day, with VAT."""
    return reports.pnl_month(_t(spark, tables_dir).transactions, parse_date(as_of))


def tax_estimate(spark: SparkSession, tables_dir: str, as_of=AS_OF, rate: str = "0.005",
                 enabled: bool = False) -> DataFrame:
    """Month-to-date final turnover tax beside VAT collected."""
    return reports.tax_estimate(_t(spark, tables_dir).transactions, parse_date(as_of), rate, enabled)


def daily_series(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=7) -> DataFrame:
    """Revenue and gross profit for each of the last N local days, zero-filled."""
    return reports.daily_series(_t(spark, tables_dir).transactions, parse_date(as_of), days)


def monthly_pnl_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and loss, VAT and purchases for every local month of the ledger."""
    return reports.monthly_pnl_history(_t(spark, tables_dir).transactions)


def product_profitability(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=AS_OF) -> DataFrame:
    """Per product over a local date range: sales, cost, profit, margin and revaluations."""
    t = _t(spark, tables_dir)
    return reports.product_profitability(t.transactions, t.products, parse_date(start), parse_date(end))


def sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales revenue and gross profit per local month and product category."""
    t = _t(spark, tables_dir)
    return reports.sales_by_category_month(t.transactions, t.products)


def supplier_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase spending per local month and supplier."""
    t = _t(spark, tables_dir)
    return activity.supplier_spend(t.transactions, t.stock_lots, t.suppliers)


def write_down_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write-downs and reversals per product and local month."""
    return reports.write_down_history(_t(spark, tables_dir).transactions)


def expense_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating expenses per local month and description."""
    return reports.expense_breakdown(_t(spark, tables_dir).transactions)


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities bought and sold per product and local day."""
    return reports.stock_movements(_t(spark, tables_dir).transactions)


def sales_report(spark: SparkSession, tables_dir: str, start=REPORT_START, end=AS_OF) -> DataFrame:
    """Numbered sales between two local dates with product name and unit."""
    t = _t(spark, tables_dir)
    return reports.sales_report(t.transactions, t.products, parse_date(start), parse_date(end))


def sales_totals(spark: SparkSession, tables_dir: str, start=REPORT_START, end=AS_OF) -> DataFrame:
    """Totals under the sales report."""
    t = _t(spark, tables_dir)
    rows = reports.sales_in_range(t.transactions, t.products, parse_date(start), parse_date(end))
    return reports.sales_totals(rows)


# Transaction views -----------------------------------------------------------

def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with product, lot, supplier and invoice details."""
    t = _t(spark, tables_dir)
    return activity.enrich_transactions(t.transactions, t.products, t.stock_lots, t.suppliers) \
        .select(activity.ENRICH_COLS)


def recent_transactions(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The newest transactions by reporting time, enriched."""
    t = _t(spark, tables_dir)
    return activity.recent_transactions(t.transactions, t.products, t.stock_lots, t.suppliers, n)


def activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, label and signed display amount of every transaction."""
    t = _t(spark, tables_dir)
    return activity.activity_feed(t.transactions, t.products)


def sale_receipts(spark: SparkSession, tables_dir: str, prefix: str = "INV") -> DataFrame:
    """One receipt record per sale line."""
    t = _t(spark, tables_dir)
    return activity.sale_receipts(t.transactions, t.products, prefix)


def sale_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale order: totals and its ordered lines."""
    return activity.sale_order_totals(_t(spark, tables_dir).transactions)


def purchase_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase order: line count, total cost and lines with their lots."""
    t = _t(spark, tables_dir)
    return activity.purchase_order_summary(t.transactions, t.stock_lots)


# Audits ------------------------------------------------------------------

def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken check, not-null, uniqueness or reference rule of the ledger tables."""
    t = _t(spark, tables_dir)
    return audit.audit_constraints(t.products, t.suppliers, t.stock_lots, t.transactions)


def allocation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted sales whose FIFO trail disagrees with their quantity, cost or lots."""
    t = _t(spark, tables_dir)
    return audit.allocation_audit(t.transactions, t.stock_lots)


def cogs_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of goods sold per supplier via the allocation trails."""
    t = _t(spark, tables_dir)
    return audit.cogs_by_supplier(t.transactions, t.stock_lots, t.suppliers)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one order, with their lift over chance."""
    return orders_report.products_bought_together(_t(spark, tables_dir).transactions)


def supplier_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, days between a purchase order and the first sale that draws on its lots."""
    t = _t(spark, tables_dir)
    return orders_report.supplier_lead_times(t.transactions, t.stock_lots, t.suppliers)


def edit_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit guards of each purchase: lot linked and untouched, date and unit locks."""
    t = _t(spark, tables_dir)
    return audit.edit_eligibility(t.transactions, t.stock_lots)


def match_lots_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unambiguous links from unlinked lots to purchases made within ten seconds."""
    t = _t(spark, tables_dir)
    return audit.match_lots_to_purchases(t.stock_lots, t.transactions)


# Invoices ------------------------------------------------------------------

def link_invoices(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Purchases receiving an invoice, one winning link per order.

    Writes the ledger with these purchases' invoices to ``ledger_entries`` and refused links with a
    reason to ``rejected_links``.
    """
    t = _t(spark, tables_dir)
    applied, refused = invoices.link_invoices(t.invoice_links, t.transactions)
    applied = materialize(applied)
    store(spark, "link_invoices", out_root, ledger_entries=invoices.with_invoices(t.transactions, applied),
          rejected_links=refused)
    return applied


def invoice_ownership(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Archive files owned by a purchase order, and orphans, whose list is written to ``orphans``."""
    t = _t(spark, tables_dir)
    owned = invoices.invoice_ownership(t.invoice_files, t.transactions)
    store(spark, "invoice_ownership", out_root, orphans=owned.where("not owned").select("path", "first_segment"))
    return owned


def resolve_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored file, type and download name of each recorded invoice."""
    t = _t(spark, tables_dir)
    return invoices.resolve_invoices(t.transactions, t.invoice_files)


def audit_invoice_files(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive audit with a safe display name per file.

    With ``archive_dir`` the files of that folder are audited instead of the archive table; their names come from the purchases.
    """
    t = _t(spark, tables_dir)
    if archive_dir is None:
        return invoices.audit_invoice_files(t.invoice_files)
    return invoices.audit_invoice_files(invoices.with_recorded_names(read_invoice_folder(spark, archive_dir), t.transactions))


def invoice_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local month: purchases, recorded invoices and stored invoices."""
    t = _t(spark, tables_dir)
    return invoices.invoice_coverage(t.transactions, t.invoice_files)


def dashboard(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=7) -> DataFrame:
    """Today, month, inventory totals, restock list and daily chart in one row."""
    from lotledger.operators.dashboard import dashboard as build

    t = _t(spark, tables_dir)
    return build(t.transactions, t.products, t.stock_lots, parse_date(as_of), days)


def margin_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realised margin of sales per product and local month against the catalogue target."""
    t = _t(spark, tables_dir)
    return reports.margin_drift(t.transactions, t.products)
