"""Intake jobs: command validation, order explosion, registration, simple postings,
lot conforming, supplier clean-up and ledger I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import name_key
from lotledger.functions.time import local_month, parse_date
from lotledger.operators import catalogue, ingest, lots, posting, records, reports
from lotledger.operators.books import as_declared, new_supplier_id
from lotledger.plans.output import output_folder, store, stored
from lotledger.sources.checkpoints import materialize
from lotledger.sources import sinks
from lotledger.sources.tables import LedgerTables, scan_ledger as scan
from lotledger.plans.reporting import AS_OF, REPORT_START


def _t(spark: SparkSession, tables_dir: str) -> LedgerTables:
    return LedgerTables(spark, tables_dir)


def ingest_commands(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One row per distinct command: local month, validity and sorted reason codes.

    One pass writes all commands, whole, under ``commands``: valid ones by local posting month in
    ``valid=true``, invalid ones with their reasons in ``valid=false``. A rerun after a stop gives the same.
    """
    t = _t(spark, tables_dir)
    checked = ingest.validate_commands(t.ledger_commands, t.products).withColumn("local_month", local_month("posted_at"))
    root = out_root or output_folder(spark, "ingest_commands")
    snapshot = sinks.write_snapshot(spark, root, "ingest_commands", {"commands": (checked, ["valid", "local_month"])})
    written = spark.read.schema(checked.schema).parquet(f"{snapshot}/commands")
    return written.select("command_id", "kind", "local_month", "valid", "reasons")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected commands per local posting day, kind and reason."""
    t = _t(spark, tables_dir)
    return ingest.reject_summary(t.ledger_commands, t.products)


def explode_orders(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Order requests as numbered lines; malformed orders as one rejected line.

    Writes the malformed requests as they came to ``malformed_orders``.
    """
    t = _t(spark, tables_dir)
    store(spark, "explode_orders", out_root, malformed_orders=t.orders.where(ingest.order_is_malformed()))
    return ingest.explode_orders(t.order_requests)


def register_products(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """New catalogue entries from valid purchase commands describing a new product.

    Writes the entries to ``new_products`` and the whole catalogue with them to ``products``.
    """
    t = _t(spark, tables_dir)
    new = materialize(catalogue.register_products(ingest.validate_commands(t.ledger_commands, t.products)))
    entries = as_declared(new.withColumn("id", F.col("product_id")), "products")
    snapshot = store(spark, "register_products", out_root, new_products=new, products=t.products.unionByName(entries))
    return stored(spark, snapshot, "new_products").select(
        "command_id", "name", "category", "unit", "reorder_level", "target_margin", "is_active")


def post_purchases(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Valid purchase commands posted as lots with linked purchase transactions.

    Writes both in one snapshot, with the purchases refused because their cost is too large for an amount.
    """
    t = _t(spark, tables_dir)
    v = ingest.validate_commands(t.ledger_commands, t.products)
    posted = materialize(posting.post_purchases(v, t.products, t.suppliers))
    store(spark, "post_purchases", out_root, **records.purchase_records(posted, "lot_id"))
    return posted.select(posting.PURCHASE_COLUMNS)


def post_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid expense commands posted as expense transactions."""
    return posting.post_expenses(_t(spark, tables_dir).commands)


def backfill_lots(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Opening lots conformed to the current layout, with rejects flagged.

    Writes the conformed lots to ``stock_lots`` and the rejected ones with their reasons to ``rejected_lots``.
    """
    t = _t(spark, tables_dir)
    conformed = lots.conform_lots(t.stock_lots)
    store(spark, "backfill_lots", out_root, stock_lots=as_declared(conformed.where("not rejected"), "stock_lots"),
          rejected_lots=conformed.where("rejected"))
    return lots.backfill_lots(t.stock_lots)


def dedupe_suppliers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One supplier per normalised name from the master list and lot text.

    Writes the master list to ``suppliers``, with those known from lots only as new entries.
    """
    t = _t(spark, tables_dir)
    found = materialize(lots.dedupe_suppliers(t.suppliers, t.stock_lots))
    first_lot = t.stock_lots.groupBy(name_key("supplier").alias("name_key")).agg(F.min("created_at").alias("created_at"))
    new = found.where("source = 'legacy'").join(first_lot, "name_key").withColumn("id", new_supplier_id(F.col("name_key")))
    store(spark, "dedupe_suppliers", out_root, suppliers=t.suppliers.unionByName(as_declared(new, "suppliers")))
    return found


def resolve_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lot's supplier id, filled from its free-text name when missing."""
    t = _t(spark, tables_dir)
    return lots.resolve_suppliers(t.stock_lots, t.suppliers)


def scan_ledger(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Typed read of the transaction table with optional filters (whole table by default)."""
    return scan(spark, tables_dir, **filters)


def write_ledger(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                 name: str = "ledger") -> DataFrame:
    """Write lots and transactions as one snapshot; return the transactions read back."""
    t = _t(spark, tables_dir)
    root = out_root or output_folder(spark, "write_ledger")
    snap = sinks.write_ledger(spark, t.transactions, t.stock_lots, root, name)
    return sinks.read_snapshot_transactions(spark, snap)


def export_sales_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     start=REPORT_START, end=AS_OF) -> DataFrame:
    """Write the sales report as spreadsheet-safe CSV; return the cells read back."""
    t = _t(spark, tables_dir)
    report = reports.sales_report(t.transactions, t.products, parse_date(start), parse_date(end))
    path = out_path or output_folder(spark, "sales_csv")
    sinks.export_sales_csv(report, path)
    return sinks.read_back_csv(spark, path)


def export_sales_json(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      start=REPORT_START, end=AS_OF, business_name: str = "Flower Shop",
                      location: str = "Jakarta") -> DataFrame:
    """Write the sales report as JSON lines with business envelope; return the lines read back."""
    t = _t(spark, tables_dir)
    s, e = parse_date(start), parse_date(end)
    report = reports.sales_report(t.transactions, t.products, s, e)
    path = out_path or output_folder(spark, "sales_json")
    sinks.export_sales_json(report, path, business_name, location, s, e)
    return sinks.read_back_json(spark, path)
