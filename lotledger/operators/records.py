"""What a posting leaves in the ledger: lots, transactions and rejects in the tables' own layout.

The jobs that post one kind of entry store these tables. Entries with an amount that the money
type has no room for are rejected, never stored with a missing amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.text import trimmed
from lotledger.operators.books import as_declared
from lotledger.operators.catalogue import new_product_id
from lotledger.operators.fifo import FifoRun
from lotledger.operators.ledger import TOO_LARGE, lots_to_resume, products_on_orders
from lotledger.operators.lots import accepted_lots
from lotledger.operators.orders import line_id
from lotledger.operators.posting import purchase_text

REJECT_COLUMNS = ["id", "product_id", "quantity", "available", "reason"]


def transactions(rows: DataFrame, kind: str, **values: Column) -> DataFrame:
    """``rows`` as transactions of one kind; amounts that they don't have are zero."""
    zero = F.lit(0)
    usual = {"type": F.lit(kind), "cogs": zero, "gross_profit": zero, "vat_rate": zero, "vat_amount": zero,
             "fifo_allocations": F.array().cast(schemas.LEDGER_ENTRIES["fifo_allocations"].dataType),
             "occurred_at": F.col("posted_at"), "created_at": F.col("posted_at")}
    return as_declared(rows.withColumns(usual | values), "ledger_entries")


def rejects(rows: DataFrame, reason: str, **values: Column) -> DataFrame:
    """``rows`` (with a ``command_id``) as rejected entries; ``available`` is known for refused sales only."""
    available = F.lit(None).cast(schemas.QTY)
    return rows.withColumns({"id": F.col("command_id"), "available": available, "reason": F.lit(reason)} | values).select(REJECT_COLUMNS)


def purchase_records(posted: DataFrame, entry: str) -> dict[str, DataFrame]:
    """Lots with their purchase transactions, from posted purchases.

    ``posted`` holds ``lot_id``, ``group_id``, ``product_id``, ``posted_at``, ``supplier``, ``description`` and the lot's
    columns. An entry (the purchase or its whole order, as the column ``entry`` says) with a cost too large is rejected.
    """
    large = posted.where("subtotal is null").select(entry).distinct()
    fits = posted.join(large, entry, "left_anti").withColumns({
        "id": F.col("lot_id"), "source_transaction_id": F.col("lot_id"), "created_at": F.col("posted_at"),
        "supplier": F.nullif(trimmed("supplier"), F.lit(""))})
    refused = posted.join(large, entry, "left_semi").withColumns({"command_id": F.col("lot_id"), "quantity": F.col("quantity_in")})
    return {
        "stock_lots": as_declared(fits, "stock_lots"),
        "ledger_entries": transactions(fits, "purchase", quantity=F.col("quantity_in"), unit_price=F.col("unit_cost")),
        "rejects": rejects(refused, TOO_LARGE),
    }


def purchase_order_records(posted: DataFrame, lines: DataFrame, products: DataFrame,
                           cfg: LedgerConfig = DEFAULT) -> dict[str, DataFrame]:
    """Lots, purchase transactions and new products of posted purchase orders, and a summary of each order."""
    lot_id = line_id(F.col("group_id"), F.col("line_no"))
    names = products.select(F.col("id").alias("_pid"), F.col("name").alias("_name")).dropDuplicates(["_pid"])
    named = (posted.join(names, F.col("product_id") == F.col("_pid"), "left")
             .withColumns({"lot_id": lot_id, "product_id": F.coalesce("product_id", new_product_id(lot_id)),
                           "description": purchase_text(F.coalesce("_name", "new_product_name"))}))
    tables = purchase_records(named, "group_id")
    bought = tables["ledger_entries"].select("group_id").distinct()
    new = products_on_orders(lines.join(bought, "group_id", "left_semi"), cfg)
    item = F.struct("line_no", "lot_id", "product_id", F.col("quantity_in").alias("quantity"), "unit_cost", "subtotal")
    summary = named.join(bought, "group_id", "left_semi").groupBy("group_id").agg(
        F.count("*").alias("lines"), F.sum("subtotal").cast(schemas.MONEY_SUM).alias("total"),
        F.array_sort(F.collect_list(item)).alias("items"))
    return tables | {"new_products": as_declared(new, "products"), "order_summary": summary}


def _with_names(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's name to posted ``rows``, whose ids are their commands'."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")).dropDuplicates(["product_id"])
    return rows.join(names, "product_id", "left").withColumn("id", F.col("command_id"))


def _with_log(rows: DataFrame, commands: DataFrame, products: DataFrame) -> DataFrame:
    """Add the command's group, time and note, and its product's name, to posted ``rows``."""
    log = commands.select("command_id", "group_id", "posted_at", F.nullif(trimmed("description"), F.lit("")).alias("note"))
    return _with_names(rows.join(log, "command_id"), products)


#: Columns of a sale that its transaction has besides its price.
SALE_DETAILS = ["trail", "group_id", "posted_at", "note"]


def sale_records(run: FifoRun) -> dict[str, DataFrame]:
    """Sale transactions with the lots each drew on, and refused sales with the stock there was."""
    costed = run.cost_sales(*SALE_DETAILS)
    whole = F.col("subtotal").isNotNull() & F.col("vat_amount").isNotNull() & F.col("total").isNotNull() & F.col("gross_profit").isNotNull()
    sales = _with_names(costed.where(whole), run.products)
    text = F.coalesce("note", F.concat(F.lit("Sale "), F.coalesce("product_name", F.lit(""))))
    kept = {c: F.col(c) for c in ("cogs", "gross_profit", "vat_rate", "vat_amount")}
    short = run.admission.where(~F.col("admitted"))
    return {
        "ledger_entries": transactions(sales, "sale", description=text, **kept,
                                       fifo_allocations=F.col("trail")),
        "rejects": rejects(short, "short_stock", available=F.col("available")).unionByName(
            rejects(costed.where(~whole), TOO_LARGE)),
    }


def revaluation_records(adjusted: DataFrame, commands: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Adjustment transactions of assessments that change a value, and assessments that found no stock."""
    posted = _with_log(adjusted.where("posted"), commands, products)
    text = F.concat(F.lit("NRV "), F.coalesce("product_name", F.lit("")))
    return {
        "ledger_entries": transactions(posted, "adjustment", description=text, unit_price=F.col("nrv_unit"),
                                       subtotal=F.abs("adjustment"), gross_profit=F.col("adjustment")),
        "rejects": rejects(adjusted.where("rejected"), "no_stock").unionByName(
            rejects(adjusted.where("not rejected and adjustment is null"), TOO_LARGE)),
    }


def lot_records(run: FifoRun, commands: DataFrame, stock_lots: DataFrame, used_up: DataFrame) -> DataFrame:
    """Every lot after the log, with its place in line, purchase and supplier: what a later posting starts from."""
    return lots_to_resume(run, commands, accepted_lots(stock_lots)).unionByName(used_up, allowMissingColumns=True)
