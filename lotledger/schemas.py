"""Declared schemas of the ledger tables. Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(14, 3)
MONEY = T.DecimalType(16, 2)
MARGIN = T.DecimalType(5, 4)
RATE = T.DecimalType(6, 5)
# Sums of quantities and of money, and exact quantity x cost values.
QTY_SUM = T.DecimalType(24, 3)
MONEY_SUM = T.DecimalType(26, 2)
VALUE = T.DecimalType(31, 5)
VALUE_SUM = T.DecimalType(38, 5)

S = T.StringType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NEW_PRODUCT = _struct(("name", S), ("category", S), ("unit", S),
                      ("reorder_level", QTY), ("target_margin", MARGIN))

ALLOCATION = _struct(("batch_id", S), ("purchase_date", T.DateType()), ("quantity", QTY),
                     ("unit_cost", MONEY), ("carrying_unit_cost", MONEY))

PRODUCTS = _struct(("id", S), ("name", S), ("category", S), ("unit", S),
                   ("reorder_level", QTY), ("target_margin", MARGIN),
                   ("selling_price_override", MONEY), ("is_active", T.BooleanType()),
                   ("created_at", TS))

SUPPLIERS = _struct(("id", S), ("name", S), ("created_at", TS))

STOCK_LOTS = _struct(("id", S), ("product_id", S), ("supplier_id", S), ("supplier", S),
                     ("purchase_date", T.DateType()), ("quantity_in", QTY), ("quantity", QTY),
                     ("quantity_remaining", QTY), ("quantity_on_hand", QTY),
                     ("stock_remaining", QTY), ("unit_cost", MONEY),
                     ("carrying_unit_cost", MONEY), ("source_transaction_id", S),
                     ("created_at", TS))

LEDGER_ENTRIES = _struct(("id", S), ("group_id", S), ("product_id", S), ("type", S),
                         ("description", S), ("quantity", QTY), ("unit_price", MONEY),
                         ("subtotal", MONEY), ("cogs", MONEY), ("gross_profit", MONEY),
                         ("vat_rate", RATE), ("vat_amount", MONEY),
                         ("fifo_allocations", T.ArrayType(ALLOCATION, True)),
                         ("occurred_at", TS), ("created_at", TS),
                         ("supplier_invoice_path", S), ("supplier_invoice_filename", S))

LEDGER_COMMANDS = _struct(("command_id", S), ("group_id", S), ("line_no", T.IntegerType()),
                          ("posted_at", TS), ("received_at", TS), ("kind", S),
                          ("product_id", S), ("new_product", NEW_PRODUCT), ("quantity", QTY),
                          ("unit_cost", MONEY), ("supplier", S), ("target_margin", MARGIN),
                          ("vat_rate", RATE), ("nrv_unit", MONEY), ("amount", MONEY),
                          ("description", S), ("occurred_at", TS))

ORDER_ITEM = _struct(("product_id", S), ("new_product", NEW_PRODUCT), ("quantity", QTY),
                     ("unit_cost", MONEY), ("target_margin", MARGIN))

ORDER_REQUESTS = _struct(("request_id", S), ("posted_at", TS), ("received_at", TS),
                         ("kind", S), ("supplier", S), ("vat_rate", RATE), ("description", S),
                         ("items", T.ArrayType(ORDER_ITEM, True)))

LEDGER_PATCHES = _struct(("patch_id", S), ("target_type", S), ("target_id", S),
                         ("requested_at", TS), ("changes", T.MapType(S, S, True)))

INVOICE_LINKS = _struct(("link_id", S), ("transaction_id", S), ("requested_at", TS),
                        ("file_path", S), ("file_name", S))

INVOICE_FILES = _struct(("path", S), ("modification_time", TS), ("length", T.LongType()),
                        ("content", T.BinaryType()), ("content_type", S), ("file_name", S))

TABLES = {
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "stock_lots": STOCK_LOTS,
    "ledger_entries": LEDGER_ENTRIES,
    "ledger_commands": LEDGER_COMMANDS,
    "order_requests": ORDER_REQUESTS,
    "ledger_patches": LEDGER_PATCHES,
    "invoice_links": INVOICE_LINKS,
    "invoice_files": INVOICE_FILES,
}
