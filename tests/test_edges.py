"""Edge cases of reports, exports, the invoice audit and lot matching, on rows built here."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from lotledger import schemas
from lotledger.operators import invoices, reports
from lotledger.sources import sinks
from ledger_rows import D


def _tx(spark, rows):
    """rows: (id, type, subtotal, gross_profit, occurred_at)."""
    data = [(i, "g" + i, "p" if t != "expense" else None, t, "note", D(1), D(s), D(s), D(0), D(g), D(0), D(0),
             [], ts, ts, None, None) for i, t, s, g, ts in rows]
    return spark.createDataFrame(data, schemas.LEDGER_ENTRIES)


def test_local_day_boundary_is_17_utc(spark):
    tx = _tx(spark, [("a", "sale", 10, 4, dt.datetime(2024, 8, 31, 16, 59, 59)),
                     ("b", "sale", 20, 5, dt.datetime(2024, 8, 31, 17, 0, 0))])
    aug = reports.pnl_month(tx, dt.date(2024, 8, 31)).collect()[0]
    sep = reports.pnl_day(tx, dt.date(2024, 9, 1)).collect()[0]
    assert (aug.revenue, sep.revenue) == (Decimal("10.00"), Decimal("20.00"))


def test_daily_series_clamps_days_and_zero_fills(spark):
    tx = _tx(spark, [])
    for days, n in ((None, 7), (0, 1), (200, 90)):
        rows = reports.daily_series(tx, dt.date(2024, 6, 30), days).collect()
        assert len(rows) == n and all(r.revenue == 0 and r.gross_profit == 0 for r in rows)
        assert rows[-1].date == dt.date(2024, 6, 30) if n == 1 else True
    label = reports.daily_series(tx, dt.date(2024, 7, 5), 1).collect()[0].label
    assert label == "05 Jul"


def test_csv_cells_are_quoted_guarded_and_crlf(spark, scratch):
    report = spark.createDataFrame(
        [(1, "s1", dt.datetime(2024, 6, 1, 3), "=1+1", "stem", D(1), D(100), D(100), D("0.11"), D(11), D(50),
          D(-5), 'a"b'),
         (2, "s2", dt.datetime(2024, 6, 1, 4), None, None, D(2), D(50), D(100), D(0), D(0), D(10), D(90), None)],
        "row_no long, id string, occurred_at timestamp, product_name string, unit string, quantity decimal(14,3), "
        "unit_price decimal(16,2), subtotal decimal(16,2), vat_rate decimal(6,5), vat_amount decimal(16,2), "
        "cogs decimal(16,2), gross_profit decimal(16,2), description string")
    path = f"{scratch}/csv"
    sinks.export_sales_csv(report, path)
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{path}/part-*.csv")))
    text = raw.decode("utf-8")
    assert "\r\n" in text and "\n" not in text.replace("\r\n", "")
    assert '"\'=1+1"' in text and '"\'-5.00"' in text and '"a""b"' in text
    back = sinks.read_back_csv(spark, path).orderBy("row_no").collect()
    assert [r.row_no for r in back] == [1, 2]
    assert back[0].product == "'=1+1" and back[0].note == 'a"b' and back[1].product == ""


def test_invoice_audit_checks_signatures(spark):
    png = b"\x89PNG\r\n\x1a\n" + b"rest"
    files = spark.createDataFrame(
        # Made-up file bytes for the test.
        [("g/supplier-invoice.pdf", dt.datetime(2024, 1, 1), len(png), png, "application/pdf", "a%20b.pdf"),
         ("g/supplier-invoice.png", dt.datetime(2024, 1, 1), 0, b"", None, "dir/x\x01y.png"),
         ("g/x.exe", dt.datetime(2024, 1, 1), 3, b"MZ\x00", None, "%zz")],
        schemas.INVOICE_FILES)
    rows = {r.path: r for r in invoices.audit_invoice_files(files).collect()}
    assert rows["g/supplier-invoice.pdf"].reasons == ["signature_mismatch"]
    assert rows["g/supplier-invoice.pdf"].safe_name == "a b.pdf"
    assert rows["g/supplier-invoice.png"].reasons == ["empty"] and rows["g/supplier-invoice.png"].safe_name == "xy.png"
    assert rows["g/x.exe"].reasons == ["bad_name", "bad_type"] and rows["g/x.exe"].safe_name is None
