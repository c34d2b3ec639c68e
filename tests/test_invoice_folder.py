"""The invoice archive read from a folder of files gives the same audit as the archive table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from lotledger.operators import invoices
from lotledger.plans import reporting
from lotledger.sources.archive import read_invoice_folder
from lotledger.sources.tables import LedgerTables


def test_files_and_table_give_the_same_audit(spark, sf_small, scratch):
    t = LedgerTables(spark, sf_small)
    for f in t.invoice_files.select("path", "content").collect():
        target = Path(scratch, "archive of 2024", f.path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(f.content)
    folder = f"{scratch}/archive of 2024/"
    files = read_invoice_folder(spark, folder)
    assert files.schema == t.invoice_files.schema
    untold = t.invoice_files.withColumns({"content_type": F.lit(None).cast("string"), "file_name": F.lit(None).cast("string")})
    want = sorted(invoices.audit_invoice_files(untold).collect())
    assert sorted(invoices.audit_invoice_files(files).collect()) == want and want

    named = invoices.with_recorded_names(untold, t.transactions)
    audited = sorted(reporting.audit_invoice_files(spark, sf_small, folder).collect())
    assert audited == sorted(invoices.audit_invoice_files(named).collect())
    assert [r.safe_name for r in audited] != [r.safe_name for r in want]
