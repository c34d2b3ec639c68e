"""Supplier invoices: linking to purchases, archive ownership, lookup and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.time import local_month

# Allowed invoice extensions (lower case, as stored in paths) and their types.
INVOICE_TYPES = [
    ("pdf", "application/pdf"),
    ("jpg", "image/jpeg"),
    ("png", "image/png"),
    ("webp", "image/webp"),
]
# Extensions recognised when guessing a file's declared type from its path.
PATH_EXTENSION_TYPES = [
    ("pdf", "application/pdf"),
    ("jpg", "image/jpeg"),
    ("jpeg", "image/jpeg"),
    ("png", "image/png"),
    ("webp", "image/webp"),
]
MAX_INVOICE_BYTES = 10 * 1024 * 1024
INVOICE_STEM = "/supplier-invoice."
FALLBACK_NAME = "faktur-pemasok"


def _type_of(ext: Column, table: list[tuple[str, str]]) -> Column:
    out = None
    for e, t in table:
        out = F.when(ext == e, F.lit(t)) if out is None else out.when(ext == e, F.lit(t))
    return out


def _ext_of_type(ctype: Column) -> Column:
    out = None
    for e, t in INVOICE_TYPES:
        out = F.when(ctype == t, F.lit(e)) if out is None else out.when(ctype == t, F.lit(e))
    return out


def link_invoices(links: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply invoice links to whole purchase orders; returns (applied, rejected links).

    A valid link on one purchase line applies to every purchase line of its
    order (a self-join on group id); the latest accepted link per order wins.
    """
    purchases = transactions.where(F.col("type") == "purchase").select("id", "group_id")
    l = links.join(purchases.select(F.col("id").alias("_tid"), F.col("group_id").alias("_gid")),
                   links["transaction_id"] == F.col("_tid"), "left")
    name_len = F.length(F.trim(F.col("file_name")))
    expected = F.concat(F.col("_gid"), F.lit(INVOICE_STEM))
    path_ok = F.col("file_path").isin(*(F.concat(expected, F.lit(e)) for e, _ in INVOICE_TYPES))
    reason = (F.when(F.col("_tid").isNull(), F.lit("not_a_purchase"))
              .when(F.col("file_name").isNull() | (name_len < 1) | (name_len > 255), F.lit("bad_name"))
              .when(~path_ok, F.lit("bad_path")))
    checked = l.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "link_id", "transaction_id", "file_path", "requested_at", "reason")
    winners = (checked.where(F.col("reason").isNull())
               .groupBy(F.col("_gid").alias("group_id"))
               .agg(F.max_by(F.struct("link_id", "file_path", "file_name"),
                             F.struct("requested_at", "link_id")).alias("w")))
    applied = purchases.join(winners, "group_id").select(
        "id", "group_id", F.col("w.file_path").alias("invoice_path"),
        F.trim(F.col("w.file_name")).alias("invoice_filename"), F.col("w.link_id").alias("link_id"))
    return applied, rejected


def with_invoices(transactions: DataFrame, applied: DataFrame) -> DataFrame:
    """All transactions, with the invoices that ``applied`` attaches to purchases in place of earlier ones."""
    new = applied.select("id", F.col("invoice_path").alias("_path"), F.col("invoice_filename").alias("_name"))
    return (transactions.join(new, "id", "left")
            .withColumns({"supplier_invoice_path": F.coalesce("_path", "supplier_invoice_path"),
                          "supplier_invoice_filename": F.coalesce("_name", "supplier_invoice_filename")})
            .select(transactions.columns))


def invoice_ownership(files: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each archived file with its first path segment and whether a purchase order owns it."""
    groups = transactions.where(F.col("type") == "purchase").select(F.col("group_id").alias("_g")).distinct()
    first = F.split_part(F.col("path"), F.lit("/"), F.lit(1))
    f = files.select("path", first.alias("first_segment"))
    j = f.join(groups, f["first_segment"] == groups["_g"], "left")
    return j.select("path", "first_segment", F.col("_g").isNotNull().alias("owned"))


def resolve_invoices(transactions: DataFrame, files: DataFrame) -> DataFrame:
    """Each purchase recording an invoice: its stored file, type, download name and status."""
    p = transactions.where((F.col("type") == "purchase") & F.col("supplier_invoice_path").isNotNull())
    path = F.col("supplier_invoice_path")
    group_prefix = F.concat(F.col("group_id"), F.lit(INVOICE_STEM))
    legacy_prefix = F.concat(F.col("id"), F.lit(INVOICE_STEM))
    prefix = F.when(F.startswith(path, group_prefix), group_prefix).otherwise(legacy_prefix)
    starts = F.startswith(path, prefix)
    ext = F.when(starts, F.substring(path, F.length(prefix) + 1, F.length(path)))
    ctype = _type_of(ext, INVOICE_TYPES)
    stored = files.select(F.col("path").alias("_fp"), F.col("length").alias("_len")).dropDuplicates(["_fp"])
    base = p.select("id", path.alias("path"), "supplier_invoice_filename",
                    starts.alias("_starts"), ext.alias("_ext"), ctype.alias("content_type"))
    j = base.join(stored, base["path"] == stored["_fp"], "left")
    status = (F.when(~F.col("_starts"), F.lit("missing"))
              .when(F.col("content_type").isNull(), F.lit("invalid_type"))
              .when(F.col("_fp").isNull(), F.lit("not_found")).otherwise(F.lit("ok")))
    fname = F.when(F.col("supplier_invoice_filename").isNull() | (F.col("supplier_invoice_filename") == ""),
                   F.concat(F.lit(FALLBACK_NAME + "-"), F.col("id"), F.lit("."), F.col("_ext"))) \
        .otherwise(F.col("supplier_invoice_filename"))
    valid = F.col("content_type").isNotNull()
    return j.select("id", "path", status.alias("status"), "content_type",
                    F.when(valid, fname).alias("file_name"),
                    F.when(status == "ok", F.col("_len")).alias("length"))


# Leading bytes that identify each allowed type, as (offset, bytes) pairs.
SIGNATURES = {
    "application/pdf": [(0, b"%PDF-")],
    "image/jpeg": [(0, b"\xff\xd8\xff")],
    "image/png": [(0, b"\x89PNG\r\n\x1a\n")],
    "image/webp": [(0, b"RIFF"), (8, b"WEBP")],
}


def _signature_ok(ctype: Column) -> Column:
    content = F.col("content")
    out = F.lit(False)
    for t, parts in SIGNATURES.items():
        cond = F.lit(True)
        for offset, magic in parts:
            cond = cond & (F.hex(F.substring(content, offset + 1, len(magic))) == F.lit(magic.hex().upper()))
        out = F.when(ctype == t, cond).otherwise(out)
    return out


def with_recorded_names(files: DataFrame, transactions: DataFrame) -> DataFrame:
    """``files`` with the names their purchases record, where the archive keeps none itself."""
    names = transactions.where("type = 'purchase' and supplier_invoice_path is not null").groupBy(
        F.col("supplier_invoice_path").alias("path")).agg(F.min("supplier_invoice_filename").alias("_recorded"))
    named = files.join(names, "path", "left").withColumn("file_name", F.coalesce("file_name", "_recorded"))
    return named.select(files.columns)


def audit_invoice_files(files: DataFrame) -> DataFrame:
    """Archive audit: empty, oversized, disallowed or mislabelled files, and a safe display name."""
    ext = F.lower(F.regexp_extract(F.col("path"), r"\.([^./]*)$", 1))
    declared = F.coalesce(F.col("content_type"), _type_of(ext, PATH_EXTENSION_TYPES))
    allowed = declared.isin(*[t for _, t in INVOICE_TYPES])
    size = F.length(F.col("content"))
    raw = F.col("file_name")
    # URL decoding turns '+' into a space; escape it first so it stays '+'.
    decoded = F.try_url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    bad_escape = raw.isNotNull() & decoded.isNull()
    tail = F.regexp_extract(decoded, r"([^/\\]*)$", 1)
    cleaned = F.trim(F.regexp_replace(tail, r"[\x00-\x1F\x7F]", ""))
    cut = F.substring(cleaned, 1, 120)
    fallback = F.concat(F.lit(FALLBACK_NAME + "."), _ext_of_type(declared))
    safe = F.when(cut.isNull() | (cut == ""), fallback).otherwise(cut)
    rules = [
        ("bad_name", bad_escape),
        ("bad_type", declared.isNull() | ~allowed),
        ("empty", size == 0),
        ("signature_mismatch", allowed & (size > 0) & ~_signature_ok(declared)),
        ("too_large", size > MAX_INVOICE_BYTES),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(k)) for k, c in rules]))
    return files.select("path", declared.alias("declared"), reasons.alias("reasons"), safe.alias("safe_name")) \
        .select("path", "declared", (F.size("reasons") == 0).alias("ok"), "reasons", "safe_name")


def invoice_coverage(transactions: DataFrame, files: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    """Per local month: purchases, those recording an invoice, and those whose file is stored."""
    p = transactions.where(F.col("type") == "purchase")
    stored = files.select(F.col("path").alias("_fp")).distinct()
    j = p.join(stored, p["supplier_invoice_path"] == stored["_fp"], "left")
    agg = j.groupBy(local_month("occurred_at", cfg).alias("month")).agg(
        F.count("*").alias("purchases"),
        F.count("supplier_invoice_path").alias("with_invoice"),
        F.count("_fp").alias("stored"))
    return agg.withColumn("share", F.col("with_invoice").cast("double") / F.col("purchases").cast("double"))
