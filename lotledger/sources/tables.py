"""Typed reads of the ledger tables.

Each table is read with its declared schema (never inferred) from
``<tables_dir>/<name>.parquet``, or from JSON or CSV when asked. Callers
select and filter afterwards; Catalyst pushes both into the scan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.config import DEFAULT, LedgerConfig


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one ledger table with its declared schema, leaving out columns that it is partitioned by."""
    return read_with_partitions(spark, tables_dir, name, fmt).select(schemas.TABLES[name].names)


def read_with_partitions(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(tables_dir, name, fmt))
    if fmt == "json":
        return reader.json(table_path(tables_dir, name, fmt))
    if fmt == "csv":
        return reader.option("header", True).csv(table_path(tables_dir, name, fmt))
    raise ValueError(f"unsupported format {fmt!r}")


class LedgerTables:
    """Lazy handles on the tables of one ledger folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.fmt)

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._read("suppliers")

    @cached_property
    def stock_lots(self) -> DataFrame:
        return self._read("stock_lots")

    @cached_property
    def ledger_entries(self) -> DataFrame:
        return self._read("ledger_entries")

    @cached_property
    def ledger_commands(self) -> DataFrame:
        return self._read("ledger_commands")

    @cached_property
    def order_requests(self) -> DataFrame:
        return self._read("order_requests")

    @cached_property
    def ledger_patches(self) -> DataFrame:
        return self._read("ledger_patches")

    @cached_property
    def invoice_links(self) -> DataFrame:
        return self._read("invoice_links")

    @cached_property
    def invoice_files(self) -> DataFrame:
        return self._read("invoice_files")

    # Exported tables may hold identical copies of a row; these views keep one.
    @cached_property
    def transactions(self) -> DataFrame:
        return distinct_by(self.ledger_entries, "id", "type", "occurred_at")

    @cached_property
    def commands(self) -> DataFrame:
        return distinct_by(self.ledger_commands, "command_id")

    @cached_property
    def orders(self) -> DataFrame:
        return distinct_by(self.order_requests, "request_id")


def distinct_by(df: DataFrame, key: str, *filtered: str) -> DataFrame:
    """Keep one row per key, for tables whose repeated keys are identical copies.

    Copies agree in every column, so naming ``filtered`` ones too keeps the same rows and lets
    filters on them pass the removal of copies and reach the scan.
    """
    return df.dropDuplicates([key, *filtered])


def distinct_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per ``keys`` where all columns are needed.

    Rows are brought together first and then sorted once, and their other columns move as one value. That takes
    less time than ``distinct_by``, which reads only the columns in use.
    """
    rest = F.struct(*(c for c in df.columns if c not in keys)).alias("_rest")
    return (df.select(*keys, rest).repartition(*keys).groupBy(*keys).agg(F.first("_rest").alias("_rest"))
            .select(*keys, "_rest.*").select(df.columns))


TRANSACTION_TYPES = ("purchase", "sale", "expense", "adjustment")


def scan_ledger(spark: SparkSession, tables_dir: str, *, types: Iterable[str] | None = None,
                ids: Iterable[str] | None = None, start: dt.datetime | None = None,
                end: dt.datetime | None = None, columns: Sequence[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Typed read of the transaction table with column choice and filters.

    ``start``/``end`` bound ``occurred_at`` half-open; rows are returned as
    stored (copies kept). Filters are plain column predicates, so they reach
    the Parquet scan as pushed filters and row-group statistics skip the rest.
    A table stored by local month is read only in the months of the range.
    """
    df = read_with_partitions(spark, tables_dir, "ledger_entries", fmt)
    cond = F.lit(True)
    chosen = tuple(types) if types is not None else TRANSACTION_TYPES
    if set(chosen) != set(TRANSACTION_TYPES):
        cond = cond & F.col("type").isin(list(chosen))
    if ids is not None:
        cond = cond & F.col("id").isin(list(ids))
    if start is not None:
        cond = cond & (F.col("occurred_at") >= F.lit(_utc(start)))
        if "month" in df.columns:
            cond = cond & (F.col("month") >= month_of(start))
    if end is not None:
        cond = cond & (F.col("occurred_at") < F.lit(_utc(end)))
        if "month" in df.columns:
            cond = cond & (F.col("month") <= month_of(end))
    names = schemas.LEDGER_ENTRIES.names
    wanted = set(names if columns is None else columns)
    return df.where(cond).select([c for c in names if c in wanted])


def month_of(value: dt.datetime, cfg: LedgerConfig = DEFAULT) -> str:
    """Local month of an instant as ``yyyy-MM``, the way stored ledgers are partitioned."""
    return (_utc(value).astimezone(dt.timezone.utc) + dt.timedelta(hours=cfg.utc_offset_hours)).strftime("%Y-%m")


def _utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def local_bounds(start_day: dt.date, end_day: dt.date, cfg: LedgerConfig = DEFAULT):
    """Half-open UTC instants covering local days start_day..end_day inclusive."""
    lo = dt.datetime.fromtimestamp(cfg.local_midnight_epoch(start_day), dt.timezone.utc)
    hi = dt.datetime.fromtimestamp(cfg.local_midnight_epoch(end_day + dt.timedelta(days=1)),
                                   dt.timezone.utc)
    return lo, hi
