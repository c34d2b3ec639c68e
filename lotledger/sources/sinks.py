"""Writers: ledger snapshots and sales-report exports.

A snapshot is written into a fresh folder and published by one rename plus a
completion marker, so readers never see a partial snapshot and a rerun after
a stop simply publishes a new complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import schemas
from lotledger.config import DEFAULT, LedgerConfig
from lotledger.functions.time import local_month

COMPLETE_MARKER = "_SNAPSHOT_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the way Spark reports the files below it."""
    fs, p, _ = _fs(spark, path)
    return fs.makeQualified(p).toString()


def is_complete(spark: SparkSession, snapshot: str) -> bool:
    return path_exists(spark, f"{snapshot.rstrip('/')}/{COMPLETE_MARKER}")


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Mark a fully written staging folder complete and move it to its final name in one step.

    A folder of that name without the mark is what a stopped run left; it is set aside, not deleted.
    """
    fs, src, jvm = _fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    if is_complete(spark, final):
        raise FileExistsError(f"snapshot {final} already exists")
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{staging}/{COMPLETE_MARKER}"), False).close()
    if fs.exists(dst):
        fs.rename(dst, jvm.org.apache.hadoop.fs.Path(f"{staging}-stopped"))
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")


def write_snapshot(spark: SparkSession, root: str, name: str, tables: dict[str, tuple[DataFrame, list[str]]]) -> str:
    """Write several tables as one snapshot ``<root>/<name>``; returns its path.

    ``tables`` maps a table name to (DataFrame, partition columns). When the
    snapshot already exists complete, it is kept as is (the write is
    idempotent); a folder left by a stopped run is never published or read.
    """
    final = f"{root.rstrip('/')}/{name}"
    if is_complete(spark, final):
        return final
    staging = f"{root.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex}"
    for table, (df, parts) in tables.items():
        w = df.write.mode("errorifexists")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(f"{staging}/{table}")
    publish(spark, staging, final)
    return final


def ledger_month(cfg: LedgerConfig = DEFAULT) -> Column:
    return local_month("occurred_at", cfg)


def write_ledger(spark: SparkSession, transactions: DataFrame, lots: DataFrame, root: str, name: str,
                 cfg: LedgerConfig = DEFAULT) -> str:
    """Store lots and transactions (partitioned by local month) as one snapshot."""
    tx = transactions.withColumn("month", ledger_month(cfg))
    return write_snapshot(spark, root, name, {"stock_lots": (lots, []), "ledger_entries": (tx, ["month"])})


def read_snapshot_transactions(spark: SparkSession, snapshot: str) -> DataFrame:
    if not is_complete(spark, snapshot):
        raise FileNotFoundError(f"{snapshot} is not a complete snapshot")
    schema = T.StructType(schemas.LEDGER_ENTRIES.fields + [T.StructField("month", T.StringType(), True)])
    return spark.read.schema(schema).parquet(f"{snapshot}/ledger_entries")


def read_snapshot_lots(spark: SparkSession, snapshot: str) -> DataFrame:
    if not is_complete(spark, snapshot):
        raise FileNotFoundError(f"{snapshot} is not a complete snapshot")
    return spark.read.schema(schemas.STOCK_LOTS).parquet(f"{snapshot}/stock_lots")


# CSV export ---------------------------------------------------------------

CSV_HEADER = ["time", "product", "quantity", "unit", "price", "net_sales", "vat_pct", "vat", "cogs",
              "gross_profit", "note"]
# Spreadsheets run a cell as a formula if one of these signs comes first, not counting
# control characters and white space of any script.
FORMULA_START = r"(?U)\A[\p{Cntrl}\p{IsWhite_Space}]*+[-=+@]"


def neutralise(cell: Column) -> Column:
    """Prefix formula-looking text with an apostrophe; null becomes an empty cell."""
    text = F.coalesce(cell.cast("string"), F.lit(""))
    return F.when(text.rlike(FORMULA_START), F.concat(F.lit("'"), text)).otherwise(text)


def sales_csv_cells(report: DataFrame, cfg: LedgerConfig = DEFAULT) -> DataFrame:
    local = F.timestamp_seconds(F.unix_seconds("occurred_at") + cfg.utc_offset_seconds)
    cells = [
        F.date_format(local, "yyyy-MM-dd HH:mm:ss"), F.col("product_name"), F.col("quantity"),
        F.col("unit"), F.col("unit_price"), F.col("subtotal"),
        (F.col("vat_rate") * 100).cast("decimal(9,3)"), F.col("vat_amount"), F.col("cogs"),
        F.col("gross_profit"), F.col("description"),
    ]
    return report.select("row_no", *[neutralise(c).alias(n) for c, n in zip(cells, CSV_HEADER)])


CSV_LINE_END = "\r\n"


def csv_line(cells: list[Column]) -> Column:
    """One CSV line of text cells, each in double quotes, with inner quotes doubled."""
    return F.concat_ws(",", *(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')) for c in cells))


def export_sales_csv(report: DataFrame, path: str, cfg: LedgerConfig = DEFAULT) -> None:
    """Write the report as quoted CSV with CRLF line ends, in row order across part files.

    The header leads the first file only, so the files joined in order are one CSV file. Lines are
    written as text: a CSV writer would turn every line feed within a cell into the line end.
    """
    spark = report.sparkSession
    header = spark.range(1).select(F.lit(0).cast("long").alias("row_no"), csv_line([F.lit(c) for c in CSV_HEADER]).alias("line"))
    rows = sales_csv_cells(report, cfg).select(F.col("row_no").cast("long"), csv_line([F.col(c) for c in CSV_HEADER]).alias("line"))
    lines = header.unionByName(rows).repartitionByRange("row_no").sortWithinPartitions("row_no")
    lines.select("line").write.option("lineSep", CSV_LINE_END).mode("errorifexists").text(path)
    fs, folder, jvm = _fs(spark, path)
    for status in fs.listStatus(folder):
        file = status.getPath()
        if file.getName().endswith(".txt"):
            fs.rename(file, jvm.org.apache.hadoop.fs.Path(folder, file.getName().removesuffix(".txt") + ".csv"))


def read_back_csv(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of an exported CSV folder as text cells, numbered in file order."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_HEADER])
    df = (spark.read.schema(schema).options(header=False, quote='"', escape='"', multiLine=True, lineSep=CSV_LINE_END,
                                             ignoreLeadingWhiteSpace=False,
                                             ignoreTrailingWhiteSpace=False)
          .csv(path)
          .withColumn("_file", F.input_file_name())
          .withColumn("_seq", F.monotonically_increasing_id()))
    cells = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_HEADER]
    return number_in_file_order(df).where("row_no > 1").select((F.col("row_no") - 1).alias("row_no"), *cells)


def number_in_file_order(df: DataFrame) -> DataFrame:
    """1-based row numbers following part-file name and position within each file."""
    counts = df.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = counts.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("_file").orderBy("_seq")
    return (df.withColumn("_rn", F.row_number().over(w)).join(offsets, "_file")
            .withColumn("row_no", (F.col("_off") + F.col("_rn")).cast("long")))


# Instants keep their microseconds in JSON lines.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_sales_json(report: DataFrame, path: str, business_name: str, location: str,
                      start, end) -> None:
    """Write report rows as JSON lines carrying business name, location and period."""
    out = report.select("*", F.lit(business_name).alias("business_name"), F.lit(location).alias("location"),
                        F.lit(start).cast("date").alias("period_start"),
                        F.lit(end).cast("date").alias("period_end"))
    out.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP).json(path)


JSON_REPORT_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()), T.StructField("product_name", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("quantity", schemas.QTY),
    T.StructField("unit_price", schemas.MONEY), T.StructField("subtotal", schemas.MONEY),
    T.StructField("vat_rate", schemas.RATE), T.StructField("vat_amount", schemas.MONEY),
    T.StructField("cogs", schemas.MONEY), T.StructField("gross_profit", schemas.MONEY),
    T.StructField("description", T.StringType()), T.StructField("business_name", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
])


def read_back_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_REPORT_SCHEMA).option("timestampFormat", JSON_TIMESTAMP).json(path)
