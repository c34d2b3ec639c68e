"""Reads of the supplier-invoice archive as it lies in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.sinks import qualified_path


def read_invoice_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as a row of the invoice archive, its path relative to ``folder``.

    Folders keep no declared type and no original name, so both are null. Spark passes over files and folders whose
    names start with a dot or an underscore. A file is read as a whole into its row.
    """
    root = qualified_path(spark, folder).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    unknown = F.lit(None).cast("string")
    return files.select(F.substr("path", F.lit(len(root) + 1)).alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content", unknown.alias("content_type"), unknown.alias("file_name"))
