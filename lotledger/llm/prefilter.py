"""Dropping, before a large join, rows that can't find a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest bitmap: 2 ** 27 bits, 16 MB in two million broadcast rows.
MOST_BITS = 27


def likely_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``column`` probably occurs in ``wanted``: all that do, and few others.

    A bitmap of hashes of the wanted values is sent to all workers, so ``rows`` need no
    shuffle. Its size follows the number of values up to a fixed bound, beyond which it lets
    more rows through; the join that follows decides either way. ``wanted`` is read twice.
    """
    bits = min(max((16 * wanted.count()).bit_length(), 12), MOST_BITS)
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - bits)
    words = (wanted.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_bits")))
    marked = rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6))
    return (marked.join(F.broadcast(words), "_word")
            .where("shiftrightunsigned(_bits, cast(_place & 63 as int)) & 1 = 1").drop("_place", "_word", "_bits"))
