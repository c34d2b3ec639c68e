"""Text helpers: normalised keys and trimmed lengths.

"Trim" removes outer spaces only (not tabs), as the ledger's rules do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    return F.trim(_c(col))


def trimmed_length(col: Column | str) -> Column:
    return F.length(F.trim(_c(col)))


def name_key(col: Column | str) -> Column:
    """Lower-cased text without outer spaces; null when blank or null."""
    return F.nullif(F.lower(F.trim(_c(col))), F.lit(""))


def blank_to_empty_key(col: Column | str) -> Column:
    """Lower-cased trimmed text, with null read as the empty string."""
    return F.coalesce(F.lower(F.trim(_c(col))), F.lit(""))


def length_between(col: Column | str, low: int, high: int) -> Column:
    n = trimmed_length(col)
    return (n >= low) & (n <= high)
