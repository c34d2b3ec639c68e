"""Dealing documents into shards of equal bytes by a histogram sort.

Rows are ordered by a key made of their text's hash and their id's hash. The key
boundaries between shards are found by counting: each round counts the exact
bytes in equal key cells, then looks closer only at the cells in which a
boundary still lies. The rows themselves move once, when the boundaries stand.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 60
DIGIT_BITS = 12
#: Low bits of the key, which tell rows of one text apart.
ID_BITS = 24
#: Rows that one task numbers at a time.
LANE_ROWS = 20_000


def order_key(text: Column, doc_id: Column) -> Column:
    """60-bit key: equal texts stand together, and a large group of them can still be cut by id."""
    by_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 28), ID_BITS)
    return by_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 40))


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from ``rows`` of (``key``, ``size``).

    A boundary is settled once the bytes below it are within ``tolerance`` of a
    shard's even share, or once its cell holds a single key or a single text that
    fits in a shard. Each round brings
    at most ``4096 * shards`` counts to the driver, however large the table.
    """
    total, targets, found = None, {}, {}
    cells: dict[int, int] = {0: 0}  # open cell -> bytes below it
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        above = F.shiftright("key", shift + DIGIT_BITS)
        inside = rows if total is None else rows.where(above.isin(list(cells)))
        counted = sorted((r.cell, r.bytes) for r in inside.groupBy(F.shiftright("key", shift).alias("cell"))
                         .agg(F.sum("size").alias("bytes")).collect())
        if total is None:
            total = sum(b for _, b in counted)
            targets = {i: total * i / shards for i in range(1, shards)}
        open_cells: dict[int, int] = {}
        for parent, below in cells.items():
            own = [c for c in counted if c[0] >> DIGIT_BITS == parent]
            ends = [below, *accumulate((b for _, b in own), initial=below)][1:]
            for i in [i for i, t in targets.items() if i not in found and own and ends[0] <= t <= ends[-1]]:
                k = next(k for k in range(len(own)) if targets[i] <= ends[k + 1])
                lower, upper = targets[i] - ends[k], ends[k + 1] - targets[i]
                one_text = shift <= ID_BITS and lower + upper <= total / shards
                if min(lower, upper) <= tolerance * total / shards or one_text or not shift:
                    found[i] = (own[k][0] + (upper < lower)) << shift
                else:
                    open_cells[own[k][0]] = ends[k]
        cells = open_cells
        if not cells:
            break
    return [found.get(i, 0) for i in range(1, shards)]


def shard_by_bytes(docs: DataFrame, size: Column, shards: int = 40, tolerance: float = 0.002) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``docs``.

    ``size`` gives a row's weight in bytes. Shards differ from an even share by
    about ``tolerance``, or by one group of equal ``text`` where groups are larger than
    that. Such a group shares a shard, unless it is larger than a shard's even share. Null texts and ids have keys like any other; rows equal in both
    can't be told apart and stay together. An empty table gives an empty result.
    Existing columns named ``shard`` or ``slot`` are replaced; all others are kept.
    """
    key = order_key(F.col("text"), F.col("doc_id"))
    narrow = docs.select(key.alias("key"), size.cast("long").alias("size")).persist(StorageLevel.MEMORY_AND_DISK)
    lanes = max(1, -(-narrow.count() // (shards * LANE_ROWS)))
    splitters = find_splitters(narrow, shards, tolerance)

    def shard_of(k: Column) -> Column:
        return sum(((k >= s).cast("int") for s in splitters), F.lit(0))

    def lane_of(k: Column) -> Column:
        return F.pmod(F.xxhash64(k), F.lit(lanes)).cast("int")

    # How many rows of the shard the earlier lanes hold; a few bytes for every LANE_ROWS rows.
    before = Window.partitionBy("_shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    counts = (narrow.groupBy(shard_of(F.col("key")).alias("_shard"), lane_of(F.col("key")).alias("_lane"))
              .count().select("_shard", "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
              .collect())
    narrow.unpersist()
    offsets = docs.sparkSession.createDataFrame(counts, "_shard int, _lane int, _before long")
    dealt = docs.withColumn("_key", key)
    dealt = dealt.withColumn("_shard", shard_of(F.col("_key"))).withColumn("_lane", lane_of(F.col("_key")))
    numbered = dealt.withColumn("_row", F.row_number().over(
        Window.partitionBy("_shard", "_lane").orderBy("_key", "doc_id")))
    return (numbered.join(offsets, ["_shard", "_lane"])
            .withColumn("shard", F.col("_shard"))
            .withColumn("slot", F.col("_before") + F.col("_row") - 1)
            .drop("_key", "_shard", "_lane", "_row", "_before"))
