"""Dealing groups of documents into shards of near-equal size."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ticklake.llm.capacity import CapacityTree
from ticklake.session import materialize

FILLS = T.StructType([T.StructField("bytes", T.LongType()), T.StructField("first", T.LongType()),
                      T.StructField("past", T.LongType()), T.StructField("shard", T.IntegerType())])


def pack_sizes(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit-decreasing packing of ``(size, count)`` pairs, given in falling order of size.

    Returns ``(size, first, past, bin)``: items first..past-1 of that size go to
    that bin.  Items of one size are alike, so a run of them that enters the
    same bin is placed in one step; the outcome is that of placing them singly.
    """
    room, bins, placed, opened = CapacityTree(capacity), {}, [], 0
    for size, count in sizes:
        first = 0
        while first < count:
            left = room.tightest(size)
            if left is None:
                left, number, opened = capacity, opened, opened + 1
            else:
                number = bins[left].pop()
                room.add(left, -1)
            take = min(count - first, left // size)
            placed.append((size, first, first + take, number))
            left -= take * size
            bins.setdefault(left, []).append(number)
            room.add(left)
            first += take
    return placed


def fill_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Pack all items into at most ``shards`` bins of the smallest capacity that suffices.

    An item larger than an even share of what is left gets a shard of its own.
    """
    alone, left = [], sum(s * n for s, n in sizes)
    sizes, skip = list(sizes), {}
    while sizes and len(alone) < shards - 1 and sizes[0][0] * (shards - len(alone)) > left:
        size, count = sizes[0]
        alone.append((size, skip.get(size, 0), skip.get(size, 0) + 1, len(alone)))
        skip[size], left = skip.get(size, 0) + 1, left - size
        sizes[:1] = [(size, count - 1)] if count > 1 else []
    if not sizes:
        return alone
    free = shards - len(alone)
    low = max(sizes[0][0], -(-left // free))
    tries = [low + (low * k >> 20) for k in (0, *(1 << e for e in range(21)))]
    bins = lambda capacity: 1 + max(p[3] for p in pack_sizes(sizes, capacity))
    best = bisect_left(tries, True, key=lambda c: bins(c) <= free)
    packed = pack_sizes(sizes, tries[min(best, len(tries) - 1)])
    return alone + [(s, a + skip.get(s, 0), b + skip.get(s, 0), n + len(alone)) for s, a, b, n in packed]


def numbered(df: DataFrame, by: str, order: list[str], name: str, slices: int = 256) -> DataFrame:
    """Number the rows of each value of ``by`` from 0 without gaps.

    Rows are numbered within hashed slices and the slices' counts are added up,
    so a value that holds most rows is spread over many tasks.  ``df`` must give
    the same rows each time it is read.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    counts = sliced.groupBy(by, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(by, "_slice", (F.sum("_n").over(Window.partitionBy(by).orderBy("_slice")) - F.col("_n"))
                           .alias("_before"))
    within = F.row_number().over(Window.partitionBy(by, "_slice").orderBy(*order))
    return (sliced.withColumn("_within", within).join(before, [by, "_slice"])
            .withColumn(name, F.col("_before") + F.col("_within") - 1).drop("_slice", "_within", "_before"))


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 8) -> DataFrame:
    """Deal documents into ``shards`` shards of near-equal bytes; equal texts stay together.

    One row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot``, the row's gapless number in its
    shard.  Groups of equal texts are indivisible; a group larger than an even
    share has a shard of its own.  NULL and empty texts are one group.  Rows
    with equal ids get slots of their own.  An empty table gives no rows.

    The driver packs a table of distinct group sizes with their counts.  Its
    length is at most the square root of twice the total bytes, and in
    practice the number of different text lengths.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + overhead).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("digest")), "sizes")
    groups = materialize(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "groups")
    sizes = groups.groupBy("bytes").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("bytes")).collect()
    fills = docs.sparkSession.createDataFrame(fill_shards([(r["bytes"], r["n"]) for r in sizes], shards), FILLS)
    ranked = numbered(groups, "bytes", ["digest"], "rank")
    placed = (ranked.join(fills, "bytes").where("rank >= first AND rank < past").select("digest", "shard"))
    out = materialize(rows.join(placed, "digest").select("doc_id", "size", "text_crc32", "shard", "digest"), "shards")
    return numbered(out, "shard", ["doc_id", "digest"], "slot").drop("digest")
