"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.session import materialize

BITS = 64
# Members of one block value that a single task compares; fuller blocks are compared part by part.
PART = 4096
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes.

    A-Z count as lower case and ASCII white space parts words.  A text with
    fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    line = b" ".join(words)
    ends = np.cumsum(size) - 1
    starts = ends - size + 1
    k = min(shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans], dtype="<u8")
    # Count each byte value at each of the eight positions, then add up their bits.
    slots = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.int64) * 256
    counts = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint as a signed BIGINT column."""
    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle, seed) for t in batch], dtype="int64")
    return simhash(text)


def block_keys(fp: Column, distance: int) -> Column:
    """Array of keys of which two fingerprints within ``distance`` bits share at least one.

    The bits are cut into distance + 2 blocks.  At most ``distance`` of them
    differ, so at least two blocks agree; each key holds the number and the
    values of one pair of blocks.
    """
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    blocks = [F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
              for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(n).alias("pair"), x.alias("x"), y.alias("y"))
                     for n, (x, y) in enumerate(combinations(blocks, 2))])


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``distance`` bits would.

    Walks outward from each fingerprint and drops those it reaches from the
    ones still to be compared: at most one link per member.
    """
    rest, links = np.unique(members), []
    while rest.size:
        open_, rest = [rest[0]], rest[1:]
        while open_ and rest.size:
            one = open_.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if near.any():
                links += [(int(one), int(x)) for x in rest[near]]
                open_ += list(rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of column ``fp`` as closeness does.

    Values that share a block key are compared exactly.  A key with more than
    ``PART`` members is dealt into parts, and each pair of parts is compared in
    a task of its own, so a crowded block neither fills one task nor loses a link.
    """
    keyed = fingerprints.select("fp", F.explode(block_keys(F.col("fp"), distance)).alias("key"))
    crowd = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    dealt = (keyed.join(crowd.select("key", parts.alias("parts")), "key")
             .select("key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")))
    met = (dealt.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .agg(F.collect_list("fp").alias("members")))

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(g, np.int64), distance)]
                          for g in groups])
    return met.select(F.explode(links("members")).alias("l")).select("l.a", "l.b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are joined by steps of ``distance`` or fewer bits.

    One row per input row: ``doc_id``, ``row_key`` (MD5 of id and text),
    ``fp``, ``component_id`` (smallest id of the group) and ``stays``, true for
    the rows of the smallest (id, text) of each group.  A NULL text counts as
    empty and empty texts link like any others.  Repeated rows are in one group
    and all of them are marked, as nothing tells them apart.  A NULL id sorts
    first for ``stays`` and is passed over for ``component_id``.  An empty
    table gives no rows; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"),
                                   fingerprint_column(text, shingle, seed).alias("fp")), "fingerprints")
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("low"), F.min(F.struct("doc_id", "row_key")).alias("one"))
    firsts = materialize(firsts, "distinct-fingerprints")
    roots = connected_components(fingerprint_links(firsts, distance))
    joined = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    heads = joined.groupBy("root").agg(F.min("low").alias("component_id"), F.min("one").alias("head"))
    groups = joined.select("fp", "root").join(heads, "root").select("fp", "component_id", "head")
    stays = F.struct("doc_id", "row_key").eqNullSafe(F.col("head"))
    return rows.join(groups, "fp").select("doc_id", "row_key", "fp", "component_id", stays.alias("stays"))


def row_key(id_col: str, text_col: str) -> Column:
    """MD5 of a row's id and text: names a row where ids may repeat or be missing."""
    return F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("-")), F.lit(":"),
                          F.coalesce(F.col(text_col), F.lit(""))))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                  distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of :func:`near_duplicates`, columns unchanged."""
    marked = near_duplicates(docs, id_col, text_col, shingle, distance)
    keep = marked.where("stays").select(F.col("row_key").alias("_kept_row"))
    keyed = docs.withColumn("_kept_row", row_key(id_col, text_col))
    return keyed.join(keep.distinct(), "_kept_row", "left_semi").dropDuplicates(["_kept_row"]).drop("_kept_row")
