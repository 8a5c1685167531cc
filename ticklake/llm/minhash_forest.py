"""Near-duplicate documents by MinHash signatures in a forest of sorted orders.

Every order reads a signature from another place on, as if it were a string.
Documents that begin alike in an order form a region, and the more crowded a
region is, the longer the beginning that its members must share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.session import materialize

# Values of a signature, two bytes each, and how many of them a region's members share at least and at most.
VALUES, SHALLOW, DEEP = 96, 4, 8
# Members of a region from which on it is parted by one more value each time their number doubles.
CROWD = 1024
# Signatures, and shingles, that one task compares; larger groups are compared part by part.
PART, PART_SHINGLES = 4096, 4_000_000
# By how much an estimate may fall short of the similarity: over four standard deviations.
SLACK = 0.15
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1 << 31, size=(VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(1 << 32, size=(VALUES, 1), dtype=np.uint32)


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``words`` words.

    A-Z count as lower case and ASCII white space parts words.  A text with
    fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if len(found) < words:
        found, words = [b" ".join(found)] if found else [], 1
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    mixed = np.zeros(max(0, len(found) - words + 1), np.uint64)
    for i in range(words):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(mixed)]
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Two bytes of the smallest hash of a shingle set under each of ``VALUES`` hash functions."""
    low = np.full(VALUES, ~np.uint32(0))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        low = np.minimum(low, (short[start:start + 1024] * _FACTORS ^ _OFFSETS).min(axis=1))
    return (low * np.uint32(0x9E3779B1) >> np.uint32(16)).astype("<u2")


def described(text: Column, words: int) -> Column:
    """Struct of a text's number of shingles, their digest, and their signature."""
    @F.pandas_udf("struct<n_shingles:bigint,digest:binary,signature:binary>")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sets = [shingle_set(t, words) for t in batch]
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "signature": [signature(s).tobytes() for s in sets]})
    return describe(text)


def spanning_links(names: list[bytes], near: Callable[[int, np.ndarray], np.ndarray]) -> list[dict]:
    """Links that join the same items as all near pairs would, at most one per item.

    ``near(one, others)`` tells which of ``others`` are near ``one``.  Walks
    outward from each item and drops those it reaches from the ones still to be compared.
    """
    rest, links = np.arange(len(names)), []
    while rest.size:
        open_, rest = [rest[0]], rest[1:]
        while open_ and rest.size:
            one = open_.pop()
            reached = near(one, rest)
            links += [{"a": names[one], "b": names[i]} for i in rest[reached]]
            open_ += rest[reached].tolist()
            rest = rest[~reached]
    return links


def all_meet(members: DataFrame, limit: int) -> DataFrame:
    """Lists of ``item`` from ``members(crowd, item, size)`` in which all members of a crowd meet each other.

    Crowds of more than ``limit`` in size are dealt into parts by hash, and
    each pair of parts makes a list, so none outgrows a task.
    """
    parts = members.groupBy("crowd").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum("size") / limit).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("item"), "parts").cast("int")
    dealt = members.join(parts.where("n > 1"), "crowd").select(
        "crowd", "item", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return dealt.groupBy("crowd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("item").alias("items"))


def regions(sets: DataFrame) -> DataFrame:
    """(crowd, digest) of the members of every region of every order of ``sets(digest, signature)``."""
    twice = F.concat("signature", "signature")
    orders = F.array(*[F.struct(F.lit(i).alias("order"), F.substring(twice, 2 * i + 1, 2 * DEEP).alias("label"))
                       for i in range(0, VALUES, SHALLOW)])
    labels = sets.select("digest", F.explode(orders).alias("o")).select("digest", "o.*")
    shared = lambda depth: F.xxhash64("order", F.substring(F.col("label"), F.lit(1), 2 * depth))
    shallow = labels.withColumn("region", shared(F.lit(SHALLOW)))
    sizes = shallow.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    more = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / CROWD))).cast("int")
    return shallow.join(sizes, "region").select(shared(F.least(F.lit(DEEP), SHALLOW + more)).alias("crowd"), "digest")


def likely_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all sets of a region whose signatures promise ``percent`` similarity."""
    least = (percent / 100 - SLACK) * VALUES

    @F.pandas_udf("array<struct<a:binary,b:binary>>")
    def compare(lists: pd.Series) -> pd.Series:
        out = []
        for items in lists:
            values = np.frombuffer(b"".join(i["signature"] for i in items), "<u2").reshape(-1, VALUES)
            near = lambda one, rest, v=values: (v[rest] == v[one]).sum(axis=1) >= least
            out.append(spanning_links([i["digest"] for i in items], near))
        return pd.Series(out)
    members = materialize(regions(sets), "regions").join(sets, "digest").select(
        "crowd", F.struct("digest", "signature").alias("item"), F.lit(1).alias("size"))
    return all_meet(members, PART).select(F.explode(compare("items")).alias("l")).select("l.*").distinct()


def true_links(shingles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the sets of ``shingles(crowd, digest, shingles)`` as similarity does, on full sets."""
    @F.pandas_udf("array<struct<a:binary,b:binary>>")
    def compare(lists: pd.Series) -> pd.Series:
        return pd.Series([spanning_links([i["digest"] for i in items], overlaps([i["shingles"] for i in items], percent))
                          for items in lists])
    members = shingles.select("crowd", F.struct("digest", "shingles").alias("item"),
                              (F.octet_length("shingles") / 8).alias("size"))
    return all_meet(members, PART_SHINGLES).select(F.explode(compare("items")).alias("l")).select("l.*").distinct()


def overlaps(sets: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which sets share at least ``percent`` hundredths of their union with a given one."""
    size = np.array([len(s) // 8 for s in sets])
    values, code = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    codes = np.split(code, np.cumsum(size)[:-1])

    def near(one: int, rest: np.ndarray) -> np.ndarray:
        alike = 100 * np.minimum(size[rest], size[one]) >= percent * np.maximum(size[rest], size[one])
        close = rest[alike]
        if close.size:
            mark = np.zeros(len(values), np.int64)
            mark[codes[one]] = 1
            begin = np.cumsum(size[close]) - size[close]
            common = np.add.reduceat(mark[np.concatenate([codes[i] for i in close])], begin)
            alike[alike] = 100 * common >= percent * (size[close] + size[one] - common)
        return alike
    return near


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    percent: int = 85) -> DataFrame:
    """Group documents joined by steps of at least ``percent`` Jaccard similarity of their shingle sets.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id of the group) and ``kept``, true for that id.  Signatures only suggest who
    may be alike; full sets decide, for each distinct set once.  NULL texts and
    texts without words are linked with nothing.  A NULL id is kept only where
    its group has no other, and then has no ``component_id``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.md5(text))
    rows = docs.select(F.col(id_col).alias("doc_id"), key.alias("text_key"), described(text, words).alias("d"))
    rows = materialize(rows.select("doc_id", "text_key", "d.*"), "signatures")
    sets = materialize(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("signature").alias("signature"), F.min("text_key").alias("text_key"), F.min("doc_id").alias("low")), "sets")
    crowds = connected_components(likely_links(sets.select("digest", "signature"), percent))
    crowds = crowds.join(sets, crowds["node"] == sets["digest"]).select("text_key", "digest", F.col("root").alias("crowd"))

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).tobytes() for t in texts])
    texts = docs.select(key.alias("text_key"), text.alias("text")).join(crowds, "text_key")
    texts = texts.groupBy("crowd", "digest").agg(F.any_value("text").alias("text"))
    links = true_links(materialize(texts.select("crowd", "digest", shingles("text").alias("shingles")), "shingles"), percent)
    roots = connected_components(links)
    joined = sets.join(roots, sets["digest"] == roots["node"], "left").select(
        "digest", "low", F.coalesce("root", "digest").alias("root"))
    lows = joined.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = joined.join(lows, "root").select("digest", "component_id")
    out = rows.join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))
