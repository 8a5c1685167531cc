"""Spelling variants in a corpus's vocabulary, found in a bit-sliced index of letters by position."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.session import materialize

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters of index words that one task holds; fuller cells are dealt into parts.
PART_LETTERS = 1_000_000
# Letters at either end that name a cell, and how many lengths share one.
EDGE, LENGTHS = 3, 16
# 64-bit words of a bit set that are worked on at a time.
CHUNK = 1 << 18


def letter_index(words: list[str], positions: int) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Codes of the letters, and the bit sets by (position, letter) and by length.

    Bit i of a set stands for word i.  Code 0 is any letter that no word has.
    """
    size = np.array([len(w) for w in words])
    at = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, code = np.unique(points, return_inverse=True)
    width = -(-len(words) // 64)
    sets = np.zeros((positions + 2, len(letters) + 1, width * 8), np.uint8)
    np.bitwise_or.at(sets, (place, code + 1, at // 8), np.uint8(1) << (at % 8).astype(np.uint8))
    lengths = np.zeros((positions + 2, width * 8), np.uint8)
    every = np.arange(len(words))
    np.bitwise_or.at(lengths, (size, every // 8), np.uint8(1) << (every % 8).astype(np.uint8))
    return {chr(p): i + 1 for i, p in enumerate(letters.tolist())}, sets.view(np.uint64), lengths.view(np.uint64)


def one_edit_apart(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, word) of all pairs that differ by exactly one inserted, deleted or replaced letter.

    Reads the queries of one length letter by letter against all words at
    once.  ``equal`` holds the words that agree so far, and the other sets those
    that agree but for one replaced letter, one letter more or one letter less;
    the latter two are read one position further on or further back.
    """
    code, sets, lengths = letter_index(words, max(map(len, queries + words)))
    width = sets.shape[2]
    found = [np.empty((2, 0), np.int64)]
    by_length = pd.Series(range(len(queries))).groupby([len(q) for q in queries]).indices
    for length, places in by_length.items():
        for start in range(0, len(places), max(1, CHUNK // width)):
            chosen = places[start:start + max(1, CHUNK // width)]
            letters = np.array([[code.get(c, 0) for c in queries[i]] for i in chosen])
            equal = np.full((len(chosen), width), ~np.uint64(0))
            replaced, longer, shorter = np.zeros_like(equal), equal.copy(), np.zeros_like(equal)
            for i in range(length):
                here = sets[i, letters[:, i]]
                replaced = replaced & here | equal & ~here
                shorter = (shorter & sets[i - 1, letters[:, i]] if i else shorter) | equal
                equal = equal & here
                longer = longer & sets[i + 1, letters[:, i]] | equal
            near = replaced & lengths[length] | longer & lengths[length + 1] | shorter & lengths[length - 1]
            bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")
            query, word = np.nonzero(bits)
            found.append(np.array([chosen[query], word]))
    query, word = np.concatenate(found, axis=1)
    return query, word


def pairs_in_cell(side: pd.Series, queries: pd.Series, entries: pd.Series) -> pd.Series:
    """Near pairs of each cell; cells by last letters leave out pairs that also share the first ones."""
    out = []
    for end, asked, held in zip(side, queries, entries):
        words = [e["word"] for e in held]
        pairs = zip(*(x.tolist() for x in one_edit_apart(list(asked), words)))
        out.append([{"word": asked[q], "near": words[w], "near_n": held[w]["n"]} for q, w in pairs
                    if not end or asked[q][:EDGE] != words[w][:EDGE]])
    return pd.Series(out)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of all pairs in ``words(word, n)`` that are one edit apart.

    Words need at least ``2 * EDGE`` letters: one edit then leaves the first or
    the last ``EDGE`` letters alone, so such words share a cell.  Cells also
    part words by length, and words next to a border are looked up on both sides.
    """
    size = F.length("word")
    ends = F.array(*[F.struct(F.lit(i).alias("side"), edge.alias("edge")) for i, edge in enumerate(
        (F.substring("word", 1, EDGE), F.substring(F.col("word"), -EDGE, EDGE)))])
    cell = lambda length: F.floor(length / LENGTHS).cast("int")
    index = words.select("word", "n", F.explode(ends).alias("end"), cell(size).alias("lengths"))
    letters = index.groupBy("end", "lengths").agg(F.sum(size).alias("letters"))
    parts = letters.select("end", "lengths", F.ceil(F.col("letters") / PART_LETTERS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = ["end", "lengths", "part", "block"]
    # Each part of the index meets each part of the queries in a task of its own.
    entries = index.join(parts, ["end", "lengths"]).select(
        "end", "lengths", own.alias("part"), every.alias("block"), F.struct("word", "n").alias("entry"))
    asked = words.select("word", F.explode(ends).alias("end"), F.explode(F.array_distinct(F.array(
        cell(size - 1), cell(size), cell(size + 1)))).alias("lengths"))
    asked = asked.join(parts, ["end", "lengths"]).select(
        "end", "lengths", every.alias("part"), own.alias("block"), "word")
    held = entries.groupBy(*cells).agg(F.collect_list("entry").alias("entries"))
    met = asked.groupBy(*cells).agg(F.collect_list("word").alias("queries")).join(held, cells)
    pairs = F.pandas_udf(pairs_in_cell, "array<struct<word:string,near:string,near_n:bigint>>")
    return met.select(F.explode(pairs("end.side", "queries", "entries")).alias("p")).select("p.*")


def lower_ascii(text: Column) -> Column:
    """A-Z as lower case, other letters as they are."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, word) of every run of letters; A-Z count as lower case.  NULL and empty texts have none."""
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"({WORD})"), F.lit(1))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode_outer(runs).alias("word")).where("word IS NOT NULL")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms(word, form)``: where following forms from a word ends.

    Each round doubles how far a word has come.  A form is more frequent than
    its word, so chains are short and never return.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of a corpus with the more frequent spelling that each seems to be a slip of.

    ``words`` has a row, with column ``word``, for each occurrence; see
    :func:`words_of`.  One row per word of at least ``min_length`` letters and
    ``min_count`` occurrences: ``word``, ``n``, ``n_near`` (words one edit away),
    ``form`` (the most frequent of them, the first in code-point order of several,
    if it is ``ratio`` times as frequent as the word; else NULL), ``form_n``, and
    ``root``, the last form reached from the word.  NULL words do not count; an
    empty table gives no rows.
    """
    if min_length < 2 * EDGE or ratio < 2:
        raise ValueError(f"words need at least {2 * EDGE} letters, and forms twice their number")
    words = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words.where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, F.col("best.word")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"))
    rows = materialize(rows, "forms")
    roots = follow_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
