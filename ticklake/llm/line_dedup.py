"""Removing lines that occur, exactly or nearly, elsewhere in a corpus."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components
from ticklake.llm.simhash import BITS
from ticklake.session import materialize, remove_own, stage

DISTANCE = 3
SIMILARITY = 0.8
# Members of a block that all others are compared with before the rest.
HEADS = 3
# Characters of the pieces in which long lines are first compared.
PIECE = 120


def normalised(line: Column) -> Column:
    """A line in lower case with digits as 0 and everything but letters and digits as single spaces."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(plain, r"\p{N}", "0"))


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, line_no, plain) of every line, :func:`normalised` and numbered from 0."""
    lines = F.posexplode_outer(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("line_no", "line")
    return docs.select(F.col(id_col).alias("doc_id"), lines).select("doc_id", "line_no", normalised(F.col("line")).alias("plain"))


def _signed(bits: int) -> Column:
    """64 bits as a BIGINT literal."""
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("bigint")


def _majorities(lines: DataFrame, width: int) -> DataFrame:
    """(line_hash, fp, size) of each row's ``words``, of which there must be fewer than 2 ** (width - 1).

    A BIGINT holds one counter of ``width`` bits for every ``width``-th bit of
    the hashes, so ``width`` sums count all 64.  Adding what a counter lacks
    to exceed half the words sets its top bit if the majority has that bit.
    """
    ones = sum(1 << k for k in range(0, BITS, width))
    # Rows are numbered before their words are parted, so that each row keeps one number.
    rows = lines.withColumn("row", F.monotonically_increasing_id())
    words = rows.select("line_hash", "row", "size", F.explode_outer("words").alias("word"))
    votes = words.select("line_hash", "row", "size", F.xxhash64("word").alias("h")).groupBy("line_hash", "row", "size").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.shiftrightunsigned("h", k).bitwiseAND(_signed(ones))).alias(f"v{k}") for k in range(width)])
    lack = F.lit((1 << (width - 1)) - 1) - F.shiftright("n", 1)
    fp = F.lit(0).cast("bigint")
    for k in range(width):
        # The top counter is looked at apart from the others, as its top bit is the sign.
        low = F.col(f"v{k}").bitwiseAND(_signed((1 << (BITS - width)) - 1)) + lack * _signed(ones >> width)
        high = F.shiftrightunsigned(f"v{k}", BITS - width) + lack
        tops = low.bitwiseAND(_signed((ones >> width) << (width - 1)))
        fp = fp.bitwiseOR(F.shiftrightunsigned(tops, width - 1 - k)).bitwiseOR(
            F.shiftleft(F.shiftrightunsigned(high, width - 1), BITS - width + k))
    return votes.select("line_hash", fp.alias("fp"), "size")


def line_fingerprints(keyed: DataFrame) -> DataFrame:
    """SimHash of the words of each ``(line_hash, plain)``, and its length: (line_hash, fp, size), once per line.

    Few sums serve for short lines, more for longer ones.  A column
    ``n_words`` is used if there is one.
    """
    words = F.split("plain", " ")
    n = F.col("n_words") if "n_words" in keyed.columns else F.size(words)
    sized = ("line_hash", F.length("plain").alias("size"), words.alias("words"))
    parts = [_majorities(keyed.where((n >= least) & (n < most)).select(*sized), width)
             for width, least, most in ((8, 0, 1 << 7), (16, 1 << 7, 1 << 15), (32, 1 << 15, (1 << 31) - 1))]
    return reduce(DataFrame.union, parts).dropDuplicates(["line_hash"])


def shared_blocks(marks: DataFrame, agree: int = 3) -> DataFrame:
    """(key, line_hash, fp) of lines that share ``agree`` blocks of bits with a line that may be near.

    The bits are cut into DISTANCE + ``agree`` blocks.  At most DISTANCE of
    them differ between near lines, so at least ``agree`` are equal, and the
    first equal one is among the first DISTANCE + 1.  Lines are shuffled by
    that one only; the keys with the further blocks are made where they meet.
    Two lines that meet by chance are dropped at once.  More blocks that agree
    make more keys in memory, but fewer lines that share one by chance.  Near
    lines meet under many keys, so ``key`` is made from the lines that meet, and
    each set of lines is returned once for each first block it shares.  Further
    columns of ``marks`` are kept.
    """
    line = ["line_hash", "fp", *[c for c in marks.columns if c not in ("line_hash", "fp")]]
    count = DISTANCE + agree
    edges = [round(i * BITS / count) for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    firsts = F.array(*[F.struct(F.lit(i).alias("first"), F.col("fp").bitwiseAND(_signed(masks[i])).alias("block"))
                       for i in range(DISTANCE + 1)])
    spread = marks.select(*line, F.explode_outer(firsts).alias("one")).select(
        *line, "one.first", "one.block").repartition("first", "block")
    further = F.array(*[F.array(*[_signed(masks[i] + sum(rest)) for rest in combinations(masks[i + 1:], agree - 1)])
                        for i in range(DISTANCE + 1)])
    keys = spread.select("*", F.explode_outer(further[F.col("first")]).alias("mask")).select(
        *line, "first", "block", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"))
    block = Window.partitionBy("key", "first", "block")
    met = keys.select("first", "block", *line, F.count(F.lit(1)).over(block).alias("n"),
                      F.min("fp").over(block).alias("low"), F.max("fp").over(block).alias("high"),
                      F.bit_xor(F.xxhash64("line_hash")).over(block).alias("members"))
    near = met.where((F.col("n") > 2) | ((F.col("n") == 2) & _close("low", "high")))
    # With the columns that rows are already shuffled by, equal sets are found without another shuffle.
    once = near.select("first", "block", F.xxhash64("members", "n", "first").alias("key"), *line).distinct()
    return once.select("key", *line)


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= DISTANCE


def _allowance(a: Column, b: Column) -> Column:
    """The most edits between lines of these lengths that are still similar."""
    return F.floor((1 - F.lit(SIMILARITY)) * F.greatest(a, b)).cast("int")


def _may_match(fa: str, fb: str, sa: str, sb: str) -> Column:
    """Whether fingerprints are close and lengths differ by no more than the edits allowed."""
    return _close(fa, fb) & (F.abs(F.col(sa) - F.col(sb)) <= _allowance(F.col(sa), F.col(sb)))


def with_partners(blocks: DataFrame) -> DataFrame:
    """Rows of ``blocks(key, line_hash, fp, size)`` whose line may match another one of the same key.

    Frequent words give many lines fingerprints that agree in some blocks only;
    most rows are of such lines.  A search ends at the first partner, so crowds of near copies are cheap.
    """
    one, other = blocks.alias("one"), blocks.alias("other")
    return one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.line_hash") != F.col("other.line_hash"))
                    & _may_match("one.fp", "other.fp", "one.size", "other.size"), "left_semi")


def _word_edits(a: str, b: str) -> Column:
    """Edits that turn one line into the other word by word: never fewer than their edit distance."""
    one, other = F.split(a, " "), F.split(b, " ")
    edits = F.zip_with(one, other, lambda x, y: F.when(x.eqNullSafe(y), 0).otherwise(F.greatest(F.length(x), F.length(y))))
    return F.aggregate(edits, F.abs(F.size(one) - F.size(other)), lambda total, n: total + n)


def _piece_edits(a: str, b: str) -> Column:
    """Edits that turn one line into the other piece by piece: never fewer than their edit distance.

    Both lines are cut into the same number of pieces, so the time grows with their length, not with its square.
    """
    count = F.floor(F.length(a) / PIECE).cast("int") + 1

    def piece(text: str, i: Column) -> Column:
        start, end = [F.floor(k * F.length(text) / count).cast("int") for k in (i, i + 1)]
        return F.substring(F.col(text), start + 1, end - start)
    return F.aggregate(F.sequence(F.lit(0), count - 1), F.lit(0), lambda total, i: total + F.levenshtein(piece(a, i), piece(b, i)))


def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` of line hashes whose lines have an edit similarity of at least ``SIMILARITY``.

    ``texts`` holds (line_hash, plain) once per line.
    """
    both = pairs.join(texts.select(F.col("line_hash").alias("a"), F.col("plain").alias("pa")), "a").join(
        texts.select(F.col("line_hash").alias("b"), F.col("plain").alias("pb")), "b")
    both = both.withColumn("most", _allowance(F.length("pa"), F.length("pb")))
    # Most copies begin or end alike and differ in few places; only for others is the whole distance searched.
    ends_alike = F.expr("left(pa, 8) = left(pb, 8) OR right(pa, 8) = right(pb, 8)")
    near = both.where(F.expr("abs(length(pa) - length(pb)) <= most") & (
        (ends_alike & ((_word_edits("pa", "pb") <= F.col("most")) | (_piece_edits("pa", "pb") <= F.col("most")))) | F.expr("levenshtein(pa, pb, most) >= 0")))
    return materialize(near.select("a", "b"), "line-links")


def line_links(marks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect lines as all pairs of similar lines would.

    ``marks`` holds (line_hash, fp, size) once per line, ``texts`` its (line_hash,
    plain) any number of times.  Only lines that may match another one go on,
    and their texts are fetched once.  Lines that share a block are first compared
    with ``HEADS`` of its members, which connects a crowd of near copies by a
    few links each.  Then only pairs that are not connected yet are compared,
    so no link between groups is lost.
    """
    spark = marks.sparkSession
    blocks, blocks_at = stage(shared_blocks(marks), "line-blocks")
    near, near_at = stage(with_partners(blocks), "line-partners")
    remove_own(spark, blocks_at)
    ends, ends_at = stage(near.select("line_hash").distinct(), "line-ends")
    texts, texts_at = stage(texts.join(ends, "line_hash", "left_semi").select("line_hash", "plain").distinct(), "line-texts")

    heads = near.groupBy("key").agg(F.array(*[
        F.min(F.struct(F.xxhash64("line_hash", F.lit(k)).alias("h"), F.col("line_hash").alias("a"), F.col("fp").alias("fa"),
                       F.col("size").alias("sa")))
        for k in range(HEADS)]).alias("heads"))
    tried = near.join(heads, "key").select(
        F.col("line_hash").alias("b"), F.col("fp").alias("fb"), F.col("size").alias("sb"), F.explode("heads").alias("head"))
    tried = tried.select("b", "fb", "sb", "head.a", "head.fa", "head.sa").where(_may_match("fa", "fb", "sa", "sb")).where(
        "a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    tried, tried_at = stage(tried.distinct(), "line-heads")
    links = alike(tried, texts)

    roots = connected_components(links).withColumnRenamed("node", "line_hash")
    grouped = near.join(roots, "line_hash", "left").withColumn("root", F.coalesce("root", "line_hash"))
    apart = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest, rest_at = stage(grouped.join(apart.select("key"), "key", "left_semi"), "line-blocks")
    left, right = [rest.select("key", F.col("line_hash").alias(x), F.col("fp").alias(f"f{x}"), F.col("size").alias(f"s{x}"),
                               F.col("root").alias(f"r{x}")) for x in ("a", "b")]
    pairs = left.join(right, "key").where("a < b AND ra <> rb").where(_may_match("fa", "fb", "sa", "sb")).select("a", "b")
    more = alike(pairs.distinct().join(tried, ["a", "b"], "left_anti"), texts)
    for path in (near_at, ends_at, texts_at, tried_at, rest_at):
        remove_own(spark, path)
    return links.union(more)


def line_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3) -> DataFrame:
    """Every line of at least ``least`` words with the group it belongs to.

    One row per line: ``doc_id``, ``line_no``, ``group_id`` and ``first``, true
    for the one occurrence that stays, that of the smallest (id, line number).
    Lines are alike when equal after :func:`normalised`, or when their SimHashes
    differ in at most ``DISTANCE`` bits and their edit similarity is at least
    ``SIMILARITY``; groups are what such links connect.  NULL and empty texts
    have no such line.  Of repeated rows, and of a NULL id, one occurrence
    is first per (id, line number).
    """
    rows = lines_of(docs, id_col, text_col).select("doc_id", "line_no", F.xxhash64("plain").alias("line_hash"), "plain")
    # Short lines are left out after the stage, as a filter before it would normalise each line twice.
    n_words = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1
    rows, keyed_at = stage(rows.withColumn("n_words", n_words), "lines", compression="zstd")
    keyed = rows.where(F.col("n_words") >= least)
    marks, marks_at = stage(line_fingerprints(keyed), "line-fingerprints")
    roots = connected_components(line_links(marks, keyed)).withColumnRenamed("node", "line_hash")
    lines = materialize(keyed.select("doc_id", "line_no", "line_hash").join(roots, "line_hash", "left").select(
        "doc_id", "line_no", F.coalesce("root", "line_hash").alias("group_id")), "line-groups")
    for path in (keyed_at, marks_at):
        remove_own(docs.sparkSession, path)
    firsts = lines.groupBy("group_id").agg(F.min(F.struct("doc_id", "line_no")).alias("one"))
    return lines.join(firsts, "group_id").select(
        "doc_id", "line_no", "group_id", F.struct("doc_id", "line_no").eqNullSafe(F.col("one")).alias("first"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, removed) of every document: the numbers of its lines that :func:`line_groups` keeps elsewhere."""
    gone = line_groups(docs, id_col, text_col, **options).where("NOT first").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line_no")).alias("removed"))
    return docs.select(F.col(id_col).alias("doc_id")).distinct().join(gone, "doc_id", "left").select(
        "doc_id", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
