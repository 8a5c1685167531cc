"""Finding benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copies have the same template.  Five-word windows of templates
are joined by hash; the values behind the placeholders then have to follow the
question's: equal values stay equal.

A capital may begin a sentence or a name.  Texts are therefore compared in two
forms: with words such as "Anna" in "Anna has 12 apples" as they stand, and
with all of them as names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.session import materialize

WINDOW = 5
COVERAGE = 0.8
# Placeholders are private-use characters, so no ordinary word equals one.
NUMBER, UNIT, NAME = map(chr, (0xE000, 0xE001, 0xE002))
# Marks a capitalised word that may be a name or merely begin a sentence.
OPENER = chr(0xE003)
TYPED = f"^[{NUMBER}-{NAME}]"
UNITS = ("mm cm m km mg g kg t ml l s min h ms percent dollars euros pounds cents metres meters kilometres kilometers "
         "miles feet inches litres liters grams kilograms seconds minutes hours days weeks months years degrees").split()
# These patterns look back only once their first character has matched, which few places in a text do.
_DIGITS = r"\p{N}(?<![\p{L}\p{N}]\p{N})\p{N}*(?:[.,:/]\p{N}+)*"
NUMBERS = _DIGITS + r"(?![\p{L}\p{N}])"
MEASURES = rf"({_DIGITS})\s*((?i:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])|[%€$£°])"
# A capitalised word after a lower-case word or a comma, so not one that merely begins a sentence.
NAMES = r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{Ll}+"
OPENERS = rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}{NUMBER}-{NAME}]\p{{Lu}})\p{{Ll}}+"
BETWEEN = rf"(?:[^\p{{L}}\p{{N}}{NUMBER}-{OPENER}.,:/]|[.,:/](?!\p{{N}}))+"


def tokens(text: Column, values: bool) -> Column:
    """Words of a text in lower case; numbers, names and units as placeholders, followed by what they are if ``values``.

    Words that may be names are marked with ``OPENER``; :func:`as_form` decides what they are.
    """
    typed = F.regexp_replace(text, NAMES, NAME + "$0" * values)
    typed = F.regexp_replace(typed, MEASURES, f"$1 {UNIT}" + "$2" * values)
    typed = F.regexp_replace(typed, NUMBERS, NUMBER + "$0" * values)
    typed = F.regexp_replace(typed, OPENERS, OPENER + "$0")
    return F.array_remove(F.split(F.lower(typed), BETWEEN), "")


def as_form(words: Column, name: str, values: bool) -> Column:
    """``words`` with those marked ``OPENER`` as plain words, or as names if ``name`` is ``NAME`` and not empty."""
    def read(w: Column) -> Column:
        plain = F.substr(w, F.lit(2))
        return F.when(F.startswith(w, F.lit(OPENER)), F.concat(F.lit(name), plain) if values or not name else F.lit(name)).otherwise(w)
    return F.transform(words, read)


def in_both_forms(df: DataFrame) -> DataFrame:
    """Each row with its column ``words`` in either form, ``named`` or not; fewer than ``WINDOW`` words have one form."""
    named = df.where(F.size("words") >= WINDOW).withColumn("words", as_form(F.col("words"), NAME, True))
    return df.withColumn("words", as_form(F.col("words"), "", True)).withColumn("named", F.lit(False)).unionByName(
        named.withColumn("named", F.lit(True)))


def with_template(df: DataFrame) -> DataFrame:
    """``df`` with the placeholders alone for its column ``words``, as ``template``."""
    return df.withColumn("template", F.transform(
        "words", lambda w: F.when(w.rlike(TYPED), F.substring(w, 1, 1)).otherwise(w)))


def windows(df: DataFrame, size: Column, *keys: str, strict: bool = True) -> DataFrame:
    """A row for every window of ``size`` words of a table made by :func:`with_template`.

    If ``strict``, a window of nothing but placeholders, as in a table of
    numbers, is hashed with its values: its template alone says too little.
    """
    def hashed(i: Column) -> Column:
        part = F.slice("template", i + 1, size)
        bare = F.forall(part, lambda w: w.between(NUMBER, NAME))
        return F.xxhash64(F.when(bare, F.slice("words", i + 1, size)).otherwise(part) if strict else part)

    every = F.transform(F.sequence(F.lit(0), F.size("template") - size), lambda i: F.struct(
        i.alias("at"), size.alias("size"), hashed(i).alias("hash"),
        F.slice("words", i + 1, size).alias("words")))
    # An outer explode: for a plain one Spark adds a filter that works out the whole array a second time.
    rows = df.select(*keys, F.explode_outer(F.when(F.size("template") >= size, every)).alias("w"))
    return rows.where("w IS NOT NULL").select(*keys, "w.*")


def blocks(template: str, size: int) -> Column:
    """Hashes of the column ``template`` cut into whole blocks of ``size`` words."""
    each = F.transform(F.sequence(F.lit(0), F.floor(F.size(template) / size).cast("int") - 1),
                       lambda i: F.xxhash64(F.slice(template, i * size + 1, size)))
    return F.when(F.size(template) >= size, each).otherwise(F.array().cast("array<bigint>"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which documents hold which benchmark items.

    One row per pair: ``doc_id``, ``item_id``, ``coverage`` (share of the item's
    different template windows found in the document, at least ``COVERAGE``)
    and ``changed`` (some value differs from the item's).  Windows count only
    where, at one distance from the item's, each value of the item stands for
    one value in the document.  An item of fewer than five words is one window.

    All documents are searched first by whole blocks of words, which any long
    enough run must contain; only those with a hit are read window by window.
    NULL and empty texts match nothing, rows with a NULL id are not reported,
    and rows of one id are taken as one document.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("t"))
    items = items.select("item_id", tokens(F.col("t"), True).alias("words")).where("size(words) > 0")
    items = with_template(in_both_forms(items))
    items = materialize(items, "benchmark")
    # A run of 2n-1 words contains a whole block of n words wherever the blocks start.
    block = F.least(F.lit(WINDOW), F.floor((F.size("template") + 1) / 2)).cast("int")
    known = materialize(windows(items, block, strict=False).select("size", "hash").distinct(), "benchmark-blocks")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("t")).where("doc_id IS NOT NULL AND t <> ''")
    lengths = [r["size"] for r in known.select("size").distinct().collect()]  # at most five numbers
    cuts = [blocks(form, n) for form in ("plain", "named") for n in lengths or [WINDOW]]
    near = rows.select("doc_id", tokens(F.col("t"), False).alias("words")).select(
        "doc_id", as_form(F.col("words"), "", False).alias("plain"), as_form(F.col("words"), NAME, False).alias("named"))
    near = near.select("doc_id", F.explode_outer(F.array_distinct(F.concat(*cuts))).alias("hash"))
    near = materialize(near.join(known, "hash", "left_semi").select("doc_id").distinct(), "leak-candidates")

    asked = windows(items, F.least(F.lit(WINDOW), F.size("template")), "item_id", "named")
    total = asked.groupBy("item_id", "named").agg(F.countDistinct("hash").alias("total"))
    read = rows.join(near, "doc_id", "left_semi").select("doc_id", tokens(F.col("t"), True).alias("words"))
    read = with_template(in_both_forms(materialize(read, "leak-words")))
    sizes = [r["size"] for r in asked.select("size").distinct().collect()]  # at most five numbers
    found = reduce(DataFrame.unionByName, [windows(read, F.lit(n), "doc_id", "named") for n in sizes or [WINDOW]])
    asked = asked.select("item_id", "named", "size", "hash", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    met = materialize(found.join(asked, ["named", "size", "hash"]).select(
        "doc_id", "item_id", "named", "hash", (F.col("at") - F.col("item_at")).alias("shift"),
        F.filter(F.arrays_zip(F.col("item_words").alias("own"), F.col("words").alias("other")),
                 lambda p: p["own"].rlike(TYPED)).alias("slots")), "leak-windows")
    where = ["doc_id", "item_id", "named", "shift"]
    slots = met.select(*where, F.explode("slots").alias("s")).groupBy(*where, "s.own").agg(
        F.min("s.other").alias("low"), F.max("s.other").alias("high"))
    slots = slots.groupBy(*where).agg(F.max(F.col("low") != F.col("high")).alias("torn"),
                                      F.max(F.col("low") != F.col("own")).alias("changed"))
    held = met.drop("slots").join(slots, where, "left").where("NOT coalesce(torn, false)")
    pairs = held.groupBy("doc_id", "item_id", "named").agg(
        F.countDistinct("hash").alias("n"), F.coalesce(F.max("changed"), F.lit(False)).alias("changed"))
    # The form that covers more counts; between equals, the one without further names.
    pairs = pairs.join(total, ["item_id", "named"]).groupBy("doc_id", "item_id").agg(
        F.max(F.struct((F.col("n") / F.col("total")).alias("coverage"), (~F.col("named")).alias("plain"), "changed")).alias("best"))
    return pairs.select("doc_id", "item_id", "best.coverage", "best.changed").where(F.col("coverage") >= COVERAGE)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns unchanged, rows without id stay."""
    leaks = materialize(find_leaks(docs, benchmark, id_col, **options).select(F.col("doc_id").alias(id_col)).distinct(),
                        "leaks")
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)
