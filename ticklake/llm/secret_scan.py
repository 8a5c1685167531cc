"""Finding secrets in texts: known key formats, and strings of high entropy."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
            r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind: pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (ASSIGNED, 1, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
WINDOW = 20
# Character class of a candidate: its alphabet, and the bits of entropy a window must reach.
CLASSES = {
    "hexadecimal": (r"^[0-9A-Fa-f-]+$", 3.0),
    "base64": (r"^[A-Za-z0-9+/_=-]+$", 3.7),
}
# Candidates that are no secrets as a whole: UUIDs, and file and web paths.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^/?[a-z0-9_-]+/[a-z0-9_-]+/[a-z0-9_/-]*$",
)
# Parts that make no secret: a candidate is judged by what stands before, between and after them.
ALLOWED_PARTS = r"(?i)0123456789|abcdefghij|example|placeholder"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (kind, start, end, found) of a pattern's matches, in code points, end exclusive.

    Matches are taken from left to right without overlap; those whose ``group``
    is shorter than ``least`` are left out.  Places follow from the lengths of
    the matches and of the text between them.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<kind:string,start:int,end:int,found:string>>").alias("found"))

    def step(state, piece):
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["whole"]), F.lit(0))
        one = F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                               piece["whole"].alias("found")))
        return F.struct(end.alias("at"), F.when(F.length(piece["part"]) >= least, F.concat(state["found"], one))
                        .otherwise(state["found"]).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(start["found"])


def window_entropy(word: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row.

    Counts are kept per character while the window slides: each step changes
    the count of the character that enters and of the one that leaves, and the
    running sum of n*log2(n) with them.  The work grows with the word's length.
    """
    # As an argument of a lambda the characters are split once, not again for each place.
    return F.element_at(F.transform(F.array(F.split(word, "")), lambda chars: _best_window(chars, window)), 1)


def _best_window(chars: Column, window: int) -> Column:
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    zero = F.struct(F.create_map().cast("map<string,int>").alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(0.0).alias("best"))

    def step(state, i):
        enters, leaves = F.get(chars, i), F.when(i >= window, F.get(chars, i - window))
        same = enters.eqNullSafe(leaves)
        n_in = F.coalesce(F.try_element_at(state["counts"], enters), F.lit(0))
        n_out = F.coalesce(F.try_element_at(state["counts"], leaves), F.lit(0))
        kept = F.map_filter(state["counts"], lambda k, _: (k != enters) & ((k != leaves) | leaves.isNull()))
        moved = F.map_concat(kept, F.create_map(enters, n_in + 1))
        moved = F.when(leaves.isNull() | same, moved).otherwise(F.map_concat(moved, F.create_map(leaves, n_out - 1)))
        total = state["sum"] + term(n_in + 1) - term(n_in) + F.when(
            leaves.isNotNull(), term(n_out - 1) - term(n_out)).otherwise(0.0)
        counts, total = (F.when(same, state["counts"]).otherwise(moved), F.when(same, state["sum"]).otherwise(total))
        bits = F.when(i >= window - 1, F.lit(log2(window)) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], bits).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), zero, step, lambda s: s["best"])


def is_secret_like(word: Column) -> Column:
    """Whether a candidate has letters and digits, enough entropy for its class, and is not allowed.

    ``ALLOWED_PARTS`` are cut out first; one of the pieces left must reach the entropy.
    """
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | word.rlike(pattern)
    least = F.lit(None).cast("double")
    for alphabet, bits in reversed(CLASSES.values()):
        least = F.when(word.rlike(alphabet), F.lit(bits)).otherwise(least)
    mixed = word.rlike("[0-9]") & word.rlike("[A-Za-z]")
    pieces = F.filter(F.split(word, ALLOWED_PARTS), lambda piece: F.length(piece) >= WINDOW)
    best = F.array_max(F.transform(pieces, lambda piece: window_entropy(piece)))
    return F.when(mixed & ~allowed, F.coalesce(best >= least, F.lit(False))).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: ``doc_id`` and ``secrets``, an array of (kind, start, end, found).

    Kinds are those of ``FORMATS`` and ``entropy`` for other strings that look
    random.  Places count code points.  ``secrets`` is ordered by start, then by
    kind in that order.  An entropy span that a known format already touches is
    left out.  One row per input row, without secrets an empty array; a NULL
    text counts as empty.  Ids are passed on as they are.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for kind, rule in FORMATS.items():
        rows = rows.withColumn(kind, spans(text, kind, *rule))
    known = F.concat(*[F.col(k) for k in FORMATS])
    more = F.filter(spans(text, "entropy", CANDIDATE, 1, WINDOW), lambda s: is_secret_like(s["found"]))
    rows = rows.select("doc_id", known.alias("known"), more.alias("more"))
    apart = F.filter("more", lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    rank = {kind: i for i, kind in enumerate([*FORMATS, "entropy"])}
    order = lambda s: F.element_at(F.create_map(*[F.lit(x) for pair in rank.items() for x in pair]), s["kind"])
    ordered = F.array_sort(F.transform(F.concat("known", apart), lambda s: F.struct(
        s["start"].alias("start"), order(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["found"].alias("found"))))
    return rows.select("doc_id", F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found")))
        .alias("secrets"))
