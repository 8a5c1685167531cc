"""Fitting how often each document is repeated so that a corpus meets target weights of domains.

Documents belong to domains by degrees: a classifier fitted on a labelled table
gives each its domain probabilities.  Nonnegative rates per document are then
fitted so that the expected tokens of each domain match the targets.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from math import hypot

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.session import materialize

log = logging.getLogger(__name__)
FEATURES = ("long", "letters", "marks", "capitals", "varied", "lines")


def text_features(text: Column) -> dict[str, Column]:
    """Measures of a text's form that a linear classifier can weigh; all are 0 to about 1."""
    text = F.coalesce(text, F.lit(""))
    length, words, lines = F.greatest(F.length(text), F.lit(1)), F.split(text, " "), F.split(text, "\n")
    share = lambda chars: F.regexp_count(text, F.lit(chars)) / length
    return {
        "long": F.log1p(F.length(text)) / 16,
        "letters": F.least(F.size(words) / length * 5, F.lit(2.0)),
        "marks": share(r"[!|$%&*#=<>{}\[\]@_]"),
        "capitals": share("[A-Z]"),
        "varied": F.size(F.array_distinct(words)) / F.size(words),
        "lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, tokens, features) of every row; tokens are counted as words."""
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.size(F.split(F.coalesce(text, F.lit("")), " ")).cast("double")
                       .alias("tokens"), *[c.alias(n) for n, c in text_features(text).items()])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select(
        "doc_id", "tokens", "features")


def train_domains(rows: DataFrame, labels: DataFrame, id_col: str, label_col: str,
                  sample: int = 50_000) -> LogisticRegressionModel | None:
    """Domain classifier from at most ``sample`` labelled ids, drawn by hash; None without labelled rows."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        F.col(id_col).alias("doc_id")).agg(F.max(F.col(label_col).cast("double")).alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    train = materialize(rows.join(known, "doc_id").select("features", "label"), "labelled")
    if train.isEmpty():
        return None
    return LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial").fit(train)


def next_length(length: float, before: list[float] | None, gaps: list[float]) -> float:
    """Barzilai-Borwein length of the next step, from the gaps before and after the last one; at least 1."""
    if before is None:
        return length
    closed = [b - g for b, g in zip(before, gaps, strict=True)]
    size = sum(c * c for c in closed)
    return max(1.0, length * sum(b * c for b, c in zip(before, closed, strict=True)) / size) if size else 1.0


def fit_rates(rows: DataFrame, targets: list[float], floor: float = 0.0, tolerance: float = 1e-4,
              steps: int = 60) -> DataFrame:
    """``rows(doc_id, tokens, domains)`` with ``rate``, fitted by projected gradient descent.

    Minimises the squared gap between the expected tokens of each domain and
    ``targets``, both as shares of all tokens, over rates of at least ``floor``
    (0 for plain nonnegative rates), starting from 1.  Each step sums one number
    per domain over all documents; a document's rate then moves along its own
    domain probabilities, by a length that follows from how far the last step
    closed the gaps.  A step that closes nothing is taken back and tried once
    more at length 1, which never widens the gaps.  Steps end when every domain
    is within ``tolerance``, or when that second try gains nothing either: the
    floor then keeps the rates from coming closer.  Targets that are missed are
    logged.  Rates are folded from the gaps of all steps, so plans stay as small
    as the first.
    """
    total = rows.agg(F.sum("tokens")).first()[0] or 1.0
    domains = range(len(targets))
    slope = lambda gap: sum((F.get("domains", F.lit(k)) * F.get(gap, F.lit(k)) for k in domains), F.lit(0.0))

    def rate(past: list[list[float]]) -> Column:
        return F.aggregate(F.from_json(F.lit(json.dumps(past)), "array<array<double>>"), F.lit(1.0),
                           lambda r, gap: F.greatest(F.lit(floor), r - slope(gap)))

    past, gaps, length, again = [], None, 1.0, False
    for _ in range(steps):
        sums = rows.select(*[(F.col("tokens") * rate(past) * F.get("domains", F.lit(k))).alias(f"d{k}") for k in domains]
                           ).agg(*[F.sum(f"d{k}") for k in domains]).first()
        before, gaps = gaps, [(s or 0.0) / total - t for s, t in zip(sums, targets, strict=True)]
        if max(map(abs, gaps)) <= tolerance:
            break
        if before and hypot(*gaps) > 0.999 * hypot(*before):
            past.pop()
            gaps, length = before, 1.0
            if again:
                break
            again = True
        else:
            length, again = next_length(length, before, gaps), False
        past.append([length * gap for gap in gaps])
    else:
        past.pop()  # nothing has measured yet what this step brings
    if max(map(abs, gaps)) > tolerance:
        log.warning("mixture rates: domains miss their targets by up to %.4f after %d steps", max(map(abs, gaps)), len(past))
    return rows.withColumn("rate", rate(past))


def mix(docs: DataFrame, labels: DataFrame, weights: Mapping[int, float], id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Rates that bring the domains of ``labels`` to ``weights`` without thinning any text.

    ``weights`` maps each label, counted from 0, to its share of the mixture.
    The mixture is as large as it must be for the best-supplied domain to keep
    all its tokens, and no rate is below 1.  One row per input row: ``doc_id``,
    ``tokens``, ``domains`` (probabilities by label) and ``rate``, the expected
    number of times the row is used.  NULL texts count as empty.  Rows of one id
    have one rate each.  Without labelled rows every domain is equally likely.
    """
    rows = materialize(measured(docs, id_col, text_col), "measured")
    count = max(weights) + 1
    model = train_domains(rows, labels, id_col, label_col)
    even = F.array(*[F.lit(1.0 / count)] * count)
    if model is None:
        rows = rows.select("doc_id", "tokens", even.alias("domains"))
    else:
        rows = model.transform(rows).select("doc_id", "tokens", vector_to_array("probability").alias("domains"))
    rows = materialize(rows, "domains")
    sums = rows.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.coalesce(F.get("domains", F.lit(k)), F.lit(0.0)))
                                       for k in range(count)]).first()
    share = [(s or 0.0) / (sums[0] or 1.0) for s in sums[1:]]
    wanted = [weights.get(k, 0.0) / sum(weights.values()) for k in range(count)]
    size = max((s / w for s, w in zip(share, wanted, strict=True) if w), default=1.0)
    return fit_rates(rows, [w * size for w in wanted], floor=1.0)


def repeat_rows(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row repeated by its rate; columns unchanged.

    The whole part of a rate is followed exactly, and its fraction decides by a
    hash of the id whether one more copy is added.  Rows without a rate, such as
    those without id, stay once.
    """
    one = rates.groupBy("doc_id").agg(F.max("rate").alias("_rate"))
    part = F.pmod(F.xxhash64(id_col, F.lit(11)), F.lit(1_000_000)) / 1_000_000
    copies = F.coalesce(F.floor(F.col("_rate") + part), F.lit(1)).cast("int")
    joined = docs.join(one.withColumnRenamed("doc_id", id_col), id_col, "left")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1))))).select(*docs.columns)
