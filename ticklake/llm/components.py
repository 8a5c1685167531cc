"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; nodes share a root when a path joins them.

    In each round every node moves to the neighbour with the smallest hash
    under that round's seed, if it is smaller than its own; links inside a
    merged node vanish.  At least the node with the largest hash of each
    component moves, and on random order a constant share of all do, so the
    link table shrinks by a factor each round.  Links are grouped before they
    are shuffled, so a node with very many links costs one row per task.
    Each round's table is written to the shared checkpoint folder.
    Links with a NULL end or with equal ends join nothing and are left out.
    """
    edges = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        seed = F.lit(len(moves))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("n"))).alias("best"))
        own = F.struct(F.xxhash64("node", seed).alias("h"), F.col("node").alias("n"))
        move = materialize(best.select("node", F.least("best", own)["n"].alias("root")), "moves")
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = move.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        merged = edges.join(left, "a").join(right, "b").where("ra <> rb")
        edges = materialize(
            merged.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
