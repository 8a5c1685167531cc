"""Small document tables for the corpus tests; all texts are made up."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("size", T.StringType()), T.StructField("hash", T.StringType())])


def documents(spark, rows):
    """(doc_id, text) rows with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows():
    """Missing ids and texts, empty texts, repeated rows and a text that is much longer than the others."""
    same = " ".join(words(1, 60))
    return [(1, None), (2, ""), (3, "  \n "), (4, same), (5, same), (5, same), (None, same), (None, None),
            (6, "Ünï çödé \U0001f642 text"), (7, "one"), (8, " ".join(words(2, 30_000))), (9, same.upper())]
