import datetime as dt

from pyspark.sql import functions as F

from support import assert_same_rows
from ticklake.operators import dedup
from ticklake.plans import layers

BASE = dt.datetime(2024, 1, 1)


def _t(s):
    return BASE + dt.timedelta(seconds=s)


# Made-up Bronze rows: (_seq, id, second, ingested second, price, exchange).
ROWS = [(1, "AAA", 0, 101, 10.0, "X0"), (2, "AAA", 0, 100, 11.0, "X0"), (3, "AAA", 1, 101, 12.0, "X0"),
        (4, "AAA", 1, 101, 13.0, "X1"), (5, "BBB", 0, 101, 50.0, "X0"), (6, "BBB", 0, 102, None, "X0"),
        (7, None, None, 102, 1.0, "X0"), (8, None, None, 103, -2.0, "X0")]


def _bronze(spark):
    return spark.createDataFrame([(seq, i, p, 1, s, x, None if s is None else _t(s), _t(ing))
                                  for seq, i, s, ing, p, x in ROWS],
                                 "_seq long, id string, price double, volume long, raw_timestamp long, "
                                 "exchange string, event_time timestamp, ingested_at timestamp")


def test_keep_latest_ingestion_then_sequence(spark):
    order = [F.col("ingested_at").desc(), F.col("_seq").desc()]
    kept = layers.latest_per_second(_bronze(spark), order).select("_seq")
    assert_same_rows(kept, [(1,), (4,), (6,), (8,)])


def test_rank_versions_orders_every_row(spark):
    ranked = dedup.rank_versions(_bronze(spark), ["id", "raw_timestamp"],
                                 [F.col("ingested_at").desc(), F.col("_seq").desc()])
    assert_same_rows(ranked.select("_seq", "rn"), [(1, 1), (2, 2), (4, 1), (3, 2), (6, 1), (5, 2), (8, 1), (7, 2)])


def test_keep_latest_is_idempotent(spark):
    order = [F.col("ingested_at").desc(), F.col("_seq").desc()]
    once = layers.latest_per_second(_bronze(spark), order)
    twice = layers.latest_per_second(once, order)
    assert_same_rows(twice, once.collect())
