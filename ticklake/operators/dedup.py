"""Keep-latest deduplication: one whole row per key, chosen by an ordering.

``row_number() ... = 1`` is planned by Spark as a ``WindowGroupLimit`` on both
sides of the shuffle, so each map task already reduces every key to its best
row before anything is exchanged.  A hot key (NULL ids, one very active ticker)
therefore costs one row per map task in the shuffle, not all of its rows.
NULL keys group together, as in SQL ``PARTITION BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order_by`` (pass descending columns for 'latest')."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def rank_versions(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                  name: str = "rn") -> DataFrame:
    """Every row with its rank within its key (1 = kept by :func:`keep_latest`)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.select("*", F.row_number().over(w).alias(name))


def keep_largest_count(candles: DataFrame, keys: Sequence[str] = ("ticker", "window_start"),
                       count_col: str = "tick_count") -> DataFrame:
    """One stored candle per key: the row with the largest tick count, unchanged."""
    return keep_latest(candles, list(keys), [F.col(count_col).desc_nulls_last()])


# One stored candle per (ticker, minute): the row with the largest tick count (DuckDB).
STORED_CANDLE_DEDUP_SQL = """
SELECT ticker, window_start, window_end, open, high, low, close, volume, tick_count
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, window_start ORDER BY tick_count DESC) AS rn
      FROM stock_ohlcv_1m)
WHERE rn = 1
"""
