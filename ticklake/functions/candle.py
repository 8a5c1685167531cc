"""Aggregate expressions of an OHLCV candle.

* open / close: price of the first / last tick in a given order whose price is
  not NULL (NaN is a price).  The order key is masked to NULL for NULL prices,
  and ``min_by`` / ``max_by`` skip NULL keys, so the result is deterministic
  and independent of partitioning, unlike ``first`` / ``last``.
* high / low: Spark's ``max`` / ``min`` skip NULL and rank NaN above every
  number, which is the candle rule.
* volume: ``try_sum`` gives NULL when all volumes are NULL or the sum overflows
  (a plain ``sum`` under ANSI mode would fail the job).
* tick_count: every tick, NULL prices included.

All of these are partial-aggregatable, so Spark combines map-side before the
shuffle and only one small partial row per group and partition crosses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_by(value: Column, order: Column) -> Column:
    """``value`` of the smallest ``order`` among rows where ``value`` is not NULL."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def last_by(value: Column, order: Column) -> Column:
    """``value`` of the largest ``order`` among rows where ``value`` is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def ohlcv(price: Column, volume: Column, order: Column,
          close_order: Column | None = None) -> list[Column]:
    """open, high, low, close, volume, tick_count aggregates.

    ``close_order`` defaults to ``order``; it differs when the close must
    break ties the other way (latest arrival within the latest second).
    """
    close_order = order if close_order is None else close_order
    return [
        first_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        last_by(price, close_order).alias("close"),
        F.try_sum(volume).alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    ]
