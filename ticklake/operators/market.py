"""Whole-market and strategy analyses over stored minute candles.

Both start from one close per ticker and minute: of the stored candles of a
minute the one with the most ticks counts, and of those the greatest close.
Candles without a ticker take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators import dedup, indicators
from ticklake.session import materialize

# By what share a close must exceed its average to count as above it, so that rounding decides nothing.
ABOVE = 1e-9


def minute_closes(candles: DataFrame) -> DataFrame:
    """One (ticker, window_start, close) per ticker and minute."""
    rows = candles.where(F.col("ticker").isNotNull()).select("ticker", "window_start", "tick_count", "close")
    best = [F.col("tick_count").desc_nulls_last(), F.col("close").desc_nulls_last()]
    return dedup.keep_latest(rows, ["ticker", "window_start"], best).drop("tick_count")


def average_backtest(candles: DataFrame, n: int = 20) -> DataFrame:
    """Holding a ticker while it closes above its average, against holding it all day.

    A ticker is held during a candle if its previous candle that day closed
    above the mean of the last ``n`` usable closes.  Returns are sums of log
    returns, without trading costs.  All windows and the final aggregate share
    one shuffle by ticker and day.
    """
    rows = indicators.with_day(minute_closes(candles))
    day = Window.partitionBy("ticker", "_day").orderBy("window_start")
    close, before = F.col("close"), F.lag("close").over(day)
    usable = close.isNotNull() & ~F.isnan(close)
    average = F.avg(F.when(usable, close)).over(day.rowsBetween(-(n - 1), 0))
    above = F.coalesce(usable & (close > average + F.abs(average) * F.lit(ABOVE)), F.lit(False))
    sound = usable & (close > 0) & ~F.isnan(before) & (before > 0)
    rows = rows.select("ticker", "_day", "window_start", above.alias("_above"),
                       F.when(sound, F.log(close / before)).alias("_return"))
    held, held_before = (F.lag("_above", k, False).over(day) for k in (1, 2))
    rows = rows.select("ticker", "_day", "_return", held.alias("_held"), (held & ~held_before).alias("_entry"))
    zero = F.lit(0.0)
    return rows.groupBy("ticker", F.col("_day").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("candles"), F.count_if("_held").alias("held"), F.count_if("_entry").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("_held"), F.col("_return"))), zero).alias("strategy_return"),
        F.coalesce(F.sum("_return"), zero).alias("hold_return"))


def market_index(candles: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weighted index per minute over all tickers seen so far; quiet tickers stay at their last close.

    Each ticker's change is measured against its own previous close, whatever
    the gap.  Only sums per minute are put in one order: a row for each minute
    with a trade, however many tickers trade in it.
    """
    close = F.col("close")
    rows = minute_closes(candles).where((close > 0) & (close < float("inf")))
    rows = rows.withColumn("_before", F.lag("close").over(Window.partitionBy("ticker").orderBy("window_start")))
    minutes = materialize(rows.groupBy("window_start").agg(
        F.count("_before").alias("traded"), F.count_if(F.col("_before").isNull()).alias("_joined"),
        F.coalesce(F.sum(close / F.col("_before") - 1), F.lit(0.0)).alias("_change")), "index-minutes")
    in_order = Window.orderBy("window_start")
    members = F.coalesce(F.sum("_joined").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = minutes.withColumn("members", members).withColumn(
        "minute_return", F.when(F.col("members") > 0, F.col("_change") / F.col("members")).otherwise(0.0))
    level = F.lit(base) * F.exp(F.sum(F.log1p("minute_return")).over(in_order))
    return minutes.select("window_start", "members", "traded", "minute_return", level.alias("index_level"))
