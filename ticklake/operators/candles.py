"""Candle operators: tumbling, multi-width, sliding, roll-ups and gap filling.

A candle is a hash aggregate keyed by (ticker, window): partial aggregates are
combined map-side, so the shuffle carries at most one partial row per (ticker,
window, map task) whatever the tick rate.  Several widths and sliding windows
are merged from short candles, of which there are far fewer than ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import candle, timefn

MINUTE_US = timefn.MICROS_PER_MINUTE


def arrival_order(ts: str, rid: str) -> Column:
    """One number that orders by ``ts``, then by ``rid`` (below 2**53); without ``ts`` a record comes first.

    A struct of both would make Spark sort every tick; a number is aggregated by hash.
    """
    micros = F.coalesce(F.unix_micros(ts), F.lit(-10 ** 17)).cast("decimal(20,0)")
    return (micros * F.lit(2 ** 53).cast("decimal(17,0)") + F.col(rid).cast("decimal(17,0)")).cast("decimal(38,0)")


def tumbling_candles(ticks: DataFrame, ticker: str = "id", ts: str = "event_time",
                     order: Column | None = None, close_order: Column | None = None,
                     width: str | int = "1 minute", price: str = "price",
                     volume: str = "volume", any_of: Sequence[str] = ()) -> DataFrame:
    """OHLCV candles per ticker and aligned window over ticks with an event time.

    ``order`` decides open and close (default: arrival, ``(kafka_ts, record_id)``).
    Ticks with NULL ``ts`` fall in no window.  The ticker is kept exactly as
    given; NULL is its own ticker.  Each boolean column named in ``any_of``
    becomes one of the candle: whether any of its ticks has it true.
    """
    width_us = timefn.parse_duration(width)
    order = order if order is not None else arrival_order("kafka_ts", "record_id")
    start_us = timefn.floor_micros(F.col(ts), width_us)
    rows = ticks.where(F.col(ts).isNotNull()).select(
        F.col(ticker).alias("ticker"), start_us.alias("_start"),
        F.col(price).alias("_price"), F.col(volume).alias("_volume"),
        order.alias("_order"),
        (close_order if close_order is not None else order).alias("_close_order"), *any_of)
    agg = rows.groupBy("ticker", "_start").agg(
        *candle.ohlcv(F.col("_price"), F.col("_volume"), F.col("_order"), F.col("_close_order")),
        *[F.bool_or(name).alias(name) for name in any_of])
    return agg.select(
        "ticker",
        F.timestamp_micros("_start").cast("timestamp_ntz").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(width_us)).cast("timestamp_ntz").alias("window_end"),
        "open", "high", "low", "close", "volume", "tick_count", *any_of)


def event_order() -> Column:
    """One number that orders the ticks of a minute by event time, then by arrival."""
    second = F.pmod(F.unix_seconds("event_time"), F.lit(60)).cast("decimal(2,0)")
    arrival = arrival_order("kafka_ts", "record_id")  # stays below 10**34 either way
    return (second * F.lit("1" + "0" * 35).cast("decimal(36,0)") + arrival).cast("decimal(38,0)")


def event_order_candles(ticks: DataFrame, ticker: str = "id") -> DataFrame:
    """Candles whose open/close follow event time, ties broken by arrival."""
    return tumbling_candles(ticks, ticker=ticker, order=event_order())


def partial_candles(ticks: DataFrame, width_us: int = MINUTE_US, ticker: str = "id") -> DataFrame:
    """Mergeable candles per ticker and ``start_us``, the window's start in epoch microseconds.

    Open and close carry the arrival of their ticks, and the volume how many ticks had one.
    """
    price, key = F.col("price"), F.col("_k")
    rows = ticks.where(F.col("event_time").isNotNull()).select(
        F.col(ticker).alias("ticker"), timefn.floor_micros(F.col("event_time"), width_us).alias("start_us"),
        "price", "volume", arrival_order("kafka_ts", "record_id").alias("_k"))
    priced = F.when(price.isNotNull(), key)
    return rows.groupBy("ticker", "start_us").agg(
        F.min(priced).alias("open_key"), candle.first_by(price, key).alias("open"),
        F.max(priced).alias("close_key"), candle.last_by(price, key).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.try_sum("volume").alias("vol_sum"), F.count("volume").alias("vol_n"),
        F.count(F.lit(1)).alias("tick_count"))


def merge_partials(partials: DataFrame, keys: Sequence[str] = ("ticker", "start_us")) -> DataFrame:
    """Combine the partial candles of each of ``keys``."""
    overflowed = (F.col("vol_n") > 0) & F.col("vol_sum").isNull()
    return partials.groupBy(*keys).agg(
        F.min("open_key").alias("open_key"), F.min_by("open", "open_key").alias("open"),
        F.max("close_key").alias("close_key"), F.max_by("close", "close_key").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.when(F.max(overflowed.cast("int")) == 1, F.lit(None).cast("bigint"))
         .otherwise(F.try_sum("vol_sum")).alias("vol_sum"),
        F.sum("vol_n").alias("vol_n"), F.sum("tick_count").alias("tick_count"))


def finished_candles(partials: DataFrame, width_us: Column, *more: Column) -> DataFrame:
    """Partial candles as Gold rows, after the columns ``more``."""
    return partials.select(
        *more, "ticker", F.timestamp_micros("start_us").cast("timestamp_ntz").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + width_us).cast("timestamp_ntz").alias("window_end"),
        "open", "high", "low", "close", F.col("vol_sum").alias("volume"), F.col("tick_count").cast("bigint"))


def multi_width_candles(ticks: DataFrame, widths_minutes: Sequence[int] = (1, 5, 15, 60), ticker: str = "id") -> DataFrame:
    """Candles of several widths, merged from those of one minute: no tick is read or sent more than once."""
    width = F.explode(F.array(*[F.lit(int(w)) for w in widths_minutes])).alias("width_minutes")
    minutes = partial_candles(ticks, ticker=ticker).select("*", width)
    width_us = F.col("width_minutes").cast("bigint") * F.lit(MINUTE_US)
    minutes = minutes.withColumn("start_us", F.col("start_us") - F.pmod("start_us", width_us))
    merged = merge_partials(minutes, ["width_minutes", "ticker", "start_us"])
    return finished_candles(merged, width_us, F.col("width_minutes").cast("int"))


def sliding_candles(ticks: DataFrame, length_minutes: int = 5, slide_minutes: int = 1, ticker: str = "id") -> DataFrame:
    """Windows of ``length_minutes`` starting every ``slide_minutes``, merged from candles as long as the slide."""
    if length_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    slide_us = slide_minutes * MINUTE_US
    back = F.explode(F.sequence(F.lit(0), F.lit(length_minutes // slide_minutes - 1))).alias("_back")
    parts = partial_candles(ticks, slide_us, ticker).select("*", back)
    parts = parts.withColumn("start_us", F.col("start_us") - F.col("_back").cast("bigint") * F.lit(slide_us))
    return finished_candles(merge_partials(parts), F.lit(length_minutes * MINUTE_US))


def _rollup_aggs() -> list[Column]:
    ws = F.col("window_start")
    return [
        candle.first_by(F.col("open"), ws).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        candle.last_by(F.col("close"), ws).alias("close"),
        F.try_sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        F.count(F.lit(1)).alias("minutes"),
    ]


def rollup(candles: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Roll one-minute candles up to wider aligned windows (5 minutes, an hour, ...)."""
    width_us = timefn.parse_duration(width)
    start = timefn.floor_micros(F.col("window_start"), width_us)
    agg = candles.withColumn("_start", start).groupBy("ticker", "_start").agg(*_rollup_aggs())
    return agg.select(
        "ticker",
        F.timestamp_micros("_start").cast("timestamp_ntz").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(width_us)).cast("timestamp_ntz").alias("window_end"),
        "open", "high", "low", "close", "volume", "tick_count", "minutes")


def daily_bars(candles: DataFrame) -> DataFrame:
    """Daily bars per ticker and UTC date of ``window_start``."""
    agg = (candles.withColumn("trade_date", F.to_date("window_start"))
           .groupBy("ticker", "trade_date").agg(*_rollup_aggs()))
    return agg.select("ticker", "trade_date", "open", "high", "low", "close", "volume",
                      "tick_count", "minutes")


def gap_filled(candles: DataFrame) -> DataFrame:
    """Every minute per ticker and day between its first and last candle.

    A minute without a candle takes the latest non-NULL close of an earlier
    minute that day as open/high/low/close, with volume and tick count 0.
    Groups are one ticker-day, so a window holds at most 1,440 rows.
    """
    stored = (candles.where(F.col("ticker").isNotNull())
              .withColumn("_date", F.to_date("window_start")))
    spans = stored.groupBy("ticker", "_date").agg(F.min("window_start").alias("_first"),
                                                  F.max("window_start").alias("_last"))
    minutes = spans.select("ticker", "_date", F.explode(
        F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MINUTE"))).alias("window_start"))
    full = minutes.join(stored.drop("_date"), ["ticker", "window_start"], "left")
    w = (Window.partitionBy("ticker", "_date").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.col("close"), ignorenulls=True).over(w)
    filled = F.col("tick_count").isNull()
    out = full.withColumn("_carry", carried)
    return out.select(
        "ticker", "window_start",
        *[F.when(filled, F.col("_carry")).otherwise(F.col(c)).alias(c)
          for c in ("open", "high", "low", "close")],
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("volume")).alias("volume"),
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("tick_count")).alias("tick_count"),
        filled.alias("filled"))


def _rollup_sql(width_us: int) -> str:
    from ticklake.operators.dedup import STORED_CANDLE_DEDUP_SQL
    return f"""
WITH d AS ({STORED_CANDLE_DEDUP_SQL}),
b AS (SELECT *, epoch_us(window_start) // {width_us} * {width_us} AS s FROM d)
SELECT ticker, make_timestamp(s) AS window_start, make_timestamp(s + {width_us}) AS window_end,
       arg_min(open, window_start) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, window_start) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(tick_count) AS BIGINT) AS tick_count,
       count(*) AS minutes
FROM b GROUP BY ticker, s
"""


# Five-minute and hourly roll-ups of the de-duplicated stored candles (DuckDB).
CANDLES_5M_ROLLUP_SQL = _rollup_sql(5 * MINUTE_US)
CANDLES_HOURLY_ROLLUP_SQL = _rollup_sql(60 * MINUTE_US)

# Daily bars per ticker and UTC date of window_start (DuckDB).
DAILY_BARS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, window_start
                                                       ORDER BY tick_count DESC) AS rn
                          FROM stock_ohlcv_1m) WHERE rn = 1)
SELECT ticker, CAST(window_start AS DATE) AS trade_date,
       arg_min(open, window_start) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, window_start) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(tick_count) AS BIGINT) AS tick_count,
       count(*) AS minutes
FROM d GROUP BY ticker, CAST(window_start AS DATE)
"""

# Every minute per ticker and day between its first and last candle, gaps filled
# from the latest earlier close (DuckDB).
CANDLES_GAP_FILLED_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, window_start
                                                       ORDER BY tick_count DESC) AS rn
                          FROM stock_ohlcv_1m) WHERE rn = 1 AND ticker IS NOT NULL),
spans AS (SELECT ticker, CAST(window_start AS DATE) AS day, min(window_start) AS f, max(window_start) AS l
          FROM d GROUP BY ALL),
grid AS (SELECT ticker, day, unnest(generate_series(f, l, INTERVAL 1 MINUTE)) AS window_start FROM spans),
j AS (SELECT g.ticker, g.day, g.window_start, d.open, d.high, d.low, d.close, d.volume, d.tick_count
      FROM grid g LEFT JOIN d ON g.ticker = d.ticker AND g.window_start = d.window_start),
c AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker, day ORDER BY window_start
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
      FROM j)
SELECT ticker, window_start,
       CASE WHEN tick_count IS NULL THEN carry ELSE open END AS open,
       CASE WHEN tick_count IS NULL THEN carry ELSE high END AS high,
       CASE WHEN tick_count IS NULL THEN carry ELSE low END AS low,
       CASE WHEN tick_count IS NULL THEN carry ELSE close END AS close,
       CASE WHEN tick_count IS NULL THEN 0 ELSE volume END AS volume,
       CASE WHEN tick_count IS NULL THEN 0 ELSE tick_count END AS tick_count,
       tick_count IS NULL AS filled
FROM c
"""
