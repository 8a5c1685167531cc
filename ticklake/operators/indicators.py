"""Market indicators over stored minute candles and ticks.

Windows here are partitioned by ticker and UTC day (or by ticker for
cross-day baselines), so a window partition holds at most one row per minute
of the time span, however many ticks a hot ticker carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators import candles as candle_ops


def _usable(c: Column) -> Column:
    """Not NULL and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def _positive(c: Column) -> Column:
    return _usable(c) & (c > 0)


def with_day(candles: DataFrame) -> DataFrame:
    """Add ``_day``, the UTC date of ``window_start``: the partition of the per-day windows."""
    return candles.withColumn("_day", F.to_date("window_start"))


def minute_returns(candles: DataFrame) -> DataFrame:
    """Log return of each close against the ticker's previous candle that day."""
    rows = with_day(candles.where(F.col("ticker").isNotNull()))
    w = Window.partitionBy("ticker", "_day").orderBy("window_start")
    rows = rows.withColumn("prev_close", F.lag("close").over(w))
    ok = _positive(F.col("close")) & _positive(F.col("prev_close"))
    return rows.select("ticker", "window_start", "close", "prev_close",
                       F.when(ok, F.log(F.col("close") / F.col("prev_close"))).alias("log_return"))


def rolling_volatility(returns: DataFrame, minutes: int = 30) -> DataFrame:
    """Sample std-dev of log returns in the ``minutes`` ending at each row, same ticker and day."""
    rows = with_day(returns).withColumn("_s", F.unix_seconds(F.col("window_start").cast("timestamp")))
    w = (Window.partitionBy("ticker", "_day").orderBy("_s")
         .rangeBetween(-(minutes - 1) * 60, 0))
    n = F.count("log_return").over(w)
    sd = F.stddev_samp("log_return").over(w)
    return rows.select("ticker", "window_start", n.alias("returns"),
                       F.when(n >= 2, sd).alias("volatility"))


def moving_average(candles: DataFrame, n: int = 20) -> DataFrame:
    """Mean of the usable closes among each candle and up to ``n - 1`` before it that day."""
    rows = with_day(candles.where(F.col("ticker").isNotNull()))
    w = Window.partitionBy("ticker", "_day").orderBy("window_start").rowsBetween(-(n - 1), 0)
    usable = F.when(_usable(F.col("close")), F.col("close"))
    used = F.count(usable).over(w)
    return rows.select("ticker", "window_start", used.alias("used"),
                       F.when(used > 0, F.avg(usable).over(w)).alias(f"sma_{n}"))


def ema_close(candles: DataFrame, span: int = 20) -> DataFrame:
    """Exponential moving average of the close per ticker and day, alpha = 2 / (span + 1).

    The recursion ema_m = a * c_m + (1 - a) * ema_(m-1), seeded by the first
    usable close, unrolls to ema_m = (1 - a)^m * sum_i t_i with
    t_1 = c_1 / (1 - a) and t_i = a * c_i * (1 - a)^(-i): a running sum over
    the ordered day, so it stays a built-in window aggregate.  A day has at
    most 1,440 minutes, so (1 - a)^(-i) stays far inside double range.
    """
    alpha = 2.0 / (span + 1)
    decay = 1.0 - alpha
    rows = with_day(candles.where(F.col("ticker").isNotNull()))
    w = (Window.partitionBy("ticker", "_day").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    usable = _usable(F.col("close"))
    rows = rows.withColumn("_k", F.sum(F.when(usable, 1).otherwise(0)).over(w))
    term = (F.when(usable & (F.col("_k") == 1), F.col("close") / F.lit(decay))
            .when(usable, F.lit(alpha) * F.col("close") * F.pow(F.lit(decay), -F.col("_k"))))
    rows = rows.withColumn("_s", F.sum(term).over(w))
    ema = F.when(F.col("_k") > 0, F.pow(F.lit(decay), F.col("_k")) * F.col("_s"))
    return rows.select("ticker", "window_start", "close", ema.alias("ema"))


def volume_spikes(candles: DataFrame, lookback: int = 30, min_baseline: int = 10,
                  sigmas: float = 3.0) -> DataFrame:
    """Minutes whose volume exceeds mean + ``sigmas`` * population std of the previous
    ``lookback`` candles of the ticker (across days)."""
    rows = candles.where(F.col("ticker").isNotNull() & F.col("volume").isNotNull())
    w = Window.partitionBy("ticker").orderBy("window_start").rowsBetween(-lookback, -1)
    rows = rows.select("ticker", "window_start", "volume",
                       F.count("volume").over(w).alias("_n"),
                       F.avg("volume").over(w).alias("baseline_mean"),
                       F.stddev_pop("volume").over(w).alias("baseline_std"))
    spike = (F.col("_n") >= min_baseline) & (
        F.col("volume") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    return rows.where(spike).drop("_n")


def vwap(ticks: DataFrame, keys: list[Column], count_name: str) -> DataFrame:
    """sum(price * volume) / sum(volume) over qualifying ticks (positive price and volume)."""
    q = _positive(F.col("price")) & F.col("volume").isNotNull() & (F.col("volume") > 0)
    pv = F.when(q, F.col("price") * F.col("volume"))
    vol = F.when(q, F.col("volume"))
    return ticks.groupBy(*keys).agg(
        (F.sum(pv) / F.try_sum(vol)).alias("vwap"),
        F.try_sum(vol).alias("volume"),
        F.count(vol).alias(count_name))


def vwap_minute(decoded: DataFrame) -> DataFrame:
    """VWAP per ticker and minute, one row per candle of the same ticks."""
    ticks = decoded.where(F.col("event_time").isNotNull())
    out = vwap(ticks, [F.col("id").alias("ticker"),
                       F.date_trunc("minute", "event_time").cast("timestamp_ntz").alias("window_start")],
               "qualifying_ticks")
    return out.select("ticker", "window_start", "vwap", "qualifying_ticks")


def vwap_daily(silver: DataFrame) -> DataFrame:
    """Daily VWAP per ticker from deduplicated ticks, days with a qualifying trade only."""
    ticks = silver.where(F.col("event_time").isNotNull())
    out = vwap(ticks, [F.col("ticker"), F.to_date("event_time").alias("trade_date")], "trades")
    return out.where(F.col("trades") > 0).select("ticker", "trade_date", "vwap", "volume", "trades")


def daily_rank(bars: DataFrame, score: Column, n: int = 10) -> DataFrame:
    """Top ``n`` rows per trade_date by ``score`` descending, ties by ticker ascending."""
    w = Window.partitionBy("trade_date").orderBy(score.desc(), F.col("ticker").asc())
    return bars.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_movers(candles: DataFrame, n: int = 10) -> DataFrame:
    """Largest absolute daily percentage moves per trading day."""
    bars = candle_ops.daily_bars(candles)
    bars = bars.where(F.col("ticker").isNotNull() & (F.col("open") > 0)
                      & F.col("close").isNotNull() & ~F.isnan("close"))
    bars = bars.withColumn("pct_change", F.lit(100.0) * (F.col("close") - F.col("open")) / F.col("open"))
    ranked = daily_rank(bars, F.abs("pct_change"), n)
    return ranked.select("trade_date", "rank", "ticker", "pct_change")


def most_active(candles: DataFrame, n: int = 10) -> DataFrame:
    """Tickers with the most traded volume per trading day."""
    bars = candle_ops.daily_bars(candles)
    bars = bars.where(F.col("ticker").isNotNull() & F.col("volume").isNotNull())
    ranked = daily_rank(bars, F.col("volume"), n)
    return ranked.select("trade_date", "rank", "ticker", "volume", "tick_count")


def intraday_volume_profile(candles: DataFrame) -> DataFrame:
    """Average share of a ticker's daily volume traded in each minute of the day."""
    rows = with_day(candles.where(F.col("ticker").isNotNull() & F.col("volume").isNotNull()))
    daily = rows.groupBy("ticker", "_day").agg(F.sum("volume").alias("_total"))
    days = (daily.where(F.col("_total") > 0).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("_days")))
    rows = rows.join(daily.where(F.col("_total") > 0), ["ticker", "_day"])
    rows = rows.withColumn("minute_of_day",
                           (F.hour("window_start") * 60 + F.minute("window_start")).cast("int"))
    per_minute = rows.groupBy("ticker", "minute_of_day").agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.col("volume") / F.col("_total")).alias("_share"))
    out = per_minute.join(days, "ticker")
    return out.select("ticker", "minute_of_day", "days",
                      (F.col("_share") / F.col("_days")).alias("avg_share"))


def completeness(candles: DataFrame) -> DataFrame:
    """Share of minutes with a candle per ticker and day, between its first and last candle."""
    rows = candles.where(F.col("ticker").isNotNull())
    agg = rows.groupBy("ticker", F.to_date("window_start").alias("trade_date")).agg(
        F.min("window_start").alias("first_start"), F.max("window_start").alias("last_start"),
        F.count_distinct("window_start").alias("candles"))
    span = ((F.unix_seconds(F.col("last_start").cast("timestamp"))
             - F.unix_seconds(F.col("first_start").cast("timestamp"))) / 60 + 1).cast("bigint")
    agg = agg.withColumn("span_minutes", span)
    return agg.select("ticker", "trade_date", "first_start", "last_start", "span_minutes", "candles",
                      (F.col("candles") / F.col("span_minutes")).alias("completeness"))


def freshness(candles: DataFrame) -> DataFrame:
    """Per ticker: stored candles, latest window end, and minutes behind the newest candle.

    The table-wide maximum is taken over the per-ticker rows (one row per
    ticker), never over the candles themselves.
    """
    per = candles.groupBy("ticker").agg(F.count(F.lit(1)).alias("candles"),
                                        F.max("window_end").alias("latest_end"))
    newest = F.max("latest_end").over(Window.partitionBy())
    behind = F.floor((F.unix_seconds(newest.cast("timestamp"))
                      - F.unix_seconds(F.col("latest_end").cast("timestamp"))) / 60).cast("bigint")
    return per.select("ticker", "candles", "latest_end", behind.alias("behind_minutes"))


_DEDUP = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, window_start
                                                    ORDER BY tick_count DESC) AS rn
                       FROM stock_ohlcv_1m) WHERE rn = 1 AND ticker IS NOT NULL)"""

# Log return of each close against the previous candle of the ticker that day (DuckDB).
MINUTE_RETURNS_SQL = f"""
WITH d AS {_DEDUP},
r AS (SELECT ticker, window_start, close,
             lag(close) OVER (PARTITION BY ticker, CAST(window_start AS DATE) ORDER BY window_start) AS prev_close
      FROM d)
SELECT ticker, window_start, close, prev_close,
       CASE WHEN close > 0 AND NOT isnan(close) AND prev_close > 0 AND NOT isnan(prev_close)
            THEN ln(close / prev_close) END AS log_return
FROM r
"""

# Sample std-dev of log returns over the 30 minutes ending at each candle (DuckDB).
ROLLING_VOLATILITY_30M_SQL = f"""
WITH m AS ({MINUTE_RETURNS_SQL}),
w AS (SELECT ticker, window_start,
             count(log_return) OVER x AS returns, stddev_samp(log_return) OVER x AS sd
      FROM m WINDOW x AS (PARTITION BY ticker, CAST(window_start AS DATE) ORDER BY window_start
                          RANGE BETWEEN INTERVAL 29 MINUTE PRECEDING AND CURRENT ROW))
SELECT ticker, window_start, returns, CASE WHEN returns >= 2 THEN sd END AS volatility FROM w
"""

# Mean of the usable closes over each candle and up to 19 before it that day (DuckDB).
MOVING_AVERAGE_20_SQL = f"""
WITH d AS {_DEDUP},
u AS (SELECT *, CASE WHEN NOT isnan(close) THEN close END AS c FROM d)
SELECT ticker, window_start, count(c) OVER x AS used, avg(c) OVER x AS sma_20
FROM u WINDOW x AS (PARTITION BY ticker, CAST(window_start AS DATE) ORDER BY window_start
                    ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Exponential moving average of the close, alpha = 2/21, as an explicit recursion (DuckDB).
EMA_CLOSE_SQL = f"""
WITH RECURSIVE d AS {_DEDUP},
b AS (SELECT ticker, CAST(window_start AS DATE) AS day, window_start, close,
             row_number() OVER (PARTITION BY ticker, CAST(window_start AS DATE) ORDER BY window_start) AS rn
      FROM d),
r AS (SELECT ticker, day, rn, window_start, close,
             CASE WHEN close IS NOT NULL AND NOT isnan(close) THEN close END AS ema
      FROM b WHERE rn = 1
      UNION ALL
      SELECT b.ticker, b.day, b.rn, b.window_start, b.close,
             CASE WHEN b.close IS NULL OR isnan(b.close) THEN r.ema
                  WHEN r.ema IS NULL THEN b.close
                  ELSE 2.0 / 21 * b.close + (1 - 2.0 / 21) * r.ema END
      FROM b JOIN r ON b.ticker = r.ticker AND b.day = r.day AND b.rn = r.rn + 1)
SELECT ticker, window_start, close, ema FROM r
"""

_DAILY = """(SELECT ticker, CAST(window_start AS DATE) AS trade_date,
                arg_min(open, window_start) FILTER (WHERE open IS NOT NULL) AS open,
                arg_max(close, window_start) FILTER (WHERE close IS NOT NULL) AS close,
                CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(tick_count) AS BIGINT) AS tick_count
         FROM """ + _DEDUP + """ AS d GROUP BY ALL)"""

# Ten largest absolute daily moves per trading day (DuckDB).
TOP_MOVERS_DAILY_SQL = f"""
WITH b AS {_DAILY},
p AS (SELECT trade_date, ticker, 100 * (close - open) / open AS pct_change FROM b
      WHERE open > 0 AND close IS NOT NULL AND NOT isnan(close)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY abs(pct_change) DESC, ticker) AS INTEGER)
             AS rank FROM p)
SELECT trade_date, rank, ticker, pct_change FROM r WHERE rank <= 10
"""

# Ten tickers with the most volume per trading day (DuckDB).
MOST_ACTIVE_TICKERS_SQL = f"""
WITH b AS {_DAILY},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC, ticker) AS INTEGER) AS rank
      FROM b WHERE volume IS NOT NULL)
SELECT trade_date, rank, ticker, volume, tick_count FROM r WHERE rank <= 10
"""

# Minutes whose volume exceeds mean + 3 population std of the previous 30 candles (DuckDB).
VOLUME_SPIKE_ALERTS_SQL = f"""
WITH d AS (SELECT * FROM {_DEDUP} WHERE volume IS NOT NULL),
w AS (SELECT ticker, window_start, volume, count(volume) OVER x AS n, avg(volume) OVER x AS baseline_mean,
             stddev_pop(volume) OVER x AS baseline_std
      FROM d WINDOW x AS (PARTITION BY ticker ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT ticker, window_start, volume, baseline_mean, baseline_std FROM w
WHERE n >= 10 AND volume > baseline_mean + 3 * baseline_std
"""

# Average share of daily volume per minute of the day (DuckDB).
INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH r AS (SELECT ticker, window_start, volume, CAST(window_start AS DATE) AS day FROM {_DEDUP}
           WHERE volume IS NOT NULL),
t AS (SELECT ticker, day, sum(volume) AS total FROM r GROUP BY ALL HAVING sum(volume) > 0),
n AS (SELECT ticker, count(*) AS nd FROM t GROUP BY ticker)
SELECT r.ticker, CAST(hour(window_start) * 60 + minute(window_start) AS INTEGER) AS minute_of_day,
       count(*) AS days, sum(volume / total) / any_value(nd) AS avg_share
FROM r JOIN t USING (ticker, day) JOIN n USING (ticker) GROUP BY ALL
"""

# Share of minutes with a candle per ticker and day (DuckDB).
CANDLE_COMPLETENESS_SQL = f"""
WITH c AS (SELECT ticker, CAST(window_start AS DATE) AS trade_date, min(window_start) AS first_start,
                  max(window_start) AS last_start, count(DISTINCT window_start) AS candles
           FROM {_DEDUP} GROUP BY ALL)
SELECT ticker, trade_date, first_start, last_start,
       (epoch_us(last_start) - epoch_us(first_start)) // 60000000 + 1 AS span_minutes, candles,
       candles / ((epoch_us(last_start) - epoch_us(first_start)) // 60000000 + 1) AS completeness
FROM c
"""

# Per ticker: candles, latest window end, whole minutes behind the newest candle (DuckDB).
GOLD_FRESHNESS_SQL = """
WITH p AS (SELECT ticker, count(*) AS candles, max(window_end) AS latest_end FROM stock_ohlcv_1m GROUP BY ticker)
SELECT ticker, candles, latest_end,
       (epoch_us(max(latest_end) OVER ()) - epoch_us(latest_end)) // 60000000 AS behind_minutes
FROM p
"""
