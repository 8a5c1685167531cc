"""Time-travel reads, as-of joins, sessionisation and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.session import materialize


def as_of(bronze: DataFrame, instant) -> DataFrame:
    """The append-only Bronze table as known at ``instant`` (ingested at or before it).

    The predicate is on a plain column, so it reaches the Parquet scan as a
    pushed filter and row groups written later are skipped.
    """
    return bronze.where(F.col("ingested_at") <= F.lit(instant).cast("timestamp"))


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: Column,
              right_time: str, right_value: str) -> DataFrame:
    """For each left row, the latest right row of the same key strictly before ``left_time``.

    Both sides are unioned into one time line per (key, UTC day) and a forward
    fill picks the last right row; a right row at exactly the left time sorts
    after the left row, so it is excluded.  Left rows with no earlier right row
    that day take the last right row of an earlier day, found by a prefix over
    one row per (key, day).  No window holds more than a day of one key, and no
    pairs of rows are formed.  Adds ``asof_time`` and ``asof_value``.
    """
    l = left.select("*", left_time.alias("_t"), F.lit(0).alias("_side"),
                    F.lit(None).cast("timestamp").alias("_rt"), F.lit(None).cast("double").alias("_rv"))
    r = right.select(F.col(key), F.col(right_time).alias("_t"), F.lit(1).alias("_side"),
                     F.col(right_time).alias("_rt"), F.col(right_value).cast("double").alias("_rv"))
    for c in left.columns:
        if c != key:
            r = r.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    # A left time at exactly midnight looks back into the previous day only.
    day = F.to_date(F.col("_t") - F.expr("INTERVAL 1 MICROSECOND"))
    both = l.unionByName(r).withColumn("_day", F.when(F.col("_side") == 1, F.to_date("_t")).otherwise(day))
    w = (Window.partitionBy(key, "_day").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.when(F.col("_side") == 1, F.struct("_rt", "_rv")), ignorenulls=True).over(w)
    in_day = both.withColumn("_c", carried).where(F.col("_side") == 0)

    last_of_day = r.groupBy(key, F.to_date("_t").alias("_day")).agg(
        F.max_by(F.struct("_rt", "_rv"), F.col("_rt")).alias("_last"))
    # Left days without right rows look up the nearest earlier right day through the same prefix.
    days = in_day.select(key, "_day").distinct().withColumn("_is_left", F.lit(True))
    timeline = (last_of_day.select(key, "_day", "_last").withColumn("_is_left", F.lit(False))
                .unionByName(days.withColumn("_last", F.lit(None).cast(last_of_day.schema["_last"].dataType))))
    timeline = timeline.withColumn("_prev", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_day", F.col("_is_left").desc())
        .rowsBetween(Window.unboundedPreceding, -1)))
    prev_day = timeline.where("_is_left").select(key, "_day", "_prev")
    out = in_day.join(prev_day, [key, "_day"], "left").withColumn("_c", F.coalesce("_c", "_prev"))
    return out.select(*left.columns, F.col("_c._rt").alias("asof_time"), F.col("_c._rv").alias("asof_value"))


def bursts(ticks: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Group each id's ticks into bursts separated by at least ``gap_seconds`` of silence.

    Ticks are first aggregated per (id, second), then ordered per (id, UTC day):
    no window holds more than one day of one id, however many ticks it has.
    A day's first second looks back to the previous active day's last second
    (one row per id and day), and burst numbers are offset by the burst starts
    of earlier days through a prefix over those per-day rows, so a burst that
    runs across midnight stays one burst.
    """
    rows = ticks.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    per_sec = rows.groupBy("id", "event_time").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.try_sum("volume").alias("_v"))
    per_sec = per_sec.withColumn("_t", F.unix_seconds("event_time")).withColumn("_day", F.to_date("event_time"))
    in_day = Window.partitionBy("id", "_day").orderBy("_t")
    per_sec = per_sec.withColumn("_prev", F.lag("_t").over(in_day))

    days = per_sec.groupBy("id", "_day").agg(F.max("_t").alias("_last"))
    days = days.withColumn("_prev_day_last", F.lag("_last").over(Window.partitionBy("id").orderBy("_day")))
    per_sec = per_sec.join(days.select("id", "_day", "_prev_day_last"), ["id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    per_sec = per_sec.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev >= gap_seconds), 1)
                                 .otherwise(0))

    starts = per_sec.groupBy("id", "_day").agg(F.sum("_start").alias("_k"))
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_k").over(
        Window.partitionBy("id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_sec = per_sec.join(starts.select("id", "_day", "_offset"), ["id", "_day"])
    local = F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_sec = per_sec.withColumn("_b", F.col("_offset") + local)
    out = per_sec.groupBy("id", "_b").agg(
        F.min("event_time").alias("burst_start"), F.max("event_time").alias("_last"),
        F.sum("_n").cast("bigint").alias("ticks"), F.try_sum("_v").alias("volume"))
    return out.select("id", "burst_start",
                      (F.col("_last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("burst_end"),
                      "ticks", "volume")


def silence_gaps(ticks: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Consecutive distinct tick times of an id on one UTC day more than ``gap_seconds`` apart."""
    rows = (ticks.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
            .select("id", "event_time").distinct()
            .withColumn("_day", F.to_date("event_time")))
    w = Window.partitionBy("id", "_day").orderBy("event_time")
    rows = rows.withColumn("gap_end", F.lead("event_time").over(w))
    gap = F.unix_seconds("gap_end") - F.unix_seconds("event_time")
    return (rows.withColumn("gap_seconds", gap).where(F.col("gap_seconds") > gap_seconds)
            .select("id", F.col("event_time").alias("gap_start"), "gap_end",
                    F.col("gap_seconds").cast("bigint")))


def heavy_hitters(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids carrying at least ``share`` of all ticks with an id.

    One aggregation pass with map-side combining gives exact per-id counts
    (the result is bounded by the ticker universe, not by the tick volume); the
    total is summed over those per-id rows.
    """
    per_id = (decoded.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("ticks")))
    total = F.sum("ticks").over(Window.partitionBy())
    out = per_id.withColumn("share", F.col("ticks") / total)
    return out.where(F.col("share") >= share).select("id", "ticks", "share")


def distinct_tickers_per_minute(decoded: DataFrame, rsd: float = 0.02, exact_below: int = 1_000) -> DataFrame:
    """Ticks and distinct ids per minute: a HyperLogLog++ estimate, exact where it is small.

    A sketch per minute keeps the cost independent of the ticker universe, but
    at a handful of ids a single register collision is already off by a third.
    Minutes whose estimate is below ``exact_below`` are therefore recounted
    from their distinct (minute, id) pairs, which are few by definition; larger
    minutes keep the estimate, whose relative error shrinks with the count.
    The (minute, id) projection is staged once and read by both passes.
    """
    rows = decoded.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()).select(
        F.date_trunc("minute", "event_time").cast("timestamp_ntz").alias("window_start"), "id")
    rows = materialize(rows, "minute-ids")
    est = rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("ticks"),
                                           F.approx_count_distinct("id", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("window_start")
    exact = (rows.join(small, "window_start", "left_semi").distinct()
             .groupBy("window_start").agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, "window_start", "left")
    return out.select("window_start", "ticks", F.coalesce("_exact", "_est").alias("tickers"))


def price_quantiles(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate quartiles of prices per ticker and UTC day."""
    rows = silver.where(F.col("ticker").isNotNull() & F.col("event_time").isNotNull()
                        & F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("ticker", F.to_date("event_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return out.select("ticker", "trade_date", "trades", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def price_outliers(bronze: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Raw ticks more than ``threshold`` away from the median of their id and minute.

    The median is an exact aggregate per (id, minute) whose buffer grows with
    the distinct prices of the group, not with its ticks; it is joined back by
    key (AQE splits a skewed key).
    """
    p = F.col("price")
    rows = bronze.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()
                        & p.isNotNull() & ~F.isnan(p) & (p > 0))
    rows = rows.withColumn("_m", F.date_trunc("minute", "event_time"))
    med = rows.groupBy("id", "_m").agg(F.median("price").alias("median"))
    out = rows.join(med, ["id", "_m"])
    dev = (F.col("price") - F.col("median")) / F.col("median")
    return (out.withColumn("deviation", dev).where(F.abs("deviation") > threshold)
            .select("id", "event_time", "ingested_at", "price", "median", "deviation"))


def cross_exchange_spread(bronze: DataFrame) -> DataFrame:
    """Price dispersion per (id, second) across two or more exchanges."""
    p = F.col("price")
    rows = bronze.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()
                        & F.col("exchange").isNotNull() & p.isNotNull() & ~F.isnan(p) & (p > 0))
    out = rows.groupBy("id", "event_time").agg(F.count_distinct("exchange").alias("exchanges"),
                                               F.min("price").alias("min_price"),
                                               F.max("price").alias("max_price"))
    out = out.where(F.col("exchanges") >= 2)
    spread = F.col("max_price") - F.col("min_price")
    return out.select("id", "event_time", "exchanges", "min_price", "max_price", spread.alias("spread"),
                      (F.lit(10000.0) * spread / F.col("min_price")).alias("spread_bps"))


def exchange_activity(decoded: DataFrame) -> DataFrame:
    """Hourly ticks, volume and distinct ids per exchange."""
    rows = decoded.where(F.col("event_time").isNotNull())
    return rows.groupBy("exchange", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"), F.try_sum("volume").alias("volume"),
        F.count_distinct("id").alias("tickers"))


def first_last_seen(decoded: DataFrame) -> DataFrame:
    """The ticker universe: first and last tick, trading days and ticks per id."""
    rows = decoded.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("id").agg(F.min("event_time").alias("first_seen"),
                                  F.max("event_time").alias("last_seen"),
                                  F.count_distinct(F.to_date("event_time")).alias("days"),
                                  F.count(F.lit(1)).alias("ticks"))


# Bronze as known at 2026-03-09 00:00:00 UTC (DuckDB).
BRONZE_AS_OF_SQL = """
SELECT * FROM stock_ticks WHERE ingested_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

# Bursts of each id's raw ticks separated by at least 60 s of silence (DuckDB).
SESSION_ACTIVITY_BURSTS_SQL = """
WITH r AS (SELECT id, event_time, volume FROM stock_ticks WHERE id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR epoch(event_time) - epoch(lag(event_time) OVER w) >= 60 THEN 1 ELSE 0 END AS nb
      FROM r WINDOW w AS (PARTITION BY id ORDER BY event_time)),
b AS (SELECT *, sum(nb) OVER (PARTITION BY id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS bid FROM s)
SELECT id, min(event_time) AS burst_start, max(event_time) + INTERVAL 60 SECOND AS burst_end,
       count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume
FROM b GROUP BY id, bid
"""

# Raw ticks more than 5% away from the median of their id and minute (DuckDB).
PRICE_OUTLIER_TICKS_SQL = """
WITH r AS (SELECT id, event_time, ingested_at, price, date_trunc('minute', timezone('UTC', event_time)) AS m
           FROM stock_ticks
           WHERE id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0),
med AS (SELECT id, m, median(price) AS median FROM r GROUP BY ALL)
SELECT id, event_time, ingested_at, price, median, (price - median) / median AS deviation
FROM r JOIN med USING (id, m) WHERE abs(price - median) / median > 0.05
"""

# Price dispersion per (id, second) across two or more exchanges (DuckDB).
CROSS_EXCHANGE_SPREAD_SQL = """
SELECT id, event_time, count(DISTINCT exchange) AS exchanges, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS spread, 10000 * (max(price) - min(price)) / min(price) AS spread_bps
FROM stock_ticks
WHERE id IS NOT NULL AND event_time IS NOT NULL AND exchange IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND price > 0
GROUP BY id, event_time HAVING count(DISTINCT exchange) >= 2
"""
