"""Data-quality, landing and lineage reports over the three tables.

All of these are group-bys with map-side partial aggregation.  Where a report
needs "all but one row of a group" or a group minimum, it aggregates first and
only then looks at the (much smaller) aggregated rows, so a group holding a
large share of all rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.operators import lateness

_WS = r"^\s+|\s+$"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def tick_quality(bronze: DataFrame) -> DataFrame:
    """Data-quality problem counts per (id, UTC trade date) over every raw row."""
    p, v = F.col("price"), F.col("volume")
    canonical = F.upper(F.regexp_replace(F.col("id"), _WS, ""))
    return bronze.groupBy("id", F.to_date("event_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(p.isNull()).alias("null_price"),
        _count_if(F.isnan(p)).alias("nan_price"),
        _count_if(~F.isnan(p) & (p <= 0)).alias("nonpositive_price"),
        _count_if(v.isNull()).alias("null_volume"),
        _count_if(v < 0).alias("negative_volume"),
        _count_if(F.col("event_time").isNull()).alias("bad_time"),
        _count_if(F.col("exchange").isNull()).alias("null_exchange"),
        _count_if(F.col("id") != canonical).alias("padded_or_lower_id"))


def candle_violations(candles: DataFrame) -> DataFrame:
    """One row per (stored candle, broken rule); identical rows are reported separately."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    start_us = F.unix_micros(F.col("window_start").cast("timestamp"))
    end_us = F.unix_micros(F.col("window_end").cast("timestamp"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("ticker", "window_start")) > 1
    rules = [
        ("misaligned", F.pmod(start_us, F.lit(60_000_000)) != 0),
        ("bad_end", end_us != start_us + F.lit(60_000_000)),
        ("low_above", _compared("low_above", o, h, l, c)),
        ("high_below", _compared("high_below", o, h, l, c)),
        ("nan_price", F.isnan(o) | F.isnan(h) | F.isnan(l) | F.isnan(c)),
        ("bad_count", F.col("tick_count") < 1),
        ("negative_volume", F.col("volume") < 0),
        ("duplicate_key", dup),
    ]
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    rows = candles.select("ticker", "window_start", "tick_count", broken.alias("_rules"))
    return rows.select("ticker", "window_start", "tick_count", F.explode("_rules").alias("rule"))


def _compared(name: str, o: Column, h: Column, l: Column, c: Column) -> Column:
    """low > open/close or high < open/close, counting only pairs free of NULL and NaN."""
    def both(a, b, cmp):
        return F.coalesce(~F.isnan(a) & ~F.isnan(b) & cmp(a, b), F.lit(False))
    if name == "low_above":
        return both(l, o, lambda a, b: a > b) | both(l, c, lambda a, b: a > b)
    return both(h, o, lambda a, b: a < b) | both(h, c, lambda a, b: a < b)


def corrections(bronze: DataFrame) -> DataFrame:
    """Groups of (id, raw_timestamp) seen with two or more distinct (price, volume, exchange)."""
    version = F.struct("price", "volume", "exchange")
    out = bronze.groupBy("id", "raw_timestamp").agg(
        F.count_distinct(version).alias("versions"), F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"))
    return out.where(F.col("versions") >= 2)


REPLAY_KEY = ["id", "price", "volume", "raw_timestamp", "exchange", "event_time"]


def replays(bronze: DataFrame) -> DataFrame:
    """Rows ingested again with identical values, per UTC hour of re-ingestion.

    Copies are aggregated per (copy set, ingested_at) first; the set's first
    ingestion is the minimum over those few aggregated rows.  Every copy but
    one at the first ingestion time is a replay.
    """
    per_time = bronze.groupBy(*REPLAY_KEY, "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("ingested_at").over(Window.partitionBy(*REPLAY_KEY))
    per_time = per_time.withColumn("_first", first)
    is_first = F.col("ingested_at") == F.col("_first")
    per_time = per_time.withColumn("_replays", F.col("_n") - F.when(is_first, 1).otherwise(0))
    per_time = per_time.where(F.col("_replays") > 0)
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("_first")
    return per_time.groupBy(F.date_trunc("hour", "ingested_at").alias("ingest_hour")).agg(
        F.sum("_replays").cast("bigint").alias("replays"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("lag_max_seconds"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Payloads sent by two or more broker records (producer retries)."""
    rows = records.where(F.col("value").isNotNull() & (F.col("value") != ""))
    out = rows.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("record_id", F.struct("kafka_ts", "record_id")).alias("first_record_id"),
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
    out = out.where(F.col("copies") >= 2)
    spread = ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1000).cast("bigint")
    return out.select("first_record_id", "copies", "first_ts", "last_ts", spread.alias("spread_ms"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per broker partition: offset range, missing offsets and records landed more than once."""
    per_offset = messages.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("kafka_ts").alias("_t0"), F.max("kafka_ts").alias("_t1"))
    out = per_offset.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("_rows").alias("_all"),
        F.min("_t0").alias("first_ts"), F.max("_t1").alias("last_ts"))
    return out.select(
        "kafka_partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_all") - F.col("records")).cast("bigint").alias("relanded"),
        "first_ts", "last_ts")


def out_of_order(decoded: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Event-time disorder per broker partition, ordered by offset.

    Running maximum per partition as a two-level prefix scan: per offset block
    the block maximum, a prefix over blocks (one row per block), then a running
    maximum inside each block.  No task sorts a whole broker partition.
    """
    rows = decoded.select("kafka_partition", "kafka_offset",
                          F.unix_micros("event_time").alias("_et"),
                          F.floor(F.col("kafka_offset") / F.lit(block)).cast("bigint").alias("_blk"))
    per_blk = rows.groupBy("kafka_partition", "_blk").agg(F.max("_et").alias("_bmax"))
    per_blk = per_blk.withColumn("_before_blk", F.max("_bmax").over(
        Window.partitionBy("kafka_partition").orderBy("_blk")
        .rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    in_blk = (Window.partitionBy("kafka_partition", "_blk").orderBy("kafka_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_prev", F.max("_et").over(in_blk))
    rows = rows.join(per_blk, ["kafka_partition", "_blk"], "left")
    before = F.greatest("_prev", "_before_blk")
    behind = F.when(F.col("_et") < before, before - F.col("_et"))
    rows = rows.withColumn("_behind", behind)
    return rows.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_behind").alias("out_of_order"),
        F.coalesce(F.max(F.floor(F.col("_behind") / F.lit(1_000_000))), F.lit(0))
        .cast("bigint").alias("max_behind_seconds"))


def ticker_variants(decoded: DataFrame) -> DataFrame:
    """Ids that share a trimmed, upper-cased form with another distinct id."""
    per_id = (decoded.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("ticks")))
    per_id = per_id.withColumn("canonical", F.upper(F.regexp_replace("id", _WS, "")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (per_id.withColumn("_n", spellings).where(F.col("_n") >= 2)
            .select("id", "canonical", "ticks"))


def field_census(records: DataFrame) -> DataFrame:
    """Top-level JSON field names seen in decodable messages, with first and last broker time."""
    # json_object_keys rejects bare NaN/Infinity; values do not matter here, so a copy
    # with those tokens replaced gives the same keys.
    neutral = F.regexp_replace("value", r"(?<![\w\"])[-+]?(NaN|Infinity)(?![\w\"])", "0")
    keys = F.array_distinct(F.coalesce(F.json_object_keys("value"), F.json_object_keys(neutral)))
    rows = records.select("kafka_ts", F.explode(keys).alias("field"))
    out = rows.groupBy("field").agg(F.count(F.lit(1)).alias("messages"),
                                    F.min("kafka_ts").alias("first_seen"),
                                    F.max("kafka_ts").alias("last_seen"))
    declared = F.col("field").isin("id", "price", "volume", "timestamp", "exchange")
    return out.select("field", "messages", "first_seen", "last_seen", declared.alias("in_schema"))


def lag_quantiles(decoded: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate delivery-lag percentiles (broker time minus event time) per exchange.

    ``percentile_approx`` keeps a mergeable sketch per group; rank error is at
    most 1 / accuracy of the group size.
    """
    rows = decoded.where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("exchange").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
    return out.select("exchange", "ticks", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def late_tick_audit(decoded: DataFrame, delay: str = "10 seconds", width: str = "1 minute") -> DataFrame:
    """Ticks a streaming candle job drops as too late (see :mod:`ticklake.operators.lateness`)."""
    return lateness.late_ticks(decoded, delay, width)


# Data-quality counts per (id, UTC trade date) over every raw row (DuckDB).
TICK_QUALITY_REPORT_SQL = """
SELECT id, CAST(timezone('UTC', event_time) AS DATE) AS trade_date, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE price <= 0 AND NOT isnan(price)) AS nonpositive_price,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE volume < 0) AS negative_volume,
       count(*) FILTER (WHERE event_time IS NULL) AS bad_time,
       count(*) FILTER (WHERE exchange IS NULL) AS null_exchange,
       count(*) FILTER (WHERE id <> upper(regexp_replace(id, '^\\s+|\\s+$', '', 'g'))) AS padded_or_lower_id
FROM stock_ticks GROUP BY ALL
"""

# One row per (stored candle, broken rule) (DuckDB).
GOLD_INVARIANT_VIOLATIONS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY ticker, window_start) AS n FROM stock_ohlcv_1m)
SELECT ticker, window_start, tick_count, 'misaligned' AS rule FROM c WHERE epoch_us(window_start) % 60000000 <> 0
UNION ALL SELECT ticker, window_start, tick_count, 'bad_end' FROM c
  WHERE window_end <> window_start + INTERVAL 1 MINUTE
UNION ALL SELECT ticker, window_start, tick_count, 'low_above' FROM c
  WHERE (low > open AND NOT isnan(low) AND NOT isnan(open)) OR (low > close AND NOT isnan(low) AND NOT isnan(close))
UNION ALL SELECT ticker, window_start, tick_count, 'high_below' FROM c
  WHERE (high < open AND NOT isnan(high) AND NOT isnan(open))
     OR (high < close AND NOT isnan(high) AND NOT isnan(close))
UNION ALL SELECT ticker, window_start, tick_count, 'nan_price' FROM c
  WHERE isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)
UNION ALL SELECT ticker, window_start, tick_count, 'bad_count' FROM c WHERE tick_count < 1
UNION ALL SELECT ticker, window_start, tick_count, 'negative_volume' FROM c WHERE volume < 0
UNION ALL SELECT ticker, window_start, tick_count, 'duplicate_key' FROM c WHERE n > 1
"""

# Groups of (id, raw_timestamp) with two or more distinct (price, volume, exchange) (DuckDB).
TICK_CORRECTIONS_REPORT_SQL = """
SELECT id, raw_timestamp, count(DISTINCT {'p': price, 'v': volume, 'e': exchange}) AS versions, count(*) AS rows,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM stock_ticks GROUP BY ALL HAVING count(DISTINCT {'p': price, 'v': volume, 'e': exchange}) >= 2
"""

# Replayed raw rows per UTC hour of re-ingestion (DuckDB).
BRONZE_REPLAY_REPORT_SQL = """
WITH g AS (SELECT id, price, volume, raw_timestamp, exchange, event_time, ingested_at, count(*) AS n
           FROM stock_ticks GROUP BY ALL),
f AS (SELECT *, min(ingested_at) OVER (PARTITION BY id, price, volume, raw_timestamp, exchange, event_time) AS first
      FROM g),
r AS (SELECT *, n - CASE WHEN ingested_at = first THEN 1 ELSE 0 END AS replays FROM f)
SELECT date_trunc('hour', timezone('UTC', ingested_at)) AS ingest_hour, CAST(sum(replays) AS BIGINT) AS replays,
       max((epoch_us(ingested_at) - epoch_us(first)) // 1000000) AS lag_max_seconds
FROM r WHERE replays > 0 GROUP BY 1
"""

# Payloads sent by two or more broker records (DuckDB).
DUPLICATE_MESSAGE_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (record_id) * FROM tick_messages),
g AS (SELECT value, count(*) AS copies, arg_min(record_id, (kafka_ts, record_id)) AS first_record_id,
             min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
      FROM u WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) >= 2)
SELECT first_record_id, copies, first_ts, last_ts, (epoch_us(last_ts) - epoch_us(first_ts)) // 1000 AS spread_ms
FROM g
"""

# Per broker partition: offset range, missing offsets, re-landed rows (DuckDB).
OFFSET_GAP_REPORT_SQL = """
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) AS records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS relanded, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM tick_messages GROUP BY kafka_partition
"""
