"""Per-record event-time watermark and late-tick detection, distributed.

The watermark in force when a tick arrives is ``delay`` before the largest
event time among all ticks that arrived before it (arrival order:
``(kafka_ts, record_id)``).  A tick is late when its window ends at or before
that watermark; a tick behind the watermark whose window is still open counts.

That is a running maximum over a total order, which naively needs one sorted
partition.  It is computed here as a three-level prefix scan instead:

1. per second of broker time, the largest event time (a small aggregate);
2. per second, the largest event time of all earlier seconds: a prefix over
   minutes (one row per minute, a few hundred thousand rows a year) joined
   with a prefix over the seconds inside each minute (a window partitioned by
   minute, at most 60 rows per group);
3. per tick, the running maximum of earlier ticks within its own second (a
   window partitioned by second).

Only step 3 touches every tick, and it is partitioned by second of arrival, so
no ticker (however hot) and no single task has to see the whole stream.  The
join of step 2 back onto the ticks is left to AQE, which broadcasts it when
its measured size is small and sort-merges it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions import timefn

SECOND_US = timefn.MICROS_PER_SECOND
MINUTE_US = timefn.MICROS_PER_MINUTE
# Seconds by which one landing is set off from the next: whole minutes, and more than any broker time.
LANDING_SECONDS = 60 << 30


def _us(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp"))


def max_event_before(ticks: DataFrame, prior_max_us: int | None = None) -> DataFrame:
    """Add ``_before_us``: largest event time (epoch us) of ticks that arrived earlier.

    ``ticks`` needs ``kafka_ts``, ``record_id`` and ``event_time``.  Ticks with a
    NULL event time neither get a value nor raise the maximum.
    ``prior_max_us`` is the largest event time seen by earlier runs of a stream.
    With a column ``landing``, all ticks of a smaller number arrived before any
    of a larger one, whatever their broker time.
    """
    second = F.floor(_us("kafka_ts") / F.lit(SECOND_US)).cast("bigint")
    if "landing" in ticks.columns:
        second = second + F.col("landing") * F.lit(LANDING_SECONDS)
    rows = (ticks.where(F.col("event_time").isNotNull())
            .withColumn("_et_us", _us("event_time"))
            .withColumn("_sec", second))

    # Step 3: the running maximum inside each second; this exchange is the only
    # one that carries every tick.  The per-second maxima below are combined
    # map-side first, so their shuffle carries one row per second and task.
    in_sec = Window.partitionBy("_sec").orderBy("kafka_ts", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_sec", F.max("_et_us").over(in_sec))

    per_sec = (rows.groupBy("_sec").agg(F.max("_et_us").alias("_sec_max"))
               .withColumn("_min", F.floor(F.col("_sec") / F.lit(60)).cast("bigint")))
    per_min = per_sec.groupBy("_min").agg(F.max("_sec_max").alias("_min_max"))
    # One row per minute of broker time: a single ordered partition is cheap.
    min_prefix = per_min.select(
        "_min", F.max("_min_max").over(
            Window.orderBy("_min").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_min_max"))
    sec_prefix = per_sec.select(
        "_min", "_sec", F.max("_sec_max").over(
            Window.partitionBy("_min").orderBy("_sec")
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_sec_max"))
    sec_prefix = sec_prefix.join(min_prefix, "_min").select(
        "_sec", F.greatest("_prev_min_max", "_prev_sec_max").alias("_before_sec"))
    rows = rows.join(sec_prefix, "_sec", "left")
    parts = [F.col("_before_sec"), F.col("_prev_in_sec")]
    if prior_max_us is not None:
        parts.append(F.lit(int(prior_max_us)))
    before = F.greatest(*parts) if len(parts) > 1 else parts[0]
    return rows.withColumn("_before_us", before).drop("_sec", "_prev_in_sec", "_before_sec")


def classify_late(ticks: DataFrame, delay: str | int = "10 seconds", width: str | int = "1 minute",
                  prior_max_us: int | None = None) -> DataFrame:
    """Ticks with an event time, plus ``watermark_us``, ``window_end_us`` and ``is_late``."""
    delay_us = timefn.parse_duration(delay)
    width_us = timefn.parse_duration(width)
    rows = max_event_before(ticks, prior_max_us)
    start_us = F.col("_et_us") - F.pmod(F.col("_et_us"), F.lit(width_us))
    rows = (rows.withColumn("watermark_us", F.col("_before_us") - F.lit(delay_us))
                .withColumn("window_end_us", start_us + F.lit(width_us)))
    late = F.coalesce(F.col("window_end_us") <= F.col("watermark_us"), F.lit(False))
    return rows.withColumn("is_late", late).drop("_before_us")


def late_ticks(ticks: DataFrame, delay: str | int = "10 seconds", width: str | int = "1 minute",
               prior_max_us: int | None = None) -> DataFrame:
    """Every tick a streaming candle job drops as too late, with how far behind it was."""
    rows = classify_late(ticks, delay, width, prior_max_us).where("is_late")
    return rows.select(
        "record_id", "id", "event_time", "kafka_ts",
        F.timestamp_micros("window_end_us").cast("timestamp_ntz").alias("window_end"),
        F.timestamp_micros("watermark_us").alias("watermark"),
        F.floor((F.col("watermark_us") - F.col("_et_us")) / F.lit(SECOND_US)).cast("bigint")
        .alias("behind_seconds"))
