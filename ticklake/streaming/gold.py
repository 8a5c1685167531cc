"""Streaming Gold: one-minute candles, each written once when its window closes.

Semantics (per record, independent of micro-batch boundaries):

* the watermark in force when a tick arrives is ``delay`` before the largest
  event time of all ticks that arrived before it (none at the start);
* a tick whose window ends at or before that watermark is late: it is not
  counted and goes to the late-tick side table;
* a window is written once, when the watermark reaches its end, and never
  updated; windows still open when the input ends stay in state.

Spark's built-in watermark advances once per micro-batch, so a late tick's
fate would depend on where batch boundaries fall.  This job therefore keeps
its own, small state through ``foreachBatch``:

* ``meta``: the largest event time seen so far (one row per batch);
* ``open``: partial aggregates of windows not yet written.

Each batch applies the distributed per-record watermark of
:mod:`ticklake.operators.lateness` with the carried maximum, merges the
accepted ticks' partial candles into the open windows, writes the windows the
new watermark closes, and stores what stays open.  Candles and late ticks are
written as the partition ``batch_id=<n>`` of their tables, so a replayed batch
overwrites its own output: no candle is written twice or lost after a crash.
State size is bounded by the open windows (tickers x a few minutes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.functions import timefn
from ticklake.operators import lateness
from ticklake.operators.candles import finished_candles, merge_partials, partial_candles
from ticklake.plans import layers
from ticklake.session import materialize, remove_own, stage
from ticklake.sources import landing
from ticklake.streaming import common
from ticklake.streaming.seen import SeenRecords

LATE_COLUMNS = ["record_id", "id", "event_time", "kafka_ts", "window_end", "watermark",
                "behind_seconds"]

_META_SCHEMA = T.StructType([T.StructField("max_event_us", T.LongType()),
                             T.StructField("batch_id", T.LongType())])


@dataclass
class GoldStreamPaths:
    """Where one Gold stream keeps its checkpoint, state and outputs."""
    checkpoint: str
    candles: str
    late: str
    tally: str | None = None  # where to count each broker partition's ticks, if at all

    @property
    def state(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/state/open"

    @property
    def meta(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/state/meta"

    @property
    def seen(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/state/seen"

    @property
    def stream(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/stream"


def process_batch(spark: SparkSession, records: DataFrame, batch_id: int, paths: GoldStreamPaths,
                  delay_us: int, width_us: int, seen: SeenRecords | None = None,
                  target: str | None = None) -> None:
    """Advance the Gold stream by one micro-batch of landed records.

    The batch's decoded ticks, without those that ``seen`` knows, are staged
    once; everything else reads the stage or the small state.  An empty batch
    changes nothing.  The candles go to the stream's own record, which a batch
    that runs again overwrites, and from there to the table ``target``.
    """
    extra = [c for c in ("landing",) if c in records.columns]
    ticks = landing.decode_records(records, extra).where(F.col("event_time").isNotNull())
    ticks = ticks if seen is None else seen.new_records(ticks, batch_id)
    ticks, ticks_path = stage(ticks, f"gold-batch-{batch_id}", spark)
    staged = [ticks_path]
    try:
        if not ticks.take(1):
            return
        prev = common.latest_batch_before(spark, paths.meta, batch_id)
        prior_max = None
        if prev is not None:
            prior_max = (spark.read.parquet(paths.meta).where(F.col("batch_id") == prev)
                         .first()["max_event_us"])
        classified = lateness.classify_late(ticks, delay_us, width_us, prior_max)
        classified, path = stage(classified, f"gold-classified-{batch_id}")
        staged.append(path)
        batch_max = classified.agg(F.max("_et_us").alias("m")).first()["m"]
        new_max = max(v for v in (prior_max, batch_max) if v is not None)
        watermark_us = new_max - delay_us

        fresh = partial_candles(classified.where(~F.col("is_late")), width_us)
        stored = None if prev is None else common.read_or_none(spark, f"{paths.state}/batch_id={prev}")
        # With open windows in state, fold them in; otherwise the partials are already final.
        merged = fresh if stored is None else merge_partials(fresh.unionByName(stored))
        merged, path = stage(merged, f"gold-merged-{batch_id}")
        staged.append(path)

        closes = F.col("start_us") + F.lit(width_us) <= F.lit(watermark_us)
        emitted = finished_candles(merged.where(closes), F.lit(width_us)).withColumn("batch_id", F.lit(batch_id))
        common.overwrite_partitions(emitted, paths.candles, ["batch_id"])
        if target:
            layers.add_candles(spark, target, emitted)

        late = lateness_rows(classified.where("is_late")).withColumn("batch_id", F.lit(batch_id))
        common.overwrite_partitions(late, paths.late, ["batch_id"])

        if paths.tally:
            counts = classified.groupBy(F.shiftright("record_id", landing.OFFSET_BITS).cast("int").alias("kafka_partition")).agg(
                F.count_if(~F.col("is_late")).alias("counted"), F.count_if("is_late").alias("late"))
            common.overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), paths.tally, ["batch_id"])

        still_open = merged.where(~closes).withColumn("batch_id", F.lit(batch_id))
        common.overwrite_partitions(still_open, paths.state, ["batch_id"])
        meta = spark.createDataFrame([(int(new_max), int(batch_id))], _META_SCHEMA)
        common.overwrite_partitions(meta, paths.meta, ["batch_id"])
    finally:
        for path in staged:
            remove_own(spark, path)


def lateness_rows(late: DataFrame) -> DataFrame:
    """Late ticks in the side-table layout."""
    return late.select(
        "record_id", "id", "event_time", "kafka_ts",
        F.timestamp_micros("window_end_us").cast("timestamp_ntz").alias("window_end"),
        F.timestamp_micros("watermark_us").alias("watermark"),
        F.floor((F.col("watermark_us") - F.col("_et_us")) / F.lit(1_000_000)).cast("bigint")
        .alias("behind_seconds"))


def start_gold_stream(spark: SparkSession, records: DataFrame, paths: GoldStreamPaths,
                      delay: str = "10 seconds", width: str = "1 minute",
                      trigger: str | None = common.DEFAULT_TRIGGER,
                      copies: bool = True, target: str | None = None) -> StreamingQuery:
    """Start the candle stream over a stream of landed records.

    ``target`` names the Gold table that gains the candles; batch jobs may
    write to it too, before and after.  Pass ``copies=False`` for a source that
    delivers each record once, such as a live broker.
    """
    delay_us = timefn.parse_duration(delay)
    width_us = timefn.parse_duration(width)
    seen = SeenRecords(spark, paths.seen) if copies else None
    if target:
        layers.create_dated_gold(spark, target)
    written: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        # After staging the batch, work continues in the job's own session (with AQE).
        process_batch(spark, batch, batch_id, paths, delay_us, width_us, seen, target)
        if seen:
            seen.remember(batch, batch_id)
        if common.latest_batch_before(spark, paths.meta, batch_id + 1) == batch_id:
            written[:] = common.keep_last_states(spark, [paths.state, paths.meta], [*written, batch_id])

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", paths.stream)
    return common.start_without_idle_batches(spark, common.with_trigger(writer, trigger))


# The batch id under which the state that history leaves is stored: before any batch of the stream.
HISTORY = -1


def start_from_history(spark: SparkSession, ticks: DataFrame, paths: GoldStreamPaths, target: str,
                       delay: str = "10 seconds", width: str = "1 minute") -> None:
    """Write the candles of past ``ticks`` in batch, and hand over what is open to a stream that has not started yet.

    The ticks' largest event time leaves a watermark.  Windows that end by then
    are past: all their ticks count, late ones too, and ``target`` gains their
    candles.  The others become the first state of the stream on ``paths``,
    which then takes the ticks that arrived afterwards.  Running this again
    changes nothing.
    """
    width_us = timefn.parse_duration(width)
    windows = materialize(partial_candles(ticks, width_us), "history-windows")
    newest = ticks.agg(F.max(F.unix_micros("event_time"))).first()[0]
    layers.create_dated_gold(spark, target)
    if newest is None:
        return
    past = F.col("start_us") + F.lit(width_us) <= F.lit(newest - timefn.parse_duration(delay))
    layers.add_candles(spark, target, finished_candles(windows.where(past), F.lit(width_us)))
    common.overwrite_partitions(windows.where(~past).withColumn("batch_id", F.lit(HISTORY)), paths.state, ["batch_id"])
    meta = spark.createDataFrame([(newest, HISTORY)], _META_SCHEMA)
    common.overwrite_partitions(meta, paths.meta, ["batch_id"])


def read_candles(spark: SparkSession, paths: GoldStreamPaths) -> DataFrame:
    """Candles written so far, in the Gold column order."""
    df = common.read_or_none(spark, paths.candles)
    if df is None:
        return spark.createDataFrame([], schemas.GOLD)
    return df.select(*schemas.GOLD_COLUMNS)


def read_late(spark: SparkSession, paths: GoldStreamPaths) -> DataFrame:
    """Late ticks captured so far."""
    df = common.read_or_none(spark, paths.late)
    if df is None:
        return spark.createDataFrame([], late_schema())
    return df.select(*LATE_COLUMNS)


def late_schema() -> T.StructType:
    """Schema of the late-tick side table."""
    return T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("id", T.StringType()),
        T.StructField("event_time", T.TimestampType()), T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("window_end", T.TimestampNTZType()), T.StructField("watermark", T.TimestampType()),
        T.StructField("behind_seconds", T.LongType())])


def final_candles(decoded: DataFrame, delay: str = "10 seconds", width: str = "1 minute") -> DataFrame:
    """What the stream has written once all of ``decoded`` is processed, computed in batch.

    Candles over the accepted ticks for the windows that end at or before the
    final watermark.  Used to rebuild or audit the streamed table.
    """
    delay_us = timefn.parse_duration(delay)
    width_us = timefn.parse_duration(width)
    classified = materialize(lateness.classify_late(decoded, delay_us, width_us), "classified")
    final_max = classified.agg(F.max("_et_us").alias("m")).first()["m"]
    merged = partial_candles(classified.where(~F.col("is_late")), width_us)
    if final_max is None:
        return finished_candles(merged, F.lit(width_us)).limit(0)
    closed = merged.where(F.col("start_us") + F.lit(width_us) <= F.lit(final_max - delay_us))
    return finished_candles(closed, F.lit(width_us))
