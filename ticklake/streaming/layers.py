"""Streaming Bronze and Silver, and the chained Silver-to-Gold stream.

Bronze decodes, stamps and appends.  The stamp is the micro-batch's clock, so
rows arriving later never carry an earlier stamp.

Silver as a stream merges each micro-batch of Bronze rows into the clean table
by (ticker, second): a stored row is replaced only by a later-ingested one,
and only the key dates a batch touches are rewritten.  Replaying a batch
changes nothing, so the merge is exactly-once without extra bookkeeping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.functions import candle, decode
from ticklake.operators.candles import arrival_order, tumbling_candles
from ticklake.plans import layers
from ticklake.session import remove_own, stage
from ticklake.sources import landing, tables
from ticklake.streaming import common
from ticklake.streaming.seen import SeenRecords

# Silver table kept by the merge jobs: the clean columns plus the key second and the
# winning row's ingestion time, partitioned by the UTC date of the key second.  The
# partition must be a function of the merge key, so that all rows of a key live in one
# partition even where stored rows disagree on event_time.
MERGED_SILVER_COLUMNS = ["ticker", "raw_timestamp", "price", "volume", "event_time", "exchange",
                         "ingested_at"]


def register_tick_stream(records: DataFrame, name: str = "tick_stream") -> DataFrame:
    """Decode a stream of landed records and register it as a temporary view.

    Streaming SQL can then read it by name for the life of the session, e.g.
    ``spark.sql("SELECT id, count(*) FROM tick_stream GROUP BY id")``, and start
    any sink on the result.
    """
    ticks = landing.decode_records(records)
    ticks.createOrReplaceTempView(name)
    return ticks


def start_bronze_stream(spark: SparkSession, records: DataFrame, target: str, checkpoint: str,
                        trigger: str | None = common.DEFAULT_TRIGGER, root: str | None = None,
                        copies: bool = True, lineage: Sequence[str] = ()) -> StreamingQuery:
    """Append every decoded record of ``records`` to the Bronze table ``target``, which batch jobs may write to as well.

    All rows of a micro-batch carry one ingestion stamp, which is stored before
    they are written.  A batch that runs again after a crash takes the same
    stamp and adds only the rows that the table does not hold under it yet.
    Pass ``copies=False`` for a source that delivers each record once.
    ``lineage`` names landed columns that the table stores after its own.
    """
    schema = T.StructType([*schemas.BRONZE.fields, *[schemas.MESSAGES[name] for name in lineage]])
    tables.create_table(spark, target, schema, root, properties={"layer": "bronze"})
    state = f"{checkpoint.rstrip('/')}/state"
    stamps, seen = f"{state}/stamps", SeenRecords(spark, f"{state}/seen") if copies else None
    written: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        ticks = landing.decode_records(batch, [c for c in lineage if c not in landing.DECODED_COLUMNS])
        ticks, path = stage(seen.new_records(ticks, batch_id) if seen else ticks, "bronze-batch", spark)
        stamp = common.read_or_none(spark, f"{stamps}/batch_id={batch_id}")
        if stamp is None:
            clock = tables.clock_literal(spark)
            common.overwrite_partitions(spark.range(1).select(clock.alias("at"), F.lit(batch_id).alias("batch_id")),
                                        stamps, ["batch_id"])
            tables.append(layers.bronze_rows(ticks, clock, lineage), target)
        else:
            clock = F.lit(stamp.first()["at"])
            held = spark.table(target).where(F.col("ingested_at") == clock)
            tables.append(layers.bronze_rows(ticks, clock, lineage).exceptAll(held.select(*schema.names)), target)
        if seen:
            seen.remember(batch, batch_id)
        written[:] = common.keep_last_states(spark, [stamps], [*written, batch_id])
        remove_own(spark, path)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return common.start_without_idle_batches(spark, common.with_trigger(writer, trigger))


def create_merged_silver(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The merge-maintained Silver table, partitioned by the date of the key second."""
    schema = T.StructType([
        T.StructField("ticker", T.StringType()), T.StructField("raw_timestamp", T.LongType()),
        T.StructField("price", T.DoubleType()), T.StructField("volume", T.LongType()),
        T.StructField("event_time", T.TimestampType()), T.StructField("exchange", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()), T.StructField("key_date", T.DateType())])
    return tables.create_table(spark, name, schema, root, partition_by=["key_date"])


def silver_merge_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows in the merged-Silver layout, reduced to the latest per key first."""
    latest = layers.latest_per_second(bronze)
    return latest.select(F.col("id").alias("ticker"), "raw_timestamp", "price", "volume", "event_time",
                         "exchange", "ingested_at",
                         F.to_date(decode.epoch_to_instant(F.col("raw_timestamp"))).alias("key_date"))


def merge_into_silver(spark: SparkSession, bronze: DataFrame, target: str) -> None:
    """Upsert Bronze rows into the merged Silver table by (ticker, raw_timestamp)."""
    common.merge_by_key(spark, target, silver_merge_rows(bronze), ["ticker", "raw_timestamp"],
                        [F.col("ingested_at").desc()], "key_date")


def start_silver_stream(spark: SparkSession, bronze_stream: DataFrame, target: str, checkpoint: str,
                        trigger: str | None = common.DEFAULT_TRIGGER,
                        root: str | None = None) -> StreamingQuery:
    """Keep the latest ingested row per ticker and second as Bronze rows arrive."""
    create_merged_silver(spark, target, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows, path = stage(batch, "silver-batch", spark)
        merge_into_silver(spark, rows, target)
        remove_own(spark, path)

    writer = bronze_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return common.with_trigger(writer, trigger).start()


def start_latest_silver_stream(spark: SparkSession, bronze_stream: DataFrame, silver: str, changes: str,
                               checkpoint: str, trigger: str | None = common.DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the chained Silver table as Bronze rows arrive, and report the minutes in which it changes.

    Each micro-batch leaves one partition of ``changes``: the ticker and minute
    of every tick that is new or took the place of another.
    """
    layers.create_chained_silver(spark, silver)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Of rows ingested at once, the earlier event counts as the earlier arrival.
        rows = layers.chained_rows(batch, F.current_timestamp(), "raw_timestamp", "ingested_at", F.col("raw_timestamp"))
        rows, path = stage(rows, "silver-batch", spark)
        merged = layers.merge_latest(spark, rows, silver)
        minutes = merged.where("is_new AND event_time IS NOT NULL").select(
            "ticker", F.date_trunc("minute", "event_time").alias("minute"), "key_date").distinct()
        common.overwrite_partitions(minutes.withColumn("batch_id", F.lit(batch_id)), changes, ["batch_id"])
        remove_own(spark, path)

    writer = bronze_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return common.with_trigger(writer, trigger).start()


def start_changed_candles_stream(spark: SparkSession, changes: str, silver: str, gold: str, checkpoint: str,
                                 trigger: str | None = common.DEFAULT_TRIGGER) -> StreamingQuery:
    """Follow the changes of a Silver table: recompute the candles of each minute they name.

    A tick that Silver replaced no longer counts, since the candle is built from
    what Silver holds now.  Doing a minute again gives the same candle.
    """
    layers.create_dated_gold(spark, gold)

    def each(batch: DataFrame, batch_id: int) -> None:
        minutes, path = stage(batch.select("ticker", "minute", "key_date").distinct(), "changed-minutes", spark)
        ticks = common.touched_partitions(spark.table(silver), minutes, "key_date")
        same = ticks["ticker"].eqNullSafe(minutes["ticker"]) & (F.date_trunc("minute", ticks["event_time"]) == minutes["minute"])
        order = arrival_order("arrived_at", "record_id")
        fresh, made = stage(tumbling_candles(ticks.join(minutes, same, "left_semi"), "ticker", order=order), "changed-candles")
        layers.replace_minutes(spark, gold, fresh)
        for own in (path, made):
            remove_own(spark, own)

    feed = spark.readStream.schema("ticker string, minute timestamp, key_date date, batch_id int").parquet(changes)
    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return common.with_trigger(writer, trigger).start()


def start_gold_from_silver_stream(spark: SparkSession, bronze_stream: DataFrame, target_path: str,
                                  checkpoint: str, delay: str = "10 seconds",
                                  trigger: str | None = common.DEFAULT_TRIGGER) -> StreamingQuery:
    """Chained streams with Spark's own watermark: keep-latest per (id, second), then candles.

    Both stages are stateful aggregations in one append-mode query.  Stage one
    emits a second's surviving row once the watermark passes that second (a
    correction ingested later than ``delay`` of event time is not seen);
    stage two folds those rows into one-minute candles, opened and closed by
    ingestion order.  Rows without an event time have no window and are
    skipped.
    """
    rows = bronze_stream.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    latest = rows.groupBy(F.window("event_time", "1 second").alias("sec"), F.col("id")).agg(
        F.max_by(F.struct("price", "volume", "ingested_at"), F.col("ingested_at")).alias("row"))
    # window_time keeps the watermark on the derived event time for the next stage.
    latest = latest.select("id", F.window_time("sec").alias("event_time"), "row.*")
    bars = latest.groupBy(F.window("event_time", "1 minute").alias("w"), F.col("id")).agg(
        *candle.ohlcv(F.col("price"), F.col("volume"), F.col("ingested_at")))
    out = bars.select(F.col("id").alias("ticker"),
                      F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      "open", "high", "low", "close", "volume", "tick_count")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", target_path))
    return common.with_trigger(writer, trigger).start()
