"""Runnable jobs over a folder holding the three tables as Parquet.

Each function takes ``(spark, folder)`` where ``folder`` holds
``tick_messages.parquet`` (the landed topic), ``stock_ticks.parquet`` (Bronze)
and ``stock_ohlcv_1m.parquet`` (stored one-minute candles), runs one job over
the whole of its inputs and returns its result as a DataFrame.  Jobs that
write layer tables write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.operators import candles as candle_ops
from ticklake.operators import (
    daily_profile,
    dedup,
    history,
    indicators,
    lineage,
    market,
    models,
    profile,
    quality,
    temporal,
    validation,
)
from ticklake.plans import layers
from ticklake.session import checkpoint_root, materialize, pin_utc, scratch_dir
from ticklake.sources import landing, tables
from ticklake.streaming import common
from ticklake.streaming import gold as gold_stream
from ticklake.streaming import layers as stream_layers
from ticklake.streaming import monitors

STOCK_TICKS = "stock_ticks"
STOCK_OHLCV = "stock_ohlcv_1m"

# The as-of and merge jobs split history at this ingestion instant by default.
SPLIT_INSTANT = dt.datetime(2026, 3, 9, 0, 0, 0)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    pin_utc(spark)
    schema = {STOCK_TICKS: schemas.BRONZE, STOCK_OHLCV: schemas.GOLD}.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(landing.table_path(folder, name))


def bronze_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored Bronze table (stock_ticks) with its fixed schema."""
    return _read(spark, folder, STOCK_TICKS)


def stored_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored one-minute candle table (stock_ohlcv_1m) with its fixed schema."""
    return _read(spark, folder, STOCK_OHLCV)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic (tick_messages) with its fixed schema."""
    return landing.read_messages(spark, folder)


def decoded(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Decoded ticks of the landed topic, one per record; ``extra`` carries more landed columns."""
    return landing.decode_ticks(messages(spark, folder), extra)


def unique_table_name(namespace: str, table: str) -> str:
    """A fresh table name for a job run that must start from an empty table."""
    return f"{namespace}.{table}_{uuid.uuid4().hex[:8]}"


def _instant(t: dt.datetime) -> F.Column:
    return F.lit(t.replace(tzinfo=dt.timezone.utc).isoformat()).cast("timestamp")


# ---------------------------------------------------------------- decode and land

def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticks of every landed record whose message is a JSON object."""
    return decoded(spark, folder)


QUARANTINE_TABLE = "bronze.tick_messages_quarantine"


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message yields no tick, with the reason, kept in their own table.

    Each run replaces the table with the rejects of the landed records it read.
    """
    tables.create_table(spark, QUARANTINE_TABLE, landing.QUARANTINE)
    tables.overwrite(landing.quarantine(messages(spark, folder)), QUARANTINE_TABLE)
    return spark.table(QUARANTINE_TABLE)


def topic_landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic with copies of a record collapsed to one row."""
    return landing.unique_records(messages(spark, folder))


# ---------------------------------------------------------------- medallion in batch

def bronze_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ingest of every landed record; the rows this run appended."""
    return layers.run_bronze(spark, messages(spark, folder), schemas.BRONZE_TABLE)


def silver_dedup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the stored Bronze table, replacing the previous run's rows."""
    return layers.run_silver(spark, bronze_table(spark, folder), schemas.SILVER_TABLE)


def silver_rerun_append(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver insert run twice in append mode into one fresh table."""
    target = unique_table_name("silver", "stock_ticks_clean_rerun")
    bronze = bronze_table(spark, folder)
    layers.run_silver(spark, bronze, target, mode="append")
    layers.run_silver(spark, bronze, target, mode="append")
    return spark.table(target)


def gold_candles_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles from the landed records, appended to Gold."""
    return layers.run_gold(spark, messages(spark, folder), schemas.GOLD_TABLE)


def gold_candles_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Candles whose open and close follow event time."""
    return candle_ops.event_order_candles(decoded(spark, folder))


def medallion_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Messages -> Bronze -> Silver -> Gold, so duplicates do not count."""
    return layers.run_medallion(spark, messages(spark, folder),
                                unique_table_name("bronze", "stock_ticks_chain"),
                                unique_table_name("silver", "stock_ticks_clean_chain"),
                                unique_table_name("gold", "stock_ohlcv_1m_chain"))


def medallion_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The chained run once per UTC date of arrival, each on the tables as the day before left them.

    One row per date: what it added to and changed in each layer.
    """
    names = [unique_table_name(layer, f"{table}_daily") for layer, table in (
        ("bronze", "stock_ticks"), ("silver", "stock_ticks_clean"), ("gold", "stock_ohlcv_1m"))]
    counts = layers.run_medallion_by_date(spark, messages(spark, folder), *names)
    return spark.createDataFrame(counts, layers.RUN_COUNTS)


def gold_rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Full candle history rebuilt from Bronze; replaces the Gold minutes it covers."""
    fresh = materialize(layers.candles_from_bronze(bronze_table(spark, folder)), "gold-rebuild")
    target = unique_table_name("gold", "stock_ohlcv_1m_rebuilt")
    layers.create_dated_gold(spark, target)
    common.insert_overwrite_partitions(layers.with_window_date(stored_candles(spark, folder)), target)
    layers.replace_minutes(spark, target, fresh)
    return fresh


def gold_late_candle_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles, one per key, updated in place with the candles recomputed from Bronze."""
    target = unique_table_name("gold", "stock_ohlcv_1m_merged")
    layers.create_dated_gold(spark, target)
    common.insert_overwrite_partitions(layers.with_window_date(_clean_candles(spark, folder)), target)
    layers.replace_minutes(spark, target, materialize(layers.candles_from_bronze(bronze_table(spark, folder)), "gold-upsert"))
    return spark.table(target).select(*schemas.GOLD_COLUMNS)


def gold_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One stored candle per ticker and minute: the one with the largest tick count."""
    return dedup.keep_largest_count(stored_candles(spark, folder))


def silver_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built from rows ingested before the split instant, then merged with the rest."""
    bronze = bronze_table(spark, folder)
    split = _instant(SPLIT_INSTANT)
    target = unique_table_name("silver", "stock_ticks_merged")
    stream_layers.create_merged_silver(spark, target)
    stream_layers.merge_into_silver(spark, bronze.where(F.col("ingested_at") < split), target)
    stream_layers.merge_into_silver(spark, bronze.where(F.col("ingested_at") >= split), target)
    return spark.table(target).select(*stream_layers.MERGED_SILVER_COLUMNS)


def bronze_partitioned_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rewritten into a table partitioned by event date."""
    target = unique_table_name("bronze", "stock_ticks_by_date")
    schema = T.StructType([*schemas.BRONZE.fields, T.StructField("event_date", T.DateType())])
    tables.create_table(spark, target, schema, partition_by=["event_date"])
    rows = bronze_table(spark, folder).withColumn("event_date", F.to_date("event_time"))
    common.insert_overwrite_partitions(rows, target)
    return spark.table(target)


def bronze_time_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Candles that gain ticks once event times sent in milliseconds or microseconds are repaired in Bronze."""
    bronze = layers.create_dated_bronze(spark, unique_table_name("bronze", "stock_ticks_repaired"))
    stored = bronze_table(spark, folder).withColumn("ingest_date", F.to_date("ingested_at"))
    common.insert_overwrite_partitions(stored, bronze)
    return layers.repair_event_times(spark, bronze, unique_table_name("gold", "stock_ohlcv_1m_repaired"))


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored Bronze rows, and the landed records with the fields that newer producers add, in one table."""
    target = unique_table_name("bronze", "stock_ticks_wider")
    tables.create_table(spark, target, schemas.BRONZE)
    tables.append(bronze_table(spark, folder), target)
    layers.run_bronze_with_newer_fields(spark, messages(spark, folder), target)
    return spark.table(target)


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each tick with the time it was valid, taken in before and after the split instant."""
    bronze, split = bronze_table(spark, folder), _instant(SPLIT_INSTANT)
    target = unique_table_name("silver", "stock_ticks_history")
    history.update_history(spark, bronze.where(F.col("ingested_at") < split), target)
    history.update_history(spark, bronze.where(F.col("ingested_at") >= split), target)
    return spark.table(target).select(*history.COLUMNS)


VALIDATED_TABLE = "silver.stock_ticks_validated"
REJECTED_TABLE = "silver.stock_ticks_rejected"


def silver_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks, one per clean ticker and second; rejected rows go to a table of their own with a reason.

    Each run replaces both tables.
    """
    checked = validation.checked_ticks(bronze_table(spark, folder))
    for name, rows in ((VALIDATED_TABLE, validation.valid_latest(checked)), (REJECTED_TABLE, validation.rejected(checked))):
        tables.create_table(spark, name, rows.schema)
        tables.overwrite(rows, name)
    return spark.table(VALIDATED_TABLE)


def catalog_listing(spark: SparkSession, folder: str, catalog: str = tables.SESSION_CATALOG) -> DataFrame:
    """Set up and load the three layers under ``catalog``, and list their columns and rows as that catalog has them.

    Loading replaces what the three tables held.
    """
    names = [f"{catalog}.{table}" for table in (schemas.BRONZE_TABLE, schemas.SILVER_TABLE, schemas.GOLD_TABLE)]
    tables.create_namespaces(spark, names=tuple(name.rpartition(".")[0] for name in names))
    tables.create_table(spark, names[0], schemas.BRONZE)
    tables.overwrite(bronze_table(spark, folder), names[0])
    layers.run_silver(spark, bronze_table(spark, folder), names[1])
    layers.create_dated_gold(spark, names[2])
    tables.overwrite(layers.with_window_date(stored_candles(spark, folder)), names[2])
    return tables.describe_tables(spark, names)


def layer_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten rows of the candle layer."""
    return tables.preview(stored_candles(spark, folder), 10)


def bronze_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as known at the split instant."""
    return temporal.as_of(bronze_table(spark, folder), SPLIT_INSTANT.replace(tzinfo=dt.timezone.utc))


def silver_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rebuilt from Bronze as known at the split instant."""
    bronze = temporal.as_of(bronze_table(spark, folder), SPLIT_INSTANT.replace(tzinfo=dt.timezone.utc))
    return layers.silver_rows(bronze, tables.clock_literal(spark))


# ---------------------------------------------------------------- streaming jobs

def _stream_dirs(spark: SparkSession, name: str) -> str:
    checkpoint_root(spark)
    return scratch_dir(spark, name)


def bronze_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as a stream from the earliest record, drained to the end."""
    base = _stream_dirs(spark, "bronze-stream")
    target = unique_table_name("bronze", "stock_ticks_stream")
    records = landing.read_message_stream(spark, folder)
    q = stream_layers.start_bronze_stream(spark, records, target, f"{base}/checkpoint",
                                          trigger="available-now")
    common.run_to_end(q)
    return spark.table(target)


def gold_candles_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as a stream with a per-record 10 s watermark, drained to the end."""
    base = _stream_dirs(spark, "gold-stream")
    paths = gold_stream.GoldStreamPaths(f"{base}/checkpoint", f"{base}/candles", f"{base}/late")
    records = landing.read_message_stream(spark, folder)
    common.run_to_end(gold_stream.start_gold_stream(spark, records, paths, trigger="available-now",
                                                    target=schemas.GOLD_TABLE))
    return gold_stream.read_candles(spark, paths)


def gold_history_then_live(spark: SparkSession, folder: str) -> DataFrame:
    """Candles of the topic's history in batch, then the live stream into the same table from the split instant on."""
    base, split = _stream_dirs(spark, "gold-live"), _instant(SPLIT_INSTANT)
    paths = gold_stream.GoldStreamPaths(f"{base}/checkpoint", f"{base}/candles", f"{base}/late")
    target = unique_table_name("gold", "stock_ohlcv_1m_live")
    past = materialize(landing.decode_ticks(messages(spark, folder).where(F.col("kafka_ts") < split)), "history-ticks")
    gold_stream.start_from_history(spark, past, paths, target)
    live = landing.read_message_stream(spark, folder).where(F.col("kafka_ts") >= split)
    common.run_to_end(gold_stream.start_gold_stream(spark, live, paths, trigger="available-now", target=target))
    return spark.table(target).select(*schemas.GOLD_COLUMNS)


def stream_late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold stream's side table of ticks dropped as late."""
    base = _stream_dirs(spark, "gold-stream-late")
    paths = gold_stream.GoldStreamPaths(f"{base}/checkpoint", f"{base}/candles", f"{base}/late")
    records = landing.read_message_stream(spark, folder)
    common.run_to_end(gold_stream.start_gold_stream(spark, records, paths, trigger="available-now",
                                                    target=schemas.GOLD_TABLE))
    return gold_stream.read_late(spark, paths)


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and Gold consuming the same topic independently, each from the earliest record."""
    base = _stream_dirs(spark, "fanout")
    bronze_target = unique_table_name("bronze", "stock_ticks_fanout")
    paths = gold_stream.GoldStreamPaths(f"{base}/gold-checkpoint", f"{base}/candles", f"{base}/late")
    q1 = stream_layers.start_bronze_stream(spark, landing.read_message_stream(spark, folder),
                                           bronze_target, f"{base}/bronze-checkpoint",
                                           trigger="available-now")
    q2 = gold_stream.start_gold_stream(spark, landing.read_message_stream(spark, folder), paths,
                                       trigger="available-now", target=schemas.GOLD_TABLE)
    common.run_to_end(q1)
    common.run_to_end(q2)
    counts = [("bronze", spark.table(bronze_target).count()),
              ("gold", gold_stream.read_candles(spark, paths).count())]
    return spark.createDataFrame(counts, "sink string, rows bigint")


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks the streaming candle job drops as late, computed in batch."""
    return quality.late_tick_audit(decoded(spark, folder))


def stream_batch_candle_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Batch candles against the candles the stream writes, per key where they differ.

    The streamed candles are computed in batch by the stream's own rules
    (:func:`ticklake.streaming.gold.final_candles`), which give exactly what the
    stream has written once all input is processed, without replaying it.
    """
    ticks = materialize(decoded(spark, folder), "decoded")
    batch = layers.gold_candles(ticks)
    stream = gold_stream.final_candles(ticks)
    return candle_diff(batch, stream)


def candle_diff(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Keys present on one side only, or whose values differ (NULL = NULL, NaN = NaN)."""
    b, s = batch.alias("b"), stream.alias("s")
    on = F.col("b.ticker").eqNullSafe(F.col("s.ticker")) & (F.col("b.window_start") == F.col("s.window_start"))
    j = b.join(s, on, "full_outer")
    same = F.lit(True)
    for c in ("open", "high", "low", "close", "volume", "tick_count"):
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}"))
    status = (F.when(F.col("s.window_start").isNull(), F.lit("missing_in_stream"))
              .when(F.col("b.window_start").isNull(), F.lit("missing_in_batch"))
              .when(~same, F.lit("values_differ")))
    out = j.select(F.coalesce("b.ticker", "s.ticker").alias("ticker"),
                   F.coalesce("b.window_start", "s.window_start").alias("window_start"),
                   F.col("b.tick_count").alias("batch_ticks"), F.col("s.tick_count").alias("stream_ticks"),
                   status.alias("status"))
    return out.where(F.col("status").isNotNull())


def silver_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver kept as a stream over Bronze by merging each micro-batch by key."""
    base = _stream_dirs(spark, "silver-stream")
    target = unique_table_name("silver", "stock_ticks_stream")
    source = landing.read_table_stream(spark, folder, STOCK_TICKS, schemas.BRONZE)
    q = stream_layers.start_silver_stream(spark, source, target, f"{base}/checkpoint",
                                          trigger="available-now")
    common.run_to_end(q)
    return spark.table(target).select(*stream_layers.MERGED_SILVER_COLUMNS)


def stream_gold_from_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Chained streams: Silver keeps the latest tick per second, and candles follow its changes."""
    base = _stream_dirs(spark, "gold-from-silver")
    silver, gold = unique_table_name("silver", "stock_ticks_latest"), unique_table_name("gold", "stock_ohlcv_1m_chain")
    source = landing.read_table_stream(spark, folder, STOCK_TICKS, schemas.BRONZE)
    common.run_to_end(stream_layers.start_latest_silver_stream(
        spark, source, silver, f"{base}/changes", f"{base}/silver-checkpoint", trigger="available-now"))
    common.run_to_end(stream_layers.start_changed_candles_stream(
        spark, f"{base}/changes", silver, gold, f"{base}/gold-checkpoint", trigger="available-now"))
    return spark.table(gold).select(*schemas.GOLD_COLUMNS)


def stream_vwap_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running VWAP per ticker and day, kept by a stream."""
    base = _stream_dirs(spark, "vwap-stream")
    target = unique_table_name("gold", "vwap_running")
    q = monitors.start_vwap_stream(spark, landing.read_message_stream(spark, folder), target,
                                   f"{base}/checkpoint", trigger="available-now")
    common.run_to_end(q)
    return spark.table(target).select("id", "trade_date", "vwap", "volume", "ticks")


def stream_dedup_retries(spark: SparkSession, folder: str) -> DataFrame:
    """The topic with producer retries removed by a stream with bounded state."""
    base = _stream_dirs(spark, "retry-stream")
    q = monitors.start_retry_filter_stream(spark, landing.read_message_stream(spark, folder),
                                           f"{base}/kept", f"{base}/checkpoint", trigger="available-now")
    common.run_to_end(q)
    return spark.read.parquet(f"{base}/kept").select("record_id", "kafka_ts", "value")


def stream_ticker_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than five minutes between a ticker's ticks within a day, kept by a stream."""
    base = _stream_dirs(spark, "silence-stream")
    seconds = unique_table_name("gold", "tick_seconds")
    alerts = unique_table_name("gold", "silence_alerts")
    q = monitors.start_silence_stream(spark, landing.read_message_stream(spark, folder), seconds, alerts,
                                      f"{base}/checkpoint", trigger="available-now")
    common.run_to_end(q)
    return spark.table(alerts).select("id", "gap_start", "gap_end", "gap_seconds")


# ---------------------------------------------------------------- audits and reports

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact column profiles of the three tables."""
    parts = [profile.profile(landing.TICK_MESSAGES, messages(spark, folder)),
             profile.profile(STOCK_TICKS, bronze_table(spark, folder)),
             profile.profile(STOCK_OHLCV, stored_candles(spark, folder))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of the three tables with approximate distinct counts."""
    parts = [profile.profile_approx(landing.TICK_MESSAGES, messages(spark, folder)),
             profile.profile_approx(STOCK_TICKS, bronze_table(spark, folder)),
             profile.profile_approx(STOCK_OHLCV, stored_candles(spark, folder))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_profile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of the three tables as of each day, merged from what every day added."""
    sources = [(landing.TICK_MESSAGES, messages(spark, folder), "kafka_ts"),
               (STOCK_TICKS, bronze_table(spark, folder), "ingested_at"),
               (STOCK_OHLCV, stored_candles(spark, folder), "window_start")]
    parts = []
    for name, source, time_column in sources:
        stored = daily_profile.profile_days(spark, source, time_column, unique_table_name("profiles", name))
        parts.append(daily_profile.profile_by_day(spark.table(stored), name, source.schema))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def message_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record with its fate and the candle that it, or the record kept in its place, counts in."""
    return lineage.message_lineage(messages(spark, folder))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and minute: raw rows, distinct seconds and stored candle counts."""
    bronze = bronze_table(spark, folder).where(F.col("event_time").isNotNull())
    b = bronze.groupBy(F.col("id").alias("ticker"),
                       F.date_trunc("minute", "event_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("bronze_ticks"), F.count_distinct("raw_timestamp").alias("silver_ticks"))
    g = stored_candles(spark, folder).groupBy("ticker", "window_start").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.max("tick_count").alias("gold_ticks"))
    b, g = b.alias("b"), g.alias("g")
    on = F.col("b.ticker").eqNullSafe(F.col("g.ticker")) & (F.col("b.window_start") == F.col("g.window_start"))
    j = b.join(g, on, "full_outer")
    z = F.lit(0).cast("bigint")
    bt, st = F.coalesce("b.bronze_ticks", z), F.coalesce("b.silver_ticks", z)
    gr, gt = F.coalesce("g.gold_rows", z), F.coalesce("g.gold_ticks", z)
    return j.select(F.coalesce("b.ticker", "g.ticker").alias("ticker"),
                    F.coalesce("b.window_start", "g.window_start").alias("window_start"),
                    bt.alias("bronze_ticks"), st.alias("silver_ticks"), gr.alias("gold_rows"),
                    gt.alias("gold_ticks"), (bt - st).alias("duplicates"), (bt - gt).alias("missing_in_gold"))


def gold_invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored candle that breaks a candle rule, once per broken rule."""
    return quality.candle_violations(stored_candles(spark, folder))


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality problem counts in Bronze per ticker and UTC trade date."""
    return quality.tick_quality(bronze_table(spark, folder))


def message_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level JSON fields seen in decodable messages, to spot producer schema drift."""
    return quality.field_census(_decodable_records(spark, folder))


def _decodable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Unique landed records whose message is a JSON object, with their raw value."""
    from ticklake.functions import decode
    rows = messages(spark, folder).select("record_id", "kafka_ts", "value",
                                          decode.parse_message(F.col("value")).alias("_p"))
    return rows.where(decode.is_object(F.col("_p"), F.col("value"))).drop("_p").distinct()


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once as different broker records (producer retries)."""
    return quality.duplicate_messages(landing.unique_records(messages(spark, folder)))


def out_of_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time disorder per broker partition in offset order, which decides watermark loss."""
    return quality.out_of_order(decoded(spark, folder, extra=["kafka_partition", "kafka_offset"]))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of the landed topic per broker partition: offset range, gaps, re-landings."""
    return quality.offset_gaps(messages(spark, folder))


def ingestion_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate broker-minus-event-time lag percentiles per exchange, to size the watermark."""
    return quality.lag_quantiles(decoded(spark, folder))


def ticker_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker spellings that differ only in case or surrounding white space."""
    return quality.ticker_variants(decoded(spark, folder))


def tick_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-seconds ingested again with another price, volume or exchange."""
    return quality.corrections(bronze_table(spark, folder))


def bronze_replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ingested again with identical values, per hour of re-ingestion."""
    return quality.replays(bronze_table(spark, folder))


def pipeline_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event date: ticks decoded from the topic, Bronze rows, Silver keys, stored
    candles and the ticks they count, to see at a glance where a day loses or gains rows.

    Each source is aggregated to one row per date first; only those small
    aggregates are joined.  Rows without an event time are counted under a
    NULL date.
    """
    ticks = decoded(spark, folder).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("decoded_ticks"))
    bronze = bronze_table(spark, folder).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        # A struct is never NULL, so keys with NULL parts count as keys, as Silver groups them.
        F.count_distinct(F.struct("id", "raw_timestamp")).alias("_keys"))
    candles = dedup.keep_largest_count(stored_candles(spark, folder)).groupBy(
        F.to_date("window_start").alias("event_date")).agg(
        F.count(F.lit(1)).alias("stored_candles"), F.sum("tick_count").alias("candle_ticks"))
    out = ticks.join(bronze, ticks["event_date"].eqNullSafe(bronze["event_date"]), "full_outer").select(
        F.coalesce(ticks["event_date"], bronze["event_date"]).alias("event_date"), "decoded_ticks",
        "bronze_rows", "_keys")
    out = out.join(candles, out["event_date"].eqNullSafe(candles["event_date"]), "full_outer").select(
        F.coalesce(out["event_date"], candles["event_date"]).alias("event_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(n) for c, n in (
            ("decoded_ticks", "decoded_ticks"), ("bronze_rows", "bronze_rows"), ("_keys", "silver_keys"),
            ("stored_candles", "stored_candles"), ("candle_ticks", "candle_ticks"))])
    return out


# ---------------------------------------------------------------- candles and indicators

def _clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.keep_largest_count(stored_candles(spark, folder))


def candles_5m_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute candles rolled up from the de-duplicated stored minute candles."""
    return candle_ops.rollup(_clean_candles(spark, folder), "5 minutes")


def candles_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles rolled up from the de-duplicated stored minute candles."""
    return candle_ops.rollup(_clean_candles(spark, folder), "1 hour")


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars per ticker from the de-duplicated stored minute candles."""
    return candle_ops.daily_bars(_clean_candles(spark, folder))


def candles_multi_width(spark: SparkSession, folder: str) -> DataFrame:
    """Candles of 1, 5, 15 and 60 minutes from the landed ticks in one aggregate."""
    return candle_ops.multi_width_candles(decoded(spark, folder))


def sliding_candles_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute candles starting every minute, from the landed ticks."""
    return candle_ops.sliding_candles(decoded(spark, folder), 5, 1)


def candles_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """A complete minute series per ticker and day, gaps filled from the last close."""
    return candle_ops.gap_filled(_clean_candles(spark, folder))


def vwap_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price per ticker and minute from the landed ticks."""
    return indicators.vwap_minute(decoded(spark, folder))


def vwap_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume-weighted average price per ticker from de-duplicated Bronze rows."""
    silver = layers.silver_rows(bronze_table(spark, folder), F.current_timestamp())
    return indicators.vwap_daily(silver)


def gold_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each ticker's latest stored candle trails the newest candle."""
    return indicators.freshness(stored_candles(spark, folder))


def candle_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of minutes with a candle per ticker and day, to spot feed outages."""
    return indicators.completeness(_clean_candles(spark, folder))


def minute_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Log return of each minute close against the previous candle of the day."""
    return indicators.minute_returns(_clean_candles(spark, folder))


def rolling_volatility_30m(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 30-minute sample volatility of minute log returns."""
    return indicators.rolling_volatility(indicators.minute_returns(_clean_candles(spark, folder)), 30)


def moving_average_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and day: holding above the 20-candle average against holding all day."""
    return market.average_backtest(stored_candles(spark, folder))


def market_index_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted index of all tickers per minute."""
    return market.market_index(stored_candles(spark, folder))


def moving_average_20(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close over each candle and up to 19 before it that day."""
    return indicators.moving_average(_clean_candles(spark, folder), 20)


def ema_close(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential moving average of the close per ticker and day (alpha 2/21)."""
    return indicators.ema_close(_clean_candles(spark, folder), 20)


def top_movers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest absolute daily percentage moves per trading day."""
    return indicators.top_movers(_clean_candles(spark, folder), 10)


def most_active_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tickers with the most volume per trading day."""
    return indicators.most_active(_clean_candles(spark, folder), 10)


def volume_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes whose volume exceeds mean + 3 std of the previous 30 candles."""
    return indicators.volume_spikes(_clean_candles(spark, folder))


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average share of daily volume per minute of the day, per ticker."""
    return indicators.intraday_volume_profile(_clean_candles(spark, folder))


def price_outlier_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticks more than 5% away from the median of their ticker and minute."""
    return temporal.price_outliers(bronze_table(spark, folder))


def cross_exchange_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Price dispersion of a ticker across exchanges within one second."""
    return temporal.cross_exchange_spread(bronze_table(spark, folder))


def exchange_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ticks, volume and distinct tickers per exchange."""
    return temporal.exchange_activity(decoded(spark, folder))


def price_as_of_join(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored candle, the last deduplicated tick of its ticker before the candle's end."""
    left = _clean_candles(spark, folder).where(F.col("ticker").isNotNull()).select("ticker", "window_start",
                                                                                   "window_end")
    silver = layers.silver_rows(bronze_table(spark, folder), F.current_timestamp())
    right = silver.where(F.col("ticker").isNotNull() & F.col("event_time").isNotNull())
    out = temporal.asof_join(left, right, "ticker", F.col("window_end").cast("timestamp"),
                             "event_time", "price")
    return out.select("ticker", "window_start", "asof_time", F.col("asof_value").alias("asof_price"))


def approx_distinct_tickers_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tickers per minute: sketched, exact where the count is small."""
    return temporal.distinct_tickers_per_minute(decoded(spark, folder))


def heavy_hitter_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers carrying at least 1% of all decoded ticks."""
    return temporal.heavy_hitters(decoded(spark, folder))


def price_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per ticker and day from de-duplicated Bronze rows."""
    silver = layers.silver_rows(bronze_table(spark, folder), F.current_timestamp())
    return temporal.price_quantiles(silver)


def session_activity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of each ticker's ticks separated by at least a minute of silence."""
    return temporal.bursts(bronze_table(spark, folder), 60)


def open_close_order_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Candles whose open or close changes when ordered by event time instead of arrival.

    Both orders are computed in the same aggregate, so no join is needed.
    """
    from ticklake.functions import candle
    ticks = decoded(spark, folder).where(F.col("event_time").isNotNull())
    arrival, by_event = candle_ops.arrival_order("kafka_ts", "record_id"), candle_ops.event_order()
    agg = ticks.groupBy(F.col("id").alias("ticker"),
                        F.date_trunc("minute", "event_time").cast("timestamp_ntz").alias("window_start")).agg(
        candle.first_by(F.col("price"), arrival).alias("arrival_open"),
        candle.first_by(F.col("price"), by_event).alias("event_open"),
        candle.last_by(F.col("price"), arrival).alias("arrival_close"),
        candle.last_by(F.col("price"), by_event).alias("event_close"))
    same = (F.col("arrival_open").eqNullSafe(F.col("event_open"))
            & F.col("arrival_close").eqNullSafe(F.col("event_close")))
    return agg.where(~same)


def ticker_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker universe: first and last tick, trading days and ticks per ticker."""
    return temporal.first_last_seen(decoded(spark, folder))


def ticker_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers clustered (k-means) by return, volatility and activity profile."""
    checkpoint_root(spark)
    return models.kmeans_clusters(_clean_candles(spark, folder))


def next_minute_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of next-minute direction, trained on earlier days, scored on held-out days."""
    checkpoint_root(spark)
    return models.direction_model(_clean_candles(spark, folder))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute volume forecast for the next session: mean of the last five sessions."""
    return models.volume_forecast(_clean_candles(spark, folder))


# Per ticker and minute: raw rows, distinct seconds and stored candle counts (DuckDB).
RECONCILE_LAYERS_SQL = """
WITH b AS (SELECT id AS ticker, date_trunc('minute', timezone('UTC', event_time)) AS window_start,
                  count(*) AS bronze_ticks, count(DISTINCT raw_timestamp) AS silver_ticks
           FROM stock_ticks WHERE event_time IS NOT NULL GROUP BY ALL),
g AS (SELECT ticker, window_start, count(*) AS gold_rows, max(tick_count) AS gold_ticks
      FROM stock_ohlcv_1m GROUP BY ALL)
SELECT coalesce(b.ticker, g.ticker) AS ticker, coalesce(b.window_start, g.window_start) AS window_start,
       coalesce(bronze_ticks, 0) AS bronze_ticks, coalesce(silver_ticks, 0) AS silver_ticks,
       coalesce(gold_rows, 0) AS gold_rows, coalesce(gold_ticks, 0) AS gold_ticks,
       coalesce(bronze_ticks, 0) - coalesce(silver_ticks, 0) AS duplicates,
       coalesce(bronze_ticks, 0) - coalesce(gold_ticks, 0) AS missing_in_gold
FROM b FULL OUTER JOIN g ON b.ticker IS NOT DISTINCT FROM g.ticker AND b.window_start = g.window_start
"""
