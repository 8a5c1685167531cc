"""The medallion jobs in batch: Bronze ingest, Silver dedup, Gold candles.

Each job takes its source as a DataFrame (or a folder of landed records) and
its target as a table name, writes the table, and returns the rows it wrote.
Shuffles per job: Bronze one (collapsing landing copies by record id, on the
narrow decoded rows), Silver one (keep-latest per ticker and second), Gold two
(copies, then the candle aggregate with map-side partials).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.functions import decode
from ticklake.operators import candles, dedup, repair
from ticklake.session import materialize, remove_own, scratch_dir, stage
from ticklake.sources import landing, tables
from ticklake.streaming import common


# ---------------------------------------------------------------- Bronze

def bronze_rows(decoded: DataFrame, clock: Column, lineage: Sequence[str] = ()) -> DataFrame:
    """Decoded ticks as Bronze rows, in the table's column order, stamped with ``clock``; ``lineage`` follows."""
    return decoded.select(
        "id", "price", "volume", F.col("timestamp").alias("raw_timestamp"), "exchange",
        "event_time", clock.alias("ingested_at"), *lineage)


def run_bronze(spark: SparkSession, messages: DataFrame, target: str = schemas.BRONZE_TABLE,
               root: str | None = None) -> DataFrame:
    """Decode every landed record and append it to Bronze; returns this run's rows.

    Retries and late ticks are kept; undecodable messages are skipped (see
    :func:`ticklake.sources.landing.quarantine`).  Every row of one run carries
    the same millisecond stamp, taken at the start of the run, so the run's
    rows are exactly the table rows with that stamp.
    """
    tables.create_table(spark, target, schemas.BRONZE, root,
                        properties={"layer": "bronze"})
    clock = tables.clock_literal(spark)
    tables.append(bronze_rows(landing.decode_ticks(messages), clock), target)
    return spark.table(target).where(F.col("ingested_at") == clock)


def run_bronze_with_newer_fields(spark: SparkSession, messages: DataFrame, target: str = schemas.BRONZE_TABLE) -> None:
    """Bronze ingest that also takes the fields of newer producers, into the table as it stands.

    The first such run adds their columns; rows stored before have NULL there.
    """
    tables.create_table(spark, target, schemas.BRONZE, properties={"layer": "bronze"})
    tables.add_columns(spark, target, decode.NEWER_FIELDS)
    ticks = landing.decode_ticks(messages, newer=True)
    tables.append(bronze_rows(ticks, tables.clock_literal(spark), list(decode.NEWER_FIELDS)), target)


# ---------------------------------------------------------------- Silver

def latest_per_second(bronze: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """Keep the most recently ingested row per (id, raw_timestamp); NULL keys group together."""
    order_by = order_by or [F.col("ingested_at").desc()]
    return dedup.keep_latest(bronze, ["id", "raw_timestamp"], order_by)


def silver_rows(bronze: DataFrame, clock: Column, order_by: list[Column] | None = None) -> DataFrame:
    """Silver rows from Bronze: latest per ticker and second, renamed and stamped."""
    kept = latest_per_second(bronze, order_by)
    return kept.select(F.col("id").alias("ticker"), "price", "volume", "event_time", "exchange",
                       clock.alias("processed_at"))


def run_silver(spark: SparkSession, bronze: DataFrame, target: str = schemas.SILVER_TABLE,
               mode: str = "overwrite", root: str | None = None) -> DataFrame:
    """Write Silver from Bronze.  ``mode="overwrite"`` replaces the previous run's
    rows; ``mode="append"`` adds them again, as a plain positional insert does.
    Returns the rows this run wrote."""
    tables.create_table(spark, target, schemas.SILVER, root, properties={"layer": "silver"})
    clock = tables.clock_literal(spark)
    rows = silver_rows(bronze, clock)
    if mode == "overwrite":
        tables.overwrite(rows, target)
    elif mode == "append":
        tables.append(rows, target)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return spark.table(target).where(F.col("processed_at") == clock)


# ---------------------------------------------------------------- Gold

def gold_candles(decoded: DataFrame, width: str = "1 minute") -> DataFrame:
    """One-minute candles straight from decoded records, copies collapsed, retries counted."""
    return candles.tumbling_candles(decoded, width=width)


def run_gold(spark: SparkSession, messages: DataFrame, target: str = schemas.GOLD_TABLE,
             root: str | None = None) -> DataFrame:
    """Compute candles from the landed records, add those that Gold lacks, and return all of them."""
    create_dated_gold(spark, target, root)
    result = materialize(gold_candles(landing.decode_ticks(messages)), "gold-run")
    add_candles(spark, target, result)
    return result


def create_dated_gold(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The Gold table that batch jobs and streams share, partitioned by the UTC date of ``window_start``."""
    schema = T.StructType([*schemas.GOLD.fields, T.StructField("window_date", T.DateType())])
    return tables.create_table(spark, name, schema, root, partition_by=["window_date"], properties={"layer": "gold"})


def with_window_date(candles: DataFrame) -> DataFrame:
    """Gold rows plus ``window_date``, the partition column of the Gold table."""
    return candles.select(*schemas.GOLD_COLUMNS, F.to_date("window_start").alias("window_date"))


def add_candles(spark: SparkSession, table: str, candles: DataFrame) -> None:
    """Append the candles whose ticker and minute Gold does not hold yet.

    Writers may come in any order and repeat their work, also after a crash in
    the middle of a write: what is stored stays, and only what is missing is
    added.  ``candles`` should be staged, as they are read more than once; only
    the keys of the dates they cover are read from the table.  One writer
    should add to a table at a time.
    """
    fresh = with_window_date(candles)
    keys = common.touched_partitions(spark.table(table), fresh, "window_date").select("ticker", "window_start")
    held = fresh["ticker"].eqNullSafe(keys["ticker"]) & (fresh["window_start"] == keys["window_start"])
    tables.append(fresh.join(keys, held, "left_anti").hint("rebalance", "window_date"), table)


# ---------------------------------------------------------------- chained

# Silver of the chained run: the clean columns, the key's second, when the kept record arrived, and the
# UTC date of the key's second.  All rows of a key and of a minute share that date.
CHAINED_SILVER = T.StructType([
    *schemas.SILVER.fields, T.StructField("raw_timestamp", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("record_id", T.LongType()), T.StructField("key_date", T.DateType())])


def create_chained_silver(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The Silver table of the chained jobs, partitioned by date; fails if ``name`` has another layout."""
    tables.create_table(spark, name, CHAINED_SILVER, root, partition_by=["key_date"], properties={"layer": "silver"})
    if spark.table(name).columns != CHAINED_SILVER.names:
        raise ValueError(f"{name} was not made by a chained job; give that job a Silver table of its own")
    return name


def chained_rows(ticks: DataFrame, clock: Column, second: str = "timestamp", arrived_at: str = "kafka_ts",
                 record_id: Column | None = None) -> DataFrame:
    """Ticks in the layout of the chained Silver table."""
    record_id = F.col("record_id") if record_id is None else record_id
    return ticks.select(F.col("id").alias("ticker"), "price", "volume", "event_time", "exchange", clock.alias("processed_at"),
                        F.col(second).alias("raw_timestamp"), F.col(arrived_at).alias("arrived_at"),
                        record_id.cast("bigint").alias("record_id"),
                        F.to_date(decode.epoch_to_instant(F.col(second))).alias("key_date"))


def merge_latest(spark: SparkSession, ticks: DataFrame, silver: str) -> DataFrame:
    """Merge staged ``ticks`` into Silver and return all its rows of the dates that this touched.

    Per ticker and second, NULL matching NULL, the latest arrival stays, whether
    it is stored or new.  ``is_new`` marks keys that ``ticks`` holds and
    ``was_stored`` those that Silver held before.  Other dates are not read.
    """
    keys = ["ticker", "raw_timestamp"]
    latest = [F.col("arrived_at").desc(), F.col("record_id").desc()]
    stored = common.touched_partitions(spark.table(silver), ticks, "key_date")
    both = dedup.keep_latest(ticks, keys, latest).withColumn("_new", F.lit(True)).unionByName(
        stored.withColumn("_new", F.lit(False)))
    of_key = Window.partitionBy(*keys)
    merged = (both.withColumn("_rank", F.row_number().over(of_key.orderBy(*latest, F.col("_new").desc())))
              .withColumn("is_new", F.bool_or("_new").over(of_key))
              .withColumn("was_stored", ~F.bool_and("_new").over(of_key)).where("_rank = 1").drop("_rank", "_new"))
    rows, _ = stage(merged, "silver-merged", common.overwriting_session(spark))
    common.write_partitions(rows.select(*CHAINED_SILVER.names), silver)
    spark.catalog.refreshTable(silver)
    return rows


def changed_candles(silver_rows: DataFrame) -> DataFrame:
    """Candles of the minutes that :func:`merge_latest` changed, with ``was_stored`` if they had ticks before."""
    order = candles.arrival_order("arrived_at", "record_id")
    rows = candles.tumbling_candles(silver_rows, ticker="ticker", order=order, any_of=["is_new", "was_stored"])
    return rows.where("is_new").drop("is_new")


def advance_chain(spark: SparkSession, messages: DataFrame, bronze: str, silver: str, gold: str,
                  root: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bring the three layers up to date with newly landed records.

    See :func:`advance_chain_with_ticks`.
    """
    decoded = materialize(landing.decode_ticks(messages), "chain-decoded")
    return advance_chain_with_ticks(spark, decoded, bronze, silver, gold, root)


def advance_chain_with_ticks(spark: SparkSession, decoded: DataFrame, bronze: str, silver: str, gold: str,
                             root: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bring the three layers up to date with staged ticks, one per record.

    Bronze gains all decoded records.  Silver merges them by ticker and second,
    on the dates they touch.  Gold replaces the candles of minutes in which a
    Silver row is new or has another record.  Returns what each layer took: the
    decoded records, the Silver rows of the touched dates and the candles.
    """
    tables.create_table(spark, bronze, schemas.BRONZE, root, properties={"layer": "bronze"})
    create_chained_silver(spark, silver, root)
    create_dated_gold(spark, gold, root)
    clock = tables.clock_literal(spark)
    tables.append(bronze_rows(decoded, clock), bronze)
    rows = merge_latest(spark, chained_rows(decoded, clock), silver)
    fresh = materialize(changed_candles(rows), "chain-candles", spark)
    replace_minutes(spark, gold, fresh)
    return decoded, rows, fresh


def run_medallion(spark: SparkSession, messages: DataFrame, bronze: str = schemas.BRONZE_TABLE,
                  silver: str = schemas.SILVER_TABLE, gold: str = schemas.GOLD_TABLE,
                  root: str | None = None) -> DataFrame:
    """Messages -> Bronze -> Silver -> Gold in order; candles count each (id, second) once.

    Run it again with the records landed since: earlier history stays, and the
    tables end up as if all records had come in one run.  Returns the candles
    that this run added or changed.
    """
    return advance_chain(spark, messages, bronze, silver, gold, root)[2].select(*schemas.GOLD_COLUMNS)


RUN_COUNTS = ("run_date date, bronze_added bigint, silver_inserted bigint, silver_updated bigint, "
              "gold_inserted bigint, gold_updated bigint")


def run_medallion_for_date(spark: SparkSession, messages: DataFrame, day: dt.date, bronze: str, silver: str,
                           gold: str) -> tuple:
    """Take in the records that the broker received on one UTC date, and count what each layer gained."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    landed = messages.where((F.col("kafka_ts") >= F.lit(start)) & (F.col("kafka_ts") < F.lit(end)))
    return _gains(day, *advance_chain(spark, landed, bronze, silver, gold))


def run_medallion_by_date(spark: SparkSession, messages: DataFrame, bronze: str, silver: str, gold: str) -> list[tuple]:
    """:func:`run_medallion_for_date` for every date of ``messages``, oldest first.

    The records are decoded once, into one partition per date, so a day's run
    reads that day's ticks only and not the whole topic again.
    """
    landed_on = F.to_date("kafka_ts").alias("landed_on")
    days = sorted(r[0] for r in messages.select(landed_on).distinct().collect())
    path = scratch_dir(spark, "ticks-by-date")
    ticks = landing.decode_ticks(messages).select("*", landed_on)
    ticks.hint("rebalance", "landed_on").write.partitionBy("landed_on").parquet(path)
    ticks = spark.read.schema(ticks.schema).parquet(path)
    counts = [_gains(day, *advance_chain_with_ticks(
        spark, ticks.where(F.col("landed_on") == F.lit(day)).drop("landed_on"), bronze, silver, gold)) for day in days]
    remove_own(spark, path)
    return counts


def _gains(day: dt.date, decoded: DataFrame, rows: DataFrame, fresh: DataFrame) -> tuple:
    gains = [F.count_if(F.col("was_stored") == known) for known in (False, True)]
    return (day, decoded.count(), *rows.where("is_new").agg(*gains).first(), *fresh.agg(*gains).first())


# ---------------------------------------------------------------- rebuilds

def candles_from_bronze(bronze: DataFrame) -> DataFrame:
    """Candles from Bronze rows with an event time; ingestion order stands for arrival."""
    return candles.tumbling_candles(bronze, order=F.col("ingested_at"))


def replace_minutes(spark: SparkSession, table: str, fresh: DataFrame) -> None:
    """Replace the stored candles of every (ticker, minute) in ``fresh``; keep all others.

    Only the dates ``fresh`` covers are read and rewritten (dynamic partition
    overwrite); inside them, stored rows of other minutes stay as they are,
    duplicates included.
    """
    fresh = with_window_date(fresh)
    stored = common.touched_partitions(spark.table(table), fresh, "window_date")
    keys = fresh.select("ticker", "window_start")
    on = stored["ticker"].eqNullSafe(keys["ticker"]) & (stored["window_start"] == keys["window_start"])
    kept = stored.join(keys, on, "left_anti")
    merged = kept.unionByName(fresh)
    common.insert_overwrite_partitions(merged.select(*spark.table(table).columns), table)


# ---------------------------------------------------------------- repairs

def create_dated_bronze(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A Bronze table partitioned by the UTC date of ingestion, which no repair of a row changes."""
    schema = T.StructType([*schemas.BRONZE.fields, T.StructField("ingest_date", T.DateType())])
    return tables.create_table(spark, name, schema, root, partition_by=["ingest_date"], properties={"layer": "bronze"})


def repair_event_times(spark: SparkSession, bronze: str, gold: str) -> DataFrame:
    """Recover event times sent in milliseconds or microseconds, and the candles that lacked those ticks.

    ``bronze`` is a table of :func:`create_dated_bronze`; only the dates that
    hold such a tick are rewritten.  Gold is brought up to date first, so a
    run that breaks off in between finds the same ticks again.  Returns the
    affected candles with ``recovered``, the ticks each one gained.
    """
    repaired = repair.with_repaired_times(spark.table(bronze))
    fresh = materialize(repair.recovered_candles(repaired), "repaired-candles")
    create_dated_gold(spark, gold)
    replace_minutes(spark, gold, fresh)
    dates = repaired.where("repaired").select("ingest_date")
    touched = common.touched_partitions(repaired, dates, "ingest_date")
    common.insert_overwrite_partitions(touched.drop("repaired"), bronze)
    return fresh
