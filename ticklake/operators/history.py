"""Silver with its history: every version of a tick and when it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions import decode
from ticklake.operators import dedup
from ticklake.sources import tables
from ticklake.streaming import common

KEYS = ["ticker", "raw_timestamp"]
VALUES = ["price", "volume", "exchange", "event_time"]
COLUMNS = ["ticker", "raw_timestamp", "price", "volume", "event_time", "exchange", "valid_from", "valid_to"]
# Partitioned by the UTC date of the key's second, so that all versions of a tick lie together.
SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("raw_timestamp", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("exchange", T.StringType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("key_date", T.DateType())])


def versions(rows: DataFrame) -> DataFrame:
    """The versions of each tick in ``rows``, whose ``valid_from`` tells when a row was ingested.

    A version begins where the values differ from those before; NULL equals
    NULL and NaN equals NaN.  Of rows ingested at once, the one with the
    greatest values counts.
    """
    rows = dedup.keep_latest(rows, [*KEYS, "valid_from"], [F.col(v).desc() for v in VALUES])
    in_time = Window.partitionBy(*KEYS).orderBy("valid_from")
    values = F.struct(*VALUES)
    first = F.row_number().over(in_time) == 1
    begins = rows.withColumn("_begins", first | ~values.eqNullSafe(F.lag(values).over(in_time))).where("_begins")
    return begins.drop("_begins").withColumn("valid_to", F.lead("valid_from").over(in_time))


def update_history(spark: SparkSession, bronze: DataFrame, table: str) -> None:
    """Bring the history up to date with Bronze rows ingested since; only the dates of their ticks are rewritten.

    Taking in rows again changes nothing.  Rows must not be older than those
    taken before, since the history does not keep repeated equal values.
    """
    tables.create_table(spark, table, SCHEMA, partition_by=["key_date"], properties={"layer": "silver"})
    date = F.to_date(decode.epoch_to_instant(F.col("raw_timestamp")))
    fresh = bronze.select(F.col("id").alias("ticker"), "raw_timestamp", *VALUES, F.col("ingested_at").alias("valid_from"),
                          date.alias("key_date"))
    stored = common.touched_partitions(spark.table(table), fresh, "key_date").select(*fresh.columns)
    common.insert_overwrite_partitions(versions(stored.unionByName(fresh)).select(*SCHEMA.names), table)


def state_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The ticks as Silver had them at ``instant``."""
    at = F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
