"""Rules that a raw tick must keep to count as clean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import decode
from ticklake.operators import dedup


def clean_ticker(ticker: Column) -> Column:
    """One spelling of a ticker: upper case, without white space of any kind around it."""
    return F.upper(F.regexp_replace(ticker, r"(?U)^\s+|\s+$", ""))


def checked_ticks(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their clean ``ticker``, the ``instant`` of their time, and ``reason``, NULL for valid rows.

    A row with several faults has the first of them as its reason.
    """
    rows = bronze.withColumn("ticker", clean_ticker(F.col("id"))).withColumn(
        "instant", decode.epoch_to_instant(F.col("raw_timestamp")))
    price, volume = F.col("price"), F.col("volume")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    reason = (F.when(F.coalesce(F.col("ticker"), F.lit("")) == "", "no ticker").when(F.col("instant").isNull(), "no valid time")
              .when(~finite, "no price").when(price <= 0, "price not above zero")
              .when(volume.isNull(), "no volume").when(volume < 0, "negative volume"))
    return rows.withColumn("reason", reason)


def valid_latest(checked: DataFrame) -> DataFrame:
    """Per clean ticker and second, the valid row ingested last; of several, the one with the greatest values."""
    order = [F.col(c).desc() for c in ("ingested_at", "price", "volume", "exchange")]
    kept = dedup.keep_latest(checked.where(F.col("reason").isNull()), ["ticker", "raw_timestamp"], order)
    return kept.select("ticker", "raw_timestamp", "price", "volume", F.col("instant").alias("event_time"), "exchange",
                       "ingested_at")


def rejected(checked: DataFrame) -> DataFrame:
    """The invalid rows as stored, with the reason."""
    return checked.where(F.col("reason").isNotNull()).drop("ticker", "instant")
