"""What became of each landed record on its way to a candle.

Silver keeps the latest record per ticker and second, and Gold counts what
Silver keeps.  The record kept per key is found by an aggregate that is
combined before the shuffle, and joined back: a key with very many records,
such as messages without any field, is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import decode
from ticklake.operators.candles import arrival_order
from ticklake.session import materialize
from ticklake.sources import landing


def _record_keys(messages: DataFrame) -> DataFrame:
    """Per record: whether it decodes to a tick, and that tick's ticker and second."""
    messages = landing.spread_thin_input(messages)
    rows = messages.select("record_id", "kafka_ts", "value", decode.parse_message(F.col("value")).alias("_p"))
    is_tick = F.coalesce(decode.is_object(F.col("_p"), F.col("value")), F.lit(False))
    rows = rows.select("record_id", "kafka_ts", is_tick.alias("is_tick"),
                       *[F.when(is_tick, c).alias(name) for name, c in (
                           ("id", F.col("_p.id")), ("timestamp", decode.to_integer(F.col("_p.timestamp"))))])
    return rows.distinct()


def message_lineage(messages: DataFrame) -> DataFrame:
    """One row per record: its fate, the record kept in its place, and the candle that one counts in.

    ``quarantined``: no tick could be decoded.  ``replaced``: a record that
    arrived later has the same ticker and second.  ``no_time``: kept in Silver,
    but without an event time, so in no candle.  ``counted``: in a candle.
    """
    records = materialize(_record_keys(messages), "lineage-records")
    ticks = records.where("is_tick")
    kept = ticks.groupBy(F.col("id").alias("_id"), F.col("timestamp").alias("_second")).agg(
        F.max_by("record_id", arrival_order("kafka_ts", "record_id")).alias("kept_record_id"))
    traced = ticks.join(kept, ticks["id"].eqNullSafe(kept["_id"]) & ticks["timestamp"].eqNullSafe(kept["_second"]))
    event_time = decode.epoch_to_instant(F.col("timestamp"))
    fate = (F.when(F.col("record_id") != F.col("kept_record_id"), "replaced")
            .when(event_time.isNull(), "no_time").otherwise("counted"))
    traced = traced.select("record_id", fate.alias("fate"), "kept_record_id",
                           F.when(event_time.isNotNull(), F.col("id")).alias("ticker"),
                           F.date_trunc("minute", event_time).cast("timestamp_ntz").alias("window_start"))
    rejected = records.where("NOT is_tick").select("record_id", F.lit("quarantined").alias("fate"))
    return traced.unionByName(rejected, allowMissingColumns=True)
