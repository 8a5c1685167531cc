"""Fixed schemas of the landed topic and the three layer tables.

Column order is part of each table's definition: inserts are positional.
"""

from pyspark.sql import types as T

# A landed broker record.  record_id = partition * 2**40 + offset.
MESSAGES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The five declared fields of a tick message, as typed after decoding.
TICK_FIELDS = ["id", "price", "volume", "timestamp", "exchange"]

TICK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("exchange", T.StringType()),
])

BRONZE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("raw_timestamp", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SILVER = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

GOLD = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("tick_count", T.LongType()),
])

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
SILVER_COLUMNS = [f.name for f in SILVER.fields]
GOLD_COLUMNS = [f.name for f in GOLD.fields]

# Layer table names: namespace.table, as the streaming and batch jobs write them.
BRONZE_TABLE = "bronze.stock_ticks"
SILVER_TABLE = "silver.stock_ticks_clean"
GOLD_TABLE = "gold.stock_ohlcv_1m"


def ddl(schema: T.StructType) -> str:
    """Spark DDL column list for a schema, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
