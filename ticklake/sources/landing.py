"""The landed tick topic: reading it, collapsing landing copies, decoding it.

A landed record carries ``record_id`` (partition * 2**40 + offset), broker
partition and offset, the broker append time ``kafka_ts``, the key and the
JSON ``value``.  A record may have been landed more than once; those rows are
identical copies and count once.  Arrival order is ``(kafka_ts, record_id)``.

Decoding is a narrow projection, so it runs before any shuffle: the wide JSON
``value`` (some messages carry several KB of extra fields) never crosses the
network, only the typed fields do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.functions import decode
from ticklake.session import pin_utc

TICK_MESSAGES = "tick_messages"
# A record id is its broker partition followed by its offset in so many bits.
OFFSET_BITS = 40
# Whole records unpack to several times a split's stored size; each split is dealt into so many parts.
PARTS_PER_SPLIT = 8

# A landed record that yields no tick, with the reason.
QUARANTINE = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])

# Columns of a decoded record, in order.
DECODED_COLUMNS = ["record_id", "kafka_ts", "id", "price", "volume", "timestamp",
                   "exchange", "event_time"]


def table_path(folder: str, name: str) -> str:
    """Path of one table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic as a batch DataFrame, with its declared schema."""
    pin_utc(spark)
    return spark.read.schema(schemas.MESSAGES).parquet(table_path(folder, TICK_MESSAGES))


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table under ``folder`` as a file stream.

    ``<name>*.parquet`` may be single files or folders of part files.  New ones
    are picked up in the order they were written; each file is read once per
    checkpoint.
    """
    pin_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The pattern is part of the path: a filter on file names would pass over the part files of a folder.
    return reader.parquet(table_path(folder, f"{name}*"))


def read_message_stream(spark: SparkSession, folder: str, name: str = TICK_MESSAGES,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic as a file stream over ``folder``; see :func:`read_table_stream`."""
    return read_table_stream(spark, folder, name, schemas.MESSAGES, max_files_per_trigger)


def read_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic as a stream over sub-folders ``landing=<number>``, one for each delivery.

    The records carry that number.  Where it is known, it decides what arrived
    first: a broker partition that lands after an outage comes after all that
    landed before, although its broker times are older.
    """
    pin_utc(spark)
    schema = T.StructType([*schemas.MESSAGES.fields, T.StructField("landing", T.LongType())])
    return spark.readStream.schema(schema).parquet(folder)


def kafka_options(topic: str, servers: str, protocol: str = "PLAINTEXT",
                  mechanism: str | None = None, jaas_config: str | None = None,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading one topic.

    Each consumer replays the topic from the earliest offset by default and
    keeps its own progress in its own checkpoint, so Bronze and Gold consume
    independently.  For SASL/SCRAM pass ``mechanism="SCRAM-SHA-512"`` and a JAAS
    line naming ``org.apache.kafka.common.security.scram.ScramLoginModule``.
    """
    options = {
        "subscribe": topic,
        "kafka.bootstrap.servers": servers,
        "kafka.security.protocol": protocol,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if mechanism:
        options["kafka.sasl.mechanism"] = mechanism
    if jaas_config:
        options["kafka.sasl.jaas.config"] = jaas_config
    return options


def kafka_records(raw: DataFrame) -> DataFrame:
    """Project the Kafka source's rows onto the landed-record schema."""
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << OFFSET_BITS) + F.col("offset")).alias("record_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """The topic read live from a broker; needs the Kafka connector on the classpath."""
    return kafka_records(spark.readStream.format("kafka").options(**kafka_options(**options)).load())


def unique_records(messages: DataFrame) -> DataFrame:
    """One row per ``record_id``; rows sharing one are copies of a single record.

    Copies are identical rows, so a whole-row ``distinct`` collapses them: a hash
    aggregate on the row, where ``dropDuplicates`` on the id would keep every
    other column in sort-based ``first`` buffers.  The rows are wide and few are
    copies, so they are first dealt by id into parts whose number follows the
    input: a task then holds a small part, however large the topic is.
    """
    parts = PARTS_PER_SPLIT * max(messages.rdd.getNumPartitions(), 1)
    return messages.repartition(parts, "record_id").distinct()


def spread_thin_input(df: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer splits than there are cores.

    JSON parsing is CPU-bound.  A large input arrives in many splits and is
    returned unchanged (no shuffle); a small file stored as one row group would
    otherwise be parsed by a single task while the other cores idle.  The
    spread is capped at eight tasks per split, so a small micro-batch on a
    large cluster does not turn into thousands of tiny tasks.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits * 2 <= cores:
        return df.repartition(min(cores, 8 * max(splits, 1)))
    return df


def decode_records(messages: DataFrame, extra: list[str] | None = None, newer: bool = False) -> DataFrame:
    """Decoded ticks of the records whose value is a JSON object, one per input row.

    Copies are not collapsed here; see :func:`decode_ticks`.  ``extra`` names
    further landed columns to carry along, and ``newer`` adds the fields of
    newer producers at the end.
    """
    messages = spread_thin_input(messages)
    parsed = decode.parse_message(F.col("value"), list(decode.NEWER_FIELDS) if newer else ())
    extra_cols = [F.col(c) for c in (extra or [])]
    rows = messages.select(F.col("record_id"), F.col("kafka_ts"), *extra_cols, F.col("value"),
                           parsed.alias("_p"))
    rows = rows.where(decode.is_object(F.col("_p"), F.col("value")))
    fields = decode.typed_fields(F.col("_p")) + (decode.newer_fields(F.col("_p")) if newer else [])
    out = rows.select("record_id", "kafka_ts", *extra_cols, *fields)
    out = out.withColumn("event_time", decode.epoch_to_instant(F.col("timestamp")))
    ordered = DECODED_COLUMNS[:2] + (extra or []) + DECODED_COLUMNS[2:]
    return out.select(*ordered, *(decode.NEWER_FIELDS if newer else ()))


def decode_ticks(messages: DataFrame, extra: list[str] | None = None,
                 collapse_copies: bool = True, newer: bool = False) -> DataFrame:
    """One typed tick per landed record whose message is a JSON object.

    Decoding happens before the copies are collapsed, so only the narrow typed
    rows are shuffled by ``record_id``.  Pass ``collapse_copies=False`` for a
    source that delivers each record once (a broker read directly).
    """
    decoded = decode_records(messages, extra, newer)
    return decoded.distinct() if collapse_copies else decoded


def quarantine(messages: DataFrame) -> DataFrame:
    """Every landed record whose message yields no tick, with the reason."""
    messages = spread_thin_input(messages)
    parsed = decode.parse_message(F.col("value"))
    rows = messages.select("record_id", "kafka_partition", "kafka_offset", "kafka_ts",
                           "value", parsed.alias("_p"))
    rows = rows.where(~F.coalesce(decode.is_object(F.col("_p"), F.col("value")), F.lit(False)))
    out = rows.select("record_id", "kafka_partition", "kafka_offset", "kafka_ts", "value",
                      decode.reject_reason(F.col("value"), F.col("_p")).alias("reason"))
    return out.distinct()


# One row per landed record id (DuckDB).
TOPIC_LANDING_DEDUP_SQL = """
SELECT DISTINCT ON (record_id) record_id, topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value
FROM tick_messages
"""
