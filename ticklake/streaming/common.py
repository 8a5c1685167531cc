"""Pieces shared by the streaming jobs: triggers, record de-duplication,
batch-keyed idempotent writes and keyed merges into partitioned tables.

Exactly-once with ``foreachBatch``: Spark re-runs a micro-batch whose commit
did not complete, with the same input.  Every write made from a batch here is
a dynamic overwrite of partitions it owns (keyed by batch id or by the dates it
touches), computed only from that input and the state left by earlier batches,
so a replay rewrites the same files instead of appending them again.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklake.operators import dedup
from ticklake.session import path_exists, remove_own, stage

DEFAULT_TRIGGER = "60 seconds"
# Held while a stream starts under a changed session setting.
_STARTING = Lock()


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger=None`` or ``"available-now"`` drains what is there and stops (backfills,
    tests); any other value is a processing-time interval (default 60 s)."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_without_idle_batches(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a ``foreachBatch`` query that runs batches only when data arrives.

    Spark otherwise runs an extra batch without data whenever an event-time
    watermark moves.  The jobs here keep their own watermark, which moves only
    with data, so such a batch would only redo bookkeeping.  A query captures
    this setting when it starts; the session's value is restored right after.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    with _STARTING:
        before = spark.conf.get(key, "true")
        spark.conf.set(key, "false")
        try:
            return writer.start()
        finally:
            spark.conf.set(key, before)


def unique_record_stream(records: DataFrame, copies: bool = True) -> DataFrame:
    """Collapse landing copies of a record (same record_id) in a stream; no record is ever dropped as late.

    The ids taken so far are kept as state, so a file that lands hours after
    its broker time still counts, and so does a copy that lands then.  The state
    grows by one number per record; the RocksDB provider of ``build_session``
    keeps it on disk.  A live broker read delivers each offset once and has no
    copies: pass ``copies=False`` there, and no state is kept.
    """
    return records.dropDuplicates(["record_id"]) if copies else records


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``path`` (idempotent)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A Parquet folder as a DataFrame, or None when nothing was written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without files yet
            raise
        return None


def latest_batch_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Largest batch id below ``batch_id`` that left a record under ``path``."""
    meta = read_or_none(spark, path)
    if meta is None:
        return None
    row = meta.where(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("b")).first()
    return None if row["b"] is None else int(row["b"])


def keep_last_states(spark: SparkSession, paths: Sequence[str], written: list[int]) -> list[int]:
    """Delete the states under ``paths`` of all batches in ``written`` but the last two, and return those.

    ``written`` lists batches whose states this process wrote.  A batch may run
    again until the next one starts, and then needs the state before its own.
    """
    for batch_id in written[:-2]:
        for path in paths:
            remove_own(spark, f"{path}/batch_id={batch_id}")
    return written[-2:]


def touched_partitions(stored: DataFrame, incoming: DataFrame, partition_col: str) -> DataFrame:
    """Rows of ``stored`` in the partitions that ``incoming`` has rows for.

    The filter names the partitions, so a scan neither lists nor reads any
    other.  The driver holds one value per partition about to be rewritten.
    """
    values = [r[0] for r in incoming.select(partition_col).distinct().collect()]
    named = F.col(partition_col).isin([v for v in values if v is not None])
    return stored.where(named | F.col(partition_col).isNull() if None in values else named)


def merge_by_key(spark: SparkSession, table: str, incoming: DataFrame, keys: Sequence[str],
                 order_by: Sequence[Column], partition_col: str, incoming_wins: bool = False) -> None:
    """Upsert ``incoming`` into a table partitioned by ``partition_col``.

    Only partitions that ``incoming`` touches are read and rewritten.  Per key
    (NULL matching NULL) the first row under ``order_by`` survives; on a tie a
    stored row wins over an incoming one (or the reverse with
    ``incoming_wins``), so repeating a merge changes nothing.
    """
    incoming = incoming.withColumn("_src", F.lit(1))
    stored = touched_partitions(spark.table(table), incoming, partition_col)
    both = stored.withColumn("_src", F.lit(0)).unionByName(incoming.select(*stored.columns, "_src"))
    source_order = F.col("_src").desc() if incoming_wins else F.col("_src").asc()
    merged = dedup.keep_latest(both, list(keys), [*order_by, source_order]).drop("_src")
    insert_overwrite_partitions(merged.select(*stored.columns), table)


def insert_overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of catalog table ``table`` that ``df`` holds rows for.

    The rows, which may be computed from the table itself, are staged first.
    """
    own = overwriting_session(df.sparkSession)
    rows, path = stage(df, "partitions", own)
    write_partitions(rows, table)
    remove_own(own, path)
    df.sparkSession.catalog.refreshTable(table)


def overwriting_session(spark: SparkSession) -> SparkSession:
    """A session of its own in which an overwrite replaces only the partitions it has rows for.

    Nobody else sees that setting, so writers in one application do not disturb each other.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", "UTC")
    own.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return own


def write_partitions(rows: DataFrame, table: str) -> None:
    """Overwrite partitions with staged ``rows`` that belong to an :func:`overwriting_session`.

    Rows of a partition go to few tasks, which keeps its files large.
    """
    parts = [c.name for c in rows.sparkSession.catalog.listColumns(table) if c.isPartition]
    rows.hint("rebalance", *parts).write.insertInto(table, overwrite=True)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
