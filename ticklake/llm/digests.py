"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def create_index(spark: SparkSession, name: str, location: str, buckets: int = 64) -> str:
    """Create the index table if it is missing: one row per text, bucketed and sorted by digest.

    Choose ``buckets`` so that one holds 100 to 200 MB at the size the index
    will reach; a join by digest then reads it without shuffling it.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, copies BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'")
    return name


def digests_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest) of every row, stored once so that later steps do not read the texts again."""
    return materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")),
                       "digests")


def append_new(index: str, digests: DataFrame, buckets: int = 64) -> None:
    """Add the texts of ``digests`` that the index does not hold yet.

    Of equal new texts the largest id is kept.  Copies are counted before the
    shuffle, and the anti-join merges two inputs sorted by digest.  Running it
    again with the same rows adds nothing.
    """
    spark = digests.sparkSession
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    known = spark.table(index).select("digest").hint("merge")
    fresh = materialize(groups.join(known, "digest", "left_anti"), "new-digests")
    fresh.repartition(buckets, "digest").write.insertInto(index)


def mark_copies(index: str, digests: DataFrame) -> DataFrame:
    """Which row stands for each row's text, after :func:`append_new`.

    One row per input row: ``doc_id``, ``keep_id`` (the row the index keeps for
    the text), ``group_size`` (copies counted when the text was indexed),
    ``kept`` and ``digest``.  A text that came with an earlier batch keeps that
    batch's row.  NULL and empty texts are one text.  A NULL id is never kept
    unless all copies lack one; then ``keep_id`` is NULL and ``kept`` is true.
    Rows that repeat the kept id are all marked kept.
    """
    known = digests.sparkSession.table(index)
    return digests.join(known, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
