"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns its result."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import (alignment, decontamination, digests, line_dedup, minhash_forest, mixing, packing, secret_scan,
                          sharding, simhash, token_counts, toxicity)
from ticklake.session import materialize, scratch_dir

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
TOXIC = 0.3
QUALITY_WEIGHTS = {0: 0.1, 1: 0.9}
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer file's path; the folder is that of the environment variable TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, which exceed the limit, and how many characters fit within it."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                          token_counts.characters_within(F.col("steps"), TOKEN_LIMIT).alias("chars_within_limit"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    rows = simhash.near_duplicates(table(spark, folder, "documents"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, chosen by CRC-32, is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       toxicity.toxicity(F.col("text"), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that nine tenths of the tokens are of good quality."""
    return mixing.mix(table(spark, folder, "documents"), table(spark, folder, "labels"), QUALITY_WEIGHTS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are."""
    rows = secret_scan.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    places = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.FORMATS))
    return rows.select("doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.FORMATS],
                       F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
                       count("entropy").alias("n_entropy"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    rows = sharding.assign_shards(table(spark, folder, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines that another place in the corpus already holds, exactly or nearly."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that is kept for its text, by way of a new digest index."""
    index = digests.create_index(spark, f"digests_{uuid4().hex[:12]}", scratch_dir(spark, "digest-index"))
    rows = digests.digests_of(table(spark, folder, "documents"))
    digests.append_new(index, rows)
    return digests.mark_copies(index, rows).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their links are in all of them."""
    return alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_file(), tokenizer_file(name=PIECES))


def similar_shingle_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share at least 85 hundredths of their three-word shingles."""
    return minhash_forest.near_duplicates(table(spark, folder, "documents"))


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"), threshold=TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, table(spark, folder, "benchmark"))


def reach_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rates = materialize(mixing.mix(docs, table(spark, folder, "labels"), QUALITY_WEIGHTS), "rates")
    return mixing.repeat_rows(docs, rates)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.assign_shards(docs, SHARDS)
