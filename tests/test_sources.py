import datetime as dt
import uuid

from pyspark.sql import functions as F

from support import assert_same_rows, table_folder
from ticklake import schemas
from ticklake.__main__ import main
from ticklake.sources import landing, tables


def test_kafka_options_plain_and_scram():
    plain = landing.kafka_options("stock-stream", "broker:9092")
    assert plain == {"subscribe": "stock-stream", "kafka.bootstrap.servers": "broker:9092",
                     "kafka.security.protocol": "PLAINTEXT", "startingOffsets": "earliest",
                     "failOnDataLoss": "true"}
    # Made-up credentials for the test.
    jaas = ('org.apache.kafka.common.security.scram.ScramLoginModule required '
            'username="user" password="not-a-secret";')
    scram = landing.kafka_options("t", "b:9093", "SASL_SSL", "SCRAM-SHA-512", jaas)
    assert scram["kafka.sasl.mechanism"] == "SCRAM-SHA-512" and scram["kafka.sasl.jaas.config"] == jaas


def test_kafka_rows_project_to_landed_records(spark):
    ts = dt.datetime(2026, 3, 2, 15, 0, 0)
    raw = spark.createDataFrame(
        [(b"JMB3", b'{"id":"JMB3","price":1.0}', "stock-stream", 3, 17, ts, 0), (None, None, "stock-stream", 0, 5, ts, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = landing.kafka_records(raw)
    assert got.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert_same_rows(got, [(3 * 2**40 + 17, "stock-stream", 3, 17, ts, "JMB3", '{"id":"JMB3","price":1.0}'),
                           (5, "stock-stream", 0, 5, ts, None, None)])


def test_tables_are_created_once_with_their_schema(spark):
    name = f"gold.layout_{uuid.uuid4().hex[:8]}"
    tables.create_table(spark, name, schemas.GOLD)
    tables.create_table(spark, name, schemas.GOLD)
    assert spark.table(name).schema.simpleString() == schemas.GOLD.simpleString()
    namespaces = {r.namespace for r in tables.catalog_listing(spark).collect()}
    assert "gold" in namespaces


def test_preview_returns_table_rows(spark):
    df = spark.read.parquet(f"{table_folder('odd')}/stock_ohlcv_1m.parquet")
    rows = tables.preview(df, 10).collect()
    assert len(rows) == 10


def test_command_line_runs_the_gold_job(spark):
    target = f"gold.cli_{uuid.uuid4().hex[:8]}"
    main(["gold", "--source", table_folder("odd"), "--target", target])
    assert spark.table(target).count() > 0


def test_compaction_swaps_in_fewer_files(spark):
    name = f"bronze.compact_{uuid.uuid4().hex[:8]}"
    tables.create_table(spark, name, schemas.BRONZE)
    src = spark.read.schema(schemas.BRONZE).parquet(f"{table_folder('odd')}/stock_ticks.parquet")
    tables.append(src.repartition(16), name)
    before = len(spark.table(name).inputFiles())
    old = tables.compact_table(spark, name)
    after = spark.table(name).inputFiles()
    assert before >= 16 and len(after) < before and not any(f.startswith(old + "/") for f in after)
    assert_same_rows(spark.table(name), src.collect())


def test_command_line_chains_bronze_and_silver_streams(spark, tmp_path):
    bronze = f"bronze.cli_stream_{uuid.uuid4().hex[:8]}"
    silver = f"silver.cli_stream_{uuid.uuid4().hex[:8]}"
    main(["bronze-stream", "--source", table_folder("sf0.001"), "--target", bronze,
          "--checkpoint", str(tmp_path / "b"), "--available-now"])
    main(["silver-stream", "--source", bronze, "--target", silver, "--checkpoint", str(tmp_path / "s"),
          "--available-now"])
    keys = spark.table(bronze).select("id", "raw_timestamp").distinct().count()
    assert spark.table(silver).count() == keys > 0


def test_parts_of_the_topic_stay_small_as_it_grows(spark):
    tables_of = lambda splits: spark.range(0, 40 * splits, numPartitions=splits).select(
        (F.col("id") % 30).alias("record_id"), F.lit("x").alias("value"))
    few, many = (landing.unique_records(tables_of(splits)) for splits in (2, 6))
    assert few.count() == many.count() == 30
    assert many.rdd.getNumPartitions() == 3 * few.rdd.getNumPartitions()
