import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from support import assert_same_rows, table_folder
from ticklake import schemas
from ticklake.operators import lateness
from ticklake.plans import jobs, layers
from ticklake.sources import landing
from ticklake.streaming import common, gold
from ticklake.streaming import layers as stream_layers

BASE = 1704067200


def _ts(seconds):
    return dt.datetime.fromtimestamp(BASE + seconds, dt.timezone.utc).replace(tzinfo=None)


def _landed_files(folder, chunks):
    """Write each chunk of landed records as its own file, as a landing job would."""
    arrow_schema = pa.schema([("record_id", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()),
                              ("kafka_offset", pa.int64()), ("kafka_ts", pa.timestamp("us", tz="UTC")),
                              ("msg_key", pa.string()), ("value", pa.string())])
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, table in enumerate(chunks):
        if not isinstance(table, pa.Table):
            table = pa.Table.from_pylist(table, schema=arrow_schema)
        path = os.path.join(folder, f"tick_messages-{i:03d}.parquet")
        pq.write_table(table.cast(arrow_schema), path)
        paths.append(path)
    return paths


def _split_by_arrival(source_folder, parts):
    table = pq.read_table(os.path.join(source_folder, "tick_messages.parquet"))
    table = table.sort_by([("kafka_ts", "ascending"), ("record_id", "ascending")])
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    return [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]


def _record(rid, second, price, ticker="AAA"):
    # A made-up landed record for the scenario below.
    value = f'{{"id":"{ticker}","price":{price},"volume":1,"timestamp":{BASE + second}}}'
    return dict(record_id=rid, topic="market-ticks", kafka_partition=0, kafka_offset=rid,
                kafka_ts=dt.datetime(2026, 3, 2, 15, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rid),
                msg_key=ticker, value=value)


SCENARIO = [[(5, 10), (50, 11)], [(69, 20)], [(20, 9)], [(70, 21)], [(30, 99)], [(40, 98)], [(130, 30)]]


def _gold_paths(tmp_path, name):
    base = str(tmp_path / name)
    return gold.GoldStreamPaths(f"{base}/ckpt", f"{base}/candles", f"{base}/late")


def _summary(spark, paths):
    return sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - BASE, r.open, r.high, r.low,
                   r.close, r.tick_count) for r in gold.read_candles(spark, paths).collect())


def test_late_ticks_file_by_file_and_in_one_run(spark, tmp_path):
    """Per-record watermark: the same ticks give the same candles however they are batched."""
    rid = 0
    chunks = []
    for run in SCENARIO:
        chunk = []
        for second, price in run:
            rid += 1
            chunk.append(_record(rid, second, price))
        chunks.append(chunk)
    source = str(tmp_path / "landing")
    paths = _gold_paths(tmp_path, "stepwise")
    emitted_after = []
    for i, chunk in enumerate(chunks):
        _landed_files(source, chunks[: i + 1])
        q = gold.start_gold_stream(spark, landing.read_message_stream(spark, source), paths,
                                   trigger="available-now")
        common.run_to_end(q)
        emitted_after.append(_summary(spark, paths))
    assert emitted_after[2] == []
    assert emitted_after[3] == [(0, 10.0, 11.0, 9.0, 9.0, 3)]
    assert emitted_after[5] == [(0, 10.0, 11.0, 9.0, 9.0, 3)]
    assert emitted_after[6] == [(0, 10.0, 11.0, 9.0, 9.0, 3), (60, 20.0, 21.0, 20.0, 21.0, 2)]
    late = sorted(r.behind_seconds for r in gold.read_late(spark, paths).collect())
    assert late == [20, 30]

    once = _gold_paths(tmp_path, "once")
    q = gold.start_gold_stream(spark, landing.read_message_stream(spark, source), once, trigger="available-now")
    common.run_to_end(q)
    assert _summary(spark, once) == emitted_after[6]


def _odd_ticks(spark):
    rows = jobs.decoded(spark, table_folder("odd")).where("event_time is not null").collect()
    return [dict(record_id=r.record_id, id=r.id, price=r.price, volume=r.volume, kafka_ts=r.kafka_ts,
                 et=int(r.event_time.timestamp()), arrival=(r.kafka_ts, r.record_id)) for r in rows]


def test_gold_stream_with_restarts_matches_plain_python(spark, tmp_path):
    ticks = _odd_ticks(spark)
    accepted, late, final_max = brute.per_record_watermark(ticks)
    cs = brute.candles(accepted, lambda t: t["id"], lambda t: t["arrival"])
    expected = [(k[0], _ts(k[1] - BASE), _ts(k[1] - BASE + 60)) + v for k, v in cs.items()
                if k[1] + 60 <= final_max - 10]

    source = str(tmp_path / "landing")
    chunks = _split_by_arrival(table_folder("odd"), 3)
    paths = _gold_paths(tmp_path, "gold")
    for i in range(len(chunks)):
        _landed_files(source, chunks[: i + 1])
        common.run_to_end(gold.start_gold_stream(spark, landing.read_message_stream(spark, source), paths,
                                                 trigger="available-now"))
    assert_same_rows(gold.read_candles(spark, paths), expected)

    expected_late = [(t["record_id"], t["id"], _ts(t["et"] - BASE), t["kafka_ts"],
                      _ts(t["et"] // 60 * 60 + 60 - BASE), _ts(wm - BASE), wm - t["et"]) for t, wm in late]
    assert_same_rows(gold.read_late(spark, paths), expected_late)
    # The batch form of the same rules agrees.
    decoded = jobs.decoded(spark, table_folder("odd"))
    assert_same_rows(gold.final_candles(decoded), expected)
    assert_same_rows(lateness.late_ticks(decoded), expected_late)


def test_bronze_stream_equals_batch_and_survives_restart(spark, tmp_path):
    source = str(tmp_path / "landing")
    chunks = _split_by_arrival(table_folder("odd"), 2)
    target = f"bronze.stream_test_{os.getpid()}"
    ckpt = str(tmp_path / "bronze-ckpt")
    for i in range(2):
        _landed_files(source, chunks[: i + 1])
        common.run_to_end(stream_layers.start_bronze_stream(spark, landing.read_message_stream(spark, source),
                                                            target, ckpt, trigger="available-now"))
    cols = ["id", "price", "volume", "raw_timestamp", "exchange", "event_time"]
    batch = layers.bronze_rows(jobs.decoded(spark, table_folder("odd")), F.current_timestamp())
    assert_same_rows(spark.table(target).select(*cols), batch.select(*cols).collect())
    stamps = spark.table(target).select("ingested_at").distinct().count()
    assert stamps >= 2


def test_silver_stream_equals_batch(spark, tmp_path):
    bronze = jobs.bronze_table(spark, table_folder("odd"))
    target = f"silver.stream_test_{os.getpid()}"
    source = (spark.readStream.schema(schemas.BRONZE).option("pathGlobFilter", "stock_ticks*.parquet")
              .parquet(table_folder("odd")))
    common.run_to_end(stream_layers.start_silver_stream(spark, source, target, str(tmp_path / "silver-ckpt"),
                                                        trigger="available-now"))
    cols = ["ticker", "raw_timestamp"]
    got = spark.table(target)
    assert got.count() == bronze.select("id", "raw_timestamp").distinct().count()
    assert got.select(*cols).distinct().count() == got.count()
    # Every kept row carries the greatest ingestion time of its key.
    latest = bronze.groupBy("id", "raw_timestamp").agg(F.max("ingested_at").alias("m"))
    joined = got.join(latest, got["ticker"].eqNullSafe(latest["id"])
                      & got["raw_timestamp"].eqNullSafe(latest["raw_timestamp"]))
    assert joined.where(F.col("ingested_at") != F.col("m")).count() == 0


def test_chained_stream_candles_match_batch_over_silver(spark, tmp_path):
    from ticklake.operators import candles, dedup
    folder = table_folder("odd")
    source = (spark.readStream.schema(schemas.BRONZE).option("pathGlobFilter", "stock_ticks*.parquet")
              .parquet(folder))
    out = str(tmp_path / "chained")
    common.run_to_end(stream_layers.start_gold_from_silver_stream(spark, source, out, str(tmp_path / "ck"),
                                                                  trigger="available-now"))
    got = spark.read.schema(schemas.GOLD).parquet(out).collect()
    bronze = jobs.bronze_table(spark, folder).where("event_time is not null")
    latest = dedup.keep_latest(bronze, ["id", "event_time"], [F.col("ingested_at").desc()])
    batch = {(r.ticker, r.window_start): r for r in
             candles.tumbling_candles(latest, order=F.col("ingested_at")).collect()}
    assert got
    for r in got:
        b = batch[(r.ticker, r.window_start)]
        assert (r.tick_count, brute.same_float(r.high, b.high), brute.same_float(r.low, b.low)) == (
            b.tick_count, True, True), r


def test_gold_stream_survives_a_crash_mid_batch(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "landing")
    chunks = _split_by_arrival(table_folder("odd"), 3)
    clean = _gold_paths(tmp_path, "clean")
    crashed = _gold_paths(tmp_path, "crashed")
    _landed_files(source, chunks[:1])
    for paths in (clean, crashed):
        common.run_to_end(gold.start_gold_stream(spark, landing.read_message_stream(spark, source), paths,
                                                 trigger="available-now"))
    _landed_files(source, chunks)
    common.run_to_end(gold.start_gold_stream(spark, landing.read_message_stream(spark, source), clean,
                                             trigger="available-now"))

    # Fail the crashed run right after its candles are written, before its state is.
    real_write = common.overwrite_partitions

    def failing_write(df, path, cols):
        real_write(df, path, cols)
        if path == crashed.candles:
            raise RuntimeError("simulated executor loss")  # made up for the test

    monkeypatch.setattr(common, "overwrite_partitions", failing_write)
    q = gold.start_gold_stream(spark, landing.read_message_stream(spark, source), crashed, trigger="available-now")
    with pytest.raises(Exception, match="simulated executor loss"):
        q.awaitTermination()
    monkeypatch.setattr(common, "overwrite_partitions", real_write)
    common.run_to_end(gold.start_gold_stream(spark, landing.read_message_stream(spark, source), crashed,
                                             trigger="available-now"))
    assert_same_rows(gold.read_candles(spark, crashed), gold.read_candles(spark, clean).collect())
    assert_same_rows(gold.read_late(spark, crashed), gold.read_late(spark, clean).collect())


def test_bronze_stream_failure_mid_batch_then_restart(spark, tmp_path):
    source = str(tmp_path / "landing")
    chunks = _split_by_arrival(table_folder("odd"), 2)
    _landed_files(source, chunks)
    target = f"bronze.crash_test_{os.getpid()}"
    ckpt = str(tmp_path / "bronze-ckpt")
    poison = chunks[1].column("record_id")[chunks[1].num_rows // 2].as_py()
    failing = landing.read_message_stream(spark, source).withColumn(
        "value", F.when(F.col("record_id") == poison, F.raise_error(F.lit("simulated task failure")))
        .otherwise(F.col("value")))
    q = stream_layers.start_bronze_stream(spark, failing, target, ckpt, trigger="available-now")
    with pytest.raises(Exception):
        q.awaitTermination()
    common.run_to_end(stream_layers.start_bronze_stream(spark, landing.read_message_stream(spark, source), target,
                                                        ckpt, trigger="available-now"))
    cols = ["id", "price", "volume", "raw_timestamp", "exchange", "event_time"]
    batch = layers.bronze_rows(jobs.decoded(spark, table_folder("odd")), F.current_timestamp())
    assert_same_rows(spark.table(target).select(*cols), batch.select(*cols).collect())


def test_streaming_sql_over_a_named_tick_stream(spark, tmp_path):
    source = str(tmp_path / "landing")
    _landed_files(source, _split_by_arrival(table_folder("odd"), 1))
    stream_layers.register_tick_stream(landing.read_message_stream(spark, source), "tick_stream_test")
    counts = spark.sql("SELECT exchange, count(*) AS n FROM tick_stream_test GROUP BY exchange")
    q = (counts.writeStream.outputMode("complete").format("memory").queryName("tick_counts_test")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    common.run_to_end(q)
    # The landed file holds each copy of a record, as the view does: compare with undeduplicated decoding.
    expected = landing.decode_records(jobs.messages(spark, table_folder("odd"))).groupBy("exchange").count()
    assert_same_rows(spark.table("tick_counts_test"), expected.collect())


def test_watermark_rules_match_plain_python_at_larger_scale(spark):
    folder = table_folder("sf0.01")
    rows = jobs.decoded(spark, folder).where("event_time is not null").collect()
    ticks = [dict(record_id=r.record_id, id=r.id, price=r.price, volume=r.volume, kafka_ts=r.kafka_ts,
                  et=int(r.event_time.timestamp()), arrival=(r.kafka_ts, r.record_id)) for r in rows]
    accepted, late, final_max = brute.per_record_watermark(ticks)
    cs = brute.candles(accepted, lambda t: t["id"], lambda t: t["arrival"])
    expected = [(k[0], _ts(k[1] - BASE), _ts(k[1] - BASE + 60)) + v for k, v in cs.items()
                if k[1] + 60 <= final_max - 10]
    decoded = jobs.decoded(spark, folder)
    assert_same_rows(gold.final_candles(decoded), expected)
    assert sorted(r.record_id for r in lateness.late_ticks(decoded).collect()) == sorted(
        t["record_id"] for t, _ in late)
