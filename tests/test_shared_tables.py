"""Batch jobs and streams share tables, and repeated or interrupted work adds nothing twice."""

import datetime as dt
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, table_folder
from test_streaming import _gold_paths, _landed_files, _record, _split_by_arrival

from ticklake import schemas
from ticklake.plans import jobs, layers
from ticklake.sources import landing, tables
from ticklake.streaming import common, gold
from ticklake.streaming import layers as stream_layers


def _name(space):
    return f"{space}.t{uuid4().hex[:8]}"


def _stream_gold(spark, source, paths, target):
    records = landing.read_message_stream(spark, source)
    common.run_to_end(gold.start_gold_stream(spark, records, paths, trigger="available-now", target=target))


def _keys(df):
    return sorted(((r["ticker"], r["window_start"]) for r in df.select("ticker", "window_start").collect()), key=repr)


@pytest.mark.parametrize("first", ["batch", "stream"])
def test_batch_and_stream_fill_one_gold_table_in_any_order(spark, tmp_path, first):
    source, target = str(tmp_path / "landing"), _name("gold")
    _landed_files(source, _split_by_arrival(table_folder("odd"), 2))
    paths = _gold_paths(tmp_path, "gold")
    batch = lambda: layers.run_gold(spark, jobs.messages(spark, table_folder("odd")), target)
    stream = lambda: _stream_gold(spark, source, paths, target)
    steps = (batch, stream) if first == "batch" else (stream, batch)
    steps[0]()
    before = spark.table(target).collect()
    steps[1]()
    steps[0]()
    everything = layers.gold_candles(jobs.decoded(spark, table_folder("odd")))
    assert _keys(spark.table(target)) == _keys(everything)
    # What is stored stays as it was.
    assert set(map(repr, before)) <= set(map(repr, spark.table(target).collect()))
    streamed = gold.read_candles(spark, paths)
    assert _keys(streamed) == _keys(gold.final_candles(jobs.decoded(spark, table_folder("odd"))))


def test_a_half_written_batch_is_completed(spark):
    target = layers.create_dated_gold(spark, _name("gold"))
    candles = jobs.stored_candles(spark, table_folder("odd")).dropDuplicates(["ticker", "window_start"]).persist()
    layers.add_candles(spark, target, candles.where(F.xxhash64("ticker", "window_start") % 3 == 0))
    for _ in range(2):
        layers.add_candles(spark, target, candles)
    assert_same_rows(spark.table(target).select(*schemas.GOLD_COLUMNS), candles.collect())
    candles.unpersist()


def test_gold_made_anew_over_its_files_holds_what_it_held(spark):
    """A catalog that lives as long as a session forgets the table, not its files."""
    target = layers.create_dated_gold(spark, _name("gold"))
    candles = jobs.stored_candles(spark, table_folder("odd")).dropDuplicates(["ticker", "window_start"]).persist()
    layers.add_candles(spark, target, candles)
    spark.sql(f"DROP TABLE {target}")
    layers.create_dated_gold(spark, target)
    layers.add_candles(spark, target, candles)
    assert spark.table(target).count() == candles.count()
    candles.unpersist()


def test_bronze_batch_that_fails_after_its_write_adds_nothing_twice(spark, tmp_path, monkeypatch):
    source, target, ckpt = str(tmp_path / "landing"), _name("bronze"), str(tmp_path / "c")
    layers.run_bronze(spark, spark.createDataFrame([_record(1, 5, 1)], schemas.MESSAGES), target)
    _landed_files(source, [[_record(i, i, 1) for i in range(9)] + [_record(3, 3, 1)]])
    start = lambda: stream_layers.start_bronze_stream(spark, landing.read_message_stream(spark, source), target, ckpt,
                                                      trigger="available-now")
    real_append = tables.append

    def half(df, name):  # made up for the test: an append that stops half-way
        real_append(df.where("raw_timestamp % 2 = 0"), name)
        raise RuntimeError("simulated loss of the application")
    monkeypatch.setattr(tables, "append", half)
    with pytest.raises(Exception, match="simulated loss"):
        start().awaitTermination()
    monkeypatch.setattr(tables, "append", real_append)
    for _ in range(2):
        common.run_to_end(start())
    assert spark.table(target).count() == 1 + 9
    assert spark.table(target).select("ingested_at").distinct().count() == 2


def test_daily_runs_end_where_one_run_of_all_records_does(spark):
    landed = jobs.messages(spark, table_folder("odd"))
    names = [_name(s) for s in ("bronze", "silver", "gold")]
    days = sorted(r[0] for r in landed.select(F.to_date("kafka_ts")).distinct().collect())
    days = days[:4] + days[-2:]
    chosen = landed.where(F.to_date("kafka_ts").isin(days))
    counts = [layers.run_medallion_for_date(spark, chosen, day, *names) for day in days]
    totals = [sum(c[i] for c in counts) for i in (1, 2, 4)]
    assert totals == [spark.table(n).count() for n in names]
    once = [_name(s) for s in ("bronze", "silver", "gold")]
    layers.run_medallion(spark, chosen, *once)
    for a, b in zip(names[1:], once[1:]):
        columns = [c for c in spark.table(a).columns if c != "processed_at"]
        assert_same_rows(spark.table(a).select(*columns), spark.table(b).select(*columns).collect())
    # Taking in a day again changes no layer but Bronze.
    again = layers.run_medallion_for_date(spark, chosen, days[1], *names)
    assert again[2] == again[4] == 0 and again[3] > 0
    assert_same_rows(spark.table(names[2]), spark.table(once[2]).collect())


def test_chained_run_refuses_a_silver_table_of_another_layout(spark):
    silver = tables.create_table(spark, _name("silver"), schemas.SILVER)
    with pytest.raises(ValueError, match="of its own"):
        layers.create_chained_silver(spark, silver)


def test_second_chained_run_counts_a_minute_once(spark):
    names = [_name(s) for s in ("bronze", "silver", "gold")]
    for first in (0, 100):
        rows = [_record(first + i, first // 10 + i, 1 + i) for i in range(3)]
        layers.run_medallion(spark, spark.createDataFrame(rows, schemas.MESSAGES), *names)
    candle = spark.table(names[2]).collect()
    assert [(r["tick_count"], r["open"], r["close"]) for r in candle] == [(6, 1.0, 3.0)]
    assert candle[0]["window_date"] == dt.date(2024, 1, 1)


@pytest.mark.parametrize("together", [True, False])
def test_a_partition_that_lands_late_is_counted_or_listed(spark, tmp_path, together):
    """Landing order decides lateness, however the landings fall into micro-batches."""
    ticks = [(p << 40 | i, p, 30 * i) for p in range(2) for i in range(20)]
    rows = [dict(_record(i % 2 ** 40, second, 1), record_id=i, kafka_partition=p) for i, p, second in ticks]
    folder, base = str(tmp_path / "landed"), _gold_paths(tmp_path, "gold")
    paths = gold.GoldStreamPaths(base.checkpoint, base.candles, base.late, str(tmp_path / "tally"))
    land = lambda n: spark.createDataFrame([r for r in rows if r["kafka_partition"] == n], schemas.MESSAGES).write.parquet(
        f"{folder}/landing={n}")
    run = lambda: common.run_to_end(gold.start_gold_stream(spark, landing.read_landing_stream(spark, folder), paths,
                                                           trigger="available-now"))
    land(0)
    if not together:
        run()
    land(1)
    run()
    got = spark.read.parquet(paths.tally).groupBy("kafka_partition").agg(F.sum("counted"), F.sum("late")).collect()
    # Partition 0 reaches second 570; the watermark of 560 has closed the first nine minutes, and 540 to 600 is open.
    assert sorted(map(tuple, got)) == [(0, 20, 0), (1, 2, 18)]


def test_a_correction_in_silver_changes_its_candle(spark, tmp_path):
    source, silver, target = tmp_path / "bronze", _name("silver"), _name("gold")
    stamp = lambda s: dt.datetime(2026, 3, 2, 16, 0, s)
    at = lambda s: dt.datetime(2026, 3, 2, 15, 0, s)
    epoch = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp())
    row = lambda second, price, s: ("AAA", float(price), 1, epoch + second, "X", at(second), stamp(s))
    steps = [([row(5, 20, 1), row(0, 10, 1), row(9, 15, 1)], (10.0, 20.0, 15.0, 3)),
             ([row(5, 12, 2), row(0, 99, 0)], (10.0, 15.0, 12.0, 3)),
             ([row(7, 30, 3)], (10.0, 30.0, 30.0, 4))]
    for n, (rows, expected) in enumerate(steps):
        spark.createDataFrame(rows, schemas.BRONZE).coalesce(1).write.parquet(str(source / f"step={n}"))
        stream = spark.readStream.schema(schemas.BRONZE).parquet(str(source))
        common.run_to_end(stream_layers.start_latest_silver_stream(
            spark, stream, silver, str(tmp_path / "changes"), str(tmp_path / "s"), trigger="available-now"))
        common.run_to_end(stream_layers.start_changed_candles_stream(
            spark, str(tmp_path / "changes"), silver, target, str(tmp_path / "g"), trigger="available-now"))
        got = spark.table(target).collect()
        assert [(r["open"], r["high"], r["close"], r["tick_count"]) for r in got] == [expected]


def test_runs_by_date_read_the_topic_once_and_count_as_single_runs_do(spark, monkeypatch):
    landed = jobs.messages(spark, table_folder("odd"))
    days = sorted(r[0] for r in landed.select(F.to_date("kafka_ts")).distinct().collect())[:3]
    chosen = landed.where(F.to_date("kafka_ts").isin(days))
    single, by_date = ([_name(s) for s in ("bronze", "silver", "gold")] for _ in range(2))
    expected = [layers.run_medallion_for_date(spark, chosen, day, *single) for day in days]
    decode, calls = layers.landing.decode_ticks, []
    monkeypatch.setattr(layers.landing, "decode_ticks", lambda *args: calls.append(1) or decode(*args))
    assert layers.run_medallion_by_date(spark, chosen, *by_date) == expected
    assert len(calls) == 1
    assert_same_rows(spark.table(by_date[2]), spark.table(single[2]).collect())
