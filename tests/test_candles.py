import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from support import assert_same_rows, rows_of, table_folder
from ticklake.operators import candles, dedup
from ticklake.plans import jobs, layers
from ticklake.sources import landing

BASE = 1704067200  # 2024-01-01 00:00:00 UTC


def _ts(seconds):
    return dt.datetime.fromtimestamp(BASE + seconds, dt.timezone.utc).replace(tzinfo=None)


# Made-up ticks: (_seq, id, event second, price, volume).  _seq is arrival order.
CANDLE_TICKS = [
    (1, "AAA", 5, 10.0, 100), (2, "AAA", 0, 9.0, 10), (3, "AAA", 59, 12.0, 20), (4, "AAA", 59, 12.0, 20),
    (5, "AAA", 55, 11.0, None), (6, "AAA", 60, None, 5), (7, "AAA", 61, 20.0, 7), (8, "BBB", 62, None, None),
    (9, "AAA", 185, 30.0, 1), (10, "AAA", None, 77.0, 1),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(seq, _ts(0) + dt.timedelta(milliseconds=seq), i, None if s is None else _ts(s), p, v)
            for seq, i, s, p, v in CANDLE_TICKS]
    return spark.createDataFrame(rows, "record_id long, kafka_ts timestamp, id string, event_time timestamp, "
                                       "price double, volume long")


def test_golden_arrival_order(golden):
    got = candles.tumbling_candles(golden).select(
        "ticker", F.unix_seconds(F.col("window_start").cast("timestamp")) - BASE,
        "open", "high", "low", "close", "volume", "tick_count")
    assert_same_rows(got, [("AAA", 0, 10.0, 12.0, 9.0, 11.0, 150, 5), ("AAA", 60, 20.0, 20.0, 20.0, 20.0, 12, 2),
                           ("AAA", 180, 30.0, 30.0, 30.0, 30.0, 1, 1), ("BBB", 60, None, None, None, None, None, 1)])


def test_golden_event_order(golden):
    got = candles.event_order_candles(golden).select(
        "ticker", F.unix_seconds(F.col("window_start").cast("timestamp")) - BASE, "open", "close")
    assert_same_rows(got, [("AAA", 0, 9.0, 12.0), ("AAA", 60, 20.0, 20.0), ("AAA", 180, 30.0, 30.0),
                           ("BBB", 60, None, None)])


def _decoded_ticks(spark, folder):
    rows = jobs.decoded(spark, table_folder(folder)).where("event_time is not null").collect()
    return [dict(id=r.id, price=r.price, volume=r.volume, et=int(r.event_time.timestamp()),
                 arrival=(r.kafka_ts, r.record_id), event=(r.event_time, r.kafka_ts, r.record_id)) for r in rows]


def _as_rows(cs, width=60):
    return [(k[0], _ts(k[1] - BASE), _ts(k[1] - BASE + width)) + v for k, v in cs.items()]


@pytest.mark.parametrize("folder", ["odd"])
def test_gold_batch_matches_plain_python(spark, folder):
    ticks = _decoded_ticks(spark, folder)
    expected = brute.candles(ticks, lambda t: t["id"], lambda t: t["arrival"])
    got = layers.gold_candles(jobs.decoded(spark, table_folder(folder)))
    assert_same_rows(got, _as_rows(expected))


def test_event_order_matches_plain_python(spark):
    ticks = _decoded_ticks(spark, "odd")
    expected = brute.candles(ticks, lambda t: t["id"], lambda t: t["event"])
    got = candles.event_order_candles(jobs.decoded(spark, table_folder("odd")))
    assert_same_rows(got, _as_rows(expected))


def test_candle_laws(spark):
    decoded = jobs.decoded(spark, table_folder("odd"))
    gold = layers.gold_candles(decoded)
    n_ticks = decoded.where("event_time is not null").count()
    assert gold.agg(F.sum("tick_count")).first()[0] == n_ticks
    clean = gold.where(~F.isnan("open") & ~F.isnan("close") & ~F.isnan("high") & ~F.isnan("low"))
    bad = clean.where((F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))
                      | (F.col("high") < F.col("open")) | (F.col("high") < F.col("close")))
    assert bad.count() == 0


def test_multi_width_laws(spark):
    decoded = jobs.decoded(spark, table_folder("odd"))
    multi = candles.multi_width_candles(decoded).checkpoint()
    one = multi.where("width_minutes = 1").drop("width_minutes")
    assert_same_rows(one, rows_of(layers.gold_candles(decoded)))
    totals = {r[0]: r[1] for r in multi.groupBy("width_minutes").agg(F.sum("tick_count")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {1, 5, 15, 60}
    ticks = _decoded_ticks(spark, "odd")
    five = brute.candles(ticks, lambda t: t["id"], lambda t: t["arrival"], width=300)
    assert_same_rows(multi.where("width_minutes = 5").drop("width_minutes"), _as_rows(five, 300))


def test_sliding_matches_plain_python(spark):
    ticks = _decoded_ticks(spark, "odd")
    spread = []
    for t in ticks:
        base = t["et"] // 60 * 60
        for k in range(5):
            spread.append(dict(t, et=base - 60 * k, _start=base - 60 * k))
    expected = brute.candles(spread, lambda t: t["id"], lambda t: t["arrival"], width=60)
    expected_rows = [(k[0], _ts(k[1] - BASE), _ts(k[1] - BASE + 300)) + v for k, v in expected.items()]
    got = candles.sliding_candles(jobs.decoded(spark, table_folder("odd")), 5, 1)
    assert_same_rows(got, expected_rows)


def test_rollup_matches_plain_python(spark):
    stored = dedup.keep_largest_count(jobs.stored_candles(spark, table_folder("odd"))).collect()
    groups = {}
    for r in stored:
        start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 300 * 300
        groups.setdefault((r.ticker, start), []).append(r)
    expected = []
    for (ticker, start), g in groups.items():
        opens = [r for r in g if r.open is not None]
        closes = [r for r in g if r.close is not None]
        expected.append((ticker, _ts(start - BASE), _ts(start - BASE + 300),
                         min(opens, key=lambda r: r.window_start).open if opens else None,
                         brute.nan_max([r.high for r in g]), brute.nan_min([r.low for r in g]),
                         max(closes, key=lambda r: r.window_start).close if closes else None,
                         brute.checked_sum([r.volume for r in g]), sum(r.tick_count for r in g), len(g)))
    got = candles.rollup(dedup.keep_largest_count(jobs.stored_candles(spark, table_folder("odd"))), "5 minutes")
    assert_same_rows(got, expected)


def test_gap_fill_carries_last_close(spark):
    rows = [("AAA", _ts(0), 1.0, 2.0, 0.5, 1.5, 10, 1), ("AAA", _ts(180), 3.0, 3.0, 3.0, None, 5, 2),
            ("AAA", _ts(300), 4.0, 4.0, 4.0, 4.0, 1, 1)]
    candles_df = spark.createDataFrame(rows, "ticker string, window_start timestamp_ntz, open double, "
                                             "high double, low double, close double, volume long, tick_count long")
    got = candles.gap_filled(candles_df).select(
        F.unix_seconds(F.col("window_start").cast("timestamp")) - BASE, "close", "volume", "filled")
    assert_same_rows(got, [(0, 1.5, 10, False), (60, 1.5, 0, True), (120, 1.5, 0, True), (180, None, 5, False),
                           (240, 1.5, 0, True), (300, 4.0, 1, False)])


def test_landing_read_is_pruned(spark):
    plan = landing.decode_ticks(landing.read_messages(spark, table_folder("sf0.001")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<record_id:bigint,kafka_ts:timestamp,value:string>" in text
