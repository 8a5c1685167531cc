"""Lineage, repairs, history handed to a stream, daily profiles and market analyses, against plain Python."""

import datetime as dt
import math
from collections import defaultdict
from uuid import uuid4

import brute
import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, rows_of, table_folder

from ticklake import schemas
from ticklake.operators import daily_profile, market
from ticklake.plans import jobs, layers
from ticklake.session import materialize
from ticklake.streaming import common, gold

FOLDERS = ["odd", "sf0.001"]
EPOCH = dt.datetime(1970, 1, 1)


def minute(second):
    return EPOCH + dt.timedelta(seconds=second // 60 * 60)


def closes(spark, folder):
    """{ticker: {minute: close}}, by most ticks, then the greatest close."""
    rank = lambda c: (0, 0) if c is None else (2, 0) if math.isnan(c) else (1, c)
    best = {}
    for r in jobs.stored_candles(spark, table_folder(folder)).where("ticker IS NOT NULL").collect():
        key, order = (r.ticker, r.window_start), (r.tick_count, rank(r.close))
        if key not in best or order > best[key][0]:
            best[key] = (order, r.close)
    out = defaultdict(dict)
    for (ticker, at), (_, close) in sorted(best.items()):
        out[ticker][at] = close
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_backtest(spark, folder):
    ok = lambda c: c is not None and not math.isnan(c)
    expected = []
    for ticker, series in closes(spark, folder).items():
        days = defaultdict(list)
        for at, close in series.items():
            days[at.date()].append(close)
        for day, values in days.items():
            above, returns = [], []
            for i, close in enumerate(values):
                last = [c for c in values[max(0, i - 19):i + 1] if ok(c)]
                average = sum(last) / len(last) if last else None
                above.append(ok(close) and close > average + abs(average) * 1e-9)
                before = values[i - 1] if i else None
                returns.append(math.log(close / before) if ok(close) and ok(before) and min(close, before) > 0 else 0.0)
            held = [False, *above[:-1]]
            entries = sum(h and not b for h, b in zip(held, [False, *held]))
            expected.append((ticker, day, len(values), sum(held), entries,
                             sum(r for r, h in zip(returns, held) if h), sum(returns)))
    got = market.average_backtest(jobs.stored_candles(spark, table_folder(folder)))
    got = sorted(tuple(r) for r in got.collect())
    assert [g[:5] for g in got] == [e[:5] for e in sorted(expected)]
    for g, e in zip(got, sorted(expected)):
        assert g[5:] == pytest.approx(e[5:], abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_market_index(spark, folder):
    trades = defaultdict(dict)
    for ticker, series in closes(spark, folder).items():
        for at, close in series.items():
            if close is not None and 0 < close < math.inf:
                trades[at][ticker] = close
    last, level, expected = {}, 100.0, []
    for at in sorted(trades):
        known = {t: c for t, c in trades[at].items() if t in last}
        change = sum(c / last[t] - 1 for t, c in known.items()) / len(last) if last else 0.0
        level *= 1 + change
        expected.append((at, len(last), len(known), change, level))
        last.update(trades[at])
    got = sorted(tuple(r) for r in jobs.market_index_minute(spark, table_folder(folder)).collect())
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert g[3:] == pytest.approx(e[3:], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_record_has_one_fate(spark, folder):
    landed = jobs.messages(spark, table_folder(folder))
    records, kept = {}, {}
    for r in landed.collect():
        tick = brute.decode_value(r.value)
        records[r.record_id] = None if isinstance(tick, str) else (tick[0], tick[3])
        if not isinstance(tick, str):
            kept[records[r.record_id]] = max(kept.get(records[r.record_id], (r.kafka_ts, -1)), (r.kafka_ts, r.record_id))
    expected = []
    for record, key in records.items():
        if key is None:
            expected.append((record, "quarantined", None, None, None))
            continue
        winner, timed = kept[key][1], brute.epoch_ok(key[1])
        fate = "replaced" if winner != record else "counted" if timed else "no_time"
        expected.append((record, fate, winner, key[0] if timed else None, minute(key[1]) if timed else None))
    got = jobs.message_lineage(spark, table_folder(folder))
    assert_same_rows(got, expected)
    assert {e[1] for e in expected} == {"quarantined", "replaced", "no_time", "counted"}
    counted = got.where("fate = 'counted'").groupBy("ticker", "window_start").count()
    chained = jobs.medallion_chained(spark, table_folder(folder)).select("ticker", "window_start", "tick_count")
    assert_same_rows(counted, chained.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_times_reach_their_candles(spark, folder):
    stored = jobs.bronze_table(spark, table_folder(folder))
    bronze = layers.create_dated_bronze(spark, f"bronze.t{uuid4().hex[:8]}")
    common.insert_overwrite_partitions(stored.withColumn("ingest_date", F.to_date("ingested_at")), bronze)
    target = layers.create_dated_gold(spark, f"gold.t{uuid4().hex[:8]}")
    layers.add_candles(spark, target, materialize(layers.candles_from_bronze(stored), "candles"))
    before = {(r.ticker, r.window_start): r for r in spark.table(target).select(*schemas.GOLD_COLUMNS).collect()}

    ticks, gained = [], defaultdict(int)
    for r in stored.collect():
        et = None if r.event_time is None else int(r.event_time.timestamp())
        if et is None and r.raw_timestamp is not None:
            et = next((r.raw_timestamp // u for u in (1, 1000, 10 ** 6) if brute.epoch_ok(r.raw_timestamp // u)), None)
            if et is not None:
                gained[r.id, minute(et)] += 1
        if et is not None:
            ticks.append({"id": r.id, "price": r.price, "volume": r.volume, "et": et, "at": r.ingested_at})
    order = lambda t: (t["at"], math.isnan(t["price"]), t["price"])
    candles = {(k[0], minute(k[1])): v for k, v in brute.candles(ticks, lambda t: t["id"], order).items()}
    expected = [(*k, k[1] + dt.timedelta(minutes=1), *candles[k], n) for k, n in gained.items()]
    assert expected
    got = layers.repair_event_times(spark, bronze, target)
    assert_same_rows(got, expected)
    after = {(r.ticker, r.window_start): r for r in spark.table(target).select(*schemas.GOLD_COLUMNS).collect()}
    assert set(after) == set(before) | set(gained)
    for key, row in after.items():
        if key in gained:
            assert row.tick_count - gained[key] == (before[key].tick_count if key in before else 0)
        else:
            assert repr(row) == repr(before[key])
    assert_same_rows(spark.table(bronze).drop("event_time", "ingest_date"), stored.drop("event_time").collect())
    assert layers.repair_event_times(spark, bronze, target).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_then_live(spark, folder):
    split = jobs.SPLIT_INSTANT.replace(tzinfo=dt.timezone.utc).timestamp()
    ticks = [{"id": r.id, "price": r.price, "volume": r.volume, "et": r.timestamp, "arrival": (r.kafka_ts.timestamp(), r.record_id)}
             for r in jobs.decoded(spark, table_folder(folder)).where("event_time IS NOT NULL").collect()]
    past = [t for t in ticks if t["arrival"][0] < split]
    mark = max(t["et"] for t in past) - 10
    accepted, _, newest = brute.per_record_watermark(ticks)
    is_past = lambda t: t["et"] // 60 * 60 + 60 <= mark
    counted = [t for t in past if is_past(t)] + [t for t in accepted if not is_past(t)]
    expected = [(k[0], minute(k[1]), minute(k[1] + 60), *v)
                for k, v in brute.candles(counted, lambda t: t["id"], lambda t: t["arrival"]).items()
                if k[1] + 60 <= newest - 10]
    got = jobs.gold_history_then_live(spark, table_folder(folder))
    assert_same_rows(got, expected)


def test_history_twice_and_none_at_all(spark, tmp_path):
    paths = gold.GoldStreamPaths(f"{tmp_path}/checkpoint", f"{tmp_path}/candles", f"{tmp_path}/late")
    target = f"gold.t{uuid4().hex[:8]}"
    ticks = jobs.decoded(spark, table_folder("odd"))
    gold.start_from_history(spark, ticks.limit(0), paths, target)
    assert spark.table(target).count() == 0
    gold.start_from_history(spark, ticks, paths, target)
    first = rows_of(spark.table(target)), rows_of(spark.read.parquet(paths.state))
    gold.start_from_history(spark, ticks, paths, target)
    assert first == (rows_of(spark.table(target)), rows_of(spark.read.parquet(paths.state)))


def test_profiles_grow_by_day(spark):
    folder = table_folder("sf0.001")
    got = jobs.table_profile_daily(spark, folder).collect()
    for name, source, column in (("tick_messages", jobs.messages(spark, folder), "kafka_ts"),
                                 ("stock_ticks", jobs.bronze_table(spark, folder), "ingested_at"),
                                 ("stock_ohlcv_1m", jobs.stored_candles(spark, folder), "window_start")):
        rows = source.withColumn("_day", F.to_date(column)).collect()
        mine = {(r.profile_date, r.column_name): r for r in got if r.table_name == name}
        days = sorted({r["_day"] for r in rows})
        assert set(mine) == {(d, c) for d in days for c in source.columns}
        for day in days:
            so_far = [r for r in rows if r["_day"] <= day]
            for c in source.columns:
                values = [r[c] for r in so_far if r[c] is not None]
                exact = len({"NaN" if v != v else v for v in values})
                row = mine[day, c]
                assert (row.new_rows, row.row_count) == (sum(r["_day"] == day for r in rows), len(so_far))
                assert row.null_count == len(so_far) - len(values)
                assert abs(row.distinct_count - exact) <= max(1, 0.05 * exact)
    last = {(r.table_name, r.column_name): r for r in sorted(got, key=lambda r: r.profile_date)}
    for r in jobs.table_profile(spark, folder).collect():
        assert (last[r.table_name, r.column_name].min_value, last[r.table_name, r.column_name].max_value) == (r.min_value, r.max_value)


def test_a_further_day_leaves_earlier_profiles(spark):
    source = jobs.bronze_table(spark, table_folder("odd"))
    days = sorted(r[0] for r in source.select(F.to_date("ingested_at")).distinct().collect())
    target = f"profiles.t{uuid4().hex[:8]}"
    profiles = lambda: rows_of(daily_profile.profile_by_day(spark.table(target), "stock_ticks", source.schema))
    daily_profile.profile_days(spark, source, "ingested_at", target, until=days[-1])
    before = profiles()
    for _ in range(2):  # the same day again replaces what it added
        daily_profile.profile_days(spark, source, "ingested_at", target, since=days[-1])
        after = profiles()
        assert set(before) < set(after)
        assert len(after) == len(days) * len(source.columns)
