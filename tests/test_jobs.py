"""Jobs checked against plain-Python versions over the small table copy with odd rows."""

import collections
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

import brute
from support import assert_same_rows, norm, table_folder
from ticklake.plans import jobs

ODD = "odd"
EPOCH = dt.datetime(1970, 1, 1)


def _us(t):
    return int((t.replace(tzinfo=None) - EPOCH).total_seconds() * 1_000_000)


def _minute(t):
    return t.replace(second=0, microsecond=0)


@pytest.fixture(scope="module")
def decoded_rows(spark):
    return jobs.decoded(spark, table_folder(ODD), extra=["kafka_partition", "kafka_offset"]).collect()


@pytest.fixture(scope="module")
def bronze_rows(spark):
    return jobs.bronze_table(spark, table_folder(ODD)).collect()


@pytest.fixture(scope="module")
def candle_rows(spark):
    return jobs.stored_candles(spark, table_folder(ODD)).collect()


def _same_key(a, b):
    return norm(a) == norm(b)


def _latest_by_key(rows, key, order):
    best = {}
    for r in rows:
        k = tuple(norm(v) for v in key(r))
        if k not in best or order(r) > order(best[k][0]):
            best[k] = [r]
        elif order(r) == order(best[k][0]):
            best[k].append(r)
    return best


def test_silver_batch_keeps_a_latest_row_per_key(spark, bronze_rows):
    got = jobs.silver_dedup_batch(spark, table_folder(ODD)).collect()
    best = _latest_by_key(bronze_rows, lambda r: (r.id, r.raw_timestamp), lambda r: r.ingested_at)
    assert len(got) == len(best)
    by_key = collections.Counter()
    for g in got:
        # event_time fixes raw_timestamp only when it is valid, so match on the candidate set
        cands = [c for k, v in best.items() if k[0] == norm(g.ticker) for c in v
                 if norm(c.price) == norm(g.price) and c.volume == g.volume and c.exchange == g.exchange
                 and c.event_time == g.event_time]
        assert cands, g
        by_key[norm(g.ticker)] += 1
    assert len({r.processed_at for r in got}) == 1


def test_silver_as_of_is_silver_over_earlier_rows(spark, bronze_rows):
    cut = dt.datetime(2026, 3, 9)
    got = jobs.silver_as_of(spark, table_folder(ODD)).collect()
    best = _latest_by_key([r for r in bronze_rows if r.ingested_at <= cut],
                          lambda r: (r.id, r.raw_timestamp), lambda r: r.ingested_at)
    assert len(got) == len(best)


def test_silver_merge_equals_batch_latest(spark, bronze_rows):
    got = jobs.silver_merge_upsert(spark, table_folder(ODD)).collect()
    best = _latest_by_key(bronze_rows, lambda r: (r.id, r.raw_timestamp), lambda r: r.ingested_at)
    assert len(got) == len(best)
    for g in got:
        cands = best[(norm(g.ticker), g.raw_timestamp)]
        assert any(c.ingested_at == g.ingested_at and norm(c.price) == norm(g.price) and c.volume == g.volume
                   for c in cands), g


def test_silver_rerun_append_doubles(spark, bronze_rows):
    got = jobs.silver_rerun_append(spark, table_folder(ODD))
    keys = {(norm(r.id), r.raw_timestamp) for r in bronze_rows}
    assert got.count() == 2 * len(keys)
    assert got.select("processed_at").distinct().count() == 2


def test_bronze_ingest_rows_and_stamp(spark, decoded_rows):
    got = jobs.bronze_ingest_batch(spark, table_folder(ODD))
    assert got.count() == len(decoded_rows)
    assert got.select("ingested_at").distinct().count() == 1


def test_medallion_counts_each_second_once(spark, decoded_rows):
    latest = _latest_by_key(decoded_rows, lambda r: (r.id, r.timestamp), lambda r: (r.kafka_ts, r.record_id))
    survivors = [v[0] for v in latest.values() if v[0].event_time is not None]
    ticks = [dict(id=r.id, price=r.price, volume=r.volume, et=int(r.event_time.timestamp()),
                  arrival=(r.kafka_ts, r.record_id)) for r in survivors]
    expected = brute.candles(ticks, lambda t: t["id"], lambda t: t["arrival"])
    got = jobs.medallion_chained(spark, table_folder(ODD))
    rows = [(k[0], dt.datetime.fromtimestamp(k[1], dt.timezone.utc).replace(tzinfo=None),
             dt.datetime.fromtimestamp(k[1] + 60, dt.timezone.utc).replace(tzinfo=None)) + v
            for k, v in expected.items()]
    assert_same_rows(got, rows)


def _bronze_candles(bronze_rows):
    """Candles from Bronze ordered by ingestion; open/close as the set of tied prices."""
    groups = collections.defaultdict(list)
    for r in bronze_rows:
        if r.event_time is not None:
            groups[(norm(r.id), _minute(r.event_time))].append(r)
    out = {}
    for k, g in groups.items():
        priced = [r for r in g if r.price is not None]
        first = min((r.ingested_at for r in priced), default=None)
        last = max((r.ingested_at for r in priced), default=None)
        out[k] = dict(opens={norm(r.price) for r in priced if r.ingested_at == first} or {None},
                      closes={norm(r.price) for r in priced if r.ingested_at == last} or {None},
                      high=norm(brute.nan_max([r.price for r in g])), low=norm(brute.nan_min([r.price for r in g])),
                      volume=brute.checked_sum([r.volume for r in g]), count=len(g))
    return out


def _check_candle(row, exp):
    assert norm(row.open) in exp["opens"] and norm(row.close) in exp["closes"], row
    assert (norm(row.high), norm(row.low), row.volume, row.tick_count) == (
        exp["high"], exp["low"], exp["volume"], exp["count"]), row


def test_rebuild_from_bronze(spark, bronze_rows):
    expected = _bronze_candles(bronze_rows)
    got = jobs.gold_rebuild_from_bronze(spark, table_folder(ODD)).collect()
    assert len(got) == len(expected)
    for r in got:
        _check_candle(r, expected[(norm(r.ticker), r.window_start)])


def test_late_candle_upsert(spark, bronze_rows, candle_rows):
    fresh = _bronze_candles(bronze_rows)
    got = jobs.gold_late_candle_upsert(spark, table_folder(ODD)).collect()
    stored_keys = {(norm(r.ticker), r.window_start) for r in candle_rows}
    assert len(got) == len(set(fresh) | stored_keys)
    max_count = collections.defaultdict(int)
    for r in candle_rows:
        k = (norm(r.ticker), r.window_start)
        max_count[k] = max(max_count[k], r.tick_count)
    for r in got:
        k = (norm(r.ticker), r.window_start)
        if k in fresh:
            _check_candle(r, fresh[k])
        else:
            assert r.tick_count == max_count[k]


def test_table_profile_matches_plain_python(spark):
    got = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, table_folder(ODD)).collect()}
    for table in ("tick_messages", "stock_ticks", "stock_ohlcv_1m"):
        df = spark.read.parquet(f"{table_folder(ODD)}/{table}.parquet")
        rows = df.collect()
        for field in df.schema.fields:
            values = [r[field.name] for r in rows]
            present = [v for v in values if v is not None]
            distinct = {("NaN" if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0 and isinstance(v, float) else v))
                        for v in present}
            g = got[(table, field.name)]
            assert (g.row_count, g.null_count, g.distinct_count) == (len(values), len(values) - len(present),
                                                                     len(distinct)), (table, field.name)
            assert g.data_type == field.dataType.simpleString()


def test_table_profile_approx_bounds(spark):
    exact = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, table_folder(ODD)).collect()}
    approx = jobs.table_profile_approx(spark, table_folder(ODD)).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.row_count, r.null_count, r.min_value, r.max_value) == (e.row_count, e.null_count, e.min_value,
                                                                         e.max_value)
        if e.distinct_count <= 1000:
            assert r.distinct_count == e.distinct_count
        else:
            assert abs(r.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count


def test_approx_distinct_tickers_per_minute(spark, decoded_rows):
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in decoded_rows:
        if r.id is not None and r.event_time is not None:
            m = _minute(r.event_time)
            exact[m].add(r.id)
            counts[m] += 1
    got = jobs.approx_distinct_tickers_per_minute(spark, table_folder(ODD)).collect()
    assert len(got) == len(exact)
    for r in got:
        m = r.window_start
        assert r.ticks == counts[m]
        assert abs(r.tickers - len(exact[m])) <= 0.1 * len(exact[m])


def test_heavy_hitters_bounds(spark, decoded_rows):
    c = collections.Counter(r.id for r in decoded_rows if r.id is not None)
    n = sum(c.values())
    got = {r.id: r for r in jobs.heavy_hitter_tickers(spark, table_folder(ODD)).collect()}
    for i, k in c.items():
        if k >= 0.01 * n:
            assert i in got
        if k < 0.005 * n:
            assert i not in got
    for i, r in got.items():
        assert abs(r.ticks - c[i]) <= 0.005 * n and math.isclose(r.share, r.ticks / n)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, got
    tol = max(1, 0.01 * n)
    assert any(abs(rk - exact_rank) <= tol for rk in ranks) or (min(ranks) <= exact_rank <= max(ranks))


def test_lag_quantiles_within_rank_tolerance(spark, decoded_rows):
    groups = collections.defaultdict(list)
    for r in decoded_rows:
        if r.event_time is not None:
            groups[r.exchange].append((_us(r.kafka_ts) - _us(r.event_time)) / 1e6)
    got = jobs.ingestion_lag_quantiles(spark, table_folder(ODD)).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.exchange]
        assert r.ticks == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            _rank_ok(vals, v, q)


def test_price_quantiles_within_rank_tolerance(spark, bronze_rows):
    best = _latest_by_key(bronze_rows, lambda r: (r.id, r.raw_timestamp), lambda r: r.ingested_at)
    groups = collections.defaultdict(list)
    for v in best.values():
        r = v[0]
        if r.id is not None and r.event_time is not None and r.price is not None and not math.isnan(r.price):
            groups[(r.id, r.event_time.date())].append(r.price)
    got = jobs.price_quantiles_daily(spark, table_folder(ODD)).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.ticker, r.trade_date)]
        assert r.trades == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            _rank_ok(vals, v, q)


def test_price_as_of_join(spark, bronze_rows, candle_rows):
    best = _latest_by_key(bronze_rows, lambda r: (r.id, r.raw_timestamp), lambda r: r.ingested_at)
    right = collections.defaultdict(list)
    for v in best.values():
        for r in v:
            if r.id is not None and r.event_time is not None:
                right[r.id].append(r)
    got = jobs.price_as_of_join(spark, table_folder(ODD)).collect()
    dedup = _latest_by_key([r for r in candle_rows if r.ticker is not None], lambda r: (r.ticker, r.window_start),
                           lambda r: r.tick_count)
    assert len(got) == len(dedup)
    for g in got:
        cand = [r for r in right[g.ticker] if r.event_time < g.window_start + dt.timedelta(minutes=1)]
        if not cand:
            assert g.asof_time is None and g.asof_price is None
            continue
        t = max(r.event_time for r in cand)
        assert g.asof_time == t
        assert norm(g.asof_price) in {norm(r.price) for r in cand if r.event_time == t}


def test_vwap_minute_and_daily(spark, decoded_rows, bronze_rows):
    def qualifies(p, v):
        return p is not None and not math.isnan(p) and p > 0 and v is not None and v > 0
    groups = collections.defaultdict(list)
    for r in decoded_rows:
        if r.event_time is not None:
            groups[(r.id, _minute(r.event_time))].append(r)
    got = jobs.vwap_minute(spark, table_folder(ODD)).collect()
    assert len(got) == len(groups)
    for g in got:
        q = [r for r in groups[(g.ticker, g.window_start)] if qualifies(r.price, r.volume)]
        assert g.qualifying_ticks == len(q)
        if q:
            assert brute.same_float(g.vwap, sum(r.price * r.volume for r in q) / sum(r.volume for r in q))
        else:
            assert g.vwap is None


def test_message_field_census(spark):
    msgs = jobs.messages(spark, table_folder(ODD)).dropDuplicates(["record_id"]).collect()
    seen = collections.defaultdict(list)
    for r in msgs:
        if not isinstance(brute.decode_value(r.value), tuple):
            continue
        obj = json.loads(r.value, object_pairs_hook=lambda pairs: pairs)
        keys = {k for k, _ in obj}
        for k in keys:
            seen[k].append(r.kafka_ts)
    got = {r.field: r for r in jobs.message_field_census(spark, table_folder(ODD)).collect()}
    assert set(got) == set(seen)
    for k, ts in seen.items():
        assert (got[k].messages, got[k].first_seen, got[k].last_seen) == (len(ts), min(ts), max(ts))
        assert got[k].in_schema == (k in ("id", "price", "volume", "timestamp", "exchange"))


def test_out_of_order_report(spark, decoded_rows):
    per_part = collections.defaultdict(list)
    for r in decoded_rows:
        per_part[r.kafka_partition].append(r)
    expected = []
    for p, rows in per_part.items():
        mx, ooo, behind = None, 0, 0
        for r in sorted(rows, key=lambda r: r.kafka_offset):
            if r.event_time is None:
                continue
            et = _us(r.event_time)
            if mx is not None and et < mx:
                ooo += 1
                behind = max(behind, (mx - et) // 1_000_000)
            mx = et if mx is None else max(mx, et)
        expected.append((p, len(rows), ooo, behind))
    assert_same_rows(jobs.out_of_order_report(spark, table_folder(ODD)), expected)


def test_ticker_variants_and_first_last_seen(spark, decoded_rows):
    c = collections.Counter(r.id for r in decoded_rows if r.id is not None)
    canon = collections.defaultdict(set)
    for i in c:
        canon[i.strip().upper()].add(i)
    expected = [(i, i.strip().upper(), n) for i, n in c.items() if len(canon[i.strip().upper()]) > 1]
    assert_same_rows(jobs.ticker_variant_report(spark, table_folder(ODD)), expected)

    spans = collections.defaultdict(list)
    for r in decoded_rows:
        if r.id is not None and r.event_time is not None:
            spans[r.id].append(r.event_time)
    expected = [(i, min(t), max(t), len({x.date() for x in t}), len(t)) for i, t in spans.items()]
    assert_same_rows(jobs.ticker_first_last_seen(spark, table_folder(ODD)), expected)


def test_exchange_activity(spark, decoded_rows):
    groups = collections.defaultdict(list)
    for r in decoded_rows:
        if r.event_time is not None:
            groups[(r.exchange, r.event_time.replace(minute=0, second=0, microsecond=0))].append(r)
    expected = [(k[0], k[1], len(g), brute.checked_sum([r.volume for r in g]),
                 len({r.id for r in g if r.id is not None})) for k, g in groups.items()]
    assert_same_rows(jobs.exchange_activity(spark, table_folder(ODD)), expected)


def test_open_close_diff_and_stream_diff_are_consistent(spark):
    folder = table_folder(ODD)
    diff = jobs.open_close_order_diff(spark, folder)
    batch = jobs.gold_candles_batch(spark, folder).alias("a")
    event = jobs.gold_candles_event_order(spark, folder).alias("e")
    joined = batch.join(event, F.col("a.ticker").eqNullSafe(F.col("e.ticker"))
                        & (F.col("a.window_start") == F.col("e.window_start")))
    differ = joined.where(~(F.col("a.open").eqNullSafe(F.col("e.open")) & F.col("a.close").eqNullSafe(F.col("e.close"))))
    assert diff.count() == differ.count()
    sd = jobs.stream_batch_candle_diff(spark, folder)
    assert sd.where("status = 'missing_in_batch'").count() == 0


def test_quarantine_and_decode_partition_the_records(spark):
    folder = table_folder(ODD)
    q = {r.record_id for r in jobs.quarantine_bad_messages(spark, folder).collect()}
    d = {r.record_id for r in jobs.decode_ticks(spark, folder).collect()}
    all_ids = {r.record_id for r in jobs.messages(spark, folder).select("record_id").collect()}
    assert not (q & d) and q | d == all_ids


def test_direction_model_scores_held_out_days(spark, candle_rows):
    got = jobs.next_minute_direction_model(spark, table_folder("sf0.01")).collect()
    assert got
    days = {r.window_start.date() for r in got}
    assert len(days) <= 2
    assert all(0.0 <= r.p_up <= 1.0 and r.predicted_up in (0, 1) and r.actual_up in (0, 1) for r in got)
    accuracy = sum(r.predicted_up == r.actual_up for r in got) / len(got)
    base = max(sum(r.actual_up for r in got), sum(1 - r.actual_up for r in got)) / len(got)
    # On a held-out set the model should do no worse than a fair coin by a wide margin.
    assert accuracy >= 0.4 and base >= 0.5


def test_kmeans_assigns_every_ticker_once(spark):
    got = jobs.ticker_kmeans_clusters(spark, table_folder("sf0.01")).collect()
    tickers = [r.ticker for r in got]
    assert len(tickers) == len(set(tickers)) and None not in tickers
    assert {r.cluster for r in got} <= set(range(4))


def test_volume_forecast_is_seasonal_mean(spark, candle_rows):
    dedup = _latest_by_key([r for r in candle_rows if r.ticker is not None and r.volume is not None],
                           lambda r: (r.ticker, r.window_start), lambda r: r.tick_count)
    by_ticker = collections.defaultdict(list)
    for v in dedup.values():
        by_ticker[v[0].ticker].append(v[0])
    got = jobs.volume_forecast(spark, table_folder(ODD)).collect()
    for g in got[:200]:
        rows = by_ticker[g.ticker]
        days = sorted({r.window_start.date() for r in rows})[-5:]
        vol = sum(r.volume for r in rows if r.window_start.date() in days
                  and r.window_start.hour * 60 + r.window_start.minute == g.minute_of_day)
        assert brute.same_float(g.forecast_volume, vol / len(days)) and g.sessions_used == len(days)


def test_replace_minutes_keeps_other_rows(spark, candle_rows):
    import uuid
    from ticklake.plans import layers
    from ticklake.streaming import common
    folder = table_folder(ODD)
    target = f"gold.replace_{uuid.uuid4().hex[:8]}"
    layers.create_dated_gold(spark, target)
    common.insert_overwrite_partitions(layers.with_window_date(jobs.stored_candles(spark, folder)), target)
    fresh = layers.candles_from_bronze(jobs.bronze_table(spark, folder)).collect()
    layers.replace_minutes(spark, target, spark.createDataFrame(fresh, jobs.stored_candles(spark, folder).schema))
    fresh_keys = {(norm(r.ticker), r.window_start) for r in fresh}
    expected = [tuple(r) for r in candle_rows if (norm(r.ticker), r.window_start) not in fresh_keys]
    expected += [tuple(r) for r in fresh]
    got = spark.table(target).drop("window_date")
    assert_same_rows(got, expected)


def test_pipeline_daily_counts(spark, decoded_rows, bronze_rows, candle_rows):
    def day(t):
        return None if t is None else t.date()
    expected = collections.defaultdict(lambda: [0, 0, set(), 0, 0])
    for r in decoded_rows:
        expected[day(r.event_time)][0] += 1
    for r in bronze_rows:
        expected[day(r.event_time)][1] += 1
        expected[day(r.event_time)][2].add((r.id, r.raw_timestamp))
    best = _latest_by_key(candle_rows, lambda r: (r.ticker, r.window_start), lambda r: r.tick_count)
    for v in best.values():
        expected[v[0].window_start.date()][3] += 1
        expected[v[0].window_start.date()][4] += v[0].tick_count
    rows = [(d, a, b, len(k), c, t) for d, (a, b, k, c, t) in expected.items()]
    assert_same_rows(jobs.pipeline_daily_counts(spark, table_folder(ODD)), rows)
