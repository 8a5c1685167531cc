import math

import pytest
from pyspark.sql import functions as F

import brute
from support import table_folder
from ticklake import schemas
from ticklake.sources import landing

# Made-up landed messages covering each decoding rule.
DIRTY = [
    (1, '{"id":"A","price":1.5,"volume":2,"timestamp":60,"exchange":"X","z":1}', ("A", 1.5, 2, 60, "X")),
    (2, '{"id":"A","price":"abc","volume":2,"timestamp":60,"exchange":"X"}', ("A", None, 2, 60, "X")),
    (3, '{"id":"A","price":"1.5","volume":"2","timestamp":"60"}', ("A", 1.5, 2, 60, None)),
    (4, '{"id":7,"price":1,"volume":2.9,"timestamp":60}', ("7", 1.0, None, 60, None)),
    (5, '{"ID":"A","timestamp":60}', (None, None, None, 60, None)),
    (6, '{}', (None, None, None, None, None)),
    (7, '{"id":"A","price":1.5,', "not_json"),
    (8, 'junk', "not_json"),
    (9, "{'id':'A'}", "not_json"),
    (10, 'null', "not_object"),
    (11, '[{"id":"A"}]', "not_object"),
    (12, '', "empty"),
    (13, None, "null"),
    (14, '{"id":" ab ","price":NaN,"volume":300.0,"timestamp":1704067200000}',
     (" ab ", float("nan"), None, 1704067200000, None)),
    (15, '{"id":"A","exchange":"X","exchange":"Y","volume":-5,"timestamp":"1.5"}', ("A", None, -5, None, "Y")),
    (16, '  ', "empty"),
    (17, '42', "not_object"),
    (18, 'NaN', "not_object"),
    (19, '{"id":"A","timestamp":1704067200000000}', ("A", None, None, 1704067200000000, None)),
    (20, '{"id":"A"} trailing text', "not_json"),
    (21, '{"id":"A"}\n', ("A", None, None, None, None)),
]


@pytest.fixture(scope="module")
def dirty(spark):
    import datetime as dt
    rows = [(rid, "market-ticks", 0, rid, dt.datetime(2026, 3, 2, 15, 0, rid), None, v) for rid, v, _ in DIRTY]
    # Record 1 landed twice: an identical copy.
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_golden_dirty_messages(dirty):
    got = {r.record_id: r for r in landing.decode_ticks(dirty).collect()}
    for rid, _, expected in DIRTY:
        if isinstance(expected, str):
            assert rid not in got
            continue
        r = got[rid]
        assert (r.id, r.volume, r.timestamp, r.exchange) == (expected[0],) + expected[2:]
        assert brute.same_float(r.price, expected[1])
        if expected[3] is not None and abs(expected[3]) < 10**11:
            assert r.event_time is not None
        else:
            assert r.event_time is None


def test_quarantine_reasons_and_partition(dirty):
    q = {r.record_id: r.reason for r in landing.quarantine(dirty).collect()}
    decoded = {r.record_id for r in landing.decode_ticks(dirty).collect()}
    assert not (set(q) & decoded)
    assert set(q) | decoded == {rid for rid, _, _ in DIRTY}
    for rid, _, expected in DIRTY:
        if isinstance(expected, str):
            assert q[rid] == expected


def test_copies_collapse(dirty):
    assert landing.decode_ticks(dirty).where(F.col("record_id") == 1).count() == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_decode_matches_plain_python(spark, folder):
    msgs = landing.read_messages(spark, table_folder(folder))
    got = {r.record_id: r for r in landing.decode_ticks(msgs).collect()}
    reasons = {r.record_id: r.reason for r in landing.quarantine(msgs).collect()}
    raw = {r.record_id: r.value for r in msgs.select("record_id", "value").collect()}
    for rid, value in raw.items():
        expected = brute.decode_value(value)
        if isinstance(expected, str):
            assert rid not in got and reasons[rid] == expected, (rid, value)
            continue
        r = got[rid]
        assert r.id == expected[0] and brute.same_float(r.price, expected[1]), (rid, value)
        assert (r.volume, r.timestamp, r.exchange) == expected[2:], (rid, value)
        ts = expected[3]
        if brute.epoch_ok(ts):
            assert r.event_time is not None and int(r.event_time.timestamp()) == ts
        else:
            assert r.event_time is None


def test_decode_plan_has_no_python(spark):
    msgs = landing.read_messages(spark, table_folder("sf0.001"))
    plan = landing.decode_ticks(msgs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_price_nan_is_kept_as_nan(spark):
    df = spark.createDataFrame([(1, '{"id":"A","price":NaN}')], "record_id long, value string")
    df = df.withColumn("kafka_ts", F.current_timestamp())
    r = landing.decode_ticks(df).first()
    assert math.isnan(r.price)
