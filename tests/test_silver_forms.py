"""Bronze with newer fields, Silver with history and validated Silver, against plain Python."""

import datetime as dt
import json
import math
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, table_folder

from ticklake import schemas
from ticklake.functions import decode
from ticklake.operators import history
from ticklake.plans import jobs
from ticklake.sources import tables

ODD = "odd"


@pytest.fixture(scope="module")
def bronze_rows(spark):
    return jobs.bronze_table(spark, table_folder(ODD)).collect()


def rank(value):
    """Sort key with NULL least and NaN greatest."""
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def same(a, b):
    return [rank(x) for x in a] == [rank(x) for x in b]


def test_newer_fields_join_the_stored_table(spark, bronze_rows):
    got = jobs.bronze_schema_evolution(spark, table_folder(ODD))
    assert got.columns == schemas.BRONZE_COLUMNS + list(decode.NEWER_FIELDS)
    old = got.where("change IS NULL AND change_percent IS NULL AND day_volume IS NULL AND quote_type IS NULL "
                    "AND market_hours IS NULL")
    stamp = got.agg(F.max("ingested_at")).first()[0]
    assert_same_rows(old.where(F.col("ingested_at") < stamp).select(*schemas.BRONZE_COLUMNS), bronze_rows)
    readers = {"double": brute._price, "bigint": brute._integer, "string": brute._text}
    expected = []
    for r in jobs.messages(spark, table_folder(ODD)).dropDuplicates(["record_id"]).collect():
        tick = brute.decode_value(r.value)
        if not isinstance(tick, str):
            fields = json.loads(r.value)
            expected.append((tick[0], tick[3], *[readers[k](fields.get(n)) for n, k in decode.NEWER_FIELDS.items()]))
    fresh = got.where(F.col("ingested_at") == stamp).select("id", "raw_timestamp", *decode.NEWER_FIELDS)
    assert_same_rows(fresh, expected)
    assert any(e[-1] is not None for e in expected)


def test_history_holds_every_version(spark, bronze_rows):
    groups = defaultdict(lambda: defaultdict(list))
    for r in bronze_rows:
        groups[r.id, r.raw_timestamp][r.ingested_at].append((r.price, r.volume, r.exchange, r.event_time))
    expected = []
    for (ticker, second), by_time in groups.items():
        kept = []
        for at in sorted(by_time):
            values = max(by_time[at], key=lambda v: [rank(x) for x in v])
            if not kept or not same(kept[-1][1], values):
                kept.append((at, values))
        for (at, (price, volume, exchange, event)), end in zip(kept, [*[k[0] for k in kept[1:]], None]):
            expected.append((ticker, second, price, volume, event, exchange, at, end))
    got = jobs.silver_history(spark, table_folder(ODD))
    assert got.columns == history.COLUMNS
    assert_same_rows(got, expected)
    assert any(e[-1] for e in expected)
    # Any earlier state is a filter.
    then = history.state_at(got, jobs.SPLIT_INSTANT.replace(tzinfo=dt.timezone.utc))
    as_of = jobs.silver_as_of(spark, table_folder(ODD))
    keys = lambda df: df.groupBy("ticker", F.to_date("event_time")).count()
    assert_same_rows(keys(then), keys(as_of).collect())


def test_validated_silver_and_its_rejects(spark, bronze_rows):
    def valid(r):
        return ((r.id or "").strip() and brute.epoch_ok(r.raw_timestamp) and r.price is not None and math.isfinite(r.price)
                and r.price > 0 and r.volume is not None and r.volume >= 0)
    best, bad = {}, []
    for r in bronze_rows:
        if not valid(r):
            bad.append(tuple(r))
            continue
        key = (r.id.strip().upper(), r.raw_timestamp)
        order = (r.ingested_at, r.price, r.volume, rank(r.exchange))
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    got = jobs.silver_validated(spark, table_folder(ODD))
    assert_same_rows(got, [(t, s, r.price, r.volume, dt.datetime.fromtimestamp(s, dt.timezone.utc), r.exchange, r.ingested_at)
                           for (t, s), (_, r) in best.items()])
    rejects = spark.table(jobs.REJECTED_TABLE)
    assert_same_rows(rejects.drop("reason"), bad)
    assert rejects.where("reason IS NULL").count() == 0
    odd = spark.createDataFrame([(" ab  \t",), ("　",), (None,)], "id string")
    from ticklake.operators.validation import clean_ticker
    assert [r[0] for r in odd.select(clean_ticker(F.col("id"))).collect()] == ["AB", "", None]


def test_catalog_lists_the_loaded_layers(spark):
    folder = table_folder(ODD)
    for _ in range(2):  # what exists stays, and loading again leaves the same rows
        rows = jobs.catalog_listing(spark, folder).collect()
    got = {(r.namespace, r.table_name): [] for r in rows}
    for r in sorted(rows, key=lambda r: r.position):
        got[r.namespace, r.table_name].append((r.column_name, r.data_type))
    declared = lambda schema: [(f.name, f.dataType.simpleString()) for f in schema.fields]
    assert got == {("bronze", "stock_ticks"): declared(schemas.BRONZE), ("gold", "stock_ohlcv_1m"): declared(schemas.GOLD),
                   ("silver", "stock_ticks_clean"): declared(schemas.SILVER)}
    counts = {r.table_name: r.row_count for r in rows}
    bronze = jobs.bronze_table(spark, folder)
    assert counts == {"stock_ticks": bronze.count(), "stock_ohlcv_1m": jobs.stored_candles(spark, folder).count(),
                      "stock_ticks_clean": bronze.select("id", "raw_timestamp").distinct().count()}


def test_columns_are_added_once(spark):
    name = tables.create_table(spark, jobs.unique_table_name("bronze", "wider"), schemas.BRONZE)
    for _ in range(2):
        tables.add_columns(spark, name, decode.NEWER_FIELDS)
    assert spark.table(name).columns == schemas.BRONZE_COLUMNS + list(decode.NEWER_FIELDS)
