"""Records, keys and dates that earlier work has written must survive later work."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import functions as F
from test_streaming import _gold_paths, _landed_files, _record

from ticklake import schemas
from ticklake.functions import decode
from ticklake.plans import layers
from ticklake.sources import landing, tables
from ticklake.streaming import common, gold
from ticklake.streaming import layers as stream_layers


def _name(space):
    return f"{space}.t{uuid4().hex[:8]}"


def test_records_that_land_an_hour_late_are_kept(spark, tmp_path):
    late = [_record(100 + i, 60 * i, 5) for i in range(5)]
    for row in late:
        row["kafka_ts"] -= dt.timedelta(hours=1)
    folder = str(tmp_path / "in")
    _landed_files(folder, [[_record(i, 60 * i, 1) for i in range(5)], [_record(9, 900, 2)], late + late[:2]])
    records = landing.read_message_stream(spark, folder, max_files_per_trigger=1)
    name = _name("bronze")
    common.run_to_end(stream_layers.start_bronze_stream(spark, records, name, str(tmp_path / "c"), trigger="available-now"))
    assert spark.table(name).count() == 11

    paths, shown = _gold_paths(tmp_path, "gold"), _name("gold")
    for _ in range(2):  # the second run finds nothing new
        common.run_to_end(gold.start_gold_stream(spark, records, paths, trigger="available-now", target=shown))
    candles = spark.table(shown)
    assert candles.columns == [*schemas.GOLD_COLUMNS, "window_date"]
    assert candles.groupBy("ticker", "window_start").count().where("count > 1").count() == 0
    open_ = spark.read.parquet(paths.state).where(
        F.col("batch_id") == spark.read.parquet(paths.state).agg(F.max("batch_id")).first()[0])
    counted = candles.agg(F.sum("tick_count")).first()[0] + open_.agg(F.sum("tick_count")).first()[0]
    assert counted + gold.read_late(spark, paths).count() == 11


def test_overlapping_partition_writes_keep_all_dates(spark):
    schema = "value bigint, day date"
    name = _name("silver")
    tables.create_table(spark, name, spark.createDataFrame([], schema).schema, partition_by=["day"])
    days = [dt.date(2026, 3, d) for d in range(1, 7)]
    rows = [spark.createDataFrame([(d.day, d)], schema) for d in days]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda r: common.insert_overwrite_partitions(r, name), rows))
    assert sorted(r["day"] for r in spark.table(name).collect()) == days
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_a_second_chained_run_keeps_earlier_keys(spark):
    names = [_name(s) for s in ("bronze", "silver", "gold")]
    for first in (0, 100):
        rows = [_record(first + i, first + i, 1 + i) for i in range(3)] + [_record(first + 9, 0, first)]
        layers.run_medallion(spark, spark.createDataFrame(rows, schemas.MESSAGES), *names)
    got = spark.table(names[1])
    assert got.count() == 3 + 3
    assert got.orderBy("event_time").first()["price"] == 100


def test_only_a_single_object_decodes(spark):
    good = ['{"id":"A"}', '{"id":"A"} \n', '{"id":"}"}', '{"id":"A","x":{"y":[1,{}]}}', '{}', '{"id":"A","price":NaN,"x":{}}']
    bad = ['{"id":"A"}{"id":"B"}', '{"id":"A"} x}', '{"id":"A"}]}', '{"id":"A"},{"id":"B"}', '{"id":"A"}}', 'null', '[{}]']
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    parsed = decode.parse_message(F.col("value"))
    got = {r["value"]: bool(r["ok"]) for r in rows.select("value", decode.is_object(parsed, F.col("value")).alias("ok")).collect()}
    assert got == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}
    prices = ["12", "-1.5e3", " 7.", "12d", "0x1p3", "1f", "n/a"]
    got = [r["p"] for r in spark.createDataFrame([(p,) for p in prices], "t string").select(
        decode.to_price(F.col("t")).alias("p")).collect()]
    assert got == [12.0, -1500.0, 7.0, None, None, None, None]
