"""Merges read and rewrite only the partitions they touch, and tables may be named with their catalog."""

import datetime as dt
from uuid import uuid4

from ticklake.sources import tables
from ticklake.streaming import common

SCHEMA = "id string, value bigint, day date"


def _table(spark, prefix=""):
    schema = spark.createDataFrame([], SCHEMA).schema
    return tables.create_table(spark, f"{prefix}silver.t{uuid4().hex[:8]}", schema, partition_by=["day"])


def test_a_merge_filters_on_the_partitions_it_touches(spark):
    name = _table(spark)
    days = [dt.date(2026, 3, d) for d in range(1, 6)] + [None]
    common.merge_by_key(spark, name, spark.createDataFrame([("A", 1, d) for d in days], SCHEMA), ["id", "day"], [], "day")
    for touched in ([days[1]], [None], [days[0], None], []):
        incoming = spark.createDataFrame([("A", 2, d) for d in touched], SCHEMA)
        stored = common.touched_partitions(spark.table(name), incoming, "day")
        assert {r["day"] for r in stored.collect()} == set(touched)
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert not touched or "PartitionFilters: []" not in plan
    incoming = spark.createDataFrame([("A", 2, days[1]), ("B", 2, None)], SCHEMA)
    common.merge_by_key(spark, name, incoming, ["id", "day"], [], "day", incoming_wins=True)
    got = {(r["id"], r["day"]): r["value"] for r in spark.table(name).collect()}
    assert got == {**{("A", d): 1 for d in days}, ("A", days[1]): 2, ("B", None): 2}


def test_a_table_named_with_its_catalog_is_the_same_table(spark):
    name = _table(spark, "spark_catalog.")
    rows = spark.createDataFrame([("A", 1, dt.date(2026, 3, 1))], SCHEMA)
    common.merge_by_key(spark, name, rows, ["id"], [], "day")
    assert spark.table(name.removeprefix("spark_catalog.")).collect() == rows.collect()
