"""Physical-plan properties: no Python evaluation, pruned scans, expected shuffles."""

import pytest

from support import rows_of, table_folder
from ticklake.plans import jobs, layers
from ticklake.sources import landing

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

PLAN_JOBS = ["decode_ticks", "gold_candles_event_order", "late_tick_audit", "candles_multi_width",
             "sliding_candles_5m", "reconcile_layers", "tick_quality_report", "price_as_of_join",
             "session_activity_bursts", "minute_returns", "ema_close", "out_of_order_report",
             "bronze_replay_report", "price_outlier_ticks", "open_close_order_diff", "table_profile"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, table_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_silver_is_one_shuffle_with_group_limit(spark):
    bronze = jobs.bronze_table(spark, table_folder("sf0.001"))
    silver = layers.silver_rows(bronze, layers.F.current_timestamp())
    text = _plan(silver)
    assert text.count("Exchange ") == 1 and "Exchange hashpartitioning(id" in text
    # The group limit runs on both sides of the shuffle: map side keeps one row per key.
    assert "row_number(), 1, Partial" in text and "row_number(), 1, Final" in text


def test_scans_read_only_needed_columns(spark):
    quality = _plan(jobs.tick_quality_report(spark, table_folder("sf0.001")))
    assert "raw_timestamp" not in quality.split("ReadSchema:")[1].split("\n")[0]
    decode = _plan(landing.decode_ticks(landing.read_messages(spark, table_folder("sf0.001"))))
    assert "ReadSchema: struct<record_id:bigint,kafka_ts:timestamp,value:string>" in decode


def test_as_of_filter_reaches_the_scan(spark):
    plan = _plan(jobs.bronze_as_of(spark, table_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan


def test_results_do_not_depend_on_the_session_zone(spark):
    folder = table_folder("sf0.001")
    utc = rows_of(jobs.daily_bars(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        again = rows_of(jobs.daily_bars(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == utc
