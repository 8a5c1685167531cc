"""Streams over tables that are stored as folders of part files, as Spark writes them."""

import pytest

from support import assert_same_rows, table_folder
from ticklake.plans import jobs


def _as_folder(spark, tmp_path, name):
    """A copy of a small table in two part files, under a new data folder."""
    rows = spark.read.parquet(f"{table_folder('sf0.001')}/{name}.parquet")
    rows.repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [jobs.stream_dedup_retries, jobs.bronze_ingest_stream])
def test_streams_read_a_topic_stored_as_a_folder(spark, tmp_path, job):
    got = job(spark, _as_folder(spark, tmp_path, "tick_messages")).drop("ingested_at")
    expected = job(spark, table_folder("sf0.001")).drop("ingested_at")
    assert expected.count() > 0
    assert_same_rows(got, expected.collect())


@pytest.mark.parametrize("job", [jobs.stream_gold_from_silver, jobs.silver_dedup_stream])
def test_streams_read_bronze_stored_as_a_folder(spark, tmp_path, job):
    got = job(spark, _as_folder(spark, tmp_path, "stock_ticks"))
    expected = job(spark, table_folder("sf0.001"))
    assert expected.count() > 0
    assert_same_rows(got, expected.collect())
