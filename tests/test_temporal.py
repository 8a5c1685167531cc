import datetime as dt

from pyspark.sql import functions as F

from support import assert_same_rows
from ticklake.operators import temporal


def T(day, h, m, s=0):
    return dt.datetime(2026, 3, day, h, m, s)


def test_asof_join_across_days_and_ties(spark):
    left = spark.createDataFrame(
        [("A", T(2, 10, 0)), ("A", T(3, 0, 0)), ("A", T(3, 9, 0)), ("A", T(4, 12, 0)), ("B", T(2, 10, 0)),
         ("C", T(2, 10, 0))],
        "ticker string, window_end timestamp")
    right = spark.createDataFrame(
        [("A", T(2, 9, 0), 1.0), ("A", T(2, 23, 59, 59), 2.0), ("A", T(3, 9, 0), 3.0), ("A", T(3, 8, 0), None),
         ("B", T(2, 10, 0), 5.0), ("C", T(1, 12, 0), 7.0)],
        "ticker string, event_time timestamp, price double")
    got = temporal.asof_join(left, right, "ticker", F.col("window_end"), "event_time", "price")
    assert_same_rows(got, [
        ("A", T(2, 10, 0), T(2, 9, 0), 1.0),           # same day
        ("A", T(3, 0, 0), T(2, 23, 59, 59), 2.0),      # ends at midnight: the previous day's last tick
        ("A", T(3, 9, 0), T(3, 8, 0), None),           # a tick at exactly the end is excluded; NULL price kept
        ("A", T(4, 12, 0), T(3, 9, 0), 3.0),           # no tick that day: carried from an earlier day
        ("B", T(2, 10, 0), None, None),                # only a tick at the end itself
        ("C", T(2, 10, 0), T(1, 12, 0), 7.0),          # day without ticks, earlier day has one
    ])


def test_bursts_split_on_a_minute_of_silence(spark):
    rows = [("A", T(2, 10, 0, 0), 1), ("A", T(2, 10, 0, 59), None), ("A", T(2, 10, 0, 59), 2),
            ("A", T(2, 10, 1, 59), 3), ("B", T(2, 10, 0, 0), None), (None, T(2, 10, 0, 0), 9),
            ("A", None, 4)]
    df = spark.createDataFrame(rows, "id string, event_time timestamp, volume long")
    got = temporal.bursts(df, 60)
    assert_same_rows(got, [("A", T(2, 10, 0, 0), T(2, 10, 1, 59), 3, 3), ("A", T(2, 10, 1, 59), T(2, 10, 2, 59), 1, 3),
                           ("B", T(2, 10, 0, 0), T(2, 10, 1, 0), 1, None)])


def test_silence_gaps_stay_within_a_day(spark):
    rows = [("A", T(2, 10, 0)), ("A", T(2, 10, 0)), ("A", T(2, 10, 5)), ("A", T(2, 10, 10, 1)),
            ("A", T(2, 23, 59)), ("A", T(3, 0, 30))]
    df = spark.createDataFrame(rows, "id string, event_time timestamp")
    got = temporal.silence_gaps(df, 300)
    assert_same_rows(got, [("A", T(2, 10, 5), T(2, 10, 10, 1), 301), ("A", T(2, 10, 10, 1), T(2, 23, 59), 49739)])


def test_bursts_run_across_midnight(spark):
    rows = [("A", T(2, 23, 59, 30), 1), ("A", T(3, 0, 0, 10), 2), ("A", T(3, 0, 5, 0), 3), ("A", T(4, 0, 5, 30), 4)]
    df = spark.createDataFrame(rows, "id string, event_time timestamp, volume long")
    got = temporal.bursts(df, 60)
    assert_same_rows(got, [("A", T(2, 23, 59, 30), T(3, 0, 1, 10), 2, 3), ("A", T(3, 0, 5, 0), T(3, 0, 6, 0), 1, 3),
                           ("A", T(4, 0, 5, 30), T(4, 0, 6, 30), 1, 4)])
