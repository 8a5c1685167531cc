"""Column profiles kept current day by day, from what each day adds.

A profile table holds one row per day of its source: the day's rows and, for
every column, NULLs, smallest and largest value in the column's own type and a
mergeable sketch of its distinct values (about 16 KB).  The profile up to any
day is merged from those rows, so the source's earlier days are never read
again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.operators.profile import canonical
from ticklake.sources import tables
from ticklake.streaming import common

# Log2 of a sketch's registers: a standard error of 0.8%.
SKETCH_BITS = 14
DAY = "profile_date"


def _parts(field: T.StructField) -> list[Column]:
    """What one day adds to the profile of a column."""
    c = F.col(f"`{field.name}`")
    return [F.count_if(c.isNull()).alias(f"{field.name}__nulls"), F.min(c).alias(f"{field.name}__min"),
            F.max(c).alias(f"{field.name}__max"),
            F.hll_sketch_agg(canonical(field), F.lit(SKETCH_BITS)).alias(f"{field.name}__distinct")]


def day_parts(source: DataFrame, time_column: str) -> DataFrame:
    """One row per UTC date of ``time_column`` with what that day adds; a day's rows are combined before the shuffle."""
    parts = [part for field in source.schema.fields for part in _parts(field)]
    return source.groupBy(F.to_date(time_column).alias(DAY)).agg(F.count(F.lit(1)).alias("new_rows"), *parts)


def profile_days(spark: SparkSession, source: DataFrame, time_column: str, target: str,
                 since: dt.date | None = None, until: dt.date | None = None) -> str:
    """Profile the days from ``since`` up to but without ``until`` and store what each adds in ``target``.

    Only those days are read: the filter is on the time itself, so files of
    other days are skipped.  A day that is profiled again replaces its row.
    """
    if since is not None:
        source = source.where(F.col(time_column) >= F.lit(since))
    if until is not None:
        source = source.where(F.col(time_column) < F.lit(until))
    parts = day_parts(source, time_column)
    columns = [c for c in parts.columns if c != DAY] + [DAY]
    parts = parts.select(*columns)
    tables.create_table(spark, target, parts.schema, partition_by=[DAY])
    common.insert_overwrite_partitions(parts, target)
    return target


def profile_by_day(parts: DataFrame, table_name: str, schema: T.StructType) -> DataFrame:
    """A row per day and column: the profile over all rows up to that day, merged from the stored parts."""
    so_far = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entries = [F.struct(
        F.lit(f.name).alias("column_name"), F.sum(f"{f.name}__nulls").over(so_far).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg(f"{f.name}__distinct").over(so_far)).alias("distinct_count"),
        F.min(f"{f.name}__min").over(so_far).cast("string").alias("min_value"),
        F.max(f"{f.name}__max").over(so_far).cast("string").alias("max_value")) for f in schema.fields]
    rows = parts.select(DAY, "new_rows", F.sum("new_rows").over(so_far).alias("row_count"), F.array(*entries).alias("_columns"))
    return rows.select(F.lit(table_name).alias("table_name"), DAY, "new_rows", "row_count", F.inline("_columns")).select(
        "table_name", DAY, "column_name", "new_rows", "row_count", "null_count", "distinct_count", "min_value", "max_value")
