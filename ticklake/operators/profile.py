"""Column profiles of a table, as a data catalog shows them.

Two passes per table, both plain hash or keyless aggregates:

1. one keyless aggregate computes, for every column at once, the NULL count
   and min/max (a single row, combined map-side);
2. exact distinct counts unpivot each row into (column, value as canonical
   text) pairs and count distinct pairs per column: a hash aggregate whose
   map side already drops repeated values, so only distinct pairs cross the
   shuffle.  Canonical text keeps the comparison of the native type: one NaN,
   -0.0 equal to 0.0, strings compared exactly.

Several ``count(DISTINCT ...)`` in one aggregate would instead be planned as an
Expand feeding a sort-based aggregate keyed by every column.

The approximate profile replaces pass 2 by HyperLogLog++ sketches in pass 1
and recounts exactly only the columns whose estimate is small, where the
exact count is cheap and an estimate's error would show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.session import materialize

EXACT_BELOW = 5_000

def canonical(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _base(df: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"),
                 F.min(c).cast("string").alias(f"_min{i}"), F.max(c).cast("string").alias(f"_max{i}")]
    return df.agg(*aggs, *(extra or []))


def _per_column(df: DataFrame, base_row: DataFrame) -> DataFrame:
    """One row per column from the single base row: name, type, rows, NULLs, min, max."""
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count"), F.col(f"_min{i}").alias("min_value"),
                        F.col(f"_max{i}").alias("max_value"))
               for i, f in enumerate(df.schema.fields)]
    return base_row.select(F.col("_rows").alias("row_count"), F.inline(F.array(*entries)))


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column: (column_name, distinct_count)."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), canonical(f).alias("v")) for f in fields])).alias("_p"))
    pairs = pairs.select("_p.column_name", "_p.v").where(F.col("v").isNotNull())
    return (pairs.distinct().groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_count")))


def _assemble(table_name: str, per_column: DataFrame, distinct: DataFrame) -> DataFrame:
    out = per_column.join(distinct, "column_name", "left")
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "data_type",
                      F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
                      F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
                      "min_value", "max_value")


def profile(table_name: str, df: DataFrame) -> DataFrame:
    """Exact per-column profile: type, rows, NULLs, distinct non-NULL values, min, max."""
    return _assemble(table_name, _per_column(df, _base(df)), distinct_counts(df))


def profile_approx(table_name: str, df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per-column profile with HyperLogLog++ distinct counts; small counts recounted exactly."""
    fields = df.schema.fields
    sketches = [F.approx_count_distinct(F.col(f"`{f.name}`"), rsd).alias(f"_d{i}") for i, f in enumerate(fields)]
    base_row = materialize(_base(df, sketches), "profile")
    first = base_row.first()
    estimates = [(f.name, int(first[f"_d{i}"])) for i, f in enumerate(fields)]
    small = [name for name, est in estimates if est < EXACT_BELOW]
    spark = df.sparkSession
    approx = spark.createDataFrame([(n, e) for n, e in estimates if n not in small],
                                   "column_name string, distinct_count bigint")
    if small:
        approx = approx.unionByName(distinct_counts(df, small))
    return _assemble(table_name, _per_column(df, base_row), approx)
