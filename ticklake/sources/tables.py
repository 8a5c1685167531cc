"""Lakehouse layout: namespaces, typed tables and the ways jobs write them.

Tables live in Spark's session catalog as Parquet tables with explicit
locations under a lakehouse root, so any job (batch or streaming) and any
SQL user addresses them as ``namespace.table``.  To use a connector catalog such
as Iceberg, set ``spark.sql.catalog.<name>`` and pass ``name.namespace.table``:
that catalog then chooses the table format and location.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.session import checkpoint_root, path_exists

SESSION_CATALOG = "spark_catalog"
LAYER_NAMESPACES = ("bronze", "silver", "gold")


def lakehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Where table files go: ``root`` if given, else under the shared checkpoint folder."""
    return (root or os.path.join(checkpoint_root(spark), "lakehouse")).rstrip("/")


def create_namespaces(spark: SparkSession, root: str | None = None,
                      names: tuple[str, ...] = LAYER_NAMESPACES) -> None:
    """Create the layer namespaces if missing (idempotent)."""
    base = lakehouse_root(spark, root)
    for name in names:
        catalog, _, space = name.rpartition(".")
        place = f" LOCATION '{base}/{space}.db'" if catalog in ("", SESSION_CATALOG) else ""
        quoted = ".".join(f"`{part}`" for part in name.split("."))
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted}{place}")


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 root: str | None = None, partition_by: list[str] | None = None,
                 properties: dict[str, str] | None = None) -> str:
    """Create ``[catalog.]namespace.table`` with a fixed schema if missing; returns its name.

    Where the files outlived the catalog's entry, as they do a session without a
    metastore, the new entry finds their partitions.
    """
    namespace, table = name.rsplit(".", 1)
    create_namespaces(spark, root, (namespace,))
    catalog, _, space = namespace.rpartition(".")
    form, place, known = "", "", True
    if catalog in ("", SESSION_CATALOG):
        location = f"{lakehouse_root(spark, root)}/{space}.db/{table}"
        form, place = " USING parquet", f" LOCATION '{location}'"
        known = spark.catalog.tableExists(name) or not path_exists(spark, location)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}'='{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schemas.ddl(schema)}){form}{parts}{place}{props}")
    if partition_by and not known:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def add_columns(spark: SparkSession, name: str, columns: dict[str, str]) -> None:
    """Add the ``columns`` (name to type) that a table lacks, after its own; stored rows have NULL there."""
    missing = [f"`{c}` {kind}" for c, kind in columns.items() if c not in spark.table(name).columns]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(missing)})")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """What the catalog holds under ``catalog.namespace.table`` names: a row per declared column, with the table's rows.

    Columns that only lay out the files, such as a partition's date, are left out.
    """
    rows = []
    for name in names:
        _, namespace, table = name.split(".")
        count = spark.table(name).count()
        declared = [c for c in spark.catalog.listColumns(name) if not c.isPartition]
        rows += [(namespace, table, i, c.name, c.dataType.lower(), count) for i, c in enumerate(declared, 1)]
    return spark.createDataFrame(rows, "namespace string, table_name string, position int, column_name string, "
                                       "data_type string, row_count bigint")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def append(df: DataFrame, name: str) -> None:
    """Positional append into an existing table."""
    df.write.insertInto(name, overwrite=False)


def overwrite(df: DataFrame, name: str) -> None:
    """Replace a table's rows (for a partitioned table: only the partitions written)."""
    df.write.insertInto(name, overwrite=True)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, no ordering: the interactive check of a layer."""
    return df.limit(n)


def catalog_listing(spark: SparkSession) -> DataFrame:
    """Catalogs and namespaces visible to the session (SHOW CATALOGS / SHOW SCHEMAS)."""
    catalogs = spark.sql("SHOW CATALOGS").select(F.col("catalog"))
    current = spark.catalog.currentCatalog()
    namespaces = spark.sql("SHOW NAMESPACES").select(F.lit(current).alias("catalog"),
                                                     F.col("namespace"))
    return catalogs.join(namespaces, "catalog", "left")


def clock_literal(spark: SparkSession) -> F.Column:
    """The job's clock as one millisecond literal, fixed for the whole run.

    One value per run makes the run's rows reproducible and lets a reader
    select exactly the rows a run appended.
    """
    now = spark.sql("SELECT date_trunc('millisecond', current_timestamp()) AS t").first()["t"]
    return F.lit(now).cast("timestamp")


def compact_table(spark: SparkSession, name: str, rows_per_file: int = 5_000_000) -> str:
    """Rewrite a table's files into fewer, larger ones and swap them in atomically.

    The rows are written to a new folder beside the current one, then the
    catalog entry is pointed at it with one ``ALTER TABLE ... SET LOCATION``:
    a reader resolves either the old or the new file set, never a mix.  The
    old files are left in place for readers still using them; the old
    location is returned so that a retention job can remove it later.
    Partitioned tables keep their partitioning; each partition is rewritten.
    """
    old = table_location(spark, name)
    df = spark.table(name)
    rows = df.count()
    files = max(1, -(-rows // rows_per_file))
    parts = [r["col_name"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    partition_cols = parts[parts.index("# Partition Information") + 2:] if "# Partition Information" in parts else []
    new = f"{old.rstrip('/')}_compacted_{uuid.uuid4().hex[:8]}"
    writer = df.repartition(files, *partition_cols) if partition_cols else df.repartition(files)
    out = writer.write.mode("errorifexists")
    if partition_cols:
        out = out.partitionBy(*partition_cols)
    out.parquet(new)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    if partition_cols:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return old
