"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ticklake job relies on.  UTC keeps casts between zoned and
# zone-less timestamps stable; AQE re-plans shuffles at run time and splits
# skewed partitions (one ticker can carry a large share of all ticks).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ticklake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above.

    On a cluster pass ``master=None`` and let the launcher decide; tests pass
    ``local[N]``.  ``shuffle_partitions`` should be sized so one shuffle
    partition stays around 100-200 MB at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # getOrCreate returns an existing session untouched; pin the zone on reuse as well.
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Make the session's time zone UTC.

    Window bounds are zone-less UTC wall-clock times and trade dates are UTC
    dates; casts between zoned and zone-less timestamps follow the session zone,
    so every job pins it before reading its inputs.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read
    from the session and used as it is.  Only where it is unset (local runs
    and tests) a fresh folder is made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ticklake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "stage", session: SparkSession | None = None):
    """Compute ``df`` once into Parquet under the shared checkpoint folder; read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single
    time (a reliable RDD checkpoint of an unpersisted plan runs it twice), and
    the stored copy survives the loss of any executor.
    """
    return stage(df, name, session)[0]


def stage(df, name: str = "stage", session: SparkSession | None = None, **options):
    """:func:`materialize` that also returns the folder, for callers that remove it later.

    ``session`` reads the stage back in another session than the one ``df``
    belongs to: a streaming micro-batch runs in a session without adaptive
    execution, and the work that follows should get it back.  ``options`` are
    those of the Parquet writer, such as ``compression``.
    """
    spark = session or df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (e.g. a per-batch stage), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
