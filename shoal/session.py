"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: adaptive execution (runtime broadcast
#: decisions, partition coalescing, skew-join splitting), UTC wall clock so
#: timestamp arithmetic never crosses a daylight-saving edge, ANSI-safe
#: division handled in code with ``try_divide``.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoal",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster leave ``master`` as None so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession, name: str, unique: bool = False) -> str:
    """Folder for tables a job writes or checkpoints.

    One rule everywhere: the shared folder the cluster names in
    ``spark.checkpoint.dir`` (or a checkpoint folder set on the context),
    else a folder under the warehouse, which executors share too.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    path = os.path.join(base, "shoal", name)
    if unique:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def set_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder where the cluster names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))


_SHIPPED: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make ``shoal`` importable in Python workers (for ``applyInPandas``).

    Zips the installed package once per session and adds it with
    ``addPyFile``, Spark's own mechanism for distributing Python code to
    every executor.  A cluster that installs the package on its nodes can
    skip this; it is harmless there.
    """
    import zipfile

    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="shoal-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(sc)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it
    back.  Used to cut long lineages and to compute once a table that feeds
    several branches; unlike ``checkpoint`` it runs the plan a single time,
    and Spark then knows the table's size when it plans joins."""
    spark = df.sparkSession
    path = work_dir(spark, name, unique=True)
    df.write.mode("overwrite").parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[staged] = path
    return staged


# Folders that ``stage`` made in this process, by the table that reads them.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def release(df: DataFrame) -> None:
    """Delete the files behind a table that ``stage`` returned, once nothing
    reads it any more.  Other tables are left alone."""
    path = _STAGED.pop(df, None)
    if path:
        sc = df.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
