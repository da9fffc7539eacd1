"""Session settings the operators rely on, and a shared scratch location.

Timestamps in the tables are UTC, and text timestamps without an offset are read
as UTC, so every job runs with a UTC session time zone.  Iterative jobs cut their
lineage by writing to the cluster's checkpoint folder (``spark.checkpoint.dir``);
that folder must be shared storage on a cluster, so it is read from the session.
Only a local session that names none gets a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    base = checkpoint_root(spark)
    if base is None and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        base = tempfile.mkdtemp(prefix="kiln-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if base is not None and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Python functions that run in tasks (Arrow-batched UDFs) refer to this package
    by name; the zipped package is added to every executor's path.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="kiln-pyfiles-")
    target = os.path.join(folder, "kiln.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("kiln", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's intermediate tables."""
    base = checkpoint_root(spark)
    if base is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs need a shared folder"
        )
    return f"{base.rstrip('/')}/kiln-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "round") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Later rounds then plan against a flat scan of shared storage, and a lost
    executor costs only the current round.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _hadoop(spark: SparkSession, path: str):
    """File system and path object of a path in any store that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return fs.exists(p)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    fs, p = _hadoop(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder.  Callers pass only folders that they wrote themselves in the same run."""
    fs, p = _hadoop(spark, path)
    fs.delete(p, True)


def small_batches(spark: SparkSession, limit: str = "4m") -> None:
    """Rows reach Python functions in batches of at most ``limit`` from now on.  Each task holds a
    batch in its JVM, twice while it grows, and again in its Python worker.  A session that sets
    a size of its own keeps it."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, limit)


@contextmanager
def small_broadcasts(spark: SparkSession, limit: str = "1m") -> Iterator[None]:
    """Jobs run inside join by broadcast only tables below ``limit``.  Every broadcast passes through the
    driver, and a loop of many rounds would send it megabytes in each."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    if not before.startswith("-"):
        spark.conf.set(name, limit)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Rounds:
    """Lineage cuts of one iterative job.  Each named slot holds one evolving state
    (a frontier, a visited set, ...) as written tables; a slot's tables two rounds
    old, which no plan reads any more, are deleted.  Tables cut with ``slot=None``
    stay for the job's lifetime.  Only tables this object wrote are ever removed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.slots: dict[str, list[str]] = {}

    def cut(self, df: DataFrame, slot: str | None = None) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        df.write.parquet(path)
        if slot is not None:
            paths = self.slots.setdefault(slot, [])
            paths.append(path)
            while len(paths) > 2:
                delete(self.spark, paths.pop(0))
        return self.spark.read.parquet(path)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tables(spark: SparkSession, base: str) -> list[str]:
    """Names of the Parquet tables in the folder ``base``."""
    fs, p = _hadoop(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet"))


def spread(df: DataFrame, per_core: int = 1) -> DataFrame:
    """Spread rows over all cores before heavy per-row work when the scan yields
    fewer partitions than cores (a few large files, single row groups).  Inputs
    that already have enough partitions are left as they are, so large tables
    pay no extra shuffle."""
    sc = df.sparkSession.sparkContext
    want = sc.defaultParallelism * per_core
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
