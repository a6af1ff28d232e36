"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (stored timestamps are UTC instants and their
    text must not depend on where the job runs) and make this package importable in
    the Python workers that run its Arrow-batched functions."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Runtime re-planning: coalesce small shuffle partitions, broadcast sides whose
    # measured size is small, and split partitions of hot join keys.
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send a zip of this package to every executor once per application, the same
    as passing it with ``--py-files``."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidewater-pkg-"), "tidewater.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...): checkpoints, stream state and
    intermediate tables live there so they survive lost executors. Only when it is
    unset in a local-mode session, as in tests, a private folder is created and
    registered; on a cluster an unset folder is an error, since a folder on one
    machine is invisible to the executors and lost with that machine.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach (HDFS, S3, ...)")
        path = tempfile.mkdtemp(prefix="tidewater-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
