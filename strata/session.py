"""Spark session settings that the operators rely on, and shared-storage paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library expects: UTC times; adaptive execution, which coalesces
# small shuffle partitions, broadcasts a join side only once its measured size
# is under the threshold, and splits skewed join partitions (one national
# dataset holds a large share of all polls); Arrow for the few pandas steps,
# in batches of limited size, since rows may hold whole reply bodies;
# RocksDB for stream state, which grows with the number of datasets and flows
# and never expires.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, sinks and lineage cuts live here.  On a cluster the
    setting names shared storage and is used as is; only a session without it
    (a test or a single-machine run) gets a fresh folder of its own.
    """
    return ensure_checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/strata/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """Use the session's ``spark.checkpoint.dir``; only when it is unset, create one under ``fallback_root``.

    On a cluster the setting names shared storage and is always used as is.
    The fallback is for single-machine runs (tests, a laptop), where a fresh
    folder under ``fallback_root`` (default: the system temporary folder) is made;
    on a cluster, where executors could not see it, a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        path = tempfile.mkdtemp(prefix="strata-checkpoints-", dir=fallback_root)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make the ``strata`` package importable by Python workers, once per session.

    Installed deployments already have it on every executor; a source checkout
    is zipped and added with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    if spark.conf.get("strata.package.shipped", "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in pkg or "dist-packages" in pkg:
        spark.conf.set("strata.package.shipped", "true")
        return
    target = os.path.join(tempfile.mkdtemp(prefix="strata-pkg-"), "strata.zip")
    with zipfile.ZipFile(target, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("strata.package.shipped", "true")
