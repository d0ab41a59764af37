"""Session settings and the shared working folder.

Jobs that cut lineage or stage intermediate tables write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, S3, ABFS, ...) so that the loss of an
executor never loses data another task still needs. Only a local session without that setting gets a fresh
folder under the system temporary directory.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package on any cluster size: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and its skew handling splits hot join keys. The retry filter
# stream keeps every event id it has seen (late retries must still be dropped), so its state grows with the
# data: the RocksDB state store keeps it on local disk instead of the executor heap, and changelog
# checkpointing uploads only what changed in each micro-batch. A stream keeps the state store it started with.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the SparkContext). A local session without one
    gets a new folder under the system temporary directory; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A path under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/cloakspark/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back: short lineage that survives lost executors, and a side that
    adaptive execution can match against the pieces of a split hot key (it can't re-read an aggregation)."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, so it need not be installed on every machine."""
    sc = spark.sparkContext
    name = "cloakspark-workers.zip"
    if any(path.endswith(name) for path in sc._python_includes):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
    shutil.make_archive(archive.removesuffix(".zip"), "zip", os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
