"""Session-level helpers: where jobs write their outputs and how wide text work runs.

Jobs never pick a machine-local folder on a cluster. Outputs (typed tables, quarantines, topic
folders, models, stream checkpoints) go below the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode, and registers it as the checkpoint
    folder so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tonal-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; each run gets its own, so runs never clash."""
    return f"{shared_root(spark)}/tonal/{job}/{uuid.uuid4().hex}"


def shared_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy row-local work enough tasks.

    A scan that yields fewer partitions than the cluster has cores (one large row group, say) is
    dealt round-robin over that many partitions; a scan that is already wide is left untouched, so large
    inputs pay no extra shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
