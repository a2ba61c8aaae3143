"""Shared folders for written tables, stream progress and lineage cuts.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor can reach), never a machine-local temporary
folder. Each run takes its own fresh sub-folder, so nothing needs deleting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``); the jobs
    fail clearly otherwise. A ``local`` session runs on one machine, so there
    a fresh temporary folder is shared by every task and is used when none is
    configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freightlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or keep stream "
            "progress need a shared folder that all executors can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/freightlens/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store its path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it does not exist."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(hadoop) if f.isDirectory())


def matching_files(spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str,
                   pattern: str) -> DataFrame:
    """What a batch or stream ``reader`` finds in the Parquet exports under ``folder`` that match ``pattern``.

    An export is a file or a folder of part files, whatever their names.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    if any(f.isDirectory() for f in found or []):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame as a written table in the shared folder: computed once, and with its lineage cut."""
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
