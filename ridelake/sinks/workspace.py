"""A shared folder for datasets that jobs write and then read back.

On a cluster the folder is the one the session names in
``spark.checkpoint.dir``, which every executor can reach. Only a local
session without that setting gets a fresh temporary folder of its own, which
is then also set as the checkpoint folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_MADE: set[str] = set()


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local one only for local sessions."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ridelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, which may be any Hadoop URI."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint folder for one run of a job."""
    folder = f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(folder)
    return folder


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``run_folder`` made in this process, once nothing reads it."""
    if folder not in _MADE:
        raise ValueError(f"not a run folder of this process: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.remove(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and stored in the shared checkpoint folder.

    They are cached until they are stored, as Spark would otherwise compute
    them once to count them and again to write them.
    """
    checkpoint_folder(df.sparkSession)
    cached = df.persist()
    stored = cached.select("*").checkpoint()
    cached.unpersist()
    return stored


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files, and any checkpoints it may clean, of results that nothing refers to.

    It does so when the driver collects its garbage, which may come too late for the disks if a job shuffles much.
    """
    gc.collect()
    spark._jvm.System.gc()
