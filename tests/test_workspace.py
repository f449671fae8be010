"""The shared work folder comes from the session; only local sessions get a temporary one."""

from __future__ import annotations

import time

import pytest

from ridelake.sinks import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None, conf=None):
        self.master = master
        self._checkpoint = checkpoint
        self._conf = _Conf(conf or {})

    def getCheckpointDir(self):
        return self._checkpoint

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, folder):
        self._checkpoint = f"{folder}/set"


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_session_uses_its_checkpoint_folder():
    session = _Session(_Context("yarn", checkpoint="hdfs://nn/shared/ckpt"))
    assert workspace.checkpoint_folder(session) == "hdfs://nn/shared/ckpt"
    assert workspace.run_folder(session, "job").startswith("hdfs://nn/shared/ckpt/job-")


def test_cluster_session_without_a_folder_is_an_error():
    with pytest.raises(ValueError):
        workspace.checkpoint_folder(_Session(_Context("yarn")))


def test_setting_is_read_when_not_yet_applied():
    session = _Session(_Context("k8s://api", conf={"spark.checkpoint.dir": "s3a://bucket/ckpt"}))
    assert workspace.checkpoint_folder(session) == "s3a://bucket/ckpt"


def test_local_session_without_a_folder_gets_its_own():
    context = _Context("local[2]")
    folder = workspace.checkpoint_folder(_Session(context))
    assert folder.endswith("/set") and context.getCheckpointDir() == folder


def test_shuffle_files_of_stored_results_are_deleted(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    workspace.free_unused_files(spark)
    before = shuffle_files()
    stored = workspace.cut_lineage(spark.range(1000).repartition(3, "id"))
    made = shuffle_files() - before
    assert made and stored.count() == 1000
    workspace.free_unused_files(spark)
    end = time.monotonic() + 20  # Spark deletes them in the background
    while made & shuffle_files() and time.monotonic() < end:
        time.sleep(0.1)
    assert not made & shuffle_files()
