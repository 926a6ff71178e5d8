"""Where jobs write: the shared folder rule."""

from __future__ import annotations

import pytest

from adlens.config import new_run_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn", {}))


def test_configured_folder_is_used_and_registered_once():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_dir(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.dir == "hdfs://nn/shared/ckpt/"
    first = new_run_dir(session, "job")
    assert first.startswith("hdfs://nn/shared/ckpt/job/run-") and first != new_run_dir(session, "job")


def test_local_session_gets_a_private_folder_once():
    session = _Session("local[2]", {})
    first = shared_dir(session)
    assert first == shared_dir(session)
