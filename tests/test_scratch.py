"""Where intermediate results go when the session names no folder."""

from types import SimpleNamespace

import pytest

from carveout.sources.scratch import checkpoint_root


def session(option, folder):
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: option), sparkContext=SimpleNamespace(getCheckpointDir=lambda: folder))


def test_option_then_context_folder_then_failure():
    assert checkpoint_root(session("hdfs:///a/", "hdfs:///b")) == "hdfs:///a"
    assert checkpoint_root(session(None, "hdfs:///b/")) == "hdfs:///b"
    with pytest.raises(RuntimeError, match="checkpoint"):
        checkpoint_root(session(None, None))
