from types import SimpleNamespace

import pytest

from kerbflow import workspace
from kerbflow.session import scoped_settings


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.new_scratch_path(spark, "test") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scoped_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.kerbflow.madeUp": "1"}
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
