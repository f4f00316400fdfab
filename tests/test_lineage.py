"""Test checkpoint directory selection."""

from unittest.mock import Mock

import pytest

from stayledger.plans.lineage import checkpoint_dir


def session(master: str, configured_dir: str | None, in_use: str | None = None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = in_use
    return spark


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1"])
def test_uses_configured_checkpoint_dir(in_use):
    spark = session("yarn", "hdfs:///shared", in_use)
    checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_set_only_once():
    spark = session("yarn", "hdfs:///shared/", in_use="hdfs://master/shared/1")
    assert checkpoint_dir(spark) == "hdfs://master/shared/1"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_only_local_session_falls_back_to_temp_dir():
    local_spark = session("local[2]", None)
    checkpoint_dir(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("yarn", None))
