"""Tests for checkpoints, temporary session settings and concurrent actions."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from weatherwork.session import default_settings, run_concurrently
from weatherwork.workspace import (
    checkpoint_with_metrics,
    make_unique_path,
    get_shared_dir,
)


def make_cluster_session(configured_dir, in_use=None):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = in_use
    session.conf.get.return_value = configured_dir
    return session


@pytest.mark.parametrize("in_use", [None, "file:/tmp/elsewhere/1"])
def test_cluster_uses_configured_checkpoint_dir(in_use):
    session = make_cluster_session("hdfs:///shared", in_use)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_set_only_once():
    session = make_cluster_session(
        "hdfs:///shared/", in_use="hdfs://host:8020/shared/1"
    )
    assert get_shared_dir(session) == "hdfs://host:8020/shared/1"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))


def test_generated_paths_are_unique_and_under_shared_dir(spark):
    first_path = make_unique_path(spark, "job")
    second_path = make_unique_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_shared_dir(spark))


def test_checkpoint_collects_metrics(spark):
    df, metrics = checkpoint_with_metrics(
        spark.range(10), n=F.count("*"), top=F.max("id")
    )
    assert metrics == {"n": 10, "top": 9}
    assert df.count() == 10


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
