"""Test that intermediate files use the shared directory and overridden settings are restored."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from anaquel.session import (
    run_in_parallel,
    scratch_tables,
    session_settings,
    get_shared_dir,
    write_out,
)


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    # Mock a SparkSession running on a cluster.
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("/shared/checkpoints")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    files = write_out(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        files = [
            Path(file.removeprefix("file://"))
            for file in write_scratch(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_settings_are_restored_after_an_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        run_in_parallel(spark, lambda divisor: 1 / divisor, [1, 0])
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]
