"""Tests for scratch paths, checkpoint directories and parallel job execution."""

from unittest.mock import Mock

import pytest

from hoopmart.session import (
    CHECKPOINT_DIR_KEY,
    run_in_parallel,
    new_scratch_path,
    get_checkpoint_dir,
)


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_configured_dir():
    session = mock_session_without_checkpoint_dir("yarn")
    session.conf = {CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    first_path = new_scratch_path(session, "x")
    second_path = new_scratch_path(session, "x")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/x-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_run_in_parallel_raises_only_after_all_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(counts) == [3, 6]
