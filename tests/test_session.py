"""Tests for output folder resolution and concurrent execution of Spark actions."""

from unittest.mock import Mock

import pytest

from barwright.errors import BarwrightError
from barwright.session import run_concurrently, resolve_output_folder, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_output_folder_defaults_to_unique_path_in_shared_folder():
    session = make_mock_session("yarn", "hdfs:///shared/")
    first = resolve_output_folder(session)
    second = resolve_output_folder(session)
    assert first.startswith("hdfs:///shared/barwright-") and first != second
    assert resolve_output_folder(session, "hdfs:///mine") == "hdfs:///mine"


def test_checkpoint_dir_is_required_except_in_local_mode():
    local_session = make_mock_session("local[2]", None)
    get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(BarwrightError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
