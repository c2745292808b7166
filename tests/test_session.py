import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from costloom.session import (
    in_background,
    materialize,
    scratch_folder,
    get_shared_dir,
    staged,
)
from tests.support import Stop, collect_sorted_rows, settings


@pytest.fixture
def configured_folder(spark, tmp_path) -> Path:
    """A folder that the session names in ``spark.checkpoint.dir`` for one test."""
    materialize(spark.range(1))
    conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, conf), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        yield tmp_path


def test_scratch_folder_is_under_checkpoint_dir(spark, configured_folder):
    assert scratch_folder(spark).startswith(f"{configured_folder}/")


def test_raises_on_cluster_without_shared_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_staging_cleans_up_only_its_own_files_on_failure(spark, configured_folder):
    unrelated_file = configured_folder / "not ours"
    unrelated_file.touch()
    with pytest.raises(Stop), staged(spark.range(2)) as staged_df:
        assert collect_sorted_rows(staged_df) == [(0,), (1,)]
        assert all(str(configured_folder) in file for file in staged_df.inputFiles())
        raise Stop
    assert list(configured_folder.iterdir()) == [unrelated_file]


def test_items_are_batched_while_background_action_is_running(spark):
    started = threading.Event()
    resume = threading.Event()
    calls = []

    def action(items):
        started.set()
        resume.wait(10)
        calls.append(items)

    with in_background(spark, action) as submit:
        submit([1])
        started.wait(10)
        submit([2])
        submit([3, 4])
        resume.set()
    assert calls == [[1], [2, 3, 4]]


def test_background_exception_propagates_to_caller(spark):
    def action(_):
        raise Stop

    with pytest.raises(Stop), in_background(spark, action) as submit:
        submit([1])


def test_materialized_dataframe_can_be_joined_with_its_source(spark):
    df = spark.range(5).selectExpr("id + 1 AS number")
    assert df.join(materialize(df.limit(2)), "number", "left_semi").count() == 2
