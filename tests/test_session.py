from pathlib import Path
from types import SimpleNamespace

import pytest

from tillroll.session import session_settings, run_concurrently
from tillroll.workspace import materialize, create_workspace, scratch, get_shared_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_cleans_up_only_workspaces_created_in_its_scope(spark):
    outer_dir = create_workspace(spark, "before")
    with scratch():
        scratch_dirs = [
            create_workspace(spark, "inside"),
            *run_concurrently(spark, lambda: create_workspace(spark, "beside")),
        ]
        assert all(Path(folder).is_dir() for folder in scratch_dirs)
    assert [Path(folder).exists() for folder in (outer_dir, *scratch_dirs)] == [
        True,
        False,
        False,
    ]


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_session_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with pytest.raises(InterruptedError), session_settings(spark, settings):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "retail")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("team"), spark.range(3).count
    ) == ["retail", 3]
    sc.setLocalProperty("team", None)
