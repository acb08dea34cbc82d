"""Test the CLI and workspace directory handling."""

import json
import os
from types import SimpleNamespace

import pytest

from driftless.cli import main
from driftless.jobs.keyed import sync_keyed
from driftless.workspace import Workspace, get_checkpoint_dir
from tests.support import bag, list_files, table

KEY_VALUE_SCHEMA = "k int, v string"


def test_sync_prints_outcome_and_exits_with_return_code(
    spark, stored, tmp_path, capsys
):
    table(KEY_VALUE_SCHEMA, (1, "A"), (3, "c")).write.parquet(f"{tmp_path}/source")
    replica = stored(table(KEY_VALUE_SCHEMA, (1, "a"), (2, "b")), ["k"])
    command = ["sync", f"{tmp_path}/source", f"{replica.releases.root}/{replica.name}"]

    assert main([*command, "--dry-run"], spark) == 0
    assert json.loads(capsys.readouterr().out)["updates"] == 1
    assert main([*command, "--max-deletes", "0"], spark) == 2
    assert bag(replica.read()) == bag([(1, "a"), (2, "b")])
    assert main([*command, "--collation", "Latin1_General_CI_AS"], spark) == 0
    assert bag(replica.read()) == bag([(1, "a"), (3, "c")])


def test_job_writes_result_to_output_path(spark, data_dirs, tmp_path):
    output_path = f"{tmp_path}/changes"
    assert (
        main(
            ["job", "classify_changes", data_dirs["sf0.001"], "--output", output_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).columns == ["staff_id", "op"]


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "classify_changes\n    The people that a staff sync" in capsys.readouterr().out
    )


def test_relative_data_dir_is_not_resolved_against_warehouse_dir(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    assert bag(sync_keyed(spark, os.path.relpath(data_dir))) == bag(
        sync_keyed(spark, data_dir)
    )


def test_workspace_paths_are_under_checkpoint_dir(spark, work):
    assert work.new_path("rows").startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_workspace_clear_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "neighbour.txt").write_text("kept")
    workspace = Workspace(spark, str(tmp_path))
    workspace.store(spark.range(3), "rows")
    workspace.clear()
    assert list_files(tmp_path) == {tmp_path / "neighbour.txt"}
