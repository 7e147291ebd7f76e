"""Tests for the CLI and scratch directory management."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from calibrant.cli import main
from calibrant.plans.catalog import JOBS
from calibrant.session import (
    CHECKPOINT_DIR_KEY,
    materialize_columns,
    release_scratch,
    new_scratch_folder,
    get_shared_folder,
)
from tests.support import SQL_STATEMENTS, assert_matches_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}: " in stdout for name in JOBS)


def test_run_writes_job_output(spark, made_up_tables, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "--quiet",
            "run",
            "forecast_rmse",
            "--tables",
            made_up_tables,
            "--output",
            output,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output), made_up_tables, SQL_STATEMENTS["forecast_rmse"]
    )


def test_run_accepts_alpha_override(spark, made_up_tables, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "--quiet",
            "run",
            "approx_thresholds",
            "--tables",
            made_up_tables,
            "--alpha",
            "0.2",
            "--output",
            output,
        ]
    )
    assert {row.alpha for row in spark.read.parquet(output).collect()} == {0.2}


def test_run_accepts_model_settings(spark, made_up_tables, tmp_path):
    output = str(tmp_path / "result")
    settings = '{"max_rounds": 2, "max_leaves": 2}'
    base_args = [
        "--quiet",
        "run",
        "frequency_early_stopping",
        "--tables",
        made_up_tables,
    ]
    main([*base_args, "--settings", settings, "--output", output])
    assert spark.read.parquet(output).count() == 3


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["forecast_rmse", "--state", "somewhere"]]
)
def test_run_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--tables", "anywhere"])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "trial")
    second = new_scratch_folder(spark, "trial")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_release_scratch_deletes_only_current_run_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    (checkpoint_dir / "someone else's").mkdir()
    materialize_columns(spark.range(3))
    assert list(checkpoint_dir.glob("scratch-*/table-*"))
    release_scratch(spark)
    assert (
        not list(checkpoint_dir.glob("scratch-*"))
        and (checkpoint_dir / "someone else's").exists()
    )
    assert materialize_columns(spark.range(3)).count() == 3


def test_cluster_session_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_spark)
