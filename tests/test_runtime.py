from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock, call

import pytest

from basinframe import cli, runtime
from basinframe.plans import hydrology
from basinframe.sinks.artifacts import OUTPUT_SETTING
from tests.support import assert_rows, write_raw_tables, report


def session_stub(master, configured_checkpoint_dir, active_checkpoint_dir=None):
    stub = Mock()
    stub.conf.get.return_value = configured_checkpoint_dir
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = active_checkpoint_dir
    return stub


@pytest.mark.parametrize(
    ("in_use", "switches"),
    [(None, True), ("file:/tmp/1", True), ("hdfs://name/shared/1", False)],
)
def test_uses_configured_checkpoint_dir(in_use, switches):
    session = session_stub("yarn", "hdfs:///shared", in_use)
    assert runtime.get_checkpoint_dir(session) == "hdfs:///shared"
    assert (
        session.sparkContext.setCheckpointDir.mock_calls
        == [call("hdfs:///shared")] * switches
    )


def test_checkpoint_dir_setting_is_optional_only_in_local_mode():
    assert Path(runtime.get_checkpoint_dir(session_stub("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(session_stub("yarn", None))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(2).count, spark.range(1).count
    ) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_session_settings_are_restored_after_an_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), runtime.session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("job", ["top_categories", "risk_fusion"])
def test_cli_writes_job_output(job, data_dir, tmp_path):
    cli.main([job, "--data-dir", data_dir, "--output-dir", str(tmp_path)])
    assert report(tmp_path, job)["rows"] > 0


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_study_parameters_and_output_dir_are_configurable(spark, tmp_path):
    def make_reading(level, latitude):
        return 1, "2020-01-01", level, latitude, "-74", datetime(2026, 1, 1)

    readings = [
        make_reading("1", "4"),
        make_reading("7", "50"),
        make_reading("9", "50"),
    ]
    data_dir = write_raw_tables(tmp_path, river_levels=readings)
    output_dir = tmp_path / "out"
    study_args = ["--box", "49,51,-75,-73", "--max-level", "8"]
    cli.main(
        [
            "hydrology_monthly",
            "--data-dir",
            data_dir,
            "--output-dir",
            str(output_dir),
            *study_args,
        ]
    )
    artifact_path = str(output_dir / "hydrology_monthly")
    assert_rows(spark.read.parquet(artifact_path), [(date(2020, 1, 31), 7.0, 0.0)])

    with runtime.session_settings(spark, {OUTPUT_SETTING: str(output_dir)}):
        hydrology.hydrology_monthly(spark, data_dir)
    assert_rows(spark.read.parquet(artifact_path), [(date(2020, 1, 31), 1.0, 0.0)])
