from __future__ import annotations

import pytest

from tablecast import cli, jobs
from tablecast.models.boosting import BoostingSettings
from tablecast.sources.workspace import Workspace


def test_prints_and_saves_job_result(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(["visit_first_rows", *path_args, "--set", "count=3"])
    assert "air_unrequested" in capsys.readouterr().out
    assert Workspace(spark, tmp_path).read("visit_first_rows_result").count() == 3


def test_overrides_settings_by_field_name():
    job_args = cli.build_job_arguments(jobs.boosting_rounds_cv, ["max_depth=3"], "out")
    assert job_args == {"output_dir": "out", "settings": BoostingSettings(max_depth=3)}
    assert (
        cli.build_job_arguments(jobs.boosted_trees_fit, ["rounds=null"], None)["rounds"]
        is None
    )
    stream_args = cli.build_job_arguments(
        jobs.weekday_stats_stream, ['interval="1 minute"'], None
    )
    assert stream_args["pace"].interval == "1 minute"


def test_rejects_unknown_parameter_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["visit_first_rows", "--input", "anywhere", "--set", "rows=3"])
    assert "takes ['count'], not rows" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)


def test_does_not_copy_result_already_saved_by_job(spark, awkward_dir, tmp_path):
    cli.main(
        ["reservation_daily_rollup", "--input", awkward_dir, "--output", str(tmp_path)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["reservation_totals"]
