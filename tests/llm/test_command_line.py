from __future__ import annotations

import pytest

from tablecast.llm import jobs
from tablecast.llm.__main__ import main
from tablecast.sources.workspace import Workspace
from tests.support import to_pandas


def test_runs_job_with_parameters_and_saves_result(spark, data_dir, tmp_path, capsys):
    main(
        [
            "nearest_embeddings",
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
            "--set",
            "k=2",
        ]
    )
    assert "query_id" in capsys.readouterr().out
    saved_pdf = to_pandas(Workspace(spark, tmp_path).read("nearest_embeddings_result"))
    assert set(saved_pdf.query_id.value_counts()) == {2}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["source_mixture", "--input", "anywhere", "--set", "epochs=3"])
    assert "max_epochs" in capsys.readouterr().err
