"""Tests for the command-line interface."""

from unittest.mock import patch

import pytest

from quizmill import cli
from quizmill.catalog import JOBS
from tests.support import read_bank_table


@pytest.fixture
def run(spark):
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert all(
        f"{name} {job.__doc__.split()[0]}" in help_text for name, job in JOBS.items()
    )


def test_runs_stages_sequentially_on_file_tree(spark, run, tmp_path, bank_dir, capsys):
    paper_dir = tmp_path / "tree" / "2031" / "101"
    paper_dir.mkdir(parents=True)
    text = "NĂM 2031 Mã đề 101\nCâu 1. ![](1.png)\nA. 1\nB. 22\n\nCâu 2. y\nA. 11\nB. 2"
    (paper_dir / "101.md").write_text(text, encoding="utf-8")
    (paper_dir / "1.png").write_bytes(b"figure")
    (paper_dir.parent / "result.csv").write_text(
        "ma_de,cau_hoi,dap_an\n101,1,B\n101,2,B\n"
    )
    path_args = (tmp_path / "tree", "--bank-dir", bank_dir)
    model_args = (
        "--model",
        "quizmill.adapters.offline:LongestOptionModel",
        "--rate",
        0.2,
    )

    run("load_exam_papers", *path_args)
    run("load_questions", *path_args)
    run("enrich_pending_questions", *path_args, *model_args)
    run("evaluate_model", *path_args, "--output", tmp_path / "result")

    assert "answered" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        (2, 1, 1, 1, 50.0, "50.0%")
    ]
    assert read_bank_table(spark, bank_dir, "model_calls").count() == 2
