"""The job registry behind ``python -m tidemark``."""

from __future__ import annotations

from tidemark.__main__ import main
from tidemark.jobs import named_jobs


def test_registry_lists_the_jobs():
    jobs = named_jobs()
    assert len(jobs) >= 69
    for name in ["sliding_top_urls", "reconcile_payments_stateful", "running_user_count",
                 "late_rows", "batched_export", "split_url"]:
        assert name in jobs


def test_cli_runs_a_job(spark, data_root, capsys):
    assert main(["top_users", f"{data_root}/sf0.001", "--show", "2"]) == 0
    out = capsys.readouterr().out
    assert "row_num" in out and "user_name" in out


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "window_uv" in capsys.readouterr().out
