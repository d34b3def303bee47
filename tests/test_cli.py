"""Tests for the command-line interface."""

import json

import pytest

from tallyline import cli
from tallyline.plans.catalog import JOBS
from tests.feeds import read_report_lines, write_text


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_subcommand_with_matching_defaults(job):
    parsed_args = vars(cli.build_parser().parse_args([job, "--inputs", "somewhere"]))
    assert (JOBS[job].__kwdefaults__ or {}).items() <= parsed_args.items()


def test_job_runs_from_feed_paths_and_prints_metrics(spark, tmp_path, capsys):
    write_text(tmp_path, crawl=["1: 2 2 3", "junk"])
    arguments = [
        "--feed",
        f"link_lines={tmp_path}/crawl.txt",
        "--n",
        "2",
        "--output",
        f"{tmp_path}/report",
    ]
    assert (
        cli.main(["top_linked_pages", *arguments, "--save", f"{tmp_path}/table"]) == 0
    )
    assert read_report_lines(tmp_path / "report") == ["3\t1", "2\t2"]
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["link_lines.skipped"] == 1
    )


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert cli.main(["orphan_pages", "--inputs", f"{tmp_path}/missing"]) == 1
    assert "no feed named link_lines" in capsys.readouterr().err


def test_rejects_unknown_feed():
    with pytest.raises(SystemExit):
        cli.main(["orphan_pages", "--feed", "links=somewhere"])
