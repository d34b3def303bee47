"""Tests for running corpus jobs from the CLI."""

from tallyline import cli
from tallyline.llm.jobs import JOBS


def test_runs_job_with_cli_options(spark, small, tmp_path):
    arguments = [
        "--inputs",
        small,
        "--k",
        "2",
        "--query-every",
        "100",
        "--save",
        f"{tmp_path}/found",
        "--show",
        "0",
    ]
    assert cli.main(["nearest_embeddings", *arguments], JOBS) == 0
    assert spark.read.parquet(f"{tmp_path}/found").count() == 2 * 5
