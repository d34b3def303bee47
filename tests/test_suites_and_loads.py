"""Tests for report suites and load jobs, both of which overwrite their previous output."""

import pytest

from tallyline.plans import loads, suites
from tallyline.sinks.quarantine import QUARANTINE, RECORDS
from tallyline.sources.feeds import read_feed
from tests.comparison import assert_same_rows
from tests.feeds import read_report_lines, make_visit_line, write_text
from tests.parallel import parametrize_concurrently


def test_rerun_overwrites_complete_and_partial_output(spark, tmp_path):
    output = tmp_path / "reports"

    def run_report(*lines: str) -> None:
        inputs = write_text(tmp_path / str(len(lines)), link_lines=lines)
        suites.title_and_link_reports(
            spark, inputs, job="orphan_pages", output=output, strict=True
        )

    def read_output() -> list[str]:
        return sorted(
            row.value for row in spark.read.text(f"{output}/orphan_pages").collect()
        )

    run_report("1: 2")
    assert read_output() == ["1"]
    run_report("3: 1", "4:")
    assert read_output() == ["3", "4"]
    with pytest.raises(suites.JobFailedError):
        run_report("5:", "6:", "junk")
    assert read_output() == ["3", "4"]

    for stale_dir in (
        "orphan_pages",
        "orphan_pages/_temporary/0",
        "_pending-0/orphan_pages",
    ):
        write_text(output / stale_dir, **{"part-99999": ["left by a run that died"]})
    run_report("7: 8", "8: 9", "9:", "9:")
    assert read_output() == ["7"]
    assert_same_rows(spark.read.text(str(output), recursiveFileLookup=True), [("7",)])
    assert read_report_lines(output / "_superseded" / "orphan_pages-000001") == ["1"]


def test_suite_stops_at_first_failed_job(spark, tmp_path):
    side_inputs = {"stop_words": [], "delimiter_lines": [], "league_lines": []}
    inputs = write_text(tmp_path, title_lines=["a"], link_lines=["x"], **side_inputs)
    with pytest.raises(suites.JobFailedError, match="malformed line") as exc_info:
        suites.title_and_link_reports(
            spark, inputs, output=tmp_path / "reports", strict=True
        )
    assert exc_info.value.job == "orphan_pages"
    written_reports = {folder.name for folder in (tmp_path / "reports").iterdir()}
    assert written_reports == {
        "title_word_count",
        "top_title_words",
        "top_title_word_stats",
    }


def test_visit_suite_writes_sample_without_returning_it(spark, tmp_path):
    line = make_visit_line(arrival="1/5/2010 9:10", appointment="1/5/2010 9:00")
    inputs = write_text(tmp_path, visit_lines=[line])
    result = suites.visit_reports(
        spark, inputs, percentage=100, output=tmp_path / "out"
    )
    assert read_report_lines(tmp_path / "out" / "visit_sample") == [line]
    returned_reports = {row.report for row in result.collect()}
    assert returned_reports == {
        "top_visitor_host_pairs",
        "visitor_history",
        "hourly_punctuality",
    }


def test_suite_rejects_unknown_job(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown job"):
        suites.visit_reports(spark, tmp_path, job="orphan_pages")


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    inputs = write_text(
        tmp_path, link_lines=[f"{page}:" for page in range(1500, 0, -1)]
    )
    result = suites.title_and_link_reports(spark, inputs, job="orphan_pages")
    assert_same_rows(
        result, [("orphan_pages", page, str(page)) for page in range(1, 1501)]
    )


@parametrize_concurrently(
    ("job", "feed"),
    [
        (loads.load_link_graph, "link_lines"),
        (loads.load_visits, "visit_lines"),
        (loads.load_posts, "post_lines"),
        (loads.load_trips, "trip_lines"),
    ],
)
def test_rerun_loads_or_quarantines_each_line_exactly_once(
    spark, awkward, tmp_path, job, feed
):
    first_run_rows = job(spark, awkward, output=tmp_path).collect()
    assert_same_rows(job(spark, awkward, output=tmp_path), first_run_rows)

    quarantined_rows = spark.read.parquet(f"{tmp_path}/current/{QUARANTINE}").collect()
    processed_ids = [
        *{row.line_id for row in first_run_rows},
        *(row.line_id for row in quarantined_rows),
    ]
    lines_by_id = {
        row.line_id: row.line for row in read_feed(spark, awkward, feed).collect()
    }
    assert sorted(processed_ids) == sorted(lines_by_id)
    assert all(
        row.reason and row.line == lines_by_id[row.line_id] for row in quarantined_rows
    )


def test_load_visits_preserves_raw_line(spark, tmp_path):
    loads.load_visits(
        spark,
        write_text(tmp_path, visit_lines=[make_visit_line()]),
        output=tmp_path / "out",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/current/{RECORDS}").first().line
        == make_visit_line()
    )
    assert spark.read.parquet(f"{tmp_path}/out/current/{QUARANTINE}").isEmpty()


def test_load_link_graph_supports_text_ids(spark, tmp_path):
    inputs = write_text(tmp_path, link_lines=["a: b 007", "a: a", "c:"])
    result = loads.load_link_graph(
        spark, inputs, text_ids=True, output=tmp_path / "out"
    )
    assert_same_rows(
        result.drop("line_id"),
        [(1, "a", "b"), (2, "a", "007"), (1, "a", "a"), (0, "c", None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/current/vertices"), [("a",), ("c",)]
    )
    assert spark.read.parquet(f"{tmp_path}/out/current/edges").count() == 3
