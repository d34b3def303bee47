"""Entry points that run suites of related report jobs.

Each job's text files are published directly in ``<output>/<job>``. They are staged until complete and then replace any
previous output, complete or partial, which is archived under ``<output>/_superseded``. A suite returns the lines it
wrote, read back as (report, line_no, line).
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.functions.draws import is_sampled
from tallyline.operators import sampling, visits, words
from tallyline.operators.graph import degrees
from tallyline.plans import posts, ranks, report_formats
from tallyline.sinks.outputs import Output, resolve_output_folder
from tallyline.sinks.reports import read_reports
from tallyline.sources.checked import ValidatedScan
from tallyline.sources.feeds import Inputs, read_feed, read_for_sampling
from tallyline.sources.graphs import scan_adjacency_lists
from tallyline.sources.layouts import VISITS
from tallyline.sources.side_inputs import read_league, read_word_rules
from tallyline.storage import files
from tallyline.storage.scratch import cleaned, materialize


class JobFailedError(RuntimeError):
    """Raised when a job in a suite fails. Earlier jobs have published their output; later jobs were not started."""

    def __init__(self, job: str, cause: Exception):
        super().__init__(f"the job {job} failed: {cause}")
        self.job = job


def _run_jobs(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[str], object]],
    folder: str,
    only: str | None,
) -> dict[str, str]:
    """Run each job, or just the one named by `only`, passing it a staging path. Return the output paths by job name."""
    if only is not None and only not in jobs:
        raise ValueError(f"unknown job {only!r}; choose from {', '.join(jobs)}")
    output_paths = {name: f"{folder}/{name}" for name in ([only] if only else jobs)}
    with cleaned():
        for name, path in output_paths.items():
            try:
                with files.staged(spark, path, replace=True) as staging_path:
                    jobs[name](staging_path)
            except Exception as error:
                raise JobFailedError(name, error) from error
            metrics.record(f"{name}.output", path)
    return output_paths


def title_and_link_reports(
    spark: SparkSession,
    inputs: Inputs,
    *,
    job: str | None = None,
    n: int = 5,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Write the three word reports and the three link reports, or only `job`. The jobs share one scan of each feed."""

    @cache
    def get_word_counts() -> DataFrame:
        titles = read_feed(spark, inputs, "title_lines")
        return materialize(
            words.count_words(read_word_rules(spark, inputs).words(titles))
        )

    @cache
    def get_in_degrees() -> DataFrame:
        scan = scan_adjacency_lists(spark, inputs, strict=strict)
        return scan.finish(
            degrees.compute_page_degrees(scan.records).select("page", "in_degree")
        )

    def rank_league() -> DataFrame:
        return degrees.rank_by_inbound_links(
            degrees.filter_league_members(get_in_degrees(), read_league(spark, inputs))
        )

    jobs = {
        "title_word_count": lambda path: report_formats.write_word_counts(
            get_word_counts(), path
        ),
        "top_title_words": lambda path: report_formats.write_top_list(
            words.get_top_words(get_word_counts(), n), path
        ),
        "top_title_word_stats": lambda path: report_formats.write_word_stats(
            words.compute_top_word_stats(get_word_counts(), n), path
        ),
        "orphan_pages": lambda path: report_formats.write_pages(
            degrees.find_orphans(get_in_degrees()), path
        ),
        "top_linked_pages": lambda path: report_formats.write_top_list(
            degrees.get_most_linked_pages(get_in_degrees(), n), path
        ),
        "league_rank": lambda path: report_formats.write_league(rank_league(), path),
    }
    return read_reports(
        spark,
        _run_jobs(
            spark,
            jobs,
            resolve_output_folder(spark, output, "title_and_link_reports"),
            job,
        ),
    )


def visit_reports(
    spark: SparkSession,
    inputs: Inputs,
    *,
    job: str | None = None,
    n: int = 10,
    percentage: int = 1,
    seed: int = 0,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Write the sample and the three reports of the visitor log, or only `job`. The log is parsed once and reused.

    The sampled lines are returned only when `job` is ``visit_sample``.
    """

    @cache
    def read_visits() -> DataFrame:
        columns = ("visitor", "host", "arrival_ts", "appointment_ts")
        raw_columns = ("arrival_raw", "appointment_raw")
        scan = ValidatedScan(
            spark,
            inputs,
            VISITS,
            *columns,
            *raw_columns,
            strict=strict,
            read=read_for_sampling,
        )
        line_if_sampled = F.when(
            F.expr(sampling.IS_COMPLETE) & is_sampled(percentage, seed, "line_id"),
            F.col("line"),
        )
        return scan.finish(
            scan.records.select("line_id", *columns, line_if_sampled.alias("line"))
        )

    def build_history() -> DataFrame:
        return visits.visitor_history(read_visits()).withColumn(
            "report_line", report_formats.history_line()
        )

    def compute_punctuality() -> DataFrame:
        return visits.hourly_punctuality(read_visits()).withColumn(
            "report_line", report_formats.punctuality_line()
        )

    jobs = {
        "visit_sample": lambda path: report_formats.write_sample(
            read_visits().filter("line IS NOT NULL"), path
        ),
        "top_visitor_host_pairs": lambda path: report_formats.write_top_list(
            visits.top_visitor_host_pairs(read_visits(), n), path
        ),
        "visitor_history": lambda path: report_formats.write_history(
            build_history(), path
        ),
        "hourly_punctuality": lambda path: report_formats.write_punctuality(
            compute_punctuality(), path
        ),
    }
    output_paths = _run_jobs(
        spark, jobs, resolve_output_folder(spark, output, "visit_reports"), job
    )
    if job is None:
        del output_paths["visit_sample"]
    return read_reports(spark, output_paths)


def rank_and_tag_reports(
    spark: SparkSession,
    inputs: Inputs,
    *,
    job: str | None = None,
    iterations: int = 10,
    damping: float = 0.8,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh the PageRank and tag reports, or only `job`, in their fixed output folders."""
    pagerank_options = {"iterations": iterations, "damping": damping}
    jobs = {
        "pagerank": lambda path: ranks.pagerank(
            spark, inputs, **pagerank_options, output=path, strict=strict
        ),
        "tag_popularity": lambda path: posts.tag_popularity(
            spark, inputs, output=path, strict=strict
        ),
    }
    return read_reports(
        spark,
        _run_jobs(
            spark,
            jobs,
            resolve_output_folder(spark, output, "rank_and_tag_reports"),
            job,
        ),
    )
