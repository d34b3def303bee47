"""Read and write reports: directories of tab-separated files, globally sorted when read in filename order."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.numbering import places, with_line_numbers


def write_report(
    df: DataFrame,
    folder: str,
    fields: Sequence[Column | str],
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write each row's non-null `fields` as a tab-separated line to a new directory.

    The sort uses range partitioning, so large reports are written in parallel.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    sorted_df.select(F.concat_ws("\t", *fields)).write.mode("errorifexists").text(
        folder
    )


def write_short_report(
    df: DataFrame,
    folder: str,
    fields: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> None:
    """Write a report with a small, fixed row count to a single file without a shuffle."""
    write_report(df.coalesce(1), folder, fields, order_by)


def read_reports(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the named report directories as (report, line_no, line), numbering each report's lines from 1."""
    report_dfs = (
        spark.read.text(folder).select(
            F.lit(report).alias("report"), F.col("value").alias("line"), *places()
        )
        for report, folder in folders.items()
    )
    return with_line_numbers(
        reduce(DataFrame.unionByName, report_dfs), "report"
    ).select("report", "line_no", "line")
