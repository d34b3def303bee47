"""Resolve feed paths and read raw lines from Parquet tables or text files."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.operators.graph.bucketed import graph_exists
from tallyline.sources.numbering import places, with_line_numbers
from tallyline.storage import files

# One of: a directory with an entry named after each feed, a mapping of feed names to paths, or (for single-feed jobs)
# the path to the feed's own file or directory.
Inputs = str | os.PathLike | Mapping[str, str | os.PathLike]

SIDE_FILES = ("stop_words", "delimiter_lines", "league_lines")

SCHEMAS = {
    "title_lines": "page string, line string",
    "book_lines": "book_id bigint, line_no int, line string",
    "documents": "lang string, text string",
    "link_lines": "line_id bigint, delivered_at timestamp_ntz, line string",
    "named_link_lines": "line string",
    "visit_lines": "line_id bigint, delivered_at timestamp_ntz, line string",
    "post_lines": "line_id bigint, delivered_at timestamp_ntz, line string",
    "trip_lines": "line_id bigint, delivered_at timestamp_ntz, vendor string, line string",
    **dict.fromkeys(SIDE_FILES, "line string"),
}

_SUFFIXES = (".parquet", ".txt", ".tsv", "")

# Duplicates are numbered in chunks of this size, so a very frequent line is spread across tasks.
_COPIES_PER_RUN = 2**16


def resolve_feed_path(spark: SparkSession, inputs: Inputs, feed: str) -> str:
    """Return the input path for `feed`."""
    if isinstance(inputs, Mapping):
        if feed not in inputs:
            raise FileNotFoundError(f"no path was given for the feed {feed}")
        return str(inputs[feed]).rstrip("/")
    root = str(inputs).rstrip("/")
    for suffix in _SUFFIXES:
        if files.exists(spark, f"{root}/{feed}{suffix}"):
            return f"{root}/{feed}{suffix}"
    contains_feeds = any(
        files.exists(spark, f"{root}/{name}{suffix}")
        for name in SCHEMAS
        for suffix in _SUFFIXES
    )
    if contains_feeds or feed in SIDE_FILES or not files.exists(spark, root):
        raise FileNotFoundError(f"{root} holds no feed named {feed}")
    return root


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` ends in ``.parquet`` or is a directory containing ``.parquet`` files."""
    return path.endswith(".parquet") or files.glob_exists(spark, f"{path}/*.parquet")


def read_feed(
    spark: SparkSession, inputs: Inputs, feed: str, *, file_column: str | None = None
) -> DataFrame:
    """Read a feed's raw rows with the columns listed in `SCHEMAS`.

    The feed is read as a text file or directory unless `is_parquet_table` is true. Title feeds with a ``.tsv`` path are
    parsed as ``page<TAB>title``. If set, `file_column` names an extra column that holds each text file's path relative
    to the feed, or an empty string for Parquet input.
    """
    path = resolve_feed_path(spark, inputs, feed)
    if is_parquet_table(spark, path):
        df = spark.read.schema(SCHEMAS[feed]).parquet(path)
        return df.withColumn(file_column, F.lit("")) if file_column else df
    if graph_exists(spark, path):
        raise ValueError(
            f"{path} is a stored graph, but this job needs the lines of {feed}"
        )
    column_names, exprs = [
        column.split()[0] for column in SCHEMAS[feed].split(",")
    ], _file_metadata_columns()
    if path.endswith(".tsv") and feed == "title_lines":
        exprs["page"], exprs["line"] = _split_key_value()
    if file_column:
        segments = F.split("_metadata.file_path", "/+")
        relative_segments = F.slice(
            segments,
            len(re.split("/+", files.qualify_path(spark, path))) + 1,
            F.size(segments),
        )
        column_names, exprs[file_column] = [*column_names, file_column], F.array_join(
            relative_segments, "/"
        )
    columns = (exprs[name].alias(name) for name in column_names if name != "line_no")
    return spark.read.text(path, recursiveFileLookup=True).select(*columns)


def read_numbered_books(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read book lines with ``line_no``, which `read_feed` omits for text input because it requires an extra pass."""
    path = resolve_feed_path(spark, inputs, "book_lines")
    if is_parquet_table(spark, path):
        return read_feed(spark, inputs, "book_lines")
    columns = (
        _file_metadata_columns()[name].alias(name) for name in ("book_id", "line")
    )
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        *columns, *places()
    )
    return with_line_numbers(lines_df, "book_id").selectExpr(
        "book_id", "int(line_no) AS line_no", "line"
    )


def read_for_sampling(spark: SparkSession, inputs: Inputs, feed: str) -> DataFrame:
    """Read a feed as (line_id, line), with IDs that are independent of file layout and partitioning.

    Parquet tables already have stable IDs. For text, the ID is a hash of the line and its index among its duplicates.
    """
    lines_df = read_feed(spark, inputs, feed)
    if is_parquet_table(spark, resolve_feed_path(spark, inputs, feed)):
        return lines_df.select("line_id", "line")
    chunks_df = (
        lines_df.groupBy("line")
        .count()
        .withColumn("first", F.expr(f"explode(sequence(1, count, {_COPIES_PER_RUN}))"))
    )
    duplicate_index = F.expr(
        f"explode(sequence(first, least(count, first + {_COPIES_PER_RUN - 1}))) AS copy"
    )
    numbered_df = chunks_df.repartition("line", "first").select("line", duplicate_index)
    return numbered_df.selectExpr("xxhash64(line, copy) AS line_id", "line")


def _file_metadata_columns() -> dict[str, Column]:
    """Return expressions that derive feed columns from text lines and file metadata.

    Line IDs increase within each file, and the delivery time is the file's modification time. Each file is one book,
    and its parent directory name is the vendor or language.
    """
    uri = F.col("_metadata.file_path")
    parent_name = F.url_decode(
        F.replace(F.element_at(F.split(uri, "/"), -2), F.lit("+"), F.lit("%2B"))
    )
    return {
        "line": F.col("value"),
        "text": F.col("value"),
        "line_id": F.monotonically_increasing_id(),
        "delivered_at": clock.utc_to_ntz("_metadata.file_modification_time"),
        "book_id": F.xxhash64(uri),
        "vendor": parent_name,
        "lang": parent_name,
        "page": F.lit(None).cast("string"),
    }


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines as (key, value), splitting on the first tab. Lines without a tab get an empty value."""
    return spark.read.text(path).select(*_split_key_value()).toDF("key", "value")


def _split_key_value() -> tuple[Column, Column]:
    parts = F.split("value", "\t", 2)
    return parts[0], F.coalesce(F.get(parts, 1), F.lit(""))
