"""Read the small side inputs that configure jobs: delimiters, stop words and league page IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import integer
from tallyline.functions.text import trim_blanks
from tallyline.operators.joins import broadcast_if_small
from tallyline.operators.words import WordRules
from tallyline.sources.feeds import Inputs, read_feed


def read_lookup(spark: SparkSession, inputs: Inputs, feed: str) -> DataFrame:
    """Read a side input's lines, marking them for broadcast only if their measured size is small enough."""
    lines_df = read_feed(spark, inputs, feed)
    row_count, text_bytes = (
        lines_df.coalesce(1)
        .selectExpr("count(*)", "nvl(sum(octet_length(line)), 0)")
        .collect()[0]
    )
    return broadcast_if_small(lines_df, row_count, text_bytes)


def read_delimiters(spark: SparkSession, inputs: Inputs) -> str:
    """Collect the distinct delimiter characters. The Unicode range bounds the result, regardless of file size."""
    lines_df = read_feed(spark, inputs, "delimiter_lines").coalesce(1)
    characters_df = lines_df.select(F.explode(F.split("line", ""))).distinct()
    return "".join(sorted(character for (character,) in characters_df.collect()))


def read_word_rules(spark: SparkSession, inputs: Inputs) -> WordRules:
    """Read the delimiters and stop words. Stop words are not normalized."""
    return WordRules(
        read_delimiters(spark, inputs),
        read_lookup(spark, inputs, "stop_words").toDF("word"),
    )


def read_league(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the league's ``page`` IDs without deduplicating, skipping lines that are not integers after trimming."""
    return (
        read_lookup(spark, inputs, "league_lines")
        .select(integer(trim_blanks("line")).alias("page"))
        .dropna()
    )
