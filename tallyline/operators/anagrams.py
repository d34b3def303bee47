"""Groups of words that are anagrams of each other.

Words are aggregated into counts first, so each spelling appears only once per group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import anagram_signature
from tallyline.operators.ranking import take_first_rows


def find_largest_groups(tokens: DataFrame, n: int = 32) -> DataFrame:
    """Return the top `n` signatures by distinct token count, then by total occurrences. Tokens are case-sensitive."""
    groups = (
        tokens.groupBy("token")
        .count()
        .groupBy(anagram_signature("token").alias("signature"))
        .agg(
            F.count("*").alias("n_distinct"),
            F.sum("count").alias("n_total"),
            F.sort_array(F.collect_list("token")).alias("words"),
        )
    )
    return take_first_rows(
        groups, n, -F.col("n_distinct"), -F.col("n_total"), "signature"
    )


def dictionary(title_words: DataFrame, book_words: DataFrame) -> DataFrame:
    """Return every signature shared by at least two words, with its count in each source and its most frequent word."""
    occurrences = title_words.selectExpr("word", "true AS in_title").union(
        book_words.selectExpr("word", "false")
    )
    return (
        occurrences.groupBy("word")
        .agg(
            F.expr("count_if(in_title) AS in_titles"),
            F.expr("count_if(NOT in_title) AS in_books"),
        )
        .groupBy(anagram_signature("word").alias("signature"))
        .agg(
            F.sort_array(F.collect_list("word")).alias("words"),
            F.sum("in_titles").alias("in_titles"),
            F.sum("in_books").alias("in_books"),
            F.expr("max(struct(in_titles + in_books, word)).word AS commonest"),
        )
        .filter("size(words) > 1")
    )
