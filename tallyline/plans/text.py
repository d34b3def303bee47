"""Text analysis jobs for page titles, books and documents.

Text is split into words by `tallyline.operators.words.WordRules`, configured from the ``delimiter_lines`` and
``stop_words`` feeds. The two jobs that work on prose tokens use fixed lists instead and preserve case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import anagrams, phrases, words
from tallyline.operators.graph.degrees import compute_page_degrees
from tallyline.plans import report_formats
from tallyline.sinks.outputs import Output, require_new_output_folder
from tallyline.sinks.reports import write_report
from tallyline.sources.feeds import (
    Inputs,
    read_feed,
    read_key_values,
    read_numbered_books,
)
from tallyline.sources.graphs import read_adjacency_lists
from tallyline.sources.side_inputs import read_word_rules
from tallyline.storage.scratch import materialize, write_table


def _words(
    spark: SparkSession, inputs: Inputs, feed: str, *keep: str, text: str = "line"
) -> DataFrame:
    return read_word_rules(spark, inputs).words(
        read_feed(spark, inputs, feed), *keep, text=text
    )


def _count_title_words(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return words.count_words(_words(spark, inputs, "title_lines"))


def title_word_count(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Count the words in the page titles and write the counts sorted by word."""
    folder = require_new_output_folder(spark, output, "title_word_count")
    counts = materialize(_count_title_words(spark, inputs))
    report_formats.write_word_counts(counts, folder)
    return counts


def top_title_words(
    spark: SparkSession, inputs: Inputs, *, n: int = 10, output: Output = None
) -> DataFrame:
    """Report the `n` most frequent title words, in ascending order of frequency."""
    folder = require_new_output_folder(spark, output, "top_title_words")
    top_words = materialize(words.get_top_words(_count_title_words(spark, inputs), n))
    report_formats.write_top_list(top_words, folder)
    return top_words


def top_five_title_words(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Run `top_title_words` with ``n=5``."""
    return top_title_words(spark, inputs, n=5, output=output)


def top_title_word_stats(
    spark: SparkSession, inputs: Inputs, *, n: int = 10, output: Output = None
) -> DataFrame:
    """Report the mean, sum, minimum, maximum and variance of the `n` highest word counts, as integers."""
    folder = require_new_output_folder(spark, output, "top_title_word_stats")
    stats = materialize(
        words.compute_top_word_stats(_count_title_words(spark, inputs), n)
    )
    report_formats.write_word_stats(stats, folder)
    return stats


def top_five_title_word_stats(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Run `top_title_word_stats` with ``n=5``."""
    return top_title_word_stats(spark, inputs, n=5, output=output)


def title_word_pairs(
    spark: SparkSession, inputs: Inputs, *, min_titles: int = 3
) -> DataFrame:
    """Find word pairs that co-occur in titles, with their lift (observed over expected co-occurrence)."""
    return words.find_word_pairs(
        read_feed(spark, inputs, "title_lines"),
        read_word_rules(spark, inputs),
        min_titles,
    )


def title_search_index(
    spark: SparkSession, inputs: Inputs, *, n: int = 10, output: Output = None
) -> DataFrame:
    """Write an inverted index that maps each title word to its top `n` pages by in-degree."""
    folder = require_new_output_folder(spark, output, "title_search_index")
    titles = words.parse_title_page_ids(read_feed(spark, inputs, "title_lines"))
    degrees = compute_page_degrees(read_adjacency_lists(spark, inputs))
    return write_table(
        words.build_inverted_index(
            read_word_rules(spark, inputs).words(titles, "page"), degrees, n
        ),
        folder,
    )


def title_key_value_files(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Export the titles as ``page<TAB>title`` text files and return the rows read back from them.

    Values are not quoted or escaped, so rows containing a line break cannot be written and are dropped.
    """
    folder = require_new_output_folder(spark, output, "title_key_value_files")
    titles = read_feed(spark, inputs, "title_lines").filter(
        ~F.concat_ws("", "page", "line").rlike(r"[\r\n]")
    )
    write_report(titles.fillna({"page": ""}), folder, ["page", "line"])
    return read_key_values(spark, folder).toDF("page", "title")


def anagram_groups(spark: SparkSession, inputs: Inputs, *, n: int = 32) -> DataFrame:
    """Find the `n` largest anagram groups among the prose tokens."""
    return anagrams.find_largest_groups(
        words.tokenise_prose(read_feed(spark, inputs, "book_lines")), n
    )


def anagram_dictionary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List all words in the titles and books that are anagrams of each other, ignoring case."""
    rules = read_word_rules(spark, inputs)
    return anagrams.dictionary(
        *(
            rules.words(read_feed(spark, inputs, feed))
            for feed in ("title_lines", "book_lines")
        )
    )


def prose_word_forms(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the occurrences of each case-sensitive prose token and the books that contain it."""
    return words.count_token_usage(
        words.tokenise_prose(read_feed(spark, inputs, "book_lines"), "book_id")
    )


def book_keywords(spark: SparkSession, inputs: Inputs, *, n: int = 10) -> DataFrame:
    """Extract the `n` keywords that best distinguish each book from the rest of the corpus."""
    return words.extract_keywords(_words(spark, inputs, "book_lines", "book_id"), n)


def title_mentions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Link each book to the pages whose titles it mentions. Ambiguous titles are resolved by highest in-degree."""
    books = read_numbered_books(spark, inputs)
    titles = read_feed(spark, inputs, "title_lines")
    degrees = compute_page_degrees(read_adjacency_lists(spark, inputs))
    return phrases.find_title_mentions(
        books,
        words.parse_title_page_ids(titles),
        degrees,
        read_word_rules(spark, inputs),
    )


def approx_frequent_words(
    spark: SparkSession, inputs: Inputs, *, share: float = 0.001
) -> DataFrame:
    """Estimate counts for words with a relative frequency of at least `share` in the books, using fixed memory."""
    return words.estimate_frequent_words(_words(spark, inputs, "book_lines"), share)


def document_top_words(
    spark: SparkSession, inputs: Inputs, *, n: int = 10
) -> DataFrame:
    """Find the `n` most frequent words per language in the documents."""
    return words.get_top_words_by_group(
        _words(spark, inputs, "documents", "lang", text="text"), "lang", n
    )
