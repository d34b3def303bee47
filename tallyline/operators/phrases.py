"""Multi-pattern matching: find all occurrences in a text of a large set of phrases of any length.

Uses prefix doubling (Karp, Miller and Rosenberg, 1972): each n-gram of 2, 4, 8 ... words gets a key built from the keys
of its halves. Short n-grams are keyed by their raw bytes, and long ones by a digest. A phrase's n-grams are doubled
within its row. Text n-grams that occur in no phrase are pruned immediately, so few remain after the first step. A
phrase matches where its longest such prefix and suffix n-grams both occur at the expected offset from each other.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import digest
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import add_running_total
from tallyline.operators.words import WordRules
from tallyline.storage.scratch import materialize, materialize_with_metrics

# Maximum number of a book's lines for which a single task assigns word positions.
LINES_PER_BUCKET = 1024

_DIGEST_BYTES = 32


def find_title_mentions(
    books: DataFrame, titles: DataFrame, degrees: DataFrame, rules: WordRules
) -> DataFrame:
    """Return (book_id, page, mentions, first_line_no) for `titles` (page, line) of two or more words found in books.

    A title shared by several pages resolves to the page with the highest in-degree, with ties going to the highest id.
    Mentions may span lines, and overlapping and nested mentions are all counted.
    """
    title_pages = join_lookup(
        titles.select("page", "line"),
        degrees.select("page", "in_degree"),
        ["page"],
        "left",
    )
    title_pages = materialize(
        title_pages.groupBy("line").agg(
            F.expr("max(struct(nvl(in_degree, 0) AS links, page)) AS label")
        )
    )
    title_pages = materialize(
        title_pages.withColumn("text", F.monotonically_increasing_id())
    )
    phrases = (
        rules.placed_words(title_pages, "text", "label")
        .groupBy("text", "label")
        .agg(F.expr("sort_array(collect_list(struct(place, word))).word AS words"))
    )
    book_words = rules.placed_words(
        books.selectExpr("book_id AS text", "line_no AS label", "line"), "text", "label"
    )
    occurrences = find_phrase_occurrences(
        _numbered(book_words, F.col("label")), phrases
    )
    return occurrences.groupBy(F.col("text").alias("book_id"), "phrase.page").agg(
        F.count("*").alias("mentions"), F.min("label").alias("first_line_no")
    )


def _numbered(words: DataFrame, line_no: Column) -> DataFrame:
    """Return (text, position, word, label), with consecutive word positions within each text."""
    with_sort_key = materialize(
        words.withColumn("order", F.struct(line_no.alias("line_no"), "place"))
    )
    numbered = add_running_total(
        with_sort_key,
        ["text"],
        F.floor(F.col("order.line_no") / LINES_PER_BUCKET),
        "order",
        F.lit(1),
    )
    return numbered.selectExpr("text", "so_far AS position", "word", "label")


def find_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return (text, label, phrase) for each occurrence in `texts` of any of the `phrases` with at least two words.

    `texts` has columns (text, position, word, label), and `phrases` has (words, label). In the result, ``label`` is the
    label of the occurrence's first word, and ``phrase`` is the maximum label among identical phrases.
    """
    texts = materialize(texts.withColumn("run", _name(F.col("word"))).drop("word"))
    phrases = phrases.select("label", F.transform("words", _name).alias("runs"))
    matches = []
    ngram_size = 1
    remaining_ngrams = True
    while remaining_ngrams:
        phrases = materialize(_double_phrase_ngrams(phrases, ngram_size))
        phrase_ngrams = phrases.select(F.explode("runs").alias("run")).distinct()
        candidates = join_lookup(
            _double_text_ngrams(texts, ngram_size), phrase_ngrams, ["run"], "left_semi"
        )
        texts, metrics = materialize_with_metrics(candidates, runs=F.count("*"))
        ngram_size = 2 * ngram_size
        remaining_ngrams = metrics["runs"]
        matches.append(_match_phrases(texts, phrases, ngram_size))
    return reduce(DataFrame.union, matches)


def _name(spelling: Column) -> Column:
    """Return an n-gram key: the raw bytes if shorter than a digest, else the digest, so the two forms never collide."""
    return F.when(
        F.octet_length(spelling) < _DIGEST_BYTES, spelling.cast("binary")
    ).otherwise(digest(spelling))


def _concat_ngram_keys(first: Column, second: Column) -> Column:
    """Combine the keys of two adjacent n-grams. A one-byte length prefix marks where the first key ends."""
    return _name(F.concat(F.char(F.octet_length(first)).cast("binary"), first, second))


def _double_text_ngrams(ngrams: DataFrame, ngram_size: int) -> DataFrame:
    second_halves = ngrams.selectExpr(
        "text", f"position - {ngram_size} AS position", "run AS second"
    )
    joined = ngrams.join(second_halves, ["text", "position"])
    return joined.select(
        "text",
        "position",
        "label",
        _concat_ngram_keys(F.col("run"), F.col("second")).alias("run"),
    )


def _double_phrase_ngrams(phrases: DataFrame, ngram_size: int) -> DataFrame:
    halves = (
        F.slice("runs", start, F.size("runs") - ngram_size)
        for start in (1, ngram_size + 1)
    )
    return phrases.filter(F.size("runs") > ngram_size).withColumn(
        "runs", F.zip_with(*halves, _concat_ngram_keys)
    )


def _match_phrases(texts: DataFrame, phrases: DataFrame, ngram_size: int) -> DataFrame:
    """Find occurrences of phrases of `ngram_size` to 2 * `ngram_size` - 1 words by their prefix and suffix n-grams."""
    phrase_keys = phrases.selectExpr(
        "label",
        "runs[0] AS run",
        "size(runs) - 1 AS gap",
        "element_at(runs, -1) AS tail",
    )
    candidate_phrases = join_lookup(
        phrase_keys.filter(f"gap < {ngram_size}"),
        texts.select("run").distinct(),
        ["run"],
        "left_semi",
    )
    phrase_keys = materialize(
        candidate_phrases.groupBy("run", "gap", "tail").agg(
            F.max("label").alias("phrase")
        )
    )
    prefixes = join_lookup(texts, phrase_keys.select("run", "gap").distinct(), ["run"])
    suffixes = texts.selectExpr("text", "position AS later", "run AS tail")
    spans = prefixes.withColumn("later", F.expr("position + gap")).join(
        suffixes, ["text", "later"]
    )
    return join_lookup(spans, phrase_keys, ["run", "gap", "tail"]).select(
        "text", "label", "phrase"
    )
