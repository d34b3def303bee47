"""Word counts, top-word statistics, TF-IDF keywords, word co-occurrence and an inverted index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import integer
from tallyline.functions.text import (
    PROSE_DELIMITERS,
    PROSE_STOP_WORDS,
    tokens,
    split_and_trim,
)
from tallyline.operators.cooccurrence import find_cooccurring_pairs
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import take_last_rows, top_per_group
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize

# Maximum number of intermediate sketches in the two-stage merge.
SKETCH_FAN_IN = 256

# Texts longer than this many characters are split into chunks of this many words and repartitioned across tasks.
CHUNK_LENGTH = 4096


@dataclass(frozen=True)
class WordRules:
    """Tokenisation rules: split on `delimiters`, trim, lowercase, and remove `stop_words` (column ``word``)."""

    delimiters: str
    stop_words: DataFrame

    def words(self, df: DataFrame, *keep_cols: str, text: str = "line") -> DataFrame:
        """Return one row per word occurrence, with ``word`` and the columns in `keep_cols`."""
        exploded = df.select(
            *keep_cols, F.explode(split_and_trim(text, self.delimiters)).alias("word")
        )
        return self._without_stop_words(exploded.withColumn("word", F.lower("word")))

    def placed_words(
        self, df: DataFrame, *keep_cols: str, text: str = "line"
    ) -> DataFrame:
        """Like `words`, but add each word's position within its input row as ``place``."""
        exploded = df.select(
            *keep_cols,
            F.posexplode(split_and_trim(text, self.delimiters)).alias("place", "word"),
        )
        return self._without_stop_words(exploded.withColumn("word", F.lower("word")))

    def distinct_words(
        self, df: DataFrame, *key_cols: str, text: str = "line"
    ) -> DataFrame:
        """Like `words`, but deduplicate words within each row. `df` must be materialized and unique on `key_cols`."""
        is_long = F.length(text) > CHUNK_LENGTH
        short_text_words = df.filter(~is_long).select(
            *key_cols, F.explode(F.array_distinct(self._folded(text))).alias("word")
        )
        chunk_starts = f"sequence(1, size(words) + 1, {CHUNK_LENGTH})"
        chunks = (
            df.filter(is_long)
            .select(*key_cols, split_and_trim(text, self.delimiters).alias("words"))
            .selectExpr(
                *key_cols,
                f"posexplode(transform({chunk_starts}, start -> slice(words, start, {CHUNK_LENGTH})))",
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *key_cols, "pos")
        )
        long_text_words = (
            chunks.select(*key_cols, F.explode("col").alias("word"))
            .withColumn("word", F.lower("word"))
            .distinct()
        )
        return self._without_stop_words(short_text_words.union(long_text_words))

    def words_marking_repeats(self, df: DataFrame, text: str = "line") -> DataFrame:
        """Like `words`, but set the ``repeat`` flag on all but one occurrence of a word within a row."""
        sorted_words = df.select(F.sort_array(self._folded(text)).alias("words"))
        return self._without_stop_words(
            sorted_words.select(
                "words", F.posexplode_outer("words").alias("place", "word")
            )
            .filter("word IS NOT NULL")
            .selectExpr("word", "word <=> get(words, place - 1) AS repeat")
        )

    def _folded(self, text: str) -> Column:
        return F.transform(split_and_trim(text, self.delimiters), F.lower)

    def _without_stop_words(self, words: DataFrame) -> DataFrame:
        return join_lookup(words, self.stop_words, ["word"], "left_anti")


def tokenise_prose(
    df: DataFrame,
    *keep_cols: str,
    text: str = "line",
    delimiters: str = PROSE_DELIMITERS,
    stop_words: tuple[str, ...] = PROSE_STOP_WORDS,
) -> DataFrame:
    """Split text on whitespace and `delimiters` into one row per ``token``, and remove stop words.

    Tokens keep their original case; stop word matching is case-insensitive.
    """
    exploded = df.select(*keep_cols, F.explode(tokens(text, delimiters)).alias("token"))
    return exploded.filter(~F.lower("token").isin(*stop_words))


def count_words(words: DataFrame) -> DataFrame:
    """Return word counts as (word, occurrences)."""
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def get_top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most frequent words in ascending order of count. Ties favour the word that sorts last."""
    return take_last_rows(counts, n, "occurrences", "word")


def compute_top_word_stats(counts: DataFrame, n: int = 10) -> DataFrame:
    """Compute integer summary statistics for the `n` highest counts. Empty input yields no rows.

    The mean is rounded down. The variance is computed around that rounded mean and is also rounded down.
    """
    top_counts = counts.select("occurrences").orderBy(F.desc("occurrences")).limit(n)
    return (
        top_counts.agg(
            F.collect_list("occurrences").alias("counts"),
            F.sum("occurrences").alias("count_sum"),
        )
        .filter("size(counts) > 0")
        .withColumn("count_mean", F.expr("count_sum DIV size(counts)"))
        .selectExpr(
            "count_mean",
            "count_sum",
            "array_min(counts) AS count_min",
            "array_max(counts) AS count_max",
            """aggregate(
                transform(counts, c -> CAST(c - count_mean AS decimal(18))),
                CAST(0 AS decimal(38)),
                (squares, gap) -> squares + gap * gap) DIV size(counts) AS count_var""",
        )
    )


def count_token_usage(book_tokens: DataFrame) -> DataFrame:
    """Count occurrences and distinct books per token."""
    return book_tokens.groupBy("token").agg(
        F.count("*").alias("occurrences"), F.count_distinct("book_id").alias("books")
    )


def get_top_words_by_group(words: DataFrame, group_col: str, n: int = 10) -> DataFrame:
    """Return each group's `n` most frequent words with their relative frequency. Null keys form their own group."""
    counts = words.groupBy(group_col, "word").agg(F.count("*").alias("occurrences"))
    totals = counts.groupBy(F.col(group_col).alias("of")).agg(
        F.sum("occurrences").alias("total")
    )
    return (
        top_per_group(counts, [group_col], n, F.desc("occurrences"), F.desc("word"))
        .join(totals, F.expr(f"{group_col} <=> of"))
        .selectExpr(
            group_col, "word", "occurrences", "occurrences / total AS share", "position"
        )
    )


def compute_tf_idf(words: DataFrame) -> DataFrame:
    """Return (book_id, word, occurrences, books, score), where score = occurrences * ln(total books / books)."""
    counts = materialize(
        words.groupBy("book_id", "word").agg(F.count("*").alias("occurrences"))
    )
    total_books = counts.agg(F.count_distinct("book_id")).scalar()
    doc_freq = counts.groupBy("word").agg(F.count("*").alias("books"))
    score = F.col("occurrences") * F.log(total_books / F.col("books"))
    return join_lookup(counts, doc_freq, ["word"]).select(
        "book_id", "word", "occurrences", "books", score.alias("score")
    )


def extract_keywords(words: DataFrame, n: int = 10) -> DataFrame:
    """Return each book's top `n` words by TF-IDF, comparing to six decimals and breaking ties by word descending."""
    return top_per_group(
        compute_tf_idf(words),
        ["book_id"],
        n,
        F.round("score", 6).desc(),
        F.desc("word"),
    )


def find_word_pairs(
    titles: DataFrame, rules: WordRules, min_titles: int = 3
) -> DataFrame:
    """Find word pairs that co-occur in at least `min_titles` titles, and compute their lift.

    Titles are deduplicated before pairing and weighted by their occurrence count.
    """
    title_counts = titles.groupBy("line").agg(F.count("*").alias("weight"))
    # Sort first so that the generated ids are deterministic across task retries.
    titles_with_ids = materialize(
        title_counts.sortWithinPartitions("line").withColumn(
            "group", F.monotonically_increasing_id()
        )
    )
    title_words = materialize(
        rules.distinct_words(titles_with_ids, "group", "weight").withColumnRenamed(
            "word", "item"
        )
    )
    nonempty_title_count = (
        title_words.select("group", "weight").distinct().agg(F.sum("weight")).scalar()
    )
    lift = (
        F.col("shared").cast("double")
        * nonempty_title_count
        / F.expr("double(support_a) * support_b")
    )
    pairs = find_cooccurring_pairs(title_words, min_titles).select(
        "item_a", "item_b", "shared", lift
    )
    return pairs.toDF("word_a", "word_b", "titles", "lift")


def parse_title_page_ids(titles: DataFrame) -> DataFrame:
    """Return titles as (page bigint, line), dropping rows whose page id is not an integer."""
    return titles.select(integer(F.col("page")).alias("page"), "line").filter(
        "page IS NOT NULL"
    )


def build_inverted_index(
    words: DataFrame, degrees: DataFrame, n: int = 10
) -> DataFrame:
    """Index (page, word) rows by word, returning each word's page count and top `n` pages by in-degree."""
    postings = words.select("word", "page").distinct()
    postings_with_degree = join_lookup(
        postings, degrees.select("page", "in_degree"), ["page"], "left"
    )
    top_postings = top_per_group(
        postings_with_degree,
        ["word"],
        n,
        F.expr("nvl(in_degree, 0)").desc(),
        F.desc("page"),
    )
    sorted_pages = F.expr(
        "sort_array(collect_list(struct(position, page))).page AS top_pages"
    )
    top_pages = top_postings.groupBy("word").agg(sorted_pages)
    return (
        postings.groupBy("word")
        .agg(F.count("*").alias("page_count"))
        .join(top_pages, "word")
    )


def estimate_frequent_words(words: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return estimated counts for all words with relative frequency >= `min_support`, and none below half of that.

    Only fixed-size Misra-Gries sketches are shuffled, regardless of vocabulary size. With 20 / `min_support` counters,
    the frequency error is below `min_support` / 5, so it is safe to filter at 0.75 * `min_support`.
    """
    num_counters = round(20 / min_support)
    max_results = round(2 / min_support)
    partial_sketches = words.groupBy(F.spark_partition_id() % SKETCH_FAN_IN).agg(
        F.expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
        F.count("*").alias("words"),
    )
    # Group by a constant so that empty input, which has no sketch to finalise, yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("words").alias("total_words"),
    )
    top_words = F.expr(
        f"inline(approx_top_k_estimate(sketch, {max_results})) AS (word, estimate)"
    )
    return merged_sketch.select(top_words, "total_words").filter(
        F.col("estimate") >= 0.75 * min_support * F.col("total_words")
    )
