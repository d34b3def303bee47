"""Topic modelling of books, by non-negative factorisation of their TF-IDF matrix.

Alternating least squares (ALS) keeps both the book and word factors distributed, so neither the vocabulary nor the
books have to be truncated. Every word is included, weighted by its inverse document frequency.
"""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import top_per_group
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize, materialize_with_metrics

# Every book's TF-IDF vector is scaled to this L2 norm, so that long and short books carry equal weight.
BOOK_LENGTH = 20

ENTRIES_PER_BLOCK = 25_000

# Use one word block per core, and add another per core whenever the blocks would average more entries than this.
ENTRIES_PER_WORD_BLOCK = 3_000_000

_ID_BUCKETS = 4096


def fit_topic_model(
    words: DataFrame,
    topics: int = 20,
    num_top_words: int = 10,
    iterations: int = 10,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit a topic model on (book_id, word) rows and return (topic, leading_words) and (book_id, topic, share).

    Every book with a word gets a share for every topic. Its shares sum to 1, and are uniform if it has no topic weights.
    """
    term_counts = materialize(words.groupBy("book_id", "word").count())
    books, stats = materialize_with_metrics(
        _assign_integer_ids(term_counts.select("book_id").distinct(), "book_id"),
        n=F.count("*"),
    )
    idf = term_counts.groupBy("word").agg(
        F.expr(f"ln({stats['n'] + 1} / count(*)) AS rarity")
    )
    vocabulary = materialize(_assign_integer_ids(idf, "word"))

    book_factors, word_factors = _factorise(
        _build_tf_idf_matrix(term_counts, books, vocabulary), topics, iterations, seed
    )
    relevance_order = F.expr("weight * rarity").desc()
    top_words = (
        top_per_group(
            _explode_topic_weights(word_factors.join(vocabulary, "id")),
            ["topic"],
            num_top_words,
            relevance_order,
            "word",
        )
        .groupBy("topic")
        .agg(F.expr("sort_array(collect_list(struct(position, word))).word AS words"))
        .join(
            words.sparkSession.range(topics).selectExpr("int(id) AS topic"),
            "topic",
            "right",
        )
        .selectExpr("topic", "nvl(words, array()) AS leading_words")
    )
    topic_totals = (
        _explode_topic_weights(word_factors)
        .groupBy("topic")
        .agg(F.sum("weight").alias("mass"))
    )
    scaled_weights = join_lookup(
        _explode_topic_weights(book_factors), topic_totals, ["topic"]
    ).selectExpr("id", "topic", "weight * mass AS amount")
    share = F.try_divide(
        F.expr("nvl(amount, 0)"), F.sum("amount").over(Window.partitionBy("id"))
    )
    topic_distributions = (
        books.selectExpr("*", f"explode(sequence(0, {topics - 1})) AS topic")
        .join(scaled_weights, ["id", "topic"], "left")
        .select("book_id", "topic", F.coalesce(share, F.lit(1 / topics)).alias("share"))
    )
    return top_words, topic_distributions


def _assign_integer_ids(rows: DataFrame, key: str) -> DataFrame:
    """Add the unique 32-bit ``id`` that ALS requires. Rows are numbered in parallel within hash buckets."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key)).cast("bigint")
    )
    return rows.withColumn("id", (row_number * _ID_BUCKETS + bucket).cast("int"))


def _build_tf_idf_matrix(
    term_counts: DataFrame, books: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the non-zero TF-IDF entries in the ALS schema, where ``user`` is a book and ``item`` is a word."""
    entries = join_lookup(term_counts, vocabulary, ["word"]).selectExpr(
        "book_id", "id AS item", "count * rarity AS value"
    )
    norms = (
        entries.groupBy("book_id")
        .agg(F.expr("sqrt(sum(value * value)) AS length"))
        .join(books, "book_id")
    )
    rating_expr = f"{BOOK_LENGTH} * value / length AS rating"
    return join_lookup(entries, norms, ["book_id"]).selectExpr(
        "id AS user", "item", rating_expr
    )


def _factorise(
    entries: DataFrame, topics: int, iterations: int, seed: int
) -> list[DataFrame]:
    """Return the book factors and the word factors, each as (id, features) with one feature per topic."""
    spark = entries.sparkSession
    matrix, stats = materialize_with_metrics(entries, entries=F.count("*"))
    if not stats["entries"]:
        return [
            matrix.selectExpr(f"{id_col} AS id", "array(rating) AS features")
            for id_col in ("`user`", "item")
        ]
    # ALS starts from book factors that are randomly initialised per block, so the number of book blocks affects the result.
    num_book_blocks = min(
        math.ceil(stats["entries"] / ENTRIES_PER_BLOCK), get_shuffle_partitions(spark)
    )
    num_word_blocks = min(
        num_book_blocks,
        _choose_num_word_blocks(
            stats["entries"], spark.sparkContext.defaultParallelism
        ),
    )
    als = ALS(
        rank=topics,
        maxIter=iterations,
        regParam=1e-3,
        implicitPrefs=True,
        nonnegative=True,
        seed=seed,
    )
    model = (
        als.setNumUserBlocks(num_book_blocks)
        .setNumItemBlocks(num_word_blocks)
        .fit(matrix)
    )
    return [materialize(factors) for factors in (model.userFactors, model.itemFactors)]


def _choose_num_word_blocks(entries: int, num_cores: int) -> int:
    """Return the smallest number of word blocks that keeps all cores busy and lets each block fit in a task.

    Every iteration sends a message between each book block and each word block. A book has words in nearly every
    block, so its factors are replicated about once per word block.
    """
    return num_cores * math.ceil(entries / (num_cores * ENTRIES_PER_WORD_BLOCK))


def _explode_topic_weights(factors: DataFrame) -> DataFrame:
    """Explode ``features`` into ``topic`` and ``weight`` columns, with one row per positive weight."""
    return (
        factors.selectExpr("*", "posexplode(features) AS (topic, weight)")
        .drop("features")
        .filter("weight > 0")
    )
