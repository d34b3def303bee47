"""Nearest-neighbour search over books, by the cosine similarity of their TF-IDF vectors.

Each word has a champion list: the books in which it has the highest weight. Candidates are ranked by partial dot
products against these lists, and the top candidates are rescored exactly. Recall is measured against the exact
neighbours of a sample of books, and the search is widened until it meets the target.

The approximate search shuffles one row per word per pair, so a wide search costs more than block matrix multiplication.
If that happens before the target is met, or if an exact result is requested, all books are compared by brute force.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.functions.draws import lot
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import top_per_group
from tallyline.operators.sparse_products import compute_top_dot_products
from tallyline.storage.scratch import materialize, materialize_with_metrics

# Initial champion list size per word, and number of rescored candidates per book, for each requested recommendation.
FIRST_BREADTH = 3

RECALL_SAMPLE_SIZE = 128

# Minimum fraction of the sampled books' optimal total similarity that the search must reach, regardless of target recall.
REQUIRED_QUALITY = 0.96

# One search row costs about as much as this many book pairs in a block. Searches of up to FEW_ROWS rows are always tried.
PAIRS_PER_ROW = 200
FEW_ROWS = 20_000_000

_PAIR_COLUMNS = ("book_id", "related_book_id")


def related_books(
    scores: DataFrame, n: int = 5, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return (book_id, related_book_id, similarity, position) from `scores` (book_id, word, books, score).

    A book that shares a positively scored word with another gets 1 to `n` rows, with exact similarities. Similarities
    equal to six decimals are tied, with the higher id ranked first. Recall on the sampled books is at least `recall`,
    counting ties with true neighbours as hits. With a `recall` of 1, the result is exact for every book.
    """
    if not 0 <= recall <= 1:
        raise ValueError(f"recall must lie between 0 and 1, not {recall}")
    positive_scores = materialize(scores.filter("score > 0"))
    norm = F.expr("sqrt(sum(score * score)) AS norm")
    sizes = positive_scores.groupBy("book_id").agg(norm, F.count("*").alias("size"))
    sizes, stats = materialize_with_metrics(sizes, books=F.count("*"))
    shared_words = join_lookup(positive_scores.filter("books > 1"), sizes, ["book_id"])
    entries = materialize(
        shared_words.selectExpr("book_id", "word", "score / norm AS weight", "books")
    )

    def find_approximate_neighbours(expansion_factor: int) -> DataFrame:
        num_candidates = FIRST_BREADTH * n * expansion_factor
        champion_lists = top_per_group(
            entries,
            ["word"],
            num_candidates * expansion_factor,
            F.desc("weight"),
            lot(seed, "book_id", "word"),
        )
        candidates = _select_top_neighbours(
            _products(entries, champion_lists), num_candidates
        )
        return materialize(
            _select_top_neighbours(
                _compute_cosine_similarities(
                    candidates.select(*_PAIR_COLUMNS), entries, sizes
                ),
                n,
            )
        )

    vectors = entries.drop("books")
    ground_truth = None

    def find_exact_neighbours(query_vectors: DataFrame) -> DataFrame:
        return _select_top_neighbours(
            compute_top_dot_products(query_vectors, vectors, n).toDF(
                *_PAIR_COLUMNS, "similarity"
            ),
            n,
        )

    if recall == 1:
        return find_exact_neighbours(vectors)

    for iteration in itertools.count():
        if _estimate_search_rows(entries, n, 2**iteration) > max(
            FEW_ROWS, stats["books"] ** 2 / PAIRS_PER_ROW
        ):
            neighbours = find_exact_neighbours(vectors)
            measured_recall = 1.0
            quality = 1.0
            break
        if ground_truth is None:
            sample_ids = (
                entries.select("book_id")
                .distinct()
                .orderBy(lot(seed, "book_id"))
                .limit(RECALL_SAMPLE_SIZE)
            )
            sample_vectors = materialize(
                vectors.join(F.broadcast(sample_ids), "book_id", "left_semi")
            )
            ground_truth = materialize(find_exact_neighbours(sample_vectors))
        neighbours = find_approximate_neighbours(2**iteration)
        measured_recall, quality = _measure_recall(neighbours, ground_truth)
        if measured_recall >= recall and quality >= REQUIRED_QUALITY:
            break
    metrics.record("related_books.audited_recall", measured_recall)
    metrics.record("related_books.audited_quality", quality)
    return neighbours


def _estimate_search_rows(entries: DataFrame, n: int, expansion_factor: int) -> float:
    """Estimate the rows produced by joining each entry to its word's champion list and to the rescored candidates."""
    num_candidates = FIRST_BREADTH * n * expansion_factor
    return entries.selectExpr(
        f"nvl(sum(least(books, {num_candidates * expansion_factor}D) + {num_candidates}D), 0)"
    ).first()[0]


def _measure_recall(
    neighbours: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return the recall of `neighbours` on the sampled books, and the fraction of the optimal total similarity reached."""
    expected = ground_truth.groupBy("book_id").agg(
        F.count("*"), F.sum("similarity"), F.min(F.round("similarity", 6))
    )
    per_book = neighbours.join(
        expected.toDF("book_id", "neighbours", "best", "last"), "book_id"
    )
    per_book = per_book.groupBy("book_id", "neighbours", "best").agg(
        F.expr("count_if(round(similarity, 6) >= last) AS hits"),
        F.expr("sum(similarity) AS reached"),
    )
    return tuple(
        per_book.selectExpr(
            "nvl(sum(hits) / sum(neighbours), 1)", "nvl(sum(reached) / sum(best), 1)"
        ).first()
    )


def _products(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the dot products between different books in `left` and `right`, over the entries provided."""
    right = right.selectExpr(
        "word", "book_id AS related_book_id", "weight AS other_weight"
    )
    joined = join_lookup(left, right, ["word"]).filter("book_id != related_book_id")
    return joined.groupBy(*_PAIR_COLUMNS).agg(
        F.expr("sum(weight * other_weight) AS similarity")
    )


def _compute_cosine_similarities(
    pairs: DataFrame, entries: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute each pair's exact cosine similarity by looking up the shorter book's words in the longer one."""
    for id_col in _PAIR_COLUMNS:
        pairs = join_lookup(
            pairs,
            sizes.selectExpr(f"book_id AS {id_col}", f"size AS size_of_{id_col}"),
            [id_col],
        )
    left_is_shorter = "size_of_book_id <= size_of_related_book_id"
    ordered_pairs = pairs.selectExpr(
        *_PAIR_COLUMNS,
        f"IF({left_is_shorter}, book_id, related_book_id) AS shorter",
        f"IF({left_is_shorter}, related_book_id, book_id) AS longer",
    )
    weights = entries.drop("books")
    shorter_entries = ordered_pairs.join(
        weights.toDF("shorter", "word", "weight"), "shorter"
    )
    joined = join_lookup(
        shorter_entries,
        weights.toDF("longer", "word", "other_weight"),
        ["longer", "word"],
    )
    return joined.groupBy(*_PAIR_COLUMNS).agg(
        F.expr("sum(weight * other_weight) AS similarity")
    )


def _select_top_neighbours(pairs: DataFrame, n: int) -> DataFrame:
    return top_per_group(
        pairs,
        ["book_id"],
        n,
        F.round("similarity", 6).desc(),
        F.desc("related_book_id"),
    )


def _sum_similarities(pairs: DataFrame) -> float:
    return pairs.agg(F.sum("similarity")).first()[0] or 0.0
