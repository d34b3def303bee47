"""Check that iterative algorithms and searches are correct without shuffling a row per link, word or product in each pass."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyline.models import identities, related, suggestions, topics
from tallyline.operators import phrases, sparse_products
from tallyline.operators.graph import blocks, cores, residual_push, shortest_paths
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.words import WordRules
from tests.comparison import assert_same_rows
from tests.feeds import create_df
from tests.test_cores_and_bridges import build_graph, reference_core_decomposition
from tests.test_rank_refresh import count_pushes_to_converge
from tests.work import shuffled

PAGES = 600


@pytest.fixture(scope="module")
def links() -> list[tuple[int, int]]:
    """Return distinct links, mostly within communities of 30 pages. Page 300 links to every page."""
    rng = random.Random(3)
    community_links = {
        (page, page // 30 * 30 + rng.randrange(30))
        for page in range(PAGES)
        for _ in range(page % 40)
    }
    random_links = {(rng.randrange(PAGES), rng.randrange(PAGES)) for _ in range(3000)}
    return sorted(
        community_links | random_links | {(300, page) for page in range(PAGES)}
    )


@pytest.fixture(scope="module")
def graph(spark, links) -> LinkGraph:
    """Build a graph from `links`, with shards and blocks small enough that some pages span several."""
    graph = build_graph(spark, links, links_per_shard=2)
    with pytest.MonkeyPatch.context() as patch:
        for view, block_size in {
            "as_written": 3000,
            "forward": 3000,
            "undirected": 6000,
        }.items():
            patch.setattr(blocks, "LINKS_PER_BLOCK", block_size)
            patch.setattr(blocks, "LINKS_WORTH_A_BLOCK", block_size)
            assert graph.blocks(view).has_split_pages
    return graph


@pytest.fixture(scope="module")
def matrix(links) -> np.ndarray:
    adjacency = np.zeros((PAGES, PAGES))
    adjacency[tuple(zip(*links))] = 1
    return adjacency


def test_core_numbers_avoid_shuffling_every_page_per_iteration(spark, graph, links):
    with shuffled(spark) as shuffle_stats:
        assert_same_rows(cores.core_numbers(graph), reference_core_decomposition(links))
    assert shuffle_stats.rows < 4 * PAGES


def test_core_numbers_converge_quickly_on_chain_alternating_between_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(cores, "SAVES_BETWEEN_COLLAPSES", 1)
    step_calls = []
    original_step = blocks.LinkBlocks.step
    monkeypatch.setattr(
        blocks.LinkBlocks,
        "step",
        lambda *args: step_calls.append(1) or original_step(*args),
    )
    chain = [
        *combinations(range(4), 2),
        *pairwise([0, *(10 + n + n % 2 * 1000 for n in range(200))]),
    ]
    assert_same_rows(
        cores.core_numbers(build_graph(spark, chain)),
        reference_core_decomposition(chain),
    )
    assert len(step_calls) < 20


def test_related_books_use_block_multiplication_when_cheaper_than_search(
    spark, monkeypatch
):
    monkeypatch.setattr(related, "FEW_ROWS", 1000)
    monkeypatch.setattr(sparse_products, "VECTORS_PER_BLOCK", 120)
    rng = np.random.default_rng(4)
    scores = rng.random((300, 900)) * (rng.random((300, 900)) < 8 / np.arange(10, 910))
    scores[:9] = scores[0]
    doc_freqs = np.count_nonzero(scores, axis=0).tolist()
    rows = [
        (book, f"w{word}", doc_freqs[word], float(scores[book, word]))
        for book, word in np.argwhere(scores).tolist()
    ]
    unit_vectors = scores / np.linalg.norm(scores, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T * (1 - np.eye(300))
    nearest = np.argsort(similarities.round(6), kind="stable")[:, :-6:-1].tolist()
    expected = [
        (a, b, float(similarities[a, b]), rank)
        for a in range(300)
        for rank, b in enumerate(nearest[a], 1)
    ]
    with shuffled(spark) as shuffle_stats:
        result = related.related_books(
            create_df(
                spark, rows, "book_id bigint, word string, books bigint, score double"
            )
        )
        assert_same_rows(result, expected)
    assert shuffle_stats.rows < 3 * len(rows)


def test_graph_wide_refresh_avoids_shuffling_every_page_per_iteration(spark):
    adjacency = np.random.default_rng(6).integers(PAGES, size=(PAGES, 8)).tolist()
    with shuffled(spark) as shuffle_stats:
        assert (
            count_pushes_to_converge(
                spark, adjacency, residual_push.PushSettings(leaps=False)
            )
            > 30 * PAGES
        )
    assert shuffle_stats.rows < 12 * PAGES


def test_short_ranking_fast_path_returns_same_suggestions_with_less_shuffle(
    spark, graph, monkeypatch
):
    communities = graph.pages.selectExpr("page", "page DIV 30 AS community_id")
    monkeypatch.setattr(suggestions, "communities", lambda *_, **__: communities)
    with shuffled(spark) as fast_path_stats:
        fast_path_rows = suggestions.suggest_links(graph).collect()
    monkeypatch.setattr(suggestions, "SHORT_RANKING", 0)
    with shuffled(spark) as fallback_stats:
        assert_same_rows(suggestions.suggest_links(graph), fast_path_rows)
    assert fast_path_stats.rows < fallback_stats.rows


def test_shortest_path_search_avoids_shuffling_every_page_per_hop(spark, graph, matrix):
    distances, member_ids = np.where(matrix, 1, np.inf), [1, 45, 299, 590]
    np.fill_diagonal(distances, 0)
    for via in range(PAGES):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    expected = [
        (page, source, int(distances[start, page]))
        for source, start in enumerate(member_ids)
        for page in range(PAGES)
        if any(
            distances[start, page] + distances[page, end]
            == distances[start, end]
            < np.inf
            for end in member_ids
        )
    ]
    members = shortest_paths.index_members(
        graph, create_df(spark, member_ids, "page bigint")
    )
    with shuffled(spark) as shuffle_stats:
        assert_same_rows(
            shortest_paths.find_shortest_path_pages(graph, members, 12)[0], expected
        )
    assert shuffle_stats.rows < PAGES


def test_title_words_are_shuffled_once(spark):
    # The last two titles would collide if their words were concatenated without a separator.
    lines = [
        *(" ".join(f"w{page}x{n}" for n in range(20)) for page in range(200)),
        "ab c",
        "a bc",
    ]
    titles = create_df(spark, list(enumerate(lines)), "page bigint, line string")
    book_rows = [(1, 1, lines[7]), (1, 2, f"{lines[8][:-1]} a bc")]
    books = create_df(spark, book_rows, "book_id bigint, line_no int, line string")
    degrees = titles.selectExpr("page", "0L AS in_degree")
    rules = WordRules(" ", create_df(spark, ["the"], "word string"))
    with shuffled(spark) as shuffle_stats:
        assert_same_rows(
            phrases.find_title_mentions(books, titles, degrees, rules),
            [(1, 7, 1, 1), (1, 201, 1, 2)],
        )
    assert shuffle_stats.rows < 4.5 * 200 * 20


def test_covisitors_are_looked_up_only_for_ambiguous_pairs(spark):
    # Synthetic names. Match scores without co-visitor evidence, grouped by name_a: 6; 6 and 2; 3; 6 and 5; -3.
    rows = [
        ("sure", "a", "x", "x", "", "", 1, 9, False),
        ("far ahead", "b", "x", "x", "", "", 1, 9, False),
        ("far ahead", "c", "x", "y", "", "k", 1, 9, False),
        ("short", "d", "x", "y", "", "", 1, 9, False),
        ("close", "e", "x", "x", "", "", 1, 9, False),
        ("close", "f", "x", "x", "", "k", 1, 9, False),
        ("hopeless", "g", "x", "y", "", "", 8, 9, True),
    ]
    name_schema = ", ".join(
        f"{part}_{side} string" for part in ("name", "core", "middle") for side in "ab"
    )
    pairs = spark.createDataFrame(
        rows, f"{name_schema}, lines_a bigint, lines_b bigint, shared_booking boolean"
    )
    ambiguous_pairs = identities._filter_ambiguous_pairs(
        pairs.selectExpr("*", "0D AS hosts")
    )
    assert_same_rows(ambiguous_pairs.select("name_b"), [("d",), ("e",), ("f",)])


def test_fewer_word_blocks_limit_shuffle_without_changing_topics(
    spark, settings, monkeypatch
):
    rng = random.Random(3)
    partitions = 24
    iterations = 5
    word_rows = [
        (book, f"word{book % 3 * 12 + rng.randrange(16)}")
        for book in range(48)
        for _ in range(8)
    ]
    words = spark.createDataFrame(word_rows, "book_id bigint, word string")
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(topics, "ENTRIES_PER_BLOCK", 1)

    def fit_and_collect() -> tuple[dict, dict]:
        top_words_df, doc_topics_df = topics.fit_topic_model(
            words, 3, iterations=iterations
        )
        return dict(top_words_df.collect()), {
            (book, topic): weight for book, topic, weight in doc_topics_df.collect()
        }

    with shuffled(spark) as shuffle_stats:
        top_words, topic_weights = fit_and_collect()
    assert shuffle_stats.rows < iterations * partitions**2

    monkeypatch.setattr(topics, "ENTRIES_PER_WORD_BLOCK", 1)
    assert len(topic_weights) == 48 * 3 and fit_and_collect() == (
        top_words,
        pytest.approx(topic_weights, abs=1e-6),
    )
