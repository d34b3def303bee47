"""Test core numbers against sequential k-core peeling, and bridge pages against shortest-path enumeration."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from tallyline import metrics
from tallyline.operators.graph import betweenness, cores
from tallyline.operators.graph.adjacency import LinkGraph
from tests.comparison import assert_same_rows
from tests.feeds import create_df


def build_graph(spark, links: list[tuple], links_per_shard: int = 50_000) -> LinkGraph:
    adjacency_df = create_df(
        spark,
        [(src, [dst]) for src, dst in links],
        "page bigint, targets array<bigint>",
    )
    return LinkGraph.of(adjacency_df, links_per_shard)


def reference_core_decomposition(links: list[tuple]) -> list[tuple]:
    adjacency = defaultdict(set)
    for link in links:
        for page in link:
            adjacency[page] |= set(link) - {page}
    degrees = {page: len(neighbours) for page, neighbours in adjacency.items()}
    rows = []
    core_number = 0
    while adjacency:
        page = min(adjacency, key=lambda page: len(adjacency[page]))
        core_number = max(core_number, len(adjacency[page]))
        rows.append((page, degrees[page], core_number))
        for neighbour in adjacency.pop(page):
            adjacency[neighbour].remove(page)
    return rows


def test_core_numbers_with_sharded_hub_clique_and_long_chains(spark, monkeypatch):
    monkeypatch.setattr(cores, "SAVES_BETWEEN_COLLAPSES", 1)
    rng = random.Random(7)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(700)]
    links += [
        *combinations(range(190, 205), 2),
        *((page, 0) for page in range(100, 900)),
        (-1, -1),
    ]
    # A dangling chain, a chain that closes a cycle, and a ladder graph. Each would take hundreds of naive iterations.
    links += [*pairwise([5, *range(1000, 2000)]), *pairwise([6, *range(2000, 2500), 7])]
    links += [
        (page, page + step)
        for page in range(3000, 4000)
        for step in (2, 1)[: 2 - page % 2]
    ]
    with metrics.collect() as run_metrics:
        assert_same_rows(
            cores.core_numbers(build_graph(spark, links, links_per_shard=100)),
            reference_core_decomposition(links),
        )
    assert run_metrics["core_numbers.rounds"] <= 24


def reference_bridges(links: set[tuple], members: set[int]) -> list[tuple]:
    pair_counts, centrality = Counter(), Counter()
    for source in members:
        paths, visited = [[source]], {source}
        while paths := [
            [*path, dst]
            for path in paths
            for src, dst in links
            if src == path[-1] and dst not in visited
        ]:
            visited |= {path[-1] for path in paths}
            for target in members:
                path_interiors = [path[1:-1] for path in paths if path[-1] == target]
                for page, count in Counter(
                    page for path in path_interiors for page in path
                ).items():
                    pair_counts[page] += 1
                    centrality[page] += count / len(path_interiors)
    return [(page, pair_counts[page], centrality[page]) for page in pair_counts]


def test_bridge_pages_with_duplicates_hubs_unreachable_members_and_over_64_members(
    spark, monkeypatch
):
    monkeypatch.setattr(betweenness, "_LEVELS_PER_MERGE", 3)
    rng = random.Random(8)
    links = [(rng.randrange(130), max(0, rng.randrange(-20, 120))) for _ in range(520)]
    members = {*range(0, 130, 2), *range(1, 12), 999}
    members_df = create_df(spark, [*members, 0], "page bigint")
    result_df = betweenness.bridge_pages(
        build_graph(spark, links + links[:40], links_per_shard=10), members_df
    )
    assert_same_rows(result_df, reference_bridges(set(links), members))


def test_bridge_pages_follows_long_paths_to_members_and_skips_irrelevant_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(betweenness, "_LEVELS_PER_MERGE", 4)
    side_chain = list(pairwise([1, *range(100, 3000)]))
    links = [
        (0, 1),
        *side_chain,
        *(link[::-1] for link in side_chain),
        *pairwise([1, *range(10, 15), 2]),
        (11, 20),
        (20, 13),
    ]
    with metrics.collect() as run_metrics:
        result_df = betweenness.bridge_pages(
            build_graph(spark, links), create_df(spark, [0, 1, 2], "page bigint")
        )
    assert_same_rows(
        result_df,
        [
            (1, 1, 1.0),
            (12, 2, 1.0),
            (20, 2, 1.0),
            *((page, 2, 2.0) for page in (10, 11, 13, 14)),
        ],
    )
    assert run_metrics["bridge_pages.levels"] < 10


def test_paths_are_counted_only_for_pages_between_members(spark):
    # All members reach the hub's 2,000 other targets, which link back to it.
    members = range(1, 65)
    non_members = range(100, 2100)
    links = [
        link for page in (*members, *non_members) for link in ((page, 0), (0, page))
    ]
    with metrics.collect() as run_metrics:
        result_df = betweenness.bridge_pages(
            build_graph(spark, links), create_df(spark, members, "page bigint")
        )
    assert_same_rows(result_df, [(0, 64 * 63, 64 * 63.0)])
    assert run_metrics["bridge_pages.path_counts"] == 64 * 65
