"""Tests that the bucketed graph matches the unbucketed graph without shuffling or sorting its edges."""

import re
import shutil

import pytest
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.bucketed import (
    BucketedGraph,
    compute_link_profiles,
    store_graph,
)
from tallyline.plans import links, loads, ranks
from tallyline.plans.definitions import get_sql_definition
from tallyline.sources.graphs import read_adjacency_lists
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.feeds import write_text
from tests.parallel import parametrize_concurrently

VIEWS = ("as_written", "forward", "backward", "undirected")


@pytest.fixture(scope="module")
def plain(spark, awkward):
    """Return an unbucketed graph with shards small enough to produce hubs in every direction."""
    return LinkGraph.of(read_adjacency_lists(spark, awkward), links_per_shard=20)


@pytest.fixture(scope="module")
def folder(plain, tmp_path_factory):
    graph_dir = tmp_path_factory.mktemp("graphs") / "it's stored"
    store_graph(plain, str(graph_dir))
    return graph_dir


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    inputs = write_text(
        tmp_path_factory.mktemp("tiny"), link_lines=["1: 2 2 3", "2: 1 2", "4:", "junk"]
    )
    return (
        loads.store_link_graph(spark, inputs, output=inputs / "graph"),
        inputs / "graph",
    )


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@parametrize_concurrently("view", VIEWS)
def test_bucketed_views_match_original_edges_and_messages(spark, plain, folder, view):
    stored = getattr(BucketedGraph(spark, str(folder)), view)
    original = getattr(plain, view)
    assert stored.hubs is not None
    assert_same_rows(stored.edges(), original.edges().collect())
    state = plain.pages.selectExpr("page", "page AS sender")
    assert_same_rows(stored.send(state), original.send(state).collect())


def test_bucketed_tables_join_without_shuffle(tiny, capsys):
    expected = [
        (1, True, 1, 3, 1, 2, 2),
        (2, True, 3, 2, 2, 2, 1),
        (3, False, 1, 0, 1, 0, 1),
        (4, True, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(tiny[0], expected)
    assert "Exchange" not in final_plan(tiny[0], capsys)


def test_pagerank_damping_sweep_on_stored_graph(spark, tiny):
    result = ranks.pagerank_damping_sweep(
        spark, tiny[1], percentages="0,100", iterations=1
    )
    undamped = [
        (1, 100, 1 / 6),
        (2, 100, 2 / 9 + 1 / 6),
        (3, 100, 1 / 9),
        (4, 100, 0.0),
    ]
    assert_same_rows(result, [*undamped, *((page, 0, 1 / 3) for page in range(1, 5))])


@parametrize_concurrently("job", ["league_distance", "page_triangles"])
def test_graph_jobs_accept_stored_graph_as_input(spark, awkward, folder, job):
    inputs = {"link_lines": folder, "league_lines": awkward / "league_lines.parquet"}
    assert_matches_sql(
        getattr(links, job)(spark, inputs), get_sql_definition(job), awkward
    )


def test_stored_graph_loads_without_existing_catalog_entries(spark, tiny, tmp_path):
    tables_before = {table.name for table in spark.catalog.listTables()}
    graph_copy = BucketedGraph(spark, str(shutil.copytree(tiny[1], tmp_path / "copy")))
    assert_same_rows(compute_link_profiles(graph_copy), tiny[0].collect())
    graph_copy.unregister()
    assert {table.name for table in spark.catalog.listTables()} == tables_before
    assert (
        BucketedGraph(spark, str(tmp_path / "copy")).pages.count()
        == graph_copy.page_count
        == 4
    )


def test_stored_graph_cannot_be_overwritten_or_read_as_text(spark, awkward, folder):
    with pytest.raises(FileExistsError):
        loads.store_link_graph(spark, awkward, output=folder)
    with pytest.raises(ValueError, match="stored graph"):
        links.link_churn(spark, folder)
