"""Tests that skew handling matches brute-force results and distributes work across tasks."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tallyline.incremental import visits
from tallyline.operators import joins, names, ranking, versions, words
from tallyline.operators.cooccurrence import find_cooccurring_pairs
from tallyline.operators.graph import connectivity, similarity
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.walks import Walks
from tallyline.plans.catalog import JOBS
from tallyline.plans.definitions import get_sql_definition
from tallyline.sources.graphs import read_adjacency_lists
from tallyline.storage.scratch import cleaned
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.feeds import make_delivery_rows, create_df, write_tables
from tests.parallel import parametrize_concurrently


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def largest_task_share(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined.groupBy("key").agg(F.max("value"), F.max("count")), capsys
    )


def test_tiled_join_emits_each_pair_once_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 10)
    common_exprs = ("id DIV 1000 AS key", "90 AS lefts", "70 AS rights")
    left = spark.range(90).selectExpr("id AS a", *common_exprs)
    right = spark.range(70).selectExpr("id AS b", *common_exprs)
    pairs = joins.tiled_join(
        left, right, ["key"], ids=("a", "b"), sizes=("lefts", "rights")
    )
    assert_same_rows(pairs, [(0, a, b) for a in range(90) for b in range(70)])
    assert largest_task_share(pairs) < 0.3


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top = ranking.top_per_group(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS g", "id"),
        ["g"],
        2,
        F.desc("id"),
    )
    assert "row_number(), 2, Partial" in executed_plan(top, capsys)
    assert_same_rows(top, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_ascending_rank_across_power_of_two_boundaries(spark):
    values = [0, 0, 1, 2, 3, 3, 4, 1023, 1024, 2**40, 2**63 - 1]
    ranked = ranking.add_ascending_rank(create_df(spark, values, "n bigint"), "n")
    assert_same_rows(
        ranked, [(value, sum(other < value for other in values)) for value in values]
    )


def test_running_total_across_range_buckets(spark):
    df = spark.range(40).selectExpr("id % 2 AS g", "id")
    totals = ranking.add_running_total(df, ["g"], F.expr("id DIV 7"), "id", F.col("id"))
    assert_same_rows(
        totals,
        [
            (n % 2, n, sum(range(n % 2, n + 1, 2)), sum(range(n % 2, 40, 2)))
            for n in range(40)
        ],
    )


@parametrize_concurrently(("min_shared", "small_group"), [(2, 1), (3, 6), (5, 3)])
def test_cooccurrence_is_exact_when_pair_generation_skips_large_groups(
    spark, min_shared, small_group
):
    rng = random.Random(min_shared)
    groups = [
        (sorted(rng.sample(range(60), rng.randint(1, 14))), rng.choice([1, 1, 1, 2, 4]))
        for _ in range(40)
    ]
    support, pair_counts = Counter(), Counter()
    for items, weight in groups:
        support.update(dict.fromkeys(items, weight))
        pair_counts.update(dict.fromkeys(combinations(items, 2), weight))
    rows = [
        (group, item, weight)
        for group, (items, weight) in enumerate(groups)
        for item in items
    ]
    pairs = find_cooccurring_pairs(
        create_df(spark, rows, "group bigint, item bigint, weight bigint"),
        min_shared,
        small_group,
    )
    assert_same_rows(
        pairs,
        [
            (a, b, support[a], support[b], n)
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


def test_cooccurrence_avoids_pair_explosion_for_large_group(spark):
    # Every item belongs to one large group, which would produce 2e10 pairs, and to one group of two.
    members = spark.range(200_000).selectExpr(
        "explode(array(-1, id DIV 2)) AS group", "id AS item", "1 AS weight"
    )
    summary = find_cooccurring_pairs(members, 2).selectExpr(
        "count(*)", "every(item_b = item_a + 1 AND shared = 2)"
    )
    assert tuple(summary.first()) == (100_000, True)


@pytest.fixture(scope="module")
def sharded(spark, awkward):
    """Return a graph that treats every page with more than eight links as a hub."""
    return LinkGraph.of(read_adjacency_lists(spark, awkward), links_per_shard=8)


@pytest.mark.parametrize("view", ["as_written", "forward"])
def test_hub_messages_are_distributed_across_tasks(spark, settings, view):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    graph = LinkGraph.of(
        spark.range(1).selectExpr("id AS page", "sequence(1L, 5000L) AS targets"),
        links_per_shard=50,
    )
    assert largest_task_share(getattr(graph, view).send(graph.pages)) < 0.3


def test_connected_components_converge_quickly_on_long_path(spark):
    graph = LinkGraph.of(
        spark.range(3000).selectExpr("id AS page", "array(id + 1) AS targets")
    )
    with cleaned() as checkpoints:
        assert_same_rows(
            connectivity.find_connected_components(graph).drop("page").distinct(),
            [(0, 3001)],
        )
    assert len(checkpoints) < 20


@parametrize_concurrently("job", ["league_distance", "dead_end_pruning"])
def test_traversals_shortcut_long_chains(spark, tmp_path, job):
    paths = [
        # Page 9000 has three routes to the league pages. The longest is a single chain, so it is found first.
        [9001, 9000, *range(1500, 1000, -1), 1],
        [9000, 9010, 9011, 9012, *range(2100, 2000, -1), 3],
        [9010, 9013, 9012],
        [9000, 9020, 9021, 9022, 9023, *range(3099, 3000, -1), 2],
        [9020, 9024, 9022, 9025, 3099],
        # A path that ends in a cycle, and a branch that joins a chain midway.
        [*range(4040, 4000, -1), 4005],
        [*range(5030, 5000, -1), 1200],
    ]
    lines = [f"{src}: {dst}" for path in paths for src, dst in pairwise(path)]
    inputs = write_tables(
        tmp_path,
        {"link_lines": make_delivery_rows(lines), "league_lines": ["1", "2", "3"]},
    )
    with cleaned() as checkpoints:
        assert_matches_sql(JOBS[job](spark, inputs), get_sql_definition(job), inputs)
    assert len(checkpoints) < 30


def test_distances_converge_quickly_on_bidirectional_chain(spark):
    # At one hop per iteration, these 2,000 pages with previous and next links would need 500 checkpoints.
    targets_expr = (
        "filter(array(id - 1, id + 1), other -> other BETWEEN 0 AND 1999) AS targets"
    )
    with cleaned() as checkpoints:
        graph = LinkGraph.of(spark.range(2000).selectExpr("id AS page", targets_expr))
        distances = connectivity.compute_distances_to(
            graph, create_df(spark, [0, 40], "page bigint")
        )
        assert_same_rows(
            distances,
            [(page, *min((page, 0), (abs(page - 40), 40))) for page in range(2000)],
        )
    assert len(checkpoints) < 40


@parametrize_concurrently(
    "job", ["league_distance", "dead_end_pruning", "spider_traps"]
)
def test_traversals_contract_ladder_graphs(spark, tmp_path, job):
    # A bidirectional ladder graph, which is a spider trap, and a DAG that leads to a dead end.
    ladder_lines = [
        f"{page}: {page ^ 1} {max(page - 2, page % 2)} {min(page + 2, 298 + page % 2)}"
        for page in range(300)
    ]
    dag_lines = [f"{page}: {page + 1} {page + 3}" for page in range(1000, 1200)]
    inputs = write_tables(
        tmp_path,
        {
            "link_lines": make_delivery_rows(ladder_lines + dag_lines),
            "league_lines": ["0", "1201"],
        },
    )
    with cleaned() as checkpoints:
        assert_matches_sql(JOBS[job](spark, inputs), get_sql_definition(job), inputs)
    assert len(checkpoints) < (70 if job == "spider_traps" else 37)


def test_hub_cocitation_pairs_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 50)
    graph = LinkGraph.of(
        spark.range(1).selectExpr("id AS page", "sequence(1L, 5000L) AS targets"),
        links_per_shard=100,
    )
    pairs = similarity.generate_cocitation_pairs(
        graph, create_df(spark, [1, 2, 3], "page bigint")
    )
    assert pairs.count() == 3 * 4999
    assert largest_task_share(pairs) < 0.3


def test_hubs_sharing_only_template_links_are_not_candidate_pairs(spark, monkeypatch):
    # Half of each adjacency list is common to all pages. Only pages 0 and 1 also share the other half.
    targets_expr = "concat(sequence(-100L, -1L), sequence(greatest(id, 1) * 1000, greatest(id, 1) * 1000 + 99)) AS targets"
    graph = LinkGraph.of(
        spark.range(100).selectExpr("id AS page", targets_expr), links_per_shard=50
    )
    candidate_dfs = []
    original_fn = similarity._meetings
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    assert_same_rows(similarity.find_similar_pages(graph), [(0, 1, 1.0)])
    assert sum(df.count() for df in candidate_dfs) == 1


def test_words_of_large_title_are_distributed_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    title = spark.range(1).selectExpr(
        "id", "repeat(array_join(sequence(1, 50000), '_') || '_Stop_', 2) AS line"
    )
    distinct_words = words.WordRules(
        "_", create_df(spark, ["stop"], "word string")
    ).distinct_words(title, "id")
    assert distinct_words.count() == 50_000
    assert largest_task_share(distinct_words) < 0.3


def test_long_names_are_not_bucketed_by_common_prefix_and_suffix(spark):
    middle_expr = "IF(id = 0, 'x' || md5('1'), md5(string(id)))"
    df = spark.range(60).selectExpr(
        "id AS key", f"repeat('a', 500) || {middle_expr} || repeat('z', 300) AS name"
    )
    assert (
        names.generate_wildcard_patterns(df, "name")
        .groupBy("pattern")
        .count()
        .filter("count > 1")
        .count()
        == 1
    )
    assert names.find_single_edit_pairs(df.drop("key"), "name").count() == 1


def test_sessions_of_skewed_host_are_merged_per_time_bucket(spark, monkeypatch):
    # Hourly arrivals for a year, plus a stored three-week session that overlaps 505 of them.
    arrival_template = (
        "TIMESTAMP_NTZ '2022-01-01 00:00:00' + make_dt_interval(0, {}) AS {}_arrival"
    )
    hours = (
        spark.range(8760)
        .selectExpr("int(id) AS first", "int(id) AS last")
        .union(spark.sql("SELECT 100, 604"))
    )
    intervals = hours.selectExpr(
        "'DESK' AS host",
        *(arrival_template.format(col, col) for col in hours.columns),
        "1L AS arrivals",
    )
    window_inputs = []
    original_fn = visits._joined_in_stretches
    monkeypatch.setattr(
        visits,
        "_joined_in_stretches",
        lambda df: window_inputs.append(df) or original_fn(df),
    )
    assert_same_rows(
        visits.merge_session_intervals(intervals).groupBy("arrivals").count(),
        [(1, 8760 - 505), (506, 1)],
    )
    assert all(
        df.groupBy("host", "stretch").count().agg(F.max("count")).first()[0] < 200
        for df in window_inputs
    )


def test_version_history_of_hot_key_across_range_buckets(spark, monkeypatch):
    monkeypatch.setattr(versions, "IDS_PER_BAND", 3)
    rng = random.Random(2)
    rows = [
        (7, *row)
        for row in make_delivery_rows(
            (rng.randrange(6), rng.choice([None, *"aaaaab"])) for _ in range(200)
        )
    ]
    starts = [
        next(run)
        for _, run in groupby(
            sorted(rows, key=lambda row: (row[2], row[1])), lambda row: row[3]
        )
    ]
    ends = [*(row[2] for row in starts[1:]), None]
    df = create_df(
        spark,
        rows,
        "key bigint, line_id bigint, delivered_at timestamp_ntz, tag string",
    )
    expected = [
        (7, n, tag, line_id, start, end)
        for n, ((_, line_id, start, tag), end) in enumerate(zip(starts, ends), 1)
    ]
    assert_same_rows(versions.build_version_history(df, "key", ["tag"]), expected)


def test_walks_look_up_large_group_without_pair_explosion(spark):
    # Everyone is in one large group, and has a counterpart who shares a small booking with the group's next member.
    people = spark.range(100_000)
    memberships = people.selectExpr(
        "stack(3, id, -1L, id + 1000000, -2 - id, (id + 1) % 100000, -2 - id)"
    )
    connections = Walks(memberships, F.lit(1.0)).between(
        people.selectExpr("id", "id + 1000000"), 4
    )
    assert_same_rows(connections.groupBy("strength").count(), [(1.0, 100_000)])
