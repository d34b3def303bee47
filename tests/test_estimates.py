"""Test samples, sketches and other approximate results against exact values."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.operators.visits import estimate_distinct_visitors
from tallyline.plans import links, ranks, text, trips, visits
from tallyline.sources.feeds import read_feed
from tests.comparison import assert_same_rows, sql_rows
from tests.feeds import make_visit_line, write_text
from tests.parallel import parametrize_concurrently

COMPLETE_VISIT_FILTER = "arrival_raw <> '' AND appointment_raw <> ''"
LATE_RATE_SQL = """
    SELECT hour(appointment_ts), count(*), avg((delay > 0)::INTEGER) FROM visits WHERE delay IS NOT NULL GROUP BY 1"""


def within_five_sigma(observed: int, n: int, probability: float) -> bool:
    return abs(observed - probability * n) <= 1 + 5 * math.sqrt(
        probability * (1 - probability) * n
    )


@pytest.fixture(params=["awkward", "medium"])
def folder(request):
    """Return the directory of the small edge-case dataset or the medium dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reshuffled(spark, medium, tmp_path_factory):
    """Return a directory with the medium visitor log reordered and repartitioned into several files."""
    output_dir = tmp_path_factory.mktemp("reshuffled")
    read_feed(spark, medium, "visit_lines").repartition(5).write.parquet(
        f"{output_dir}/visit_lines.parquet"
    )
    return output_dir


@parametrize_concurrently(
    "job",
    [visits.visit_sample, visits.visitor_keyed_sample, visits.visit_sample_per_host],
)
def test_sample_depends_on_seed_but_not_file_layout(spark, medium, reshuffled, job):
    sample = job(spark, medium).collect()
    assert_same_rows(job(spark, reshuffled), sample)
    assert set(job(spark, medium, seed=1).collect()) != set(sample)


def test_text_sample_is_independent_of_input_splits_and_files(
    spark, tmp_path, settings
):
    lines = [make_visit_line(f"DOE,N{i},", "x", "x") for i in range(200)] + [
        make_visit_line("COPY,,", "x", "x")
    ] * 200
    single_file_dir = write_text(tmp_path / "a", log=lines)
    multi_file_dir = write_text(tmp_path / "b", x=lines[1::2], y=lines[-2::-2])
    samples = []
    for inputs, split_size in (
        (single_file_dir, "1m"),
        (single_file_dir, "2000"),
        (multi_file_dir, "3000"),
    ):
        settings({"spark.sql.files.maxPartitionBytes": split_size})
        samples.append(
            sorted(visits.visit_sample(spark, inputs, percentage=30).collect())
        )
    assert samples[0] == samples[1] == samples[2]
    assert within_five_sigma(
        sum(row.line == lines[-1] for row in set(samples[0])), 200, 0.3
    )


def test_line_sample(spark, folder):
    eligible = set(
        sql_rows(
            folder,
            "visits",
            f"SELECT line_id, line FROM visits WHERE {COMPLETE_VISIT_FILTER}",
        )
    )
    sample = [
        tuple(row)
        for row in visits.visit_sample(spark, folder, percentage=20).collect()
    ]
    assert set(sample) <= eligible
    assert within_five_sigma(len(sample), len(eligible), 0.2)


def test_keyed_sample_includes_all_or_no_lines_per_visitor(spark, awkward):
    lines = sql_rows(awkward, "visits", "SELECT line_id, visitor, line FROM visits")
    sample = visits.visitor_keyed_sample(spark, awkward, percentage=50).collect()
    sampled_visitors = {row.visitor for row in sample}
    assert_same_rows(sample, [line for line in lines if line[1] in sampled_visitors])
    assert within_five_sigma(
        len(sampled_visitors), len({visitor for _, visitor, _ in lines}), 0.5
    )


def test_stratified_sample_draws_up_to_twenty_lines_per_host_uniformly(spark, folder):
    eligible = dict(
        sql_rows(
            folder,
            "visits",
            f"SELECT host, list(line_id) FROM visits WHERE {COMPLETE_VISIT_FILTER} GROUP BY 1",
        )
    )
    sample = visits.visit_sample_per_host(spark, folder).collect()
    assert Counter(row.host for row in set(sample)) == {
        host: min(20, len(ids)) for host, ids in eligible.items()
    }
    assert all(
        row.eligible == len(eligible[row.host])
        and row.weight == max(1, row.eligible / 20)
        for row in sample
    )
    in_lower_half = [
        2 * sorted(eligible[row.host]).index(row.line_id) < row.eligible
        for row in sample
        if row.eligible > 20
    ]
    assert within_five_sigma(sum(in_lower_half), len(in_lower_half), 0.5)


def test_punctuality_estimate_is_within_margin_of_error(spark, data_root):
    large_dir = data_root / "sf0.1"
    estimates = {
        row.hour: row for row in visits.punctuality_estimate(spark, large_dir).collect()
    }
    for hour, planned, late_share in sql_rows(large_dir, "visits", LATE_RATE_SQL):
        row = estimates.pop(hour, None)
        assert within_five_sigma(row.sampled if row else 0, planned, 0.1)
        if row:
            assert row.planned_estimate == 10 * row.sampled
            assert (
                abs(row.late_share - late_share)
                <= row.margin
                == 2.5 / math.sqrt(row.sampled)
            )
    assert not estimates


def test_estimate_from_full_sample_is_exact(spark, awkward):
    estimate_df = visits.punctuality_estimate(spark, awkward, percentage=100)
    assert_same_rows(
        estimate_df.drop("sampled", "margin"),
        sql_rows(awkward, "visits", LATE_RATE_SQL),
    )


def test_distinct_visitors_from_stored_sketches(spark, folder, tmp_path):
    exact_sql = """
        SELECT host, period, count(*), count(DISTINCT visitor)
        FROM visits, unnest([strftime(appointment_ts, '%Y-%m'), year(appointment_ts)::VARCHAR, 'all']) AS p (period)
        WHERE appointment_ts IS NOT NULL GROUP BY ALL"""
    estimates = visits.approx_distinct_visitors(
        spark, folder, output=tmp_path / "sketches"
    ).collect()
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches")
    estimates += estimate_distinct_visitors(
        sketches_df, F.expr("string(year(month_start))")
    ).collect()
    for row, (*exact_fields, visitors) in zip(
        sorted(estimates), sorted(sql_rows(folder, "visits", exact_sql)), strict=True
    ):
        assert list(row[:3]) == exact_fields
        assert abs(row.visitors - visitors) <= max(2, 0.05 * visitors)


def test_frequent_words_with_vocabulary_larger_than_sketch(spark, data_root):
    large_dir = data_root / "sf0.1"
    counts = dict(
        sql_rows(
            large_dir,
            "book_words",
            "SELECT word, count(*) FROM book_words GROUP BY word",
        )
    )
    total = sum(counts.values())
    rows = text.approx_frequent_words(spark, large_dir).collect()
    assert len(counts) > 25_000
    assert {row.word for row in rows} >= {
        word for word, count in counts.items() if count >= 0.001 * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert abs(estimate - counts[word]) <= 0.0005 * total <= counts[word]


def test_frequent_words_with_small_input(spark, tmp_path):
    inputs = write_text(
        tmp_path,
        book_lines=["A_a_\t_the", ""],
        stop_words=["the"],
        delimiter_lines=["_"],
    )
    assert_same_rows(
        text.approx_frequent_words(spark, inputs), [("a", 2, 3), ("", 1, 3)]
    )


def test_tip_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact_rows = sql_rows(
        folder,
        "trips",
        "SELECT weekday, hour, list(tip::DOUBLE ORDER BY tip) FROM trips GROUP BY ALL",
    )
    estimates = trips.approx_tip_quantiles(spark, folder).collect()
    for row, (weekday, hour, tips) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        assert row[:3] == (weekday, hour, len(tips))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank_error = min(
                abs(rank - quantile * len(tips))
                for rank, tip in enumerate(tips, 1)
                if tip == estimate
            )
            assert rank_error <= 1 + 0.005 * len(tips)


def load_pages_and_links(data_dir, view="links"):
    pages = [
        page for (page,) in sql_rows(data_dir, "degrees", "SELECT page FROM degrees")
    ]
    return pages, sql_rows(data_dir, view, f"SELECT src, dst FROM {view}")


def test_approx_page_reach_is_close_to_exact_bfs(spark, folder):
    pages, edges = load_pages_and_links(folder)
    reach = {page: {page} for page in pages}
    for _ in range(3):
        previous_reach = {page: set(sources) for page, sources in reach.items()}
        for src, dst in edges:
            reach[dst] |= previous_reach[src]
    estimates = dict(links.approx_page_reach(spark, folder).collect())
    errors = [
        (abs(estimates.pop(page) - len(reach[page])), len(reach[page]))
        for page in pages
    ]
    assert not estimates
    assert all(
        error <= (max(5, 0.5 * exact) if exact > 1 else 0) for error, exact in errors
    )
    assert np.mean([error <= max(2, 0.2 * exact) for error, exact in errors]) >= 0.95


def test_converged_pagerank_solves_linear_system(spark, awkward):
    pages, edges = load_pages_and_links(awkward)
    index = {page: i for i, page in enumerate(pages)}
    n = len(pages)
    transitions = np.zeros((n, n))
    for src, dst in edges:
        transitions[index[dst], index[src]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    exact_ranks = np.linalg.solve(
        np.eye(n) - 0.8 * transitions / transitions.sum(axis=0), np.full(n, 0.2 / n)
    )
    with metrics.collect() as run_metrics:
        result = dict(ranks.pagerank_converged(spark, awkward).collect())
    assert result == pytest.approx(dict(zip(pages, exact_ranks)), rel=1e-4)
    assert 10 < run_metrics["pagerank_converged.iterations"] < 100


def test_communities_have_high_modularity_that_merging_cannot_improve(spark, medium):
    pages, edges = load_pages_and_links(medium, "neighbours")
    rows = links.link_communities(spark, medium).collect()
    community = {row.page: row.community_id for row in rows}
    members = defaultdict(list)
    for page in pages:
        members[community[page]].append(page)
    assert_same_rows(
        rows,
        [
            (page, min(group), len(group))
            for group in members.values()
            for page in group
        ],
    )
    assert all(
        members[page] == [page] for page in set(pages) - {src for src, _ in edges}
    )

    internal_fraction = np.mean(
        [community[src] == community[dst] for src, dst in edges]
    )
    volumes = Counter(community[src] for src, _ in edges)
    expected_fraction = sum((volume / len(edges)) ** 2 for volume in volumes.values())
    assert internal_fraction - expected_fraction >= 0.45
    cross_edge_counts = Counter(
        (community[src], community[dst])
        for src, dst in edges
        if community[src] != community[dst]
    )
    assert all(
        count * len(edges) <= volumes[a] * volumes[b]
        for (a, b), count in cross_edge_counts.items()
    )


def test_two_cliques_joined_by_one_link_are_two_communities(spark, tmp_path):
    cliques = [
        f"{a}: {b}"
        for start in (10, 20)
        for a in range(start, start + 6)
        for b in range(start, a)
    ]
    result_df = links.link_communities(
        spark, write_text(tmp_path, link_lines=[*cliques, "15: 25", "1: 1", "junk"])
    )
    assert_same_rows(
        result_df,
        [
            (1, 1, 1),
            *(
                (page, start, 6)
                for start in (10, 20)
                for page in range(start, start + 6)
            ),
        ],
    )


def test_communities_do_not_depend_on_partitioning(spark, awkward, settings):
    with metrics.collect() as run_metrics:
        baseline = links.link_communities(spark, awkward).collect()
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(
        links.link_communities(
            spark, awkward, max_sweeps=run_metrics["communities.sweeps"]
        ),
        baseline,
    )


def test_dead_end_pruning_writes_remaining_links(spark, tmp_path):
    inputs = write_text(
        tmp_path, link_lines=["1: 2 2 4", "2: 1", "3: 3 5", "4: 5", "6: 4 5"]
    )
    assert_same_rows(
        links.dead_end_pruning(spark, inputs, output=tmp_path / "rest"),
        [(5, 1), (4, 2), (6, 3)],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rest"), [(1, 2), (2, 1), (3, 3)])
