"""Tests for sketch-based audience overlap and turnover estimates against exact visitor sets."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyline.operators import audiences
from tallyline.plans.merges import audience_turnover
from tallyline.plans.visits import approx_shared_visitors, compare_audiences
from tallyline.storage.tables import Store
from tests.comparison import assert_same_rows, sql_rows
from tests.feeds import make_delivery_rows, create_df, make_visit_line, write_tables


def test_small_audience_overlaps_are_exact_and_saved_sketches_support_any_pair(
    spark, awkward, tmp_path
):
    query = "SELECT visitor, host, strftime(appointment_ts, '%Y-%m') FROM visits WHERE appointment_ts IS NOT NULL"
    visitors_by_group = defaultdict(set)
    visit_counts = Counter()
    for visitor, host, month in sql_rows(awkward, "visits", query):
        visitors_by_group["host", host].add(visitor)
        visitors_by_group["month", month].add(visitor)
        visit_counts[host] += 1

    def compute_exact_overlap(kind: str, a: str, b: str) -> tuple:
        visitors_a = visitors_by_group[kind, a]
        visitors_b = visitors_by_group[kind, b]
        return (
            kind,
            a,
            b,
            len(visitors_a & visitors_b),
            len(visitors_a - visitors_b),
            len(visitors_b - visitors_a),
        )

    hosts = sorted(visit_counts, key=lambda host: (visit_counts[host], host))
    groups_by_kind = {
        "host": hosts[-20:],
        "month": [name for kind, name in visitors_by_group if kind == "month"],
    }
    expected = [
        compute_exact_overlap(kind, *pair)
        for kind, names in groups_by_kind.items()
        for pair in combinations(sorted(names), 2)
    ]
    result = approx_shared_visitors(
        spark, awkward, output=tmp_path / "sketches"
    ).collect()
    assert_same_rows(result, expected)
    assert_same_rows(
        result, sql_rows(awkward, "shared_visitors", "FROM shared_visitors")
    )
    for a, b in ((hosts[-1], hosts[0]), ("NOBODY", hosts[-1]), (hosts[-2], hosts[-2])):
        overlap_df = compare_audiences(
            spark, tmp_path / "sketches", group_a=a, group_b=b
        )
        assert_same_rows(overlap_df, [compute_exact_overlap("host", a, b)])


def test_large_audience_estimates_use_bounded_sketches_and_are_independent_of_partitioning(
    spark,
):
    visitor_ranges = {
        "desk": (0, 400_000),
        "half": (200_000, 600_000),
        "inside": (1000, 4000),
        "apart": (700_000, 800_000),
    }
    visits_df = create_df(
        spark,
        [(host, *bounds) for host, bounds in visitor_ranges.items()],
        "host string, low int, high int",
    ).selectExpr(
        "host",
        "TIMESTAMP_NTZ '2022-03-01' AS appointment_ts",
        "explode(sequence(low, high - 1)) AS visitor",
    )
    results = []
    for input_df in (visits_df, visits_df.union(visits_df).repartition(5)):
        sketches_df = audiences.build_audience_sketches(input_df)
        assert (
            sketches_df.selectExpr("max(length(sketch))").first()[0] <= 8 * 2**14 + 32
        )
        results.append(
            sorted(
                audiences.estimate_overlaps(
                    sketches_df, audiences.build_top_group_pairs(sketches_df, 20)
                ).collect()
            )
        )
    assert results[0] == results[1] and len(results[0]) == 6
    for _, a, b, *estimates in results[0]:
        visitors_a = set(range(*visitor_ranges[a]))
        visitors_b = set(range(*visitor_ranges[b]))
        for estimate, exact_count in zip(
            estimates,
            map(
                len,
                (
                    visitors_a & visitors_b,
                    visitors_a - visitors_b,
                    visitors_b - visitors_a,
                ),
            ),
        ):
            assert abs(estimate - exact_count) <= 4 * math.sqrt(
                exact_count * len(visitors_a | visitors_b) / 2**14
            )


def test_empty_input_returns_no_rows_and_unknown_kind_raises(spark, empty, tmp_path):
    assert approx_shared_visitors(spark, empty, output=tmp_path / "sketches").isEmpty()
    assert audience_turnover(spark, empty).isEmpty()
    with pytest.raises(ValueError, match="kind"):
        compare_audiences(spark, tmp_path / "sketches", kind="building")


def test_small_audience_turnover_is_exact(spark, awkward):
    assert_same_rows(
        audience_turnover(spark, awkward),
        sql_rows(awkward, "monthly_turnover", "FROM monthly_turnover"),
    )


def test_late_arriving_data_restates_later_months_and_month_ranges_can_be_compared(
    spark, tmp_path
):
    initial_visits = [
        ("A", "12/1/2022"),
        ("B", "12/9/2022"),
        ("A", "1/2/2023"),
        ("C", "1/3/2023"),
        ("B", "3/4/2023"),
    ]
    late_visits = [("C", "12/31/2022"), ("A", "1/2/2023"), ("D", "3/5/2023")]
    lines = [
        make_visit_line(f"{name},X,", "", f"{day} 9:00")
        for name, day in initial_visits + late_visits
    ]
    store_path = tmp_path / "store"
    initial_inputs = write_tables(
        tmp_path / "first",
        {"visit_lines": make_delivery_rows(lines[: len(initial_visits)])},
    )
    expected = [
        ("2022-12", 2, 2, 0, 0, 0, 2),
        ("2023-01", 2, 1, 1, 0, 1, 3),
        ("2023-03", 1, 0, 0, 1, 0, 3),
    ]
    assert_same_rows(
        audience_turnover(spark, initial_inputs, output=store_path), expected
    )

    combined_inputs = write_tables(
        tmp_path / "both", {"visit_lines": make_delivery_rows(lines)}
    )
    expected = [
        ("2022-12", 3, 3, 0, 0, 0, 3),
        ("2023-01", 2, 0, 2, 0, 1, 3),
        ("2023-03", 2, 1, 0, 1, 0, 4),
    ]
    with pytest.raises(ValueError, match="precision"):
        audience_turnover(spark, combined_inputs, precision=10, output=store_path)
    for _ in range(2):
        assert_same_rows(
            audience_turnover(spark, combined_inputs, output=store_path), expected
        )
        assert Store(spark, store_path).batches() == 2
    overlap_df = compare_audiences(
        spark, store_path, kind="month", group_a="2023-01..2023-12", group_b="2022-12"
    )
    assert_same_rows(overlap_df, [("month", "2023-01..2023-12", "2022-12", 3, 1, 0)])


def test_large_audience_sketches_can_be_merged_incrementally(spark):
    visitor_ranges = [(1, 0, 200_000), (2, 150_000, 300_000), (3, 100_000, 400_000)]
    visits_df = create_df(
        spark, visitor_ranges, "month int, low int, high int"
    ).selectExpr(
        "'desk' AS host",
        "make_timestamp_ntz(2022, month, 1, 0, 0, 0) AS appointment_ts",
        "explode(sequence(low, high - 1)) AS visitor",
    )
    sketches_a_df, sketches_b_df = (
        audiences.build_audience_sketches(
            visits_df.filter(f"visitor % 3 != {remainder}")
        )
        for remainder in (0, 1)
    )
    monthly_turnover = sorted(
        audiences.estimate_monthly_turnover(
            audiences.merge_sketches(sketches_a_df.union(sketches_b_df))
        ).collect()
    )
    assert monthly_turnover == sorted(
        audiences.estimate_monthly_turnover(
            audiences.build_audience_sketches(visits_df)
        ).collect()
    )
    expected_thousands = [
        (200, 200, 0, 0, 0, 200),
        (150, 100, 50, 0, 150, 300),
        (300, 100, 150, 50, 0, 400),
    ]
    for (_, *estimates), exact_counts in zip(
        monthly_turnover, expected_thousands, strict=True
    ):
        for estimate, exact_count in zip(estimates, exact_counts, strict=True):
            assert abs(estimate / 1000 - exact_count) <= 4 * math.sqrt(
                exact_count * exact_counts[-1] / 2**14
            )
