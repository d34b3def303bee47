"""Tests for the Poisson bootstrap against the exact distribution, closed-form results and a naive simulation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.operators.bootstrap import estimate_win_probabilities, with_poisson_draws
from tallyline.plans.trips import best_tip_day_confidence
from tests.comparison import assert_same_rows, sql_rows
from tests.feeds import create_df


@pytest.fixture(scope="module")
def samples() -> dict[tuple, list[str]]:
    rng = np.random.default_rng(5)
    tips = [f"{tip:.2f}" for tip in rng.exponential(2, 600)]
    return {
        ("clear", "high"): [f"{float(tip) + 2:.2f}" for tip in tips[:200]],
        ("clear", "low"): tips[200:],
        **{
            ("close", name): tips[start : start + 150] + ["0"] * 100
            for name, start in zip("abc", (0, 150, 300))
        },
        **{("twins", name): tips for name in "ab"},
        **{
            ("tied", name): ["-0.1"] * size for name, size in zip("abc", (30, 70, 5000))
        },
        **{
            ("huge", name): [f"999999999.99999{last_digit}"] * 40
            for name, last_digit in zip("ab", "89")
        },
        ("single", "high"): ["2"],
        ("single", "low"): ["1"],
        (None, None): ["3", None],
    }


@pytest.fixture(scope="module")
def rows(spark, samples):
    values = [(*group_key, tip) for group_key, tips in samples.items() for tip in tips]
    return create_df(spark, values, "a string, b string, x string")


@pytest.fixture(scope="module")
def chances(rows) -> dict:
    return {
        (row.a, row.b): row
        for row in estimate_win_probabilities(rows, ["a"], "b", "x").collect()
    }


def test_draws_follow_poisson_distribution(spark):
    means = (1, 2, 12, 13, 40, 1000)
    counts_df = spark.range(100).select(
        F.col("id").alias("ticket"), F.explode(F.lit(list(means))).alias("count")
    )
    histogram = (
        with_poisson_draws(counts_df, 1000)
        .groupBy("count", "drawn")
        .agg(F.count("*") / 100_000)
        .collect()
    )
    frequencies = {(mean, k): frequency for mean, k, frequency in histogram}
    for mean in means:
        outcomes = range(2 * mean + 30)
        exact_pmf = [
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in outcomes
        ]
        assert (
            np.abs(
                np.cumsum([frequencies.get((mean, k), 0) for k in outcomes])
                - np.cumsum(exact_pmf)
            ).max()
            < 0.005
        )


def test_distinguishes_known_winners_from_ties(chances):
    assert (
        chances["clear", "high"].win_chance,
        chances["clear", "low"].win_chance,
    ) == (1, 0)
    assert (chances["huge", "a"].win_chance, chances["huge", "b"].win_chance) == (0, 1)
    assert chances["twins", "a"].win_chance == pytest.approx(0.5, abs=0.06)
    for name in "abc":
        assert chances["tied", name][3:] == (-0.1, 0, pytest.approx(1 / 3, abs=1e-12))


def test_candidate_with_empty_resample_is_excluded_from_replicate(chances):
    assert chances["single", "high"].win_chance == pytest.approx(
        (1 - math.exp(-1)) / (1 - math.exp(-2)), abs=0.05
    )
    assert chances[None, None][2:] == (1, 3, 0, 1)


def test_win_probabilities_match_per_row_resampling(samples, chances):
    rng, means = np.random.default_rng(6), []
    for name in "abc":
        tips = np.array(samples["close", name], float)
        weights = rng.poisson(1, (20_000, len(tips)))
        means.append(weights @ tips / weights.sum(axis=1))
    for name, replicate_means, wins in zip(
        "abc", means, np.bincount(np.argmax(means, axis=0))
    ):
        assert chances["close", name].win_chance == pytest.approx(
            wins / 20_000, abs=0.05
        )
        assert chances["close", name].std_error == pytest.approx(
            replicate_means.std(), rel=0.08
        )


def test_result_depends_on_seed_but_not_partitioning(rows, chances, settings):
    settings({"spark.sql.shuffle.partitions": "3"})
    assert set(
        estimate_win_probabilities(rows.repartition(7), ["a"], "b", "x").collect()
    ) == set(chances.values())
    assert set(
        estimate_win_probabilities(rows, ["a"], "b", "x", seed=1).collect()
    ) != set(chances.values())


def test_best_tip_day_confidence_matches_sql(spark, medium):
    result_df = best_tip_day_confidence(spark, medium)
    assert result_df.columns == [
        "hour",
        "weekday",
        "trips",
        "avg_tip",
        "std_error",
        "win_chance",
    ]
    actual = sorted(result_df.collect())
    select_list = "hour, weekday, count(*), avg(tip), stddev_pop(tip) / sqrt(count(*))"
    expected = sorted(
        sql_rows(medium, "trips", f"SELECT {select_list} FROM trips GROUP BY ALL")
    )
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    assert all(
        row[4] == pytest.approx(expected_row[4], rel=0.12, abs=1e-9)
        for row, expected_row in zip(actual, expected)
        if row.trips >= 50
    )
    assert np.bincount(
        [row.hour for row in actual], [row.win_chance for row in actual]
    ) == pytest.approx(np.ones(24))


def test_empty_table_returns_no_rows(spark, empty):
    assert best_tip_day_confidence(spark, empty).isEmpty()
