"""Tests for penalised segmentation against a brute-force search using exact rational arithmetic."""

import math
import random
from collections.abc import Iterator
from datetime import date
from fractions import Fraction
from functools import cache
from itertools import pairwise

from pyspark.sql import functions as F

from tallyline.operators.change_points import segment_series
from tallyline.plans.trips import zone_tip_shifts
from tests.comparison import assert_same_rows
from tests.feeds import create_df, make_trip_line, write_text
from tests.parallel import parametrize_concurrently


def splits(start: int, end: int, min_length: int) -> Iterator[tuple]:
    yield start, end
    for change_point in range(start + min_length, end - min_length + 1):
        yield from ((start, *rest) for rest in splits(change_point, end, min_length))


def brute_force_segmentation(
    days: list[list[str]], min_length: int, penalty_factor: float
) -> list[tuple]:
    @cache
    def sum_squared_errors(start: int, end: int) -> Fraction:
        values = [Fraction(value) for day in days[start:end] for value in day]
        return sum(value**2 for value in values) - sum(values) ** 2 / len(values)

    def compute_cost(boundaries: tuple) -> tuple:
        return (
            sum(
                sum_squared_errors(*segment) + penalty
                for segment in pairwise(boundaries)
            ),
            len(boundaries),
            boundaries,
        )

    row_count = sum(map(len, days))
    penalty = (
        Fraction(penalty_factor * math.log(row_count))
        * sum_squared_errors(0, len(days))
        / row_count
    )
    return [
        (start, end - 1)
        for start, end in pairwise(
            min(splits(0, len(days), min_length), key=compute_cost)
        )
    ]


def detect_periods(
    spark, series: list[list[list[str]]], *segment_args
) -> list[list[tuple]]:
    rows = [
        (series_id, day, value)
        for series_id, days in enumerate(series)
        for day, values in enumerate(days)
        for value in values
    ]
    segments_df = segment_series(
        create_df(spark, rows, "name int, day int, x string"),
        "name",
        F.col("day"),
        "x",
        *segment_args,
    )
    segments = sorted(segments_df.collect())
    return [
        [(row.first_date, row.last_date) for row in segments if row.name == series_id]
        for series_id in range(len(series))
    ]


@parametrize_concurrently(
    ("shortest", "factor", "length"), [(7, 2, 32), (3, 0.5, 18), (1, 0, 10), (2, 1, 14)]
)
def test_minimises_cost_and_breaks_ties_by_fewest_then_earliest_change_points(
    spark, shortest, factor, length
):
    rng, series = random.Random(shortest), []
    for _ in range(150):
        # Use few distinct values so that many segmentations tie on cost.
        values = rng.choice(
            [["0", "0.1"], ["-1", "0.3", "2"], ["999999.01", "999999.02"]]
        )
        max_rows_per_day, level = rng.choice([1, 1, 3]), 0
        levels = [
            level := rng.randrange(len(values)) if rng.random() < 0.25 else level
            for _ in range(length)
        ]
        days = [
            [values[level], *rng.choices(values, k=rng.randrange(max_rows_per_day))]
            for level in levels
        ]
        series.append(days[: rng.randint(1, 2 * length)])
    expected = [brute_force_segmentation(days, shortest, factor) for days in series]
    assert {1, 2, 3} <= set(map(len, expected))
    assert detect_periods(spark, series, shortest, factor) == expected


def test_detects_injected_mean_shifts_without_false_positives(spark):
    rng = random.Random(9)
    shifted_means = [2.0] * 150 + [3.0] * 7 + [2.0] * 143 + [1.0] * 100
    constant_means = [2.0] * 400
    noisy_series = [
        [[f"{rng.gauss(level, 0.5):.2f}" for _ in range(20)] for level in levels]
        for levels in (shifted_means, constant_means)
    ]
    equal_mean_series = [["0.1"] * (day % 3) + ["-0.7", "0.9"] for day in range(60)]
    expected_segments = [(0, 149), (150, 156), (157, 299), (300, 399)]
    assert detect_periods(
        spark, [*noisy_series, equal_mean_series, [["0.1"] * 3] * 60]
    ) == [expected_segments, [(0, 399)], *[[(0, 59)]] * 2]


def test_zone_segment_length_counts_trip_dates_not_calendar_days(spark, tmp_path):
    lines = [
        make_trip_line(f"2023-03-{day} 10:00:00", "1" if day < 15 else "3", zone="7")
        for day in range(1, 29, 2)
    ] * 2
    lines += [
        make_trip_line("2023-03-01 10:00:00", "-2", zone="008"),
        make_trip_line("2023-03-01 10:00:00", "9", zone="x"),
    ]
    expected = [
        (7, 1, date(2023, 3, 1), date(2023, 3, 13), 14, 1.0),
        (7, 2, date(2023, 3, 15), date(2023, 3, 27), 14, 3.0),
        (8, 1, date(2023, 3, 1), date(2023, 3, 1), 1, -2.0),
    ]
    assert_same_rows(
        zone_tip_shifts(spark, write_text(tmp_path, trip_lines=lines)), expected
    )
