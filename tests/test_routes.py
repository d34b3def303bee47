"""Frequent route mining tests, checked against a brute-force reference implementation."""

import math
import random
from bisect import bisect_left
from collections import defaultdict
from fractions import Fraction
from itertools import permutations

import pytest

from tallyline.operators import joins
from tallyline.operators.routes import mine_frequent_routes
from tallyline.plans.visits import visitor_journeys, visitor_routes
from tests.comparison import assert_same_rows
from tests.feeds import create_df, make_visit_line, write_text

EVENTS_SCHEMA = "who int, place string, moment int"


def contains_route(history: list[tuple], route: tuple, max_gap: float) -> bool:
    match_times, *remaining_times = (
        sorted(time for location, time in history if location == stop) for stop in route
    )
    for times in remaining_times:
        match_times = [
            time
            for time in times
            if bisect_left(match_times, time - max_gap) < bisect_left(match_times, time)
        ]
    return bool(match_times)


def brute_force(
    events: list[tuple], needed: int, max_gap: float = math.inf
) -> list[tuple]:
    histories = defaultdict(list)
    stops = {stop for _, stop, _ in events}
    for visitor, *event in events:
        histories[visitor].append(event)
    routes = (
        route
        for length in range(2, len(stops) + 1)
        for route in permutations(stops, length)
    )
    support_counts = {
        route: sum(
            contains_route(history, route, max_gap) for history in histories.values()
        )
        for route in routes
    }
    return [
        (list(route), len(route), n, n / len(histories))
        for route, n in support_counts.items()
        if n >= needed
    ]


def test_support_is_exact_with_revisits_ties_and_skewed_history(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 2)
    rng = random.Random(4)
    events = [
        (visitor, rng.choice("aabcde"), rng.randrange(12))
        for visitor in range(60)
        for _ in range(rng.randint(1, 14))
    ]
    # Visitor 99 is a hot key and reaches the last two stops only in their final events.
    events += [(99, rng.choice("abc"), time) for time in range(3000)] + [
        (99, "d", 3000),
        (99, "e", 3001),
    ]
    expected = brute_force(events, needed=3)
    assert {row[1] for row in expected} == {2, 3, 4, 5} and len(expected) < 300
    dirty_df = create_df(
        spark,
        [*events, *events[:50], (None, "a", 1), (100, None, 1), (101, "a", None)],
        EVENTS_SCHEMA,
    )
    assert_same_rows(mine_frequent_routes(dirty_df, 2, Fraction(1, 25)), expected)


def test_simultaneous_appointments_do_not_form_a_sequence(spark, tmp_path):
    histories = {
        "ONE": [
            ("A", "1/1/2022 9:00"),
            ("B", "1/1/2022 9:00"),
            ("A", "1/2/2022 9:00"),
            ("", "9/9/2023 9:00"),
        ],
        "TWO": [
            ("B", "1/5/2022 9:00"),
            ("A", "1/5/2022 9:01"),
            ("C", "2/1/2022 9:00"),
            ("", "3/1/2022 9:00"),
        ]
        * 2,
        "THREE": [("A", "1/1/2022 9:00"), ("B", "1/2/2022 9:00")],
        "FOUR": [("A", "soon")],
    }
    lines = [
        make_visit_line(f"{name},X,", "", time, f"{host},")
        for name, visits in histories.items()
        for host, time in visits
    ]
    routes = visitor_routes(
        spark, write_text(tmp_path, visit_lines=lines), min_visitors=2
    )
    expected = [["B ", "A "], ["A ", " "], ["B ", " "], ["B ", "A ", " "]]
    assert_same_rows(routes, [(route, len(route), 2, 2 / 3) for route in expected])


def test_support_is_exact_with_max_gap(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 2)
    rng = random.Random(5)
    events = [
        (visitor, rng.choice("aabcd"), rng.randrange(16))
        for visitor in range(60)
        for _ in range(rng.randint(1, 14))
    ]
    # Visitor 99 is a hot key whose last stop is within max_gap of only the immediately preceding event.
    events += [(99, rng.choice("abc"), time) for time in range(3000)] + [
        (99, "d", 3001)
    ]
    expected = brute_force(events, needed=2, max_gap=2)
    assert {row[1] for row in expected} == {2, 3, 4} and len(expected) < len(
        brute_force(events, needed=2)
    )
    dirty_df = create_df(
        spark,
        [*events, *events[:50], (None, "a", 1), (100, None, 1), (101, "a", None)],
        EVENTS_SCHEMA,
    )
    assert_same_rows(mine_frequent_routes(dirty_df, 2, max_gap=2), expected)


def test_journeys_match_revisits_and_measure_gaps_in_wall_clock_time(spark, tmp_path):
    histories = {
        # Only the second visit to B is close enough to C: exactly two days, spanning the end of daylight saving time.
        "ONE": [
            ("A", "11/3/2022 9:00"),
            ("B", "11/4/2022 9:00"),
            ("B", "11/5/2022 9:00"),
            ("C", "11/7/2022 9:00"),
        ],
        # A -> B and B -> C both match, but through different visits to B.
        "TWO": [
            ("A", "1/1/2022 9:00"),
            ("B", "1/2/2022 9:00"),
            ("B", "6/1/2022 9:00"),
            ("C", "6/2/2022 9:00"),
        ],
        "THREE": [("A", "1/1/2022 9:00"), ("B", "1/3/2022 9:01")],
        "FOUR": [("A", "1/1/2022 9:00"), ("B", "1/1/2022 9:00")],
    }
    lines = [
        make_visit_line(f"{name},X,", "", time, f"{host},")
        for name, visits in histories.items()
        for host, time in visits
    ]
    inputs = write_text(tmp_path, visit_lines=lines)
    expected = [
        (["A ", "B "], 2, 2, 0.5),
        (["B ", "C "], 2, 2, 0.5),
        (["A ", "B ", "C "], 3, 1, 0.25),
    ]
    assert_same_rows(
        visitor_journeys(spark, inputs, max_days=2, min_visitors=1), expected
    )
    with pytest.raises(ValueError, match="max_days"):
        visitor_journeys(spark, inputs, max_days=0)
