"""Additional job tests on small synthetic inputs, with expected results computed by hand or in plain Python."""

import math
from datetime import date

import pytest

from tallyline.plans import links, loads, text, trips, visits
from tests.comparison import assert_same_rows
from tests.feeds import (
    make_delivery_rows,
    with_vendor,
    make_book_rows,
    make_trip_line,
    make_visit_line,
    write_tables,
)


def reference_pagerank(
    adjacency_lists: dict, initial_ranks: dict, teleport: dict
) -> list[dict]:
    rank_history = [initial_ranks]
    for _ in range(10):
        ranks = {page: 0.2 * weight for page, weight in teleport.items()}
        for page, targets in adjacency_lists.items():
            for target in targets:
                ranks[target] += 0.8 * rank_history[-1][page] / len(targets)
        rank_history.append(ranks)
    return rank_history


# Page 1 has two lines and a duplicate link, 2 has a self-loop, 4 is an orphan, 5 is a dead end, and 9 has no line.
LINKS = ["1: 2 2", "1: 3", "2: 1 2 3", "3: 9 5", "4: 1 3", "5:", "6: x"]
ADJACENCY_LISTS = {1: [2, 2, 3], 2: [1, 2, 3], 3: [9, 5], 4: [1, 3], 5: [], 9: []}
RANKS = reference_pagerank(
    ADJACENCY_LISTS,
    {page: 0.2 * (page != 9) for page in ADJACENCY_LISTS},
    dict.fromkeys(ADJACENCY_LISTS, 0.2),
)
LEAGUE = {page: 0.5 * (page in (3, 4)) for page in ADJACENCY_LISTS}
LEAGUE_RANKS = reference_pagerank(ADJACENCY_LISTS, LEAGUE, LEAGUE)[-1]

# ANN visits on three consecutive days and again in March. BOB shares two of those bookings.
VISITS = [
    *(
        make_visit_line("MILLER,ANN,", "", f"1/{day}/2022 9:00", booking=f"b{day}")
        for day in (29, 30, 31, 31)
    ),
    make_visit_line("MILLER,ANN,", "", "3/2/2022 9:00", booking="b2"),
    *(
        make_visit_line("MILLER,BOB,", "", time, booking=booking)
        for time, booking in (("1/29/2022 9:00", "b29"), ("", "b30"))
    ),
    make_visit_line(" miler,Ann ,Z", "", "2/1/2022 9:00", booking="b29"),
    make_visit_line("MILLRE,ANN,", "", "soon"),
    make_visit_line("MULLER,ANN,", "", "", host=","),
]
ANN, BOB = "MILLER ANN ", "MILLER BOB "

# 1 March 2023 is a Wednesday. Hours 8 and 9 tie on tip rate, 10 ranks higher, and 11 has too few card payments.
ZONE_TRIPS = [
    *(
        make_trip_line(f"2023-03-01 {hour}:00:00", tip, zone="7")
        for hour, tip in ((8, "1"), (10, "1.5"), (7, "0.5")) * 5
    ),
    *(
        make_trip_line("2023-03-02 9:00:00", "0.3", zone="07", fare="3")
        for _ in range(6)
    ),
    *(
        make_trip_line("2023-03-01 11:00:00", "9", zone="7", payment=payment)
        for payment in "11112"
    ),
    make_trip_line("2023-03-01 11:00:00", "9", zone="7", fare="0"),
]

FEEDS = {
    "stop_words": ["the"],
    "delimiter_lines": ["_ ,."],
    "documents": [
        ("en", "The cat, the CAT\ndog"),
        ("en", "ant"),
        (None, "x"),
        ("fr", None),
    ],
    "book_lines": make_book_rows(
        [(1, "stop stop all"), (1, "Pots"), (2, "all tops"), (3, "the")]
    ),
    "title_lines": [
        *[("2", "Spot_on_spot")] * 2,
        ("03", "on_the_spot"),
        ("7", "On"),
        ("x", "No"),
        ("2", "The"),
    ],
    "link_lines": make_delivery_rows(LINKS),
    "named_link_lines": [line for line in LINKS if "x" not in line],
    "league_lines": ["3", " 4", "3", "77"],
    "visit_lines": make_delivery_rows(VISITS),
    "post_lines": make_delivery_rows(
        [
            *[
                (0, "1,1,,,0,Old"),
                (1, "1,1,12,,0,Go"),
                (0, "1,2,,,0,Go"),
                (0, "1,3,,,0,Go"),
                (0, "1,4,,,0,go"),
            ],
            *[
                (0, "2,11,,1,9,"),
                (1, "2,11,,1,-1,"),
                (0, "2,12,,1,0,"),
                (0, "2,13,,1,,"),
                (0, "2,14,,8,5,"),
            ],
            *[None, "  ", "", "1,2", "2,15,,,0,"],
        ]
    ),
    "trip_lines": [
        *with_vendor(
            "a",
            make_delivery_rows(
                make_trip_line(f"2023-03-{day} 8:00:00", tip)
                for day, tip in ("14", "10", "75", "82")
            ),
        ),
        (
            5,
            *with_vendor(
                None, make_delivery_rows([make_trip_line("2023-03-01 9:00:00", "-1")])
            )[0][1:],
        ),
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), FEEDS)


def test_similar_pages_jaccard_threshold_is_inclusive(spark, tmp_path):
    targets_by_page = {
        1: range(1, 11),
        2: range(1, 8),
        3: [*range(1, 8)] * 2,
        4: range(1, 7),
        5: range(1, 5),
        6: range(1, 5),
    }
    lines = make_delivery_rows(
        f"{page}: {' '.join(map(str, targets))}"
        for page, targets in targets_by_page.items()
    )
    expected = [(1, 2, 0.7), (1, 3, 0.7), (2, 3, 1.0), (2, 4, 6 / 7), (3, 4, 6 / 7)]
    assert_same_rows(
        links.similar_pages(spark, write_tables(tmp_path, {"link_lines": lines})),
        expected,
    )


def test_zone_best_tip_hours_requires_five_card_payments_and_breaks_ties_by_later_hour(
    spark, tmp_path
):
    inputs = write_tables(
        tmp_path, {"trip_lines": with_vendor("a", make_delivery_rows(ZONE_TRIPS))}
    )
    expected = [(7, 10, 5, 0.15, 1), (7, 9, 6, 0.1, 2), (7, 8, 5, 0.1, 3)]
    assert_same_rows(trips.zone_best_tip_hours(spark, inputs), expected)


def test_tip_outliers_strictly_exceed_upper_iqr_fence_of_positive_tips(spark, tmp_path):
    # Q1 and Q3 are the third and seventh smallest of the nine positive tips, so the upper fence is 0.3 + 3 * 0.2.
    tips = [
        "0.900001",
        "0.9",
        "0.3",
        "0.2",
        "0.2",
        "0.2",
        "0.1",
        "0.05",
        "0.05",
        "0",
        "0",
        "-5",
    ]
    lines = make_delivery_rows(
        [
            *(make_trip_line("2023-03-01 8:00:00", tip) for tip in tips),
            make_trip_line("2023-03-01 9:00:00", "99"),
        ]
    )
    inputs = write_tables(tmp_path, {"trip_lines": with_vendor("a", lines)})
    assert_same_rows(
        trips.tip_outliers(spark, inputs), [(1, "Wednesday", 8, 0.900001, 0.9)]
    )
