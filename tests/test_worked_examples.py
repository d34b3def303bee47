"""Job tests on small synthetic inputs, with expected results computed by hand rather than by SQL."""

from datetime import date, datetime, timedelta

import pytest

from tallyline.plans import links, loads, merges, ranks, text, trips, visits
from tests.comparison import assert_same_rows
from tests.feeds import (
    make_delivery_rows,
    with_vendor,
    make_book_rows,
    make_trip_line,
    make_visit_line,
    write_tables,
    write_text,
)
from tests.parallel import parametrize_concurrently

WORD_RULES = {"stop_words": ["the", "of"], "delimiter_lines": ["_ ,."]}


def day(offset: float) -> datetime:
    return datetime(2023, 3, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    lines = [
        # Question 1 has its accepted answer cleared. That answer is delivered twice.
        *[
            (0, "1,1,11,,0,Java"),
            (1, "2,11,,1,5,"),
            (2, "2,11,,1,5,"),
            (3, "1,1,,,0,Java"),
        ],
        # Question 2 accepts the lower-scoring of two answers, and question 3 accepts the same answer.
        *[
            (0, "1,2,21,,1,Java"),
            (4, "2,21,,2,,"),
            (6, "2,22,,2,3,"),
            (0, "1,3,21,,1,Go"),
        ],
        # Question 4 arrives after its answer, question 5 accepts a nonexistent answer, and question 6 never arrives.
        *[
            (5, "1,4,41,,2,Go"),
            (2, "2,41,,4,-1,"),
            (0, "1,5,99,,0,"),
            (0, "2,61,,6,0,"),
        ],
    ]
    return write_tables(
        tmp_path_factory.mktemp("site"), {"post_lines": make_delivery_rows(lines)}
    )


def test_late_arriving_record_splits_stored_version(spark, tmp_path):
    rows = make_delivery_rows(
        [
            (0, "1,7,,,x,A"),
            (4, "1,7,,,,A"),
            (6, "1,7,,,1,A"),
            (6, "1,7,,,2,A"),
            (2, "1,7,,,,B"),
        ]
    )
    columns = "version", "score", "tag", "line_id", "valid_from", "valid_to"
    exports = (
        write_tables(tmp_path / str(n), {"post_lines": rows[:n]}) for n in (4, 5)
    )
    first_run, second_run = (
        merges.post_history(spark, path, batches=2, output=tmp_path).select(*columns)
        for path in exports
    )
    latest_versions = [(1, "A", 3, day(6), day(6)), (2, "A", 4, day(6), None)]
    assert_same_rows(
        first_run,
        [
            (n, *row)
            for n, row in enumerate(
                [(None, "A", 1, day(0), day(6)), *latest_versions], 1
            )
        ],
    )
    split_versions = [
        (None, "A", 1, day(0), day(2)),
        (None, "B", 5, day(2), day(4)),
        (None, "A", 2, day(4), day(6)),
    ]
    assert_same_rows(
        second_run,
        [(n, *row) for n, row in enumerate([*split_versions, *latest_versions], 1)],
    )


def test_prose_word_forms(spark, tmp_path):
    books = make_book_rows(
        [(1, "The stop, Stop; stop"), (1, "don't"), (2, 'THE "stop stop'), (2, None)]
    )
    forms = text.prose_word_forms(spark, write_tables(tmp_path, {"book_lines": books}))
    assert_same_rows(
        forms,
        [("stop", 3, 2), ("Stop", 1, 1), ('"stop', 1, 1), ("don", 1, 1), ("t", 1, 1)],
    )


def test_title_mentions(spark, tmp_path):
    long_title = [f"w{number}" for number in range(11)]
    titles = [
        ("1", "Red_Fox"),
        ("2", "the_red_fox"),
        ("3", "Red_Fox_of_Kent"),
        ("4", "La_La"),
        ("05", "la_LA"),
    ]
    titles += [
        ("6", "Fox"),
        ("x", "Fox_Kent"),
        ("7", "_".join(long_title)),
        ("7", "_".join(long_title)),
    ]
    books = [
        (1, "a red"),
        (1, None),
        (1, "fox, the Kent red fox"),
        (2, "la la la red"),
        (3, "fox"),
    ]
    books += [
        (3, " ".join([*long_title[:5], "other", *long_title[6:], *long_title[:10]])),
        (3, " ".join(long_title)),
    ]
    feeds = {
        "title_lines": titles,
        "book_lines": make_book_rows(books),
        "link_lines": make_delivery_rows(["9: 1 1 2"]),
        **WORD_RULES,
    }
    mentions = text.title_mentions(spark, write_tables(tmp_path, feeds))
    assert_same_rows(mentions, [(1, 1, 2, 1), (1, 3, 1, 1), (2, 5, 2, 1), (3, 7, 1, 3)])


def test_spider_traps(spark, tmp_path):
    # Cycle {4, 5} links out to the spider trap {1, 2}, and cycle {7, 8} links out to a dead end.
    lines = ["1: 2", "2: 1 1", "3: 1 2 2", "4: 5", "5: 4 2", "6: 6", "7: 8", "8: 7 9"]
    traps = links.spider_traps(spark, write_text(tmp_path, link_lines=lines))
    assert_same_rows(traps, [(1, 1, 2, 3), (2, 1, 2, 3), (6, 6, 1, 0)])


def test_hubs_and_authorities(spark, tmp_path):
    # Unnormalized scores: authorities 3 and 4 get (2, 1), then (5, 3); hubs 1 and 2 get (3, 2), then (8, 5).
    scores = ranks.hubs_and_authorities(
        spark, write_text(tmp_path, link_lines=["1: 3 4 4", "2: 3"]), iterations=2
    )
    assert_same_rows(
        scores, [(1, 8 / 13, 0.0), (2, 5 / 13, 0.0), (3, 0.0, 5 / 8), (4, 0.0, 3 / 8)]
    )


@parametrize_concurrently(
    ("lines", "regions"),
    [
        (
            ["1: 2", "2: 3", "3: 4 6", "4: 1", "5: 1 7", "9: 9 9 9"],
            {"core": [1, 2, 3, 4], "in": [5], "out": [6], "aside": [7, 9]},
        ),
        (
            ["8: 9 9 3", "9: 8 8", "3: 4", "4: 3 1"],
            {"core": [3, 4], "in": [8, 9], "out": [1]},
        ),
    ],
    ids=[
        "a page that links to itself is not the core",
        "of equal components the smaller page wins",
    ],
)
def test_link_bow_tie(spark, tmp_path, lines, regions):
    page_regions = links.link_bow_tie(spark, write_text(tmp_path, link_lines=lines))
    assert_same_rows(
        page_regions,
        [(page, region) for region, pages in regions.items() for page in pages],
    )


def test_link_churn(spark, tmp_path):
    crawls = [(0, "1: 2 3 3"), (7, "1: 9"), (7, "1: 3 4 5"), (14, "1:"), (0, "2: 1")]
    churn = links.link_churn(
        spark, write_tables(tmp_path, {"link_lines": make_delivery_rows(crawls)})
    )
    dates = [date(2023, 3, day_of_month) for day_of_month in (1, 8, 15)]
    assert_same_rows(
        churn, [(1, dates[1], dates[0], 1, 2, 1), (1, dates[2], dates[1], 0, 0, 3)]
    )


def test_delivery_audit(spark, tmp_path):
    crawls = make_delivery_rows(
        [(0, "1: 2"), (0, "1: 2"), (0, "junk"), (1, "1: 2"), (1, "3:")]
    )
    inputs = write_tables(
        tmp_path,
        {"link_lines": crawls, "visit_lines": [], "post_lines": [], "trip_lines": []},
    )
    expected = [
        ("link_lines", date(2023, 3, 1), 3, 1, 1),
        ("link_lines", date(2023, 3, 2), 2, 0, 1),
    ]
    assert_same_rows(loads.delivery_audit(spark, inputs), expected)


def test_zone_trailing_tip(spark, tmp_path):
    # Each tuple is (pickup, drop-off, tip, zone). The fourth trip's drop-off precedes its pickup.
    rides = [
        ("8:00:00", "9:00:00", 1, 7),
        ("9:00:00", "9:30:00", 3, 7),
        ("10:00:00", "10:30:00", 9, 7),
    ]
    rides += [("10:00:01", "9:59:00", 8, 7), ("10:00:00", "10:05:00", 5, 8)]
    lines = [
        make_trip_line(f"2023-03-01 {end}", tip, f"2023-03-01 {start}", zone)
        for start, end, tip, zone in rides
    ]
    trailing_tips = trips.zone_trailing_tip(
        spark,
        write_tables(
            tmp_path, {"trip_lines": with_vendor("a", make_delivery_rows(lines))}
        ),
    )
    assert_same_rows(
        trailing_tips,
        [
            (1, 7, 0, None),
            (2, 7, 0, None),
            (3, 7, 3, 4.0),
            (4, 7, 1, 3.0),
            (5, 8, 0, None),
        ],
    )


def test_zone_flows(spark, tmp_path):
    # Daylight saving time began in New York that night, but durations use wall-clock time.
    rides = [
        ("3:09:00", 1, 1, 2),
        ("3:00:00", 2, 1, 2),
        ("1:10:00", 3, "01", 2),
        ("3:10:00", -2, 1, 2),
    ]
    rides += [
        ("soon", 4, 2, 1),
        ("3:05:00", 0, 3, 3),
        ("3:05:00", 0, 3, 1),
        ("3:05:00", 9, 3, ""),
    ]
    lines = [
        make_trip_line(
            "2023-03-12 3:10:00", tip, f"2023-03-12 {start}", origin, to=dest
        )
        for start, tip, origin, dest in rides
    ]
    expected = [(1, 2, 4, 1, 1.0, 3, 600, 7200), (2, 1, 1, 4, 4.0, 0, None, None)]
    expected += [(3, 3, 1, 1, 0.0, 1, 300, 300), (3, 1, 1, 0, 0.0, 1, 300, 300)]
    assert_same_rows(
        trips.zone_flows(spark, write_text(tmp_path, trip_lines=lines)), expected
    )


def test_zone_taxi_balance(spark, tmp_path):
    # The first ride runs from Sunday into Monday. The third has no pickup time, and the last has no drop-off zone.
    rides = [
        ("2023-03-05 23:50:00", 1, 2),
        ("2023-03-06 0:05:00", 2, 2),
        ("", 1, 2),
        ("2023-03-06 0:01:00", 1, ""),
    ]
    lines = [
        make_trip_line("2023-03-06 0:10:00", 0, start, origin, to=dest)
        for start, origin, dest in rides
    ]
    expected = [
        (1, "Sunday", 23, 1, 0, -1),
        (1, "Monday", 0, 1, 0, -1),
        (2, "Monday", 0, 1, 3, 2),
    ]
    assert_same_rows(
        trips.zone_taxi_balance(spark, write_text(tmp_path, trip_lines=lines)), expected
    )


def test_vendor_delivery_lags(spark, tmp_path):
    rows = make_delivery_rows(
        (days, make_trip_line("2023-03-01 23:59:59", 1))
        for days in [-1, -3, *[0] * 49, *[1] * 49, 5, 20]
    )
    inputs = write_tables(
        tmp_path,
        {"trip_lines": with_vendor(None, rows[:1]) + with_vendor("a", rows[1:])},
    )
    expected = [(None, 1, 1, None, None, None), ("a", 101, 1, 1, 5, 20)]
    assert_same_rows(trips.vendor_delivery_lags(spark, inputs), expected)


def test_building_peak_occupancy(spark, tmp_path):
    # The second stay is duplicated, the third starts when the second ends, and the last is longer than a day.
    stays = [("1/2022 22:00", "2/2022 1:00"), *[("1/2022 22:30", "1/2022 23:00")] * 2]
    stays += [("1/2022 23:00", "2/2022 0:00"), ("1/2022 9:00", "2/2022 9:01")]
    lines = [
        make_visit_line(arrival=f"7/{start}", leaves=f"7/{end}", building="WEST")
        for start, end in stays
    ]
    peaks = visits.building_peak_occupancy(
        spark, write_text(tmp_path, visit_lines=lines)
    )
    expected = [(2, datetime(2022, 7, 1, 22, 30)), (1, datetime(2022, 7, 2))]
    assert_same_rows(
        peaks,
        [("WEST", peak_time.date(), peak, peak_time) for peak, peak_time in expected],
    )


def test_host_punctuality(spark, tmp_path):
    arrivals = [
        "1/5/2022 8:50",
        "1/5/2022 9:00",
        "1/5/2022 9:05",
        "1/6/2022 9:00",
        "1/6/2022 9:01",
        "soon",
        "",
    ]
    lines = [
        make_visit_line(arrival=time, appointment="1/5/2022 9:00") for time in arrivals
    ]
    lines.append(make_visit_line(appointment="2/1/2022 0:00"))
    monthly_stats = visits.host_punctuality(
        spark, write_text(tmp_path, visit_lines=lines)
    )
    expected = [
        (date(2022, 1, 1), 7, 1, 4, 2, 0, 1440),
        (date(2022, 2, 1), 1, 1, 0, 0, None, None),
    ]
    assert_same_rows(monthly_stats, [("KIM LEE", *row) for row in expected])
