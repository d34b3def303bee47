"""Test that merge and streaming results are unaffected by batch order, replays, failures and restarts."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.incremental import links, posts, trips, visits
from tallyline.incremental.batches import apply_new_lines
from tallyline.plans import merges, ranks, streams
from tallyline.plans.catalog import JOBS
from tallyline.plans.definitions import get_sql_definition
from tallyline.sources.feeds import SCHEMAS, read_feed
from tallyline.storage.tables import Store
from tallyline.storage.versions import VersionedFolder
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.feeds import (
    make_delivery_rows,
    create_df,
    with_vendor,
    read_report_lines,
    make_trip_line,
    make_visit_line,
    write_tables,
    write_text,
)
from tests.parallel import parametrize_concurrently

MERGES = [
    ("posts_upsert", "post_lines", posts.merge_posts, posts.CURRENT_POSTS),
    ("post_history", "post_lines", posts.merge_post_history, posts.POST_HISTORY),
    ("stream_tag_totals", "post_lines", posts.merge_tag_totals, posts.TAG_TOTALS),
    (
        "stream_tagged_answers",
        "post_lines",
        posts.merge_tagged_answers,
        posts.TAGGED_ANSWERS,
    ),
    ("link_recrawl_merge", "link_lines", links.merge_crawl, links.DEGREES),
    ("visitor_history_merge", "visit_lines", visits.merge_history, visits.HISTORY),
    ("stream_host_sessions", "visit_lines", visits.merge_sessions, visits.SESSIONS),
    ("stream_trip_ingest", "trip_lines", trips.merge_distinct_trips, trips.CLEAN_TRIPS),
]


@parametrize_concurrently(
    ("job", "feed", "merge", "table"), MERGES, ids=[case[0] for case in MERGES]
)
def test_out_of_order_batches_produce_same_table(
    spark, awkward, tmp_path, job, feed, merge, table
):
    store = Store(spark, tmp_path)
    lines_df = read_feed(spark, awkward, feed)
    applied = [
        apply_new_lines(store, batch_df, merge)
        for batch_df in (lines_df.filter(F.col("line_id") % 2 == 1), lines_df, lines_df)
    ]
    assert applied == [True, True, False]
    expected = connect_duckdb(awkward).sql(get_sql_definition(job))
    assert_same_rows(store.read(table).select(*expected.columns), expected.fetchall())


def test_daily_upsert_rewrites_small_fraction_of_posts(spark, data_root, tmp_path):
    store = Store(spark, tmp_path)
    lines_df = read_feed(spark, data_root / "sf0.1", "post_lines")
    apply_new_lines(
        store, lines_df.filter("delivered_at < '2023-12-01'"), posts.merge_posts
    )
    with metrics.collect() as run_metrics:
        assert apply_new_lines(
            store, lines_df.filter("delivered_at < '2023-12-02'"), posts.merge_posts
        )
    assert 0 < run_metrics["posts.rewritten_share"] < 0.1


def test_late_event_merges_sessions_across_weeks_without_rewriting_other_weeks(
    spark, tmp_path
):
    def merge_arrivals(*minute_offsets: int) -> dict:
        rows = make_delivery_rows(
            make_visit_line(
                arrival=f"{start + timedelta(minutes=offset):%m/%d/%Y %H:%M}"
            )
            for offset in minute_offsets
        )
        with metrics.collect() as run_metrics, store.change() as transaction:
            visits.merge_sessions(
                transaction, create_df(spark, rows, SCHEMAS["visit_lines"])
            )
        return run_metrics

    store = Store(spark, tmp_path, part_rows=1)
    start = datetime(2022, 1, 1)
    week_minutes = 7 * 24 * 60
    merge_arrivals(
        *range(0, 3 * week_minutes, 30),
        3 * week_minutes + 30,
        *range(10 * week_minutes, 30 * week_minutes, week_minutes),
    )
    assert merge_arrivals(3 * week_minutes)["sessions.rewritten_share"] == 2 / 22
    sessions = store.read(visits.SESSIONS).orderBy("first_arrival").collect()
    assert len(sessions) == 21
    assert sessions[0][1:4] == (
        start,
        start + timedelta(minutes=3 * week_minutes + 30),
        3 * week_minutes // 30 + 2,
    )


def make_trip_feed(days):
    return {
        "trip_lines": with_vendor(
            "a",
            make_delivery_rows(
                (day, make_trip_line("2023-03-01 08:00:00", "0.1")) for day in days
            ),
        )
    }


def test_rerun_ingests_all_new_lines_regardless_of_delivery_time(spark, tmp_path):
    initial_inputs = write_tables(tmp_path / "earlier", make_trip_feed([1, 2, 3]))
    updated_inputs = write_tables(
        tmp_path / "later", make_trip_feed([1, 2, 3, 3, 2, 9])
    )
    for inputs, expected, expected_batches in (
        (initial_inputs, (3, 0.3, 1), 3),
        (initial_inputs, (3, 0.3, 1), 3),
        (updated_inputs, (6, 0.6, 3), 6),
    ):
        totals_df = merges.tip_totals_merge(spark, inputs, output=tmp_path / "store")
        assert (
            tuple(totals_df.select("trips", "tip_sum", "late_trips").first())
            == expected
        )
        assert Store(spark, tmp_path / "store").batches() == expected_batches


def test_replay_ingests_new_lines_at_or_before_last_delivery_time(spark, tmp_path):
    rows = make_delivery_rows([(1, "1: 9"), (3, "2: 9"), (3, "3: 9"), (0, "4: 9")])
    for count in (2, 4):
        inputs = write_tables(tmp_path / str(count), {"link_lines": rows[:count]})
        pages_df = streams.stream_orphan_watch(
            spark, inputs, batches=1, output=tmp_path / "store"
        )
        assert_matches_sql(pages_df, get_sql_definition("stream_orphan_watch"), inputs)
    assert not list(tmp_path.glob("store/landing/*/lines"))


def test_replay_ingests_new_titles_and_new_duplicates(spark, tmp_path):
    def count_words(*titles: tuple):
        feeds = {"title_lines": titles, "stop_words": [], "delimiter_lines": ["_"]}
        inputs = write_tables(tmp_path / str(len(titles)), feeds)
        return streams.stream_title_word_count(
            spark, inputs, batches=1, output=tmp_path / "store"
        )

    initial_titles = [("1", "a_b"), ("1", "a_b"), (None, None)]
    assert_same_rows(count_words(*initial_titles), [("a", 2, 2), ("b", 2, 2)])
    assert_same_rows(
        count_words(("2", "c_c"), *initial_titles, ("1", "a_b")),
        [("a", 3, 3), ("b", 3, 3), ("c", 2, 1)],
    )
    with pytest.raises(ValueError, match="changed or removed"):
        count_words(("1", "a_b"), ("3", "d"))


def test_merge_handles_appended_added_and_removed_text_files(spark, tmp_path):
    line = make_trip_line("2023-03-01 08:00:00", "1")
    snapshots = [
        ({"monday": [line]}, 1),
        ({"monday": [line] * 2, "tuesday": [line]}, 3),
        ({"friday": [line]}, 4),
    ]
    for i, (exports, expected) in enumerate(snapshots):
        inputs = write_text(tmp_path / f"state {i}", **exports)
        assert (
            merges.tip_totals_merge(spark, inputs, batches=1, output=tmp_path / "store")
            .first()
            .trips
            == expected
        )


def test_text_files_are_merged_in_modification_time_order(spark, tmp_path):
    exports_dir = write_text(
        tmp_path / "exports", a=["1,7,,,0,New", "1,7,,,0,Newest"], b=["1,7,,,0,Old"]
    )
    for name, day in (("a", 2), ("b", 1)):
        os.utime(exports_dir / f"{name}.txt", (day * 86400, day * 86400))
    posts_df = merges.posts_upsert(spark, exports_dir, output=tmp_path / "store")
    assert_same_rows(
        posts_df.select("tag", "first_delivered_at"), [("Newest", datetime(1970, 1, 2))]
    )
    assert Store(spark, tmp_path / "store").batches() == 2


# Whether each stream fails just after (True) or just before (False) committing its second batch.
STOPPED_AFTER_COMMIT = {
    "stream_title_word_count": False,
    "stream_orphan_watch": True,
    "stream_daily_punctuality": True,
    "stream_host_sessions": False,
    "stream_tag_totals": True,
    "stream_tagged_answers": False,
    "stream_trip_ingest": False,
    "stream_zone_tip_windows": True,
}


@pytest.fixture(scope="module")
def stopped(spark, awkward, tmp_path_factory):
    """Return a directory with each stream's store after an injected failure in its second batch."""
    output_dir = tmp_path_factory.mktemp("stopped")
    original_change = Store.change

    @contextmanager
    def fail_on_second_batch(store: Store):
        should_fail = store.batches() == 1
        with original_change(store) as transaction:
            yield transaction
            if should_fail and not STOPPED_AFTER_COMMIT[os.path.basename(store.root)]:
                raise InterruptedError
        if should_fail:
            raise InterruptedError

    def run_until_failure(job: str) -> None:
        with pytest.raises(StreamingQueryException):
            JOBS[job](spark, awkward, output=output_dir / job)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Store, "change", fail_on_second_batch)
        list(pool.map(run_until_failure, STOPPED_AFTER_COMMIT))
    return output_dir


@parametrize_concurrently("job", STOPPED_AFTER_COMMIT)
def test_stream_resumes_after_failure_in_second_batch(spark, awkward, stopped, job):
    store = Store(spark, stopped / job)
    assert store.batches() == 1 + STOPPED_AFTER_COMMIT[job]
    assert_matches_sql(
        JOBS[job](spark, awkward, output=store.root), get_sql_definition(job), awkward
    )
    assert store.batches() == len(list((stopped / job / "landing").iterdir())) >= 3


def test_live_stream_ingests_files_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    first_trip = make_trip_line("2023-03-01 08:00:00", "1")
    second_trip = make_trip_line("2023-03-02 08:00:00", "2")
    rows = with_vendor(
        "a", make_delivery_rows([first_trip, "cut,line", first_trip, second_trip])
    )
    for day, expected in enumerate([[first_trip], [first_trip, second_trip]]):
        staging_dir = write_tables(
            tmp_path / f"day-{day}", {"trip_lines": rows[2 * day : 2 * day + 2]}
        )
        shutil.copy(
            staging_dir / "trip_lines.parquet", landing_dir / f"day-{day}.parquet"
        )
        trips_df = streams.stream_trip_ingest(
            spark, {"trip_lines": landing_dir}, live=True, output=tmp_path / "store"
        )
        assert sorted(row.line for row in trips_df.collect()) == expected
    assert_same_rows(
        Store(spark, tmp_path / "store").read(trips.QUARANTINE),
        [(2, "short", "cut,line")],
    )


def test_late_and_future_dated_trips_are_quarantined_without_affecting_windows(
    spark, tmp_path
):
    dropoffs = [
        (0, "2088-01-01 00:00:00"),
        *((day, "2023-03-01 00:00:00") for day in (0, 2, 3)),
    ]
    rows = with_vendor(
        "a",
        make_delivery_rows(
            (day, make_trip_line(time, "2", zone="7")) for day, time in dropoffs
        ),
    )
    inputs = write_tables(tmp_path, {"trip_lines": rows})
    windows_df = streams.stream_zone_tip_windows(spark, inputs, output=tmp_path / "out")
    assert [row.trips for row in windows_df.collect()] == [2, 2]
    quarantined_df = Store(spark, tmp_path / "out").read(trips.UNTIMELY_TRIPS)
    assert_same_rows(
        quarantined_df.select("line_id", "reason"), [(1, "dated_ahead"), (4, "late")]
    )


def test_on_time_trips_are_counted_regardless_of_file_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    for day in (10, 11, 1):
        rows = with_vendor(
            "a",
            make_delivery_rows(
                [(day, make_trip_line(f"2023-03-{day} 08:10:00", "2", zone="7"))]
            ),
        )
        parquet_path = (
            write_tables(landing_dir / f"day-{day}", {"trip_lines": rows})
            / "trip_lines.parquet"
        )
        os.utime(parquet_path, (day * 86400, day * 86400))
        windows_df = streams.stream_zone_tip_windows(
            spark, {"trip_lines": landing_dir}, live=True, output=tmp_path / "store"
        )
    window_starts = [
        datetime(2023, 3, day, *time)
        for day in (1, 10, 11)
        for time in ((7, 30), (8, 0))
    ]
    assert_same_rows(windows_df, [(7, start, 1, 2.0) for start in window_starts])


def test_pagerank_resumes_from_last_committed_iteration(spark, tmp_path, monkeypatch):
    inputs = write_text(tmp_path, link_lines=["1: 2 2 3", "2: 1"])
    output = tmp_path / "out"
    original_commit = VersionedFolder.commit

    def fail_on_second_iteration(folder, draft, **metadata):
        if metadata["iteration"] == 2:
            raise InterruptedError
        return original_commit(folder, draft, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "commit", fail_on_second_iteration)
        ranks.resumable_pagerank(spark, inputs, iterations=2, damping=1, output=output)
    with pytest.raises(ValueError, match="cannot lead"):
        ranks.resumable_pagerank(
            spark, inputs, iterations=2, damping=0.5, output=output
        )

    result_df = ranks.resumable_pagerank(
        spark, {}, iterations=2, damping=1, output=output
    )
    assert_same_rows(result_df, [(1, 1 / 3, 1), (2, 1 / 3, 1), (3, 1 / 6, 1)])
    assert VersionedFolder(spark, output / "states").numbers() == range(1, 5)
    assert [line.split()[0] for line in read_report_lines(output / "report")] == [
        "3",
        "1",
        "2",
    ]
