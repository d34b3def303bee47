"""Tests for feed path resolution and side input broadcasting."""

import pytest

from tallyline.operators import joins
from tallyline.plans import text
from tallyline.plans.links import page_degrees
from tallyline.sources.feeds import resolve_feed_path, read_numbered_books
from tallyline.sources.side_inputs import read_lookup
from tests.comparison import assert_same_rows
from tests.feeds import make_delivery_rows, write_tables, write_text


def test_single_feed_accepts_file_or_directory_path(spark, tmp_path):
    folder = write_text(tmp_path, monday=["1: 2"], tuesday=["1: 1"])
    assert_same_rows(
        page_degrees(spark, folder / "monday.txt"), [(1, True, 0, 1), (2, False, 1, 0)]
    )
    assert_same_rows(page_degrees(spark, folder), [(1, True, 1, 2), (2, False, 1, 0)])


def test_parquet_directory_is_read_as_table_regardless_of_name(spark, tmp_path):
    table_path = write_tables(
        tmp_path / "crawl", {"link_lines": make_delivery_rows(["1:"])}
    )
    assert_same_rows(page_degrees(spark, {"link_lines": table_path}), [(1, True, 0, 0)])


def test_missing_feed_raises_instead_of_falling_back(spark, tmp_path):
    feeds_dir = write_text(tmp_path / "feeds", visit_lines=[])
    plain_dir = write_text(tmp_path / "plain", monday=[])
    for inputs, feed in (
        (feeds_dir, "link_lines"),
        (plain_dir, "stop_words"),
        ({"visit_lines": plain_dir}, "link_lines"),
    ):
        with pytest.raises(FileNotFoundError, match=feed):
            resolve_feed_path(spark, inputs, feed)


def test_side_input_is_broadcast_only_within_size_limit(
    spark, tmp_path, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = write_text(
        tmp_path, title_lines=["a_b_c_c"], stop_words=["a", "b"], delimiter_lines=["_"]
    )
    for max_bytes, expect_broadcast in ((1000, True), (10, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        spark.range(1).selectExpr("string(id) AS line").join(
            read_lookup(spark, inputs, "stop_words"), "line"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
        assert_same_rows(text.title_word_count(spark, inputs), [("c", 2)])


def test_book_ids_and_line_numbers_are_assigned_per_file(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    books = read_numbered_books(
        spark, write_text(tmp_path, long=map(str, range(1, 200)), short=["1", "2"])
    )
    assert_same_rows(
        books.drop("book_id"),
        [(number, str(number)) for number in (1, 2, *range(1, 200))],
    )
    assert books.select("book_id").distinct().count() == 2
