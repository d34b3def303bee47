"""Tests for the as-of join against a reference lookup over all versions."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.operators.as_of import as_of_join
from tests.comparison import assert_same_rows
from tests.feeds import create_df, write_tables
from tests.parallel import parametrize_concurrently


@parametrize_concurrently("inclusive", [True, False])
def test_matches_adjacent_versions_with_ties_nulls_and_skew_on_either_side(
    spark, inclusive
):
    rng = random.Random(2)

    def generate_rows(count: int, hot_keys: list[str]) -> list[tuple]:
        keys = [*hot_keys * 30, None, *map(str, range(40))]
        return [
            (
                rng.choice(keys),
                1,
                rng.choice([None, *[50] * 20, *range(100)]),
                version_id,
            )
            for version_id in range(count)
        ]

    rows = generate_rows(3000, ["asked", "both", "never"]) + [("both", None, 5, 0)] * 3
    versions = generate_rows(1000, ["edited", "both"]) + [
        ("asked", 1, 30, 7),
        ("asked", 1, 70, 8),
        ("both", None, 5, 9),
    ]
    rows += [("edited", 1, time, -1) for time in (-1, 49, 50, 51, 100)]
    versions_by_key = defaultdict(list)
    for *key, time, version_id in sorted(row for row in versions if None not in row):
        versions_by_key[tuple(key)].append((time, version_id))

    def find_adjacent_versions(*key_and_time) -> tuple:
        history = [] if None in key_and_time else versions_by_key[key_and_time[:2]]
        index = (bisect_right if inclusive else bisect_left)(
            history, key_and_time[2], key=lambda version: version[0]
        )
        return tuple(
            [None, *(version_id for _, version_id in history), None][index : index + 2]
        )

    # These column names deliberately collide with the join's internal columns.
    input_dfs = (
        create_df(spark, data, "key string, piece int, time bigint, version int")
        for data in (rows, versions)
    )
    joined_df = as_of_join(*input_dfs, ["key", "piece"], "time", ["version"], inclusive)
    result_df = joined_df.select(
        "key", "piece", "time", "version", "before.version", "after.version"
    )
    assert_same_rows(
        result_df, [(*row, *find_adjacent_versions(*row[:3])) for row in rows]
    )


def test_hot_key_is_split_across_partitions_even_with_identical_timestamps(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = spark.range(60_000).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "IF(id % 2 = 1, 777, id) AS time", "id"
    )
    versions_df = spark.range(20_000).selectExpr(
        "0L AS key", "3 * id AS time", "id AS number"
    )
    joined_df = as_of_join(left_df, versions_df, ["key"], "time")
    mismatch_count = F.count_if(
        F.expr("NOT before.number <=> IF(key = 0, time DIV 3, NULL)")
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), mismatch_count.alias("wrong"))
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == 60_000 and not any(
        stats.wrong for stats in partition_stats
    )
    assert max(stats.rows for stats in partition_stats) < 0.3 * 60_000


def test_either_side_may_be_empty(spark):
    df = create_df(spark, [(1, 5)], "key int, time int")
    assert_same_rows(as_of_join(df, df.limit(0), ["key"], "time"), [(1, 5, None, None)])
    assert as_of_join(df.limit(0), df, ["key"], "time").isEmpty()


@parametrize_concurrently(
    ["kind", "start", "unit"],
    [
        ("int", 0, 1),
        ("date", date(2023, 3, 1), timedelta(1)),
        ("timestamp_ntz", datetime(2023, 3, 1), timedelta(1)),
    ],
)
def test_versions_outside_tolerance_are_not_matched(spark, kind, start, unit):
    def make_rows(times) -> list[tuple]:
        return [(1, start + time * unit, time) for time in times]

    input_dfs = (
        create_df(spark, make_rows(times), f"key int, time {kind}, step int")
        for times in (range(6, 18), (10, 13))
    )
    joined_df = as_of_join(*input_dfs, ["key"], "time", within=2 * unit)
    before = {10: 10, 11: 10, 12: 10, 13: 13, 14: 13, 15: 13}
    after = {8: 10, 9: 10, 11: 13, 12: 13}
    expected = [(time, before.get(time), after.get(time)) for time in range(6, 18)]
    assert_same_rows(joined_df.select("step", "before.step", "after.step"), expected)


def test_preserves_maps_and_variants_and_breaks_ties_across_partitions(spark):
    left_df = spark.range(3000).selectExpr(
        "id AS time", "array(map('id', id)) AS tags", "parse_json(string(id)) AS extra"
    )
    versions_df = spark.range(1000, 4000).selectExpr(
        "id % 3 * 1000 AS time", "map('serial', id) AS settings"
    )
    joined_df = as_of_join(left_df, versions_df, [], "time")
    result_df = joined_df.selectExpr(
        "tags[0].id", "int(extra)", "before.settings.serial", "after.settings.serial"
    )
    expected_serials = [(3999, 1000), (3997, 1001), (3998, None)]
    assert_same_rows(
        result_df,
        [(time, time, *expected_serials[time // 1000]) for time in range(3000)],
    )


def test_chained_joins_require_distinct_output_column_names(spark):
    orders_df, prices_df, rates_df = (
        create_df(spark, [(1, time)], "key int, time int") for time in (5, 4, 6)
    )
    with_prices_df = as_of_join(orders_df, prices_df, ["key"], "time")
    with pytest.raises(ValueError, match="other names"):
        as_of_join(with_prices_df, rates_df, ["key"], "time")
    with_rates_df = as_of_join(
        with_prices_df, rates_df, ["key"], "time", names=("rate", "next_rate")
    )
    assert_same_rows(
        with_rates_df.select(
            "before.time", "after.time", "rate.time", "next_rate.time"
        ),
        [(4, None, None, 6)],
    )
