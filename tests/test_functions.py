"""Test column expressions against plain Python, using random strings of edge-case characters."""

import random
import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.functions import clock, fields, text
from tests.feeds import create_df


def random_texts(alphabet, max_length, count=3000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def apply_to_texts(spark, column_fn, texts):
    return dict(
        create_df(spark, texts, "text string")
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def test_split_and_trim_splits_before_trimming(spark):
    texts = random_texts("aB𠀋_]^\\-& \t\x01\n\r\xa0", 8)
    trim_chars = "".join(map(chr, range(33)))
    for delimiters in ("_]^\\-&&𠀋", " _", "", trim_chars):
        split = re.compile(f"[{re.escape(delimiters)}\n]").split
        expected = {
            line: [token.strip(trim_chars) for token in split(line) if token]
            for line in texts
        }
        assert (
            apply_to_texts(
                spark, lambda column: text.split_and_trim(column, delimiters), texts
            )
            == expected
        )


def test_tokens_are_split_on_all_whitespace(spark):
    texts = random_texts("aB\"'[* \t\x1c\x85\xa0 \u200b\u3000\x01", 8)
    delimiters_to_spaces = str.maketrans(dict.fromkeys(text.PROSE_DELIMITERS, " "))
    actual = apply_to_texts(
        spark, lambda column: text.tokens(column, text.PROSE_DELIMITERS), texts
    )
    assert actual == {
        line: line.translate(delimiters_to_spaces).split() for line in texts
    }


def test_anagram_signatures_are_sorted_by_code_point(spark):
    texts = random_texts("aBéＷ𠀋\u0301", 5)
    assert apply_to_texts(spark, text.anagram_signature, texts) == {
        word: "".join(sorted(word)) for word in texts
    }


def test_integer_parsing(spark):
    valid = {"007": 7, "+1": 1, "-0": 0, "9" * 18: int("9" * 18)}
    invalid = dict.fromkeys(
        [None, "", "+", " 1", "1 ", "1\x85", "1.0", "1e3", "1L", "٣", "1" * 19]
    )
    assert apply_to_texts(spark, fields.integer, [*valid, *invalid]) == valid | invalid


def test_amount_parsing(spark):
    valid = {
        value: Decimal(value)
        for value in ("3", ".5", "-2.75", "+0.000001", "999999999.999999")
    }
    invalid = dict.fromkeys(
        [None, "", ".", "1.", "-", "1e2", "NaN", " 1", "0.1234567", "1234567890"]
    )
    assert apply_to_texts(spark, fields.amount, [*valid, *invalid]) == valid | invalid


def test_timestamp_parsing_validates_calendar_and_ignores_session_time_zone(spark):
    log_cases = {
        "3/13/2022 2:5": datetime(2022, 3, 13, 2, 5),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
    }
    log_cases |= dict.fromkeys(
        [
            "2/29/2023 1:00",
            "13/1/2022 1:00",
            "1/1/2022 1:60",
            "1/1/1899 1:00",
            "2022-01-01 01:00",
        ]
    )
    assert apply_to_texts(spark, fields.log_time, log_cases) == log_cases
    meter_cases = {
        "2022-3-13 2:5:9": datetime(2022, 3, 13, 2, 5, 9),
        "1900-01-01 00:00:00": datetime(1900, 1, 1),
    }
    meter_cases |= dict.fromkeys(
        [
            "2022-01-01 24:00:00",
            "2022-01-01 1:00",
            "2022-01-01 1:00:00Z",
            "2022-00-01 1:00:00",
        ]
    )
    assert apply_to_texts(spark, fields.meter_time, meter_cases) == meter_cases


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        (datetime(2022, 3, 13, 2, 40), datetime(2022, 3, 13, 3, 50)),
        (datetime(1900, 1, 1, 0, 59),) * 2,
    ]
    result_df = create_df(spark, timestamps, "a timestamp_ntz, b timestamp_ntz").select(
        clock.minutes_between("b", "a"),
        clock.floor_timestamp("a", 30 * clock.MINUTE),
        clock.weekday_name("a"),
        clock.utc_to_ntz(clock.ntz_to_utc("a")) == F.col("a"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (-70, datetime(2022, 3, 13, 2, 30), "Sunday", True),
        (0, datetime(1900, 1, 1, 0, 30), "Monday", True),
    ]
