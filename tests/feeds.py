"""Builders for small test feeds. All names, posts and trips, including the malformed ones, are synthetic."""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.feeds import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def _table(rows: Iterable, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in tuples],
        arrow_schema,
    )


def create_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow so that no Python worker is needed."""
    return spark.createDataFrame(_table(rows, schema), schema)


def write_tables(
    output_dir: Path, rows_by_feed: Mapping[str, Iterable], base: Path | None = None
) -> Path:
    """Write each feed as a Parquet table, prepending that feed's rows from `base` if given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed, feed_rows in rows_by_feed.items():
        table = _table(feed_rows, SCHEMAS[feed])
        if base:
            base_table = pq.read_table(
                base / f"{feed}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{feed}.parquet")
    return output_dir


def write_text(output_dir: Path, **feeds: Iterable[str]) -> Path:
    """Write each feed as a text file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed, lines in feeds.items():
        (output_dir / f"{feed}.txt").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return output_dir


def read_report_lines(path: Path | str) -> list[str]:
    """Read the lines of all part files under `path`, in file name order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(path).glob("part-*"))
    ).split("\n")[:-1]


def make_delivery_rows(lines: Iterable[str | None | tuple[float, str]]) -> list[tuple]:
    """Build (line_id, delivered_at, line) rows. Pass (days, line) to offset the delivery time from 1 March 2023."""
    entries = (line if isinstance(line, tuple) else (0, line) for line in lines)
    return [
        (line_id, datetime(2023, 3, 1) + timedelta(days), line)
        for line_id, (days, line) in enumerate(entries, 1)
    ]


def with_vendor(vendor: str | None, rows: list[tuple]) -> list[tuple]:
    """Build trip rows by adding a vendor to rows from `make_delivery_rows`."""
    return [
        (line_id, delivered_at, vendor, line) for line_id, delivered_at, line in rows
    ]


def make_book_rows(lines: Iterable[tuple[int, str | None]]) -> list[tuple]:
    """Build (book_id, line_no, line) rows from (book_id, line) pairs, numbering the lines within each book."""
    line_counters = defaultdict(lambda: itertools.count(1))
    return [(book_id, next(line_counters[book_id]), line) for book_id, line in lines]


def make_visit_line(
    name="DOE,JANE,A",
    arrival="",
    appointment="",
    host="KIM,LEE",
    booking="",
    leaves="",
    building="",
) -> str:
    """Build a raw visitor log line."""
    return f"{name},{booking},,,{arrival},,{leaves},,,{appointment},,,,,,,,{host}" + (
        building and f",{building}"
    )


def make_trip_line(
    dropoff: str, tip: str, pickup="", zone="", payment="1", fare="10", to="1"
) -> str:
    """Build a raw trip feed line."""
    return f"1,{pickup},{dropoff},1,1.0,1,N,{zone},{to},{payment},{fare},0,0,{tip}"


_TEXTS = [
    None,
    "",
    "\t",
    "_\t_\tpadded\x01_",
    "The_THE_the_Roth_BUT",
    "a]b^c\\d-e–f[g",
    "no\u00a0break em\u2003space unit\x1fseparator next\x85line",
    "𠀋Ｗ Ｗ𠀋 e\u0301 \u0301e é",
    'Stop stop pots tops don\'t "quoted"',
    *["twin_words_twin"] * 3,
    "_".join(f"long{number}" for number in range(300)),
    "_".join(f"long{number}" for number in range(290, 600)),
    "long291_long295_long500",
]

_LINKS = [
    None,
    "",
    "  ",
    " : ",
    "900001: 8 x",
    "900001: 1234567890123456789",
    "900001: 8\t15",
    "900001: ８",
    "+0900002:008 -5::15",
    "999999999999999999: -999999999999999999",
    "900003: 900003",
    "900004",
    (-70, "900005: 900006 900006"),
    (200, "900005:"),
    (200, "900007: 900008"),
    (200, "900007: 900009"),
    *[f"{910000 + step}: {910001 + step}" for step in range(25)],
    *[f"{920000 + step}: {920000 + (step + 1) % 30}" for step in range(30)],
    "930001: 930002",
    "930002: 930001 920005",
    *[f"{940000 + offset}: 8 15 36 71 120 950001 950002" for offset in range(3)],
    "940003: 8 15 36 71 120 950001 950002 950003 950004 950005",
    "940004: 8 15 36 71 120 950001 950002 950003 950004 950005 950006",
]

_VISITS = [
    None,
    " ",
    "," * 19,
    "," * 20,
    # DST transitions: New York skipped 2:00 to 2:59 on 13 March 2022 and repeated 1:00 to 1:59 on 6 November.
    make_visit_line(arrival="3/13/2022 3:40", appointment="3/13/2022 2:30"),
    make_visit_line(
        arrival="3/13/2022 2:15",
        appointment="3/13/2022 1:50",
        leaves="3/13/2022 3:05",
        building="EAST",
    ),
    make_visit_line(arrival="11/6/2022 2:10", appointment="11/6/2022 0:50"),
    make_visit_line("ROE,RICK,", "1/8/2022 14:00", "1/7/2022 14:00"),
    make_visit_line("ROE,RICK,", "1/8/2022 14:01", "1/7/2022 14:00"),
    make_visit_line("ROE,RICK,", "1/1/1900 0:0", "01/01/1900 00:05"),
    *[
        make_visit_line(arrival=time, appointment=time)
        for time in ("2/30/2022 9:00", "1/1/2022 24:00", "1/1/1899 9:00", "soon")
    ],
    *[
        make_visit_line(arrival=time, appointment=time)
        for time in ("1/1/22 9:00", " 1/1/2022 9:00", "1/1/2022 9:00:00")
    ],
    *[
        (days, make_visit_line("POE,ANN,B", appointment="5/5/2022 5:5"))
        for days in (-380, -380, 300)
    ],
    (-380, make_visit_line(arrival="6/1/2022 23:30", host="BRIDGE,AL")),
    (-380, make_visit_line(arrival="6/2/2022 0:30", host="BRIDGE,AL")),
    (-380, make_visit_line(arrival="6/2/2022 1:01", host="BRIDGE,AL")),
    (0, make_visit_line(arrival="6/1/2022 23:30", host="BRIDGE,AL")),
    (400, make_visit_line(arrival="6/2/2022 0:00", host="BRIDGE,AL")),
    (400, make_visit_line(arrival="6/1/2022 23:10", host="BRIDGE,AL")),
    *[
        make_visit_line(arrival="7/1/2022 22:00", leaves=time, building="WEST")
        for time in ("7/2/2022 0:00", "7/1/2022 22:00")
    ],
    *[
        make_visit_line(arrival="7/5/2022 9:00", leaves=time, building="WEST")
        for time in ("7/6/2022 9:00", "7/6/2022 9:01")
    ]
    * 2,
    *[
        make_visit_line(f"{surname}, Jo,", host=",")
        for surname in ("MÜLLER", "muller ", "MULLLER", "MULER", "MU𠀋LER")
    ],
    *[make_visit_line(f"{surname},JO,") for surname in ("UMLLER", "MUL", "MULE")],
    *[
        make_visit_line(f"{'A' * prefix_len}{middle}{'Z' * 256},JO,")
        for prefix_len in (254, 255, 256, 257)
        for middle in ("", "M", "N")
    ],
]

_POSTS = [
    None,
    "1,900001,,,0",
    "1,900001,x,,0,Bad",
    "2,900002,,,0,",
    "1, 900001,,,0,Bad",
    "+1,0900003,,,x, Padded ,surplus",
    "1,900004,900099,,,",
    (-420, "2,900011,,900010,,"),
    (-420, "2,900011,,900010,,"),
    (-390, "1,900010,,,1,Before"),
    (-359.5, "2,900012,,900010,-1,"),
    (300, "1,900010,900012,,1,After"),
    "1,900020,900011,,1,After",
    "2,900031,,900030,1,",
    (-400, "1,900040,,,1,Retyped"),
    (300, "2,900040,,900020,7,"),
]

_TRIPS = [
    None,
    *[
        make_trip_line("2023-03-01 10:00:00", tip)
        for tip in ("", "1e2", "1.", "NaN", " 1", "0.1234567", "1234567890")
    ],
    *[
        make_trip_line(time, "1")
        for time in (
            "2023-02-29 1:1:1",
            "2023-03-01 23:59:60",
            "2023-03-01T10:00:00",
            "2023-03-01",
        )
    ],
    *[
        make_trip_line("2023-2-28 1:2:3", tip, "soon", "x", "", "")
        for tip in ("+.5", "-0", "999999999.999999")
    ],
    # DST gap: 2:30 on 12 March 2023 does not exist in New York.
    (12, make_trip_line("2023-03-12 02:30:00", "2", "2023-03-12 01:55:00", "900")),
    *[
        (12, make_trip_line("2023-03-12 03:45:00", "3", f"2023-03-12 {time}", "900"))
        for time in ("2:30:0", "3:30:0", "3:30:1")
    ],
    (12, make_trip_line("2023-03-12 05:00:00", "4", "2023-03-12 05:10:00", "900")),
    *[
        make_trip_line(time, "1", zone="901")
        for time in (
            "2023-02-27 00:00:00",
            "2023-02-26 23:59:59",
            "2023-03-01 00:00:00",
        )
    ],
    (-22, make_trip_line("2088-01-01 00:00:00", "1", zone="901")),
    *[
        (days, make_trip_line("1900-01-01 00:59:59", "1", "1900-01-01 01:00:00", "901"))
        for days in (-22, 80)
    ],
]

EDGE_CASE_ROWS = {
    "title_lines": [
        *[("008", text) for text in _TEXTS],
        (None, None),
        (None, "pageless"),
        ("8x", "junk_page"),
        ("15\t1", "tab\tbed"),
        ("15\n", "broken"),
    ],
    "book_lines": make_book_rows(
        [*[(1, text) for text in _TEXTS], (2, "the of"), (3, None)]
    ),
    "documents": [(None, "two\nlines two"), ("", "empty language"), ("xx", None)],
    "link_lines": make_delivery_rows(_LINKS),
    "named_link_lines": [
        None,
        ":",
        "a:A A",
        "a: Ä",
        "a:A A",
        "A",
        "𠀋: 𠀋",
        "Ｗ : tab\tbed",
    ],
    "visit_lines": make_delivery_rows(_VISITS),
    "post_lines": make_delivery_rows(_POSTS),
    "trip_lines": with_vendor(None, make_delivery_rows(_TRIPS)),
    "stop_words": [None, "Twin", " words"],
    "delimiter_lines": [None, "", "&&"],
    "league_lines": [" +0910025\t", "-5", "900003", "77777777", "8 8"],
}
