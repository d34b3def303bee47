"""Record layouts for the feeds and their shared parser."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import (
    INTEGER,
    amount,
    integer,
    log_time,
    matches,
    meter_time,
)
from tallyline.operators.posts import ANSWER
from tallyline.sources.feeds import Inputs, read_feed

# Builds a typed column from a line's array of fields.
Extractor = Callable[[Column], Column]


def _split_on_commas(line: Column) -> Column:
    return F.split(line, ",")


@dataclass(frozen=True)
class Layout:
    """Rules for splitting, casting and validating a feed's lines.

    A line is valid if it has at least `min_parts` fields and satisfies the `valid` predicate. The predicate may
    reference ``line``, ``parts`` and the columns listed in `required`.
    """

    feed: str
    min_parts: int
    columns: Mapping[str, Extractor]
    required: tuple[str, ...] = ()
    valid: Callable[[], Column] = lambda: F.lit(True)
    split: Callable[[Column], Column] = _split_on_commas

    def parse(self, lines_df: DataFrame, *columns: str) -> DataFrame:
        """Add the requested typed columns and a ``defect`` column, which is null for valid lines.

        The defect codes are ``unreadable`` (a null line), ``blank``, ``short`` and ``bad_value``.
        """
        parts = F.col("parts")
        typed_df = lines_df.withColumn("parts", self.split(F.col("line"))).withColumns(
            {
                name: self.columns[name](parts)
                for name in dict.fromkeys((*self.required, *columns))
            }
        )
        length_defect = F.expr(
            "IF(line IS NULL, 'unreadable', IF(trim(line) = '', 'blank', 'short'))"
        )
        defect = F.when(
            F.size(parts) >= self.min_parts,
            F.when(self.valid(), None).otherwise("bad_value"),
        )
        record = F.struct(*columns, defect.otherwise(length_defect).alias("defect"))
        # The generator blocks predicate pushdown. Without it, each filter on a typed column would be rewritten in
        # terms of the raw line and repeat the split.
        return typed_df.select(*lines_df.columns, F.inline(F.array(record)))

    def records(self, lines_df: DataFrame, *columns: str) -> DataFrame:
        """Return the valid lines with the requested typed columns."""
        return filter_valid(self.parse(lines_df, *columns))

    def read(self, spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
        """Read this layout's feed and return its valid `records`."""
        return self.records(read_feed(spark, inputs, self.feed), *columns)


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows without the ``defect`` column."""
    return parsed_df.filter("defect IS NULL").drop("defect")


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows as (line_id, reason, line)."""
    return parsed_df.filter("defect IS NOT NULL").selectExpr(
        "line_id", "defect AS reason", "line"
    )


def _field(
    index: int, convert: Callable[[Column], Column] = lambda text: text
) -> Extractor:
    return lambda parts: convert(F.get(parts, index))


def _name(start: int, count: int) -> Extractor:
    return lambda parts: F.array_join(F.slice(parts, start + 1, count), " ")


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


VISITS = Layout(
    feed="visit_lines",
    min_parts=21,
    columns={
        "last_name": _field(0),
        "first_name": _field(1),
        "mid_name": _field(2),
        "booking": _field(3),
        "access_type": _field(5),
        "arrival_raw": _field(6),
        "arrival_ts": _field(6, log_time),
        "exit_ts": _field(8, log_time),
        "booked_ts": _field(10, log_time),
        "appointment_raw": _field(11),
        "appointment_ts": _field(11, log_time),
        "planned_end_ts": _field(12, log_time),
        "group_size": _field(14, integer),
        "host_last": _field(19),
        "host_first": _field(20),
        "building": _field(21, _null_to_empty),
        "visitor": _name(0, 3),
        "host": _name(19, 2),
    },
)

POSTS = Layout(
    feed="post_lines",
    min_parts=6,
    columns={
        "post_type": _field(0, integer),
        "post_id": _field(1, integer),
        "accepted_answer_id": _field(2, integer),
        "parent_id": _field(3, integer),
        "score": _field(4, integer),
        "tag": _field(5),
    },
    required=("post_type", "post_id", "accepted_answer_id", "parent_id"),
    valid=lambda: F.expr(f"""post_type IS NOT NULL AND post_id IS NOT NULL
        AND (accepted_answer_id IS NOT NULL OR get(parts, 2) = '')
        AND (parent_id IS NOT NULL OR get(parts, 3) = '' AND post_type != {ANSWER})"""),
)

TRIPS = Layout(
    feed="trip_lines",
    min_parts=14,
    columns={
        "pickup_ts": _field(1, meter_time),
        "dropoff_ts": _field(2, meter_time),
        "miles": _field(4, amount),
        "pickup_zone": _field(7, integer),
        "dropoff_zone": _field(8, integer),
        "payment_type": _field(9, integer),
        "fare": _field(10, amount),
        "tip": _field(13, amount),
    },
    required=("dropoff_ts", "tip"),
    valid=lambda: F.expr("dropoff_ts IS NOT NULL AND tip IS NOT NULL"),
)


def _ids(line: Column) -> Column:
    return F.array_remove(F.split(F.replace(line, F.lit(":"), F.lit(" ")), " "), "")


def _extract_targets(ids: Column) -> Column:
    return F.slice(ids, 2, F.size(ids))


# Adjacency lists in the format "page: target target ...", with arbitrary string IDs.
NAMED_LINKS = Layout(
    feed="named_link_lines",
    min_parts=1,
    columns={"page": _field(0), "targets": _extract_targets},
    split=_ids,
)

# Adjacency lists with integer IDs. Possessive quantifiers let the regex validate lists of any length in constant space.
LINKS = Layout(
    feed="link_lines",
    min_parts=1,
    columns={
        "page": _field(0, lambda text: text.try_cast("bigint")),
        "targets": lambda ids: _extract_targets(ids).try_cast("array<bigint>"),
    },
    valid=lambda: matches(F.col("line"), rf"[ :]*+(?:{INTEGER}(?:[ :]++|\z))++"),
    split=_ids,
)
