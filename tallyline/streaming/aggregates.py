"""Stateful aggregations over streams of raw lines, and their output tables.

Rows are partially aggregated within each partition before the shuffle to the state store, so hot keys cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.operators.graph.degrees import explode_page_ids
from tallyline.operators.visits import MEAN_ABS_ERROR, aggregate_punctuality
from tallyline.operators.words import WordRules
from tallyline.sources.layouts import LINKS, VISITS
from tallyline.storage.tables import Table

WORD_COUNTS = Table(
    "word_counts", "word string, occurrences bigint, titles bigint", key=("word",)
)


def word_counts(titles: DataFrame, rules: WordRules) -> DataFrame:
    """Count each word's occurrences and the number of titles that contain it."""
    words = rules.words_marking_repeats(titles)
    return words.groupBy("word").agg(
        F.count("*").alias("occurrences"), F.expr("count_if(NOT repeat) AS titles")
    )


PAGE_STATES = Table(
    "pages",
    "page bigint, declared_at timestamp_ntz, linked_at timestamp_ntz, in_degree bigint, is_orphan boolean",
    key=("page",),
    place="page",
)


def page_states(lines: DataFrame) -> DataFrame:
    """Track when each page was first declared and first linked to, and whether it is still an orphan."""
    return (
        explode_page_ids(LINKS.records(lines, "page", "targets"), "delivered_at")
        .groupBy("page")
        .agg(
            F.expr("min(IF(place = 0, delivered_at, NULL)) AS declared_at"),
            F.expr("min(IF(place > 0, delivered_at, NULL)) AS linked_at"),
            F.expr("count_if(place > 0) AS in_degree"),
        )
        .withColumn("is_orphan", F.expr("in_degree = 0"))
    )


PUNCTUALITY = Table(
    "punctuality",
    "hour_start timestamp_ntz, planned bigint, late bigint, early bigint, mean_abs_error double",
    key=("hour_start",),
    place="unix_date(date(hour_start))",
)


def punctuality(lines: DataFrame) -> DataFrame:
    """Aggregate punctuality metrics by appointment hour.

    Data can arrive arbitrarily late, so there is no watermark. The state holds one row per calendar hour.
    """
    visits = VISITS.records(lines, "arrival_ts", "appointment_ts")
    hour_start = clock.floor_timestamp("appointment_ts", clock.HOUR).alias("hour_start")
    return aggregate_punctuality(visits, hour_start).selectExpr("*", MEAN_ABS_ERROR)
