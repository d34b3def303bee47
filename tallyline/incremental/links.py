"""Incrementally maintained link graph. Recrawling a page overwrites its previous links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph.degrees import explode_page_ids
from tallyline.sources.layouts import LINKS
from tallyline.storage.tables import Change, Table

LINK_LISTS = Table(
    "link_lists",
    "page bigint, delivered_at timestamp_ntz, line_id bigint, targets array<bigint>",
    key=("page",),
    place="page",
)
DEGREES = Table(
    "degrees",
    "page bigint, in_degree bigint, out_degree bigint, delivered_at timestamp_ntz, line_id bigint",
    key=("page",),
    place="page",
)


def merge_link_lists(change: Change, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert each page's latest adjacency list. Returns the lists of the batch's pages before and after the merge."""
    return change.merge(
        LINK_LISTS, LINKS.records(lines, "page", "targets"), _get_latest_lists
    )


def merge_crawl(change: Change, lines: DataFrame) -> None:
    """Upsert each page's latest adjacency list and apply the degree deltas between the old and new lists."""
    before, after = merge_link_lists(change, lines)
    deltas = _degrees(after, 1).union(_degrees(before, -1))
    change.merge(
        DEGREES, deltas, _sum_degrees, keep="in_degree > 0 OR line_id IS NOT NULL"
    )


def _get_latest_lists(lists: DataFrame) -> DataFrame:
    latest = F.max(F.struct("delivered_at", "line_id", "targets")).alias("latest")
    return lists.groupBy("page").agg(latest).select("page", "latest.*")


def _degrees(lists: DataFrame, sign: int) -> DataFrame:
    return explode_page_ids(lists, "delivered_at", "line_id").selectExpr(
        "page",
        f"IF(place > 0, {sign}, 0) AS in_degree",
        f"IF(place = 0, {sign} * listed, 0) AS out_degree",
        "IF(place = 0, delivered_at, NULL) AS delivered_at",
        "IF(place = 0, line_id, NULL) AS line_id",
    )


def _sum_degrees(rows: DataFrame) -> DataFrame:
    sums = (F.sum(degree).alias(degree) for degree in ("in_degree", "out_degree"))
    latest_line = F.max(F.struct("delivered_at", "line_id")).alias("holding")
    return (
        rows.groupBy("page")
        .agg(*sums, latest_line)
        .select("page", "in_degree", "out_degree", "holding.*")
    )
