"""Page degrees and derived metrics. Duplicate lines, duplicate links and self-links are all counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.operators.ranking import take_last_rows, add_ascending_rank


def explode_links(adjacency_lists: DataFrame) -> DataFrame:
    """Explode adjacency lists into one (src, dst) row per link."""
    return adjacency_lists.selectExpr("page AS src", "explode(targets) AS dst")


def explode_page_ids(adjacency_lists: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per page id on each line. ``place`` is 0 for the source; ``listed`` is the line's link count."""
    lines = adjacency_lists.selectExpr(
        *keep_cols, "page", "targets", "size(targets) AS listed"
    )
    return lines.selectExpr(
        *keep_cols,
        "listed",
        "posexplode(concat(array(page), targets)) AS (place, page)",
    )


def compute_page_degrees(adjacency_lists: DataFrame) -> DataFrame:
    """Return (page, declared, in_degree, out_degree) for every id, using one scan and one shuffle of partial counts."""
    return (
        explode_page_ids(adjacency_lists)
        .groupBy("page")
        .agg(
            F.expr("any(place = 0) AS declared"),
            F.expr("count_if(place > 0) AS in_degree"),
            F.expr("sum(IF(place = 0, listed, 0)) AS out_degree"),
        )
    )


def find_orphans(degrees: DataFrame) -> DataFrame:
    """Return the pages with no inbound links. A self-link counts as an inbound link."""
    return degrees.filter("in_degree = 0").select("page")


def get_most_linked_pages(degrees: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` pages by in-degree, in ascending order. Ties go to the larger page id."""
    return take_last_rows(degrees.select("page", "in_degree"), n, "in_degree", "page")


def filter_league_members(degrees: DataFrame, league: DataFrame) -> DataFrame:
    """Return (page, in_degree) for the pages in `league` that exist in the graph."""
    return degrees.join(league, "page", "left_semi").select("page", "in_degree")


def rank_by_inbound_links(degrees: DataFrame) -> DataFrame:
    """Return (page, in_degree, rank), where rank counts the input pages with a lower in-degree. Ties share a rank."""
    return add_ascending_rank(degrees, "in_degree").select("page", "in_degree", "rank")


def rank_by_popularity(degrees: DataFrame) -> DataFrame:
    """Apply `rank_by_inbound_links` and add ``share_below``, the rank as a fraction of the total page count."""
    return rank_by_inbound_links(degrees).withColumn(
        "share_below", F.col("rank") / degrees.agg(F.count("*")).scalar()
    )


def compute_health_metrics(adjacency_lists: DataFrame) -> DataFrame:
    """Return a single row of data quality and skew metrics, all zero for an empty graph."""
    page_metrics = compute_page_degrees(adjacency_lists).selectExpr(
        "count_if(declared) AS declared_pages",
        "count_if(NOT declared) AS undeclared_targets",
        "sum(in_degree) AS links",
        "sum(IF(declared, 0, in_degree)) AS broken_links",
        "count_if(in_degree = 0) AS orphans",
        "count_if(declared AND out_degree = 0) AS dead_ends",
        "max(in_degree) AS max_in_degree",
        "max(out_degree) AS max_out_degree",
    )
    pair_metrics = (
        explode_links(adjacency_lists)
        .groupBy(F.least("src", "dst"), F.greatest("src", "dst"))
        .agg(
            F.expr("any(src <= dst) AS up"),
            F.expr("any(src > dst) AS down"),
            F.expr("count_if(src = dst) AS loops"),
        )
        .selectExpr(
            "sum(loops) AS self_links",
            "count_if(up) + count_if(down) AS distinct_links",
            "count_if(up AND down) AS mutual_pairs",
        )
    )
    metric_names = (
        *(
            "declared_pages",
            "undeclared_targets",
            "links",
            "self_links",
            "broken_links",
            "distinct_links",
        ),
        *("mutual_pairs", "orphans", "dead_ends", "max_in_degree", "max_out_degree"),
    )
    combined = page_metrics.unionByName(pair_metrics, allowMissingColumns=True)
    return combined.selectExpr(
        *(f"nvl(max({name}), 0) AS {name}" for name in metric_names)
    )


def compute_link_churn(adjacency_lists: DataFrame) -> DataFrame:
    """Count distinct targets kept, added and removed by each recrawl, using the latest line per page and date."""
    latest_targets = F.expr(
        "array_distinct(max(struct(delivered_at, line_id, targets)).targets) AS now"
    )
    crawls = adjacency_lists.groupBy(
        "page", clock.date_of("delivered_at").alias("crawl_date")
    ).agg(latest_targets)
    window = Window.partitionBy("page").orderBy("crawl_date")
    return (
        crawls.withColumns(
            {
                "previous_date": F.lag("crawl_date").over(window),
                "before": F.lag("now").over(window),
            }
        )
        .filter("previous_date IS NOT NULL")
        .withColumn("kept", F.expr("bigint(size(array_intersect(now, before)))"))
        .withColumns(
            {
                "added": F.expr("size(now) - kept"),
                "removed": F.expr("size(before) - kept"),
            }
        )
        .drop("now", "before")
    )
