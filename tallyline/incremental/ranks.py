"""Incremental PageRank over the latest crawled adjacency list of each page.

With n declared pages, a page's rank is (1 - damping) / n plus the damped contributions of the pages that link to it.
Duplicate edges and self-loops are counted, and the rank of dangling nodes is not redistributed. Stored values are
scaled by n, so an increase in n alone does not require updating existing pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.incremental.links import LINK_LISTS, merge_link_lists
from tallyline.operators.graph.degrees import explode_page_ids
from tallyline.operators.graph.residual_push import PushSettings, push_residuals
from tallyline.storage.scratch import materialize, materialize_with_metrics
from tallyline.storage.tables import Change, Snapshot, Table

RANK_FLOWS = Table(
    "rank_flows",
    "page bigint, declared bigint, in_degree bigint, inflow double, passed double",
    key=("page",),
    place="page",
)


def merge_ranks(
    change: Change, lines: DataFrame, settings: PushSettings = PushSettings()
) -> dict[str, int]:
    """Upsert each page's latest adjacency list and propagate the resulting rank changes.

    A changed page's contributions are retracted from its old links and applied to its new ones. Returns the
    ``changed_pages`` and ``new_pages`` counts with the metrics from `push_residuals`. Raises ValueError if the store
    was initialized with a different damping factor or tolerance.
    """
    rank_params = [settings.damping, settings.tolerance]
    if change.remarks.setdefault("accuracy", rank_params) != rank_params:
        raise ValueError(
            f"{change.store.root} holds ranks of the damping and tolerance {change.remarks['accuracy']}"
        )

    before, after = merge_link_lists(change, lines)
    compared = after.select("page", "targets").join(
        before.selectExpr("page", "targets AS former"), "page", "left"
    )
    changed, counts = materialize_with_metrics(
        compared.filter("NOT sort_array(targets) <=> sort_array(former)"),
        changed_pages=F.count("*"),
        new_pages=F.expr("count_if(former IS NULL)"),
    )
    change.remarks["declared_pages"] = (
        change.remarks.get("declared_pages", 0) + counts["new_pages"]
    )

    source_pages = changed.join(
        change.lookup(RANK_FLOWS, changed).select("page", "passed"), "page", "left"
    )
    deltas = materialize(_compute_flow_deltas(source_pages, settings.damping))

    def read_state(pages: DataFrame | None) -> DataFrame:
        tables = LINK_LISTS, RANK_FLOWS
        lists, flows = (
            change.read(table) if pages is None else change.lookup(table, pages)
            for table in tables
        )
        return lists.join(flows, "page", "full").select(
            "page", "targets", "inflow", "passed"
        )

    flows, metrics = push_residuals(
        deltas.select("page", "inflow"),
        read_state,
        change.parts(RANK_FLOWS).rows,
        settings,
    )
    increments = (
        deltas.drop("inflow").unionByName(flows, allowMissingColumns=True).fillna(0)
    )
    change.add_up(RANK_FLOWS, increments, keep="declared + in_degree > 0")
    return counts | metrics


def read_ranks(snapshot: Snapshot) -> DataFrame:
    """Return (page, rank) for every page that is the source or a target of a current adjacency list."""
    damping, _ = snapshot.remarks.get("accuracy", (0, 0))
    rank = (1 - damping + F.col("inflow")) / max(
        1, snapshot.remarks.get("declared_pages", 0)
    )
    return snapshot.read(RANK_FLOWS).select("page", rank.alias("rank"))


def _compute_flow_deltas(source_pages: DataFrame, damping: float) -> DataFrame:
    """Compute per-page ``declared``, ``in_degree`` and ``inflow`` deltas from the link changes in `source_pages`."""
    unpivot_expr = "inline(array(struct(targets, 1 AS sign), struct(former AS targets, -1 AS sign)))"
    lists = source_pages.selectExpr(
        "page", "nvl(passed, 0) AS passed", unpivot_expr
    ).filter("targets IS NOT NULL")
    return (
        explode_page_ids(lists, "sign", "passed")
        .groupBy("page")
        .agg(
            F.expr("sum(IF(place = 0, sign, 0)) AS declared"),
            F.expr("sum(IF(place > 0, sign, 0)) AS in_degree"),
            F.expr(
                f"sum(IF(place > 0, sign * {float(damping)!r}D * passed / listed, 0)) AS inflow"
            ),
        )
    )
