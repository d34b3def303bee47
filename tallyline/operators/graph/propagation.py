"""Iterative message passing between pages until their values converge."""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.operators.graph.adjacency import Adjacency
from tallyline.operators.graph.contraction import solve_by_contraction
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import IterationCheckpointer

# Number of hops between checkpoints. They run as a single query and reuse one shuffle of the links.
HOPS_PER_CHECKPOINT = 4

# Most searches converge within a few checkpoints. Graph contraction is only worth its cost for those that do not.
CHECKPOINTS_BEFORE_CONTRACTION = 3


def propagate(
    adjacency: Adjacency,
    state: DataFrame,
    update_fn: Callable[[GroupedData], DataFrame],
    settled: str,
    link_length: int = 1,
    longest: bool = False,
) -> DataFrame:
    """Assign each page the minimum of its own value and its predecessors' final values plus `link_length`.

    `state` has one row per page, with ``active`` and the struct ``value`` (length double, origin bigint). In each hop,
    active pages send their row along `adjacency`, and `update_fn` aggregates each page's gathered rows (see
    `Adjacency.gather`) into its next state. `settled` is a SQL predicate that holds when a row's value is final.
    Returns (page, length, origin). With `longest`, take the maximum, which is infinite for pages that never settle.

    A search that is still active after a few hops is advancing slowly through long, sparse parts of the graph. The
    unsettled pages are then passed to `solve_by_contraction`, which resolves them in about log(length) steps.
    """
    checkpointer = IterationCheckpointer()
    for _ in range(CHECKPOINTS_BEFORE_CONTRACTION):
        for _ in range(HOPS_PER_CHECKPOINT):
            state = update_fn(adjacency.gather(state, senders="active").groupBy("page"))
        state = checkpointer.save(state, active=F.count_if("active"))
        if not checkpointer.figures["active"]:
            length_expr = (
                f"IF({settled}, value.length, double('inf')) AS length"
                if longest
                else "value.length"
            )
            return state.selectExpr("page", length_expr, "value.origin")

    is_pending = F.expr(f"active OR NOT ({settled})")
    messages = adjacency.send(
        state.filter(is_pending).selectExpr("page", "page AS src")
    )
    edges = join_lookup(
        messages, state.filter(f"NOT ({settled})"), ["page"], "left_semi"
    ).selectExpr("src", "page AS dst")
    solved = solve_by_contraction(
        state.filter(is_pending).select("page", "value"), edges, link_length, longest
    )
    return (
        state.filter(~is_pending)
        .select("page", "value")
        .union(solved)
        .select("page", "value.*")
    )


def find_chain_roots(pointers: DataFrame) -> DataFrame:
    """Resolve (page, head) pointers, one per page, to (page, head, step): each page's root and its distance from it.

    Uses pointer jumping, which doubles the distance covered in each pass. Pages that lead into a cycle have no root
    and are excluded.
    """
    checkpointer = IterationCheckpointer()
    prev_unresolved = None
    pointers = checkpointer.save(
        pointers.selectExpr("page", "head", "1 AS step", "true AS moving"),
        moving=F.count("*"),
    )
    while checkpointer.figures["moving"] not in (0, prev_unresolved):
        prev_unresolved = checkpointer.figures["moving"]
        next_pointers = pointers.selectExpr(
            "page AS head", "head AS further", "step AS more"
        )
        doubled = join_lookup(pointers, next_pointers, ["head"], "left").selectExpr(
            "page",
            "nvl(further, head) AS head",
            "step + nvl(more, 0) AS step",
            "further IS NOT NULL AS moving",
        )
        pointers = checkpointer.save(doubled, moving=F.count_if("moving"))
    return pointers.filter("NOT moving").drop("moving")
