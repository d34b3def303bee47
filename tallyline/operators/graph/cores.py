"""K-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013).

Each page's upper bound starts at its degree and decreases to the largest h such that h of its neighbours have a bound
of at least h. At convergence, each bound equals the page's core number.

In each round, a block propagates decreases among its own pages until it converges locally, then publishes its bounds.
Blocks that share a split hub exchange histograms of its neighbours' bounds. On a chain or ladder graph that repeatedly
crosses block boundaries, a decrease would advance only one page per round. To avoid this, critical pages (those with no
surplus supporting neighbours) are grouped into connected components, and each component is decremented at once.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.operators.graph.adjacency import Adjacency, LinkGraph
from tallyline.operators.graph.blocks import (
    Block,
    figure,
    downcast_integers,
    concat_ranges,
)
from tallyline.operators.graph.connectivity import find_connected_components
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

ROUNDS_PER_CHECKPOINT = 6

# Most graphs converge within a few checkpoints, so wait this many before looking for chains to collapse. The interval
# backs off while no long chain is found.
SAVES_BETWEEN_COLLAPSES = 5


def core_numbers(graph: LinkGraph) -> DataFrame:
    """Return exact (page, neighbours, core_number) rows, iterating to convergence. Ignores direction and self-links.

    The core number is the largest k such that the page is in a subgraph where every page has at least k neighbours.
    """
    links = graph.undirected
    checkpointer = IterationCheckpointer()
    interval = next_collapse = SAVES_BETWEEN_COLLAPSES
    with graph.blocks("undirected").cached() as blocks:
        state = blocks.step(blocks.pack(links.sizes()), _init_core_bounds)
        for num_checkpoints in itertools.count(1):
            for _ in range(ROUNDS_PER_CHECKPOINT):
                state = blocks.step(state, _update_core_bounds)
            state = checkpointer.save(state, fallen=F.sum(figure("fallen")))
            if not checkpointer.figures["fallen"]:
                break
            if num_checkpoints == next_collapse:
                critical = materialize(
                    blocks.rows(
                        state, _find_critical_pages, "bound bigint, falling boolean"
                    )
                )
                cascading, stats = materialize_with_metrics(
                    _find_cascading_pages(links, critical),
                    largest=F.max("component_size"),
                )
                state = state.union(
                    blocks.pack(cascading.selectExpr("page", "true AS doomed"))
                )
                interval = (
                    SAVES_BETWEEN_COLLAPSES
                    if (stats["largest"] or 0) > 4 * interval * ROUNDS_PER_CHECKPOINT
                    else 2 * interval
                )
                next_collapse += interval
    metrics.record("core_numbers.rounds", num_checkpoints * ROUNDS_PER_CHECKPOINT)
    return blocks.rows(
        state, _get_core_numbers, "neighbours bigint, core_number bigint"
    )


def _init_core_bounds(block: Block) -> None:
    degrees = downcast_integers(block["size"])
    block.keep(size=degrees, bound=degrees, falls=np.ones(1))
    block.publish("announced", degrees)


def _get_core_numbers(block: Block) -> dict[str, np.ndarray]:
    return {
        "neighbours": block["size"].astype(np.int64),
        "core_number": block["bound"].astype(np.int64),
    }


def _update_core_bounds(block: Block) -> None:
    """Run one round of bound updates.

    Split pages receive decreases one round late, so ``fallen`` counts the decreases over the last two rounds.
    """
    bounds, neighbour_bounds = block["bound"].astype(np.int64), block.of_targets(
        "announced"
    )
    offsets = np.cumsum(block.sizes) - block.sizes

    def build_histogram(page: int) -> np.ndarray:
        capped_bounds = np.minimum(
            neighbour_bounds[block.ends[offsets[page] :][: block.sizes[page]]],
            bounds[page],
        )
        return np.column_stack(np.unique(capped_bounds, return_counts=True)).ravel()

    if "doomed" in block:
        bounds -= block["doomed"]
    for page in block.split if "levels" in block else ():
        bins = np.concatenate(
            [build_histogram(page), *block.shared("levels", page)]
        ).reshape(-1, 2)
        bin_values, counts = bins[np.argsort(-bins[:, 0])].T
        bounds[page] = min(
            bounds[page], np.minimum(bin_values, counts.cumsum()).max(initial=0)
        )
    _propagate_bound_decreases(block, bounds, neighbour_bounds, offsets)
    block.share("levels", build_histogram)
    num_decreased, bounds = np.count_nonzero(
        bounds != block["bound"]
    ), downcast_integers(bounds)
    block.keep(size=block["size"], bound=bounds, falls=np.array([num_decreased]))
    block.publish("announced", bounds)
    block.report(fallen=num_decreased + block["falls"])


def _count_support(
    block: Block, bounds: np.ndarray, neighbour_bounds: np.ndarray
) -> np.ndarray:
    """Count each page's neighbours whose bound is at least as high as its own."""
    prefix_sums = np.r_[
        0, np.cumsum(neighbour_bounds[block.ends] >= np.repeat(bounds, block.sizes))
    ]
    return np.diff(prefix_sums[np.r_[0, np.cumsum(block.sizes)]])


def _propagate_bound_decreases(
    block: Block, bounds: np.ndarray, neighbour_bounds: np.ndarray, offsets: np.ndarray
) -> None:
    """Lower `bounds` and `neighbour_bounds` in place, rescanning only the adjacency lists of under-supported pages."""
    target_to_page = block.own_targets()
    local_targets = np.flatnonzero(target_to_page >= 0)
    page_to_target = np.full(len(bounds), -1)
    is_unsplit = np.ones(len(bounds), bool)
    (
        page_to_target[target_to_page[local_targets]],
        neighbour_bounds[local_targets],
        is_unsplit[block.split],
    ) = (local_targets, bounds[target_to_page[local_targets]], False)
    support = _count_support(block, bounds, neighbour_bounds)
    frontier = np.flatnonzero(is_unsplit & (support < bounds))
    while len(frontier):
        degrees = block.sizes[frontier]
        segment_starts = np.cumsum(degrees) - degrees
        sources = np.repeat(frontier, degrees)
        targets = block.ends[concat_ranges(offsets[frontier], degrees)]
        old_bounds = bounds[sources]
        capped_bounds = np.minimum(neighbour_bounds[targets], old_bounds)
        sort_offsets = sources * (old_bounds.max() + 1)
        bounds_desc = sort_offsets - np.sort(sort_offsets - capped_bounds)
        bounds[frontier] = np.maximum.reduceat(
            np.minimum(bounds_desc, concat_ranges(1, degrees)), segment_starts
        )
        new_bounds = bounds[sources]
        support[frontier] = np.add.reduceat(capped_bounds >= new_bounds, segment_starts)
        referenced_pages = frontier[page_to_target[frontier] >= 0]
        neighbour_bounds[page_to_target[referenced_pages]] = bounds[referenced_pages]
        neighbours = target_to_page[targets]
        lost_support = (
            (neighbours >= 0)
            & (new_bounds < bounds[neighbours])
            & (bounds[neighbours] <= old_bounds)
        )
        neighbours, decrements = np.unique(neighbours[lost_support], return_counts=True)
        support[neighbours] -= decrements
        frontier = neighbours[
            is_unsplit[neighbours] & (support[neighbours] < bounds[neighbours])
        ]


def _find_critical_pages(block: Block) -> dict[str, np.ndarray]:
    """Return unsplit pages with bound k and at most k supporting neighbours. Flag those with fewer as ``falling``."""
    bounds = block["bound"].astype(np.int64)
    slack = _count_support(block, bounds, block.of_targets("announced")) - bounds
    pages = np.setdiff1d(np.flatnonzero(slack <= 0), block.split, assume_unique=True)
    return {"page": pages, "bound": bounds[pages], "falling": slack[pages] < 0}


def _find_cascading_pages(links: Adjacency, critical: DataFrame) -> DataFrame:
    """Return the pages whose bounds would decrease in a cascade, with their connected components.

    A `critical` page's bound decreases as soon as it loses any supporting neighbour.
    """
    critical = materialize(
        join_lookup(
            critical,
            critical.filter("falling").select("bound").distinct(),
            ["bound"],
            "left_semi",
        )
    )
    messages = links.send(critical.selectExpr("page", "page AS src", "bound")).filter(
        "src < page"
    )
    edges = join_lookup(messages, critical, ["page", "bound"], "left_semi").selectExpr(
        "src", "page AS dst"
    )
    components = materialize(find_connected_components(LinkGraph.of_edges(edges)))
    affected_components = (
        components.join(critical.filter("falling"), "page")
        .select("component_id")
        .distinct()
    )
    return join_lookup(components, affected_components, ["component_id"], "left_semi")
