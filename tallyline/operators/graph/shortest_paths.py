"""Shortest paths between the members of a group, using multi-source breadth-first search (Then et al., 2014).

Each member's BFS is represented by one bit, and a ``word`` of 64 searches runs concurrently on the graph's blocks.
Searches that reach a page in the same hop propagate as a single bitmask. A page's distances are bit-sliced:
``digit_<n>`` holds bit n of the distance for every search. A backward pass over the same blocks then marks the pages on
the paths, starting from the members.

Pages that cannot reach any member still unvisited by an active search are periodically pruned from the frontier, which
avoids needlessly traversing long chains.
"""

import itertools
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.blocks import Block, LinkBlocks, figure
from tallyline.operators.graph.connectivity import compute_distances_to
from tallyline.operators.ranking import add_row_numbers
from tallyline.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

HOPS_PER_CHECKPOINT = 4


def index_members(graph: LinkGraph, group: DataFrame) -> DataFrame:
    """Return (page, source, word, bit) for the pages of `group` in the graph. ``source`` is a zero-based index."""
    members = add_row_numbers(
        graph.pages.select("page").join(group, "page", "left_semi"), "page"
    )
    bitmask_exprs = "source DIV 64 AS word", "shiftleft(1L, int(source % 64)) AS bit"
    return materialize(
        members.selectExpr("page", "position - 1L AS source").selectExpr(
            "*", *bitmask_exprs
        )
    )


def find_shortest_path_pages(
    graph: LinkGraph, members: DataFrame, pruning_interval: int
) -> tuple[DataFrame, int]:
    """Return (page, source, distance) for pages on shortest paths between members, and the number of hops searched.

    `members` is the output of `index_members`. A path includes both of its endpoints.
    """
    results, max_hops = [], 0
    with graph.blocks("forward").cached() as blocks:
        for word_index in range((members.agg(F.max("word")).first()[0] or 0) + 1):
            checkpointer = IterationCheckpointer()
            state, hops = _run_multi_source_bfs(
                graph, members, word_index, checkpointer, pruning_interval
            )
            max_distance = (
                _explode_marked_searches(blocks, state, word_index, hops)
                .agg(F.max("distance"))
                .first()[0]
                or 0
            )
            for step, distance in enumerate(range(max_distance, 0, -1)):
                state = blocks.step(
                    state,
                    partial(
                        _mark_path_pages,
                        distance,
                        hops,
                        step > 0,
                        not blocks.has_split_pages,
                    ),
                )
                if blocks.has_split_pages:
                    state = blocks.step(
                        state, partial(_mark_path_pages, distance, hops, False, True)
                    )
                if (step + 1) % (2 * HOPS_PER_CHECKPOINT) == 0:
                    state = checkpointer.save(state)
            results.append(
                checkpointer.save(
                    _explode_marked_searches(blocks, state, word_index, hops)
                )
            )
            max_hops = max(max_hops, hops)
    return reduce(DataFrame.union, results), max_hops


def _run_multi_source_bfs(
    graph: LinkGraph,
    members: DataFrame,
    word_index: int,
    checkpointer: IterationCheckpointer,
    pruning_interval: int,
) -> tuple[DataFrame, int]:
    """Run one word's searches to completion. Return the block state (member, seen, digit_0, ...) and the hop count."""
    blocks = graph.blocks("forward")
    frontier_size = F.sum(figure("frontier"))
    seed_exprs = (
        f"IF(word = {word_index}, bit, 0) AS {name}" for name in ("seen", "fresh")
    )
    state = blocks.step(
        blocks.pack(members.selectExpr("page", "true AS member", *seed_exprs)),
        partial(_expand_frontier, 0, False),
    )
    for hops in itertools.count(1):
        state = blocks.step(state, partial(_expand_frontier, hops, True))
        should_prune = hops % pruning_interval == 0
        if should_prune or hops % HOPS_PER_CHECKPOINT == 0:
            state = checkpointer.save(state, frontier=frontier_size)
            if should_prune and checkpointer.figures["frontier"]:
                state = state.union(blocks.pack(_find_useful_pages(graph, state)))
                state = checkpointer.save(
                    blocks.step(state, partial(_expand_frontier, hops, False)),
                    frontier=frontier_size,
                )
            if not checkpointer.figures["frontier"]:
                return state, hops


def _expand_frontier(distance: int, arriving: bool, block: Block) -> None:
    """Record the searches `arriving` at this distance, and propagate the frontier (``fresh``) from unpruned pages."""
    frontier = block.united("searches") & ~block["seen"] if arriving else block["fresh"]
    bit_slices = {}
    for bit_index, column in enumerate(_distance_bit_columns(distance)):
        previous = block[column] if column in block else 0
        bit_slices[column] = (
            previous | frontier if distance >> bit_index & 1 else previous
        )
    pruned_frontier = frontier * block["useful"] if "useful" in block else frontier
    block.keep_together(
        member=block["member"],
        seen=block["seen"] | frontier,
        fresh=pruned_frontier,
        **bit_slices,
    )
    block.push_bits("searches", pruned_frontier)
    block.report(frontier=np.count_nonzero(pruned_frontier))


def _mark_path_pages(
    distance: int, hops: int, listening: bool, complete: bool, block: Block
) -> None:
    """Mark the pages at this distance that link to a marked page, or merge the marks of pages split across blocks."""
    at_distance = block["seen"]
    marked = _get_marks(block).copy()
    for bit_index, column in enumerate(_distance_bit_columns(hops)):
        at_distance = at_distance & (
            block[column] if distance >> bit_index & 1 else ~block[column]
        )
    if listening:
        target_marks = block.of_targets("marks")[block.ends] & np.repeat(
            at_distance, block.sizes
        )
        link_indices = np.flatnonzero(target_marks)
        np.bitwise_or.at(
            marked, block.sources()[link_indices], target_marks[link_indices]
        )
    for page in block.split if "parts" in block else ():
        marked[page] |= np.bitwise_or.reduce(
            np.concatenate(block.shared("parts", page))
        )
    block.keep_together(
        marked=marked,
        **{name: block[name] for name in ("seen", *_distance_bit_columns(hops))},
    )
    block.share("parts", lambda page: marked[page : page + 1])
    if complete and distance > 1:
        block.publish("marks", marked & at_distance)


def _get_marks(block: Block) -> np.ndarray:
    """Return each page's bitmask of marked searches. Initially, each search marks the members it has visited."""
    return block["marked"] if "marked" in block else block["seen"] * block["member"]


def _find_useful_pages(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """Return (page, useful) for the pages that can reach a member that some active search has not yet visited."""

    def select_members_and_frontier(block: Block) -> dict[str, np.ndarray]:
        pages = np.flatnonzero(block["member"] | (block["fresh"] != 0))
        return {
            "page": pages,
            **{name: block[name][pages] for name in ("member", "seen", "fresh")},
        }

    page_states = graph.blocks("forward").rows(
        state, select_members_and_frontier, "member bigint, seen bigint, fresh bigint"
    )
    page_states, metrics = materialize_with_metrics(
        page_states, running=F.bit_or("fresh")
    )
    unvisited_members = page_states.filter(
        (F.col("member") != 0)
        & (F.bitwise_not("seen").bitwiseAND(metrics["running"]) != 0)
    )
    upstream = compute_distances_to(graph, unvisited_members.select("page")).filter(
        "distance IS NOT NULL"
    )
    return upstream.selectExpr("page", "true AS useful")


def _distance_bit_columns(hops: int) -> list[str]:
    return [f"digit_{bit_index}" for bit_index in range(hops.bit_length())]


def _explode_marked_searches(
    blocks: LinkBlocks, state: DataFrame, word_index: int, hops: int
) -> DataFrame:
    def select_marked_pages(block: Block) -> dict[str, np.ndarray]:
        pages = np.flatnonzero(marks := _get_marks(block))
        return {
            "page": pages,
            "marked": marks[pages],
            **{column: block[column][pages] for column in _distance_bit_columns(hops)},
        }

    distance_expr = " + ".join(
        f"{2**bit_index} * getbit({column}, search)"
        for bit_index, column in enumerate(_distance_bit_columns(hops))
    )
    return (
        blocks.rows(
            state,
            select_marked_pages,
            ", ".join(
                f"{name} bigint" for name in ("marked", *_distance_bit_columns(hops))
            ),
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS search")
        .filter("getbit(marked, search) = 1")
        .selectExpr(
            "page",
            f"{64 * word_index}L + search AS source",
            f"{distance_expr} AS distance",
        )
    )
