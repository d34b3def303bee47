"""Incremental PageRank by pushing residuals from the changed pages (Andersen et al., 2006).

Scores are ranks scaled by the page count, which makes them independent of it. A page's estimated score is 1 - damping
plus its *inflow*, the contributions received from other pages. Its *residual* is the part of that score it has not yet
propagated (*passed*). A push distributes the damped residual, which may be negative, over the page's outbound links. If
no residual exceeds tolerance * (1 - damping), every estimate is within a relative `tolerance` of the true score.

Only pages above that threshold push. A page's state and links are fetched lazily when a push first reaches it, so the
cost scales with the size of the change rather than the graph. Once a change has spread widely, iteration switches to
the full graph using `blocks`, where a round shuffles a few values per page instead of one row per link.

A change that adds rank to the graph soon leaves residuals on every page, all decaying at the same rate per round. Pages
that show this pattern *extrapolate*: they push the sum of the whole geometric series at once. The error bound holds for
any pushed amount, so extrapolation can cost extra rounds but never accuracy.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph.adjacency import Adjacency
from tallyline.operators.graph.blocks import Block, LinkBlocks, figure
from tallyline.operators.graph.pagerank import ITERATIONS_PER_SAVE, NotSettledError
from tallyline.storage.scratch import IterationCheckpointer

# Once this fraction of all pages has been reached, fetching the rest at once is cheaper than fetching hop by hop.
FULL_GRAPH_THRESHOLD = 0.1

# Number of rounds between fetches while pushes are still reaching new pages.
_EXPANSION_ROUNDS = 2

# Decay rates are treated as equal if they differ by less than this fraction of their distance from 1.
_DECAY_TOLERANCE = 0.25

# Approximate total number of evenly spaced decay rates sampled across all blocks.
_DECAY_SAMPLE_SIZE = 50_000


@dataclass(frozen=True)
class PushSettings:
    """The `damping` factor, the relative `tolerance` per rank, and the number of rounds after which a refresh fails.

    `leaps` enables extrapolation. If it is disabled, a page never pushes more than its residual.
    """

    damping: float = 0.8
    tolerance: float = 1e-4
    max_rounds: int = 1000
    leaps: bool = True

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                f"damping must lie strictly between 0 and 1, and the tolerance above 0: {self}"
            )

    @property
    def bound(self) -> float:
        """The residual threshold above which a page pushes."""
        return self.tolerance * (1 - float(self.damping))


def push_residuals(
    inflows: DataFrame,
    fetch: Callable[[DataFrame | None], DataFrame],
    page_count: int,
    settings: PushSettings,
) -> tuple[DataFrame, dict[str, int]]:
    """Push residuals until convergence, and return (page, inflow, passed) deltas to the stored state, with metrics.

    The metrics are ``rounds``, ``pushes`` and ``reached_pages``. `inflows` has one (page, inflow) delta for each page
    that is new or whose inflow changed. `fetch` returns the stored (page, targets, inflow, passed) for the given pages
    (page), or for all `page_count` pages if given None; missing rows and nulls are treated as zero or empty.
    Raises NotSettledError if the ranks do not converge within the round limit.
    """
    damping = float(settings.damping)
    is_active = f"(out_degree IS NOT NULL AND abs(residual) > {settings.bound!r}D)"
    metric_exprs = {
        "reached_pages": F.expr("count_if(reached)"),
        "unfetched": F.expr("count_if(out_degree IS NULL)"),
        "pushing": F.expr(f"count_if({is_active})"),
        "pushes": F.expr("nvl(sum(pushes), 0)"),
        "unsettled": F.expr("sum(abs(residual))"),
        "decays": F.expr(
            f"percentile_approx(IF({is_active}, try_divide(residual, latest), NULL), array(.25, .5, .75))"
        ),
    }
    initial_columns = (
        "bigint(NULL) AS out_degree",
        "inflow AS residual",
        "0D AS passed",
        "0D AS latest",
        "0L AS pushes",
    )
    checkpointer = IterationCheckpointer()
    fetch_checkpointer = IterationCheckpointer()
    subgraph = None
    scheduler = _ExtrapolationScheduler(settings)
    state = checkpointer.save(
        inflows.selectExpr("page", "inflow", *initial_columns, "true AS reached"),
        **metric_exprs,
    )
    while checkpointer.figures["unfetched"] or checkpointer.figures["pushing"]:
        is_expanding = (
            checkpointer.figures["unfetched"]
            and checkpointer.figures["reached_pages"]
            < FULL_GRAPH_THRESHOLD * page_count
        )
        amount_expr, rounds = scheduler.next_rounds(
            checkpointer.figures,
            _EXPANSION_ROUNDS if is_expanding else ITERATIONS_PER_SAVE,
        )
        if checkpointer.figures["unfetched"]:
            fetched = fetch(
                state.filter("out_degree IS NULL").select("page")
                if is_expanding
                else None
            )
            fetched = (
                subgraph.unionByName(fetched)
                if is_expanding and subgraph is not None
                else fetched
            )
            subgraph = fetch_checkpointer.save(
                fetched,
                links=F.expr("nvl(sum(array_size(targets)), 0)"),
                pages=F.count("*"),
            )
            links = Adjacency(
                subgraph.select("page", "targets"),
                None,
                fetch_checkpointer.figures["links"],
            )
            state = _with_stored_residuals(state, subgraph, damping)
            if not is_expanding:
                pushes = checkpointer.figures["pushes"]
                state = checkpointer.save(state)
                blocks = LinkBlocks(
                    links.lists,
                    state,
                    fetch_checkpointer.figures["links"]
                    + fetch_checkpointer.figures["pages"],
                )
                stride = fetch_checkpointer.figures["pages"] // _DECAY_SAMPLE_SIZE + 1
                return _push_on_full_graph(
                    state, blocks, scheduler, (amount_expr, rounds), pushes, stride
                )
        for _ in range(rounds):
            state = _run_push_round(
                state, links, f"IF({is_active}, {amount_expr}, 0)", damping
            )
            amount_expr = "residual"
        state = checkpointer.save(state, **metric_exprs)
    metrics = {
        "rounds": scheduler.rounds,
        **{name: checkpointer.figures[name] for name in ("pushes", "reached_pages")},
    }
    return state.filter("reached").select("page", "inflow", "passed"), metrics


class _ExtrapolationScheduler:
    """Tracks the round count and decides when to extrapolate."""

    def __init__(self, settings: PushSettings):
        self.settings, self.rounds = settings, 0
        self._leap_below = math.inf if settings.leaps else 0

    def next_rounds(self, metrics: dict, requested_rounds: int) -> tuple[str, int]:
        """Return the next batch's (first-round push amount SQL, round count), given the last checkpoint's `metrics`."""
        if self.rounds >= self.settings.max_rounds:
            raise NotSettledError(f"the ranks still move after {self.rounds} rounds")
        amount_expr = "residual"
        rounds = min(requested_rounds, self.settings.max_rounds - self.rounds)
        # The total residual must halve between extrapolations, so that bad estimates cannot prevent convergence.
        if metrics["unsettled"] < self._leap_below and (
            extrapolation_expr := _leap(metrics["decays"], float(self.settings.damping))
        ):
            amount_expr, self._leap_below = extrapolation_expr, metrics["unsettled"] / 2
        self.rounds += rounds
        return amount_expr, rounds


def _push_on_full_graph(
    state: DataFrame,
    blocks: LinkBlocks,
    scheduler: _ExtrapolationScheduler,
    first: tuple[str, int],
    pushes: int,
    stride: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Finish `push_residuals` on the full graph, from the checkpointed `state` of all pages.

    `first` is the (push amount SQL, round count) of the first batch, and `pushes` is the number of pushes so far.
    """
    metric_exprs = {
        name: F.sum(figure(name))
        for name in ("reached_pages", "pushing", "pushed", "unsettled")
    }
    metric_exprs["decays"] = F.percentile_approx(figure("decays"), [0.25, 0.5, 0.75])
    (amount_expr, rounds), checkpointer = first, IterationCheckpointer()
    block_state = blocks.pack(
        state.selectExpr(
            "page", "residual", "0D AS passed", "reached", f"{amount_expr} AS amount"
        )
    )
    with blocks.cached():
        while True:
            for round_index in range(rounds):
                block_state = blocks.step(
                    block_state,
                    partial(
                        _run_block_push_round,
                        scheduler.settings,
                        round_index == rounds - 1,
                    ),
                )
            block_state = checkpointer.save(
                blocks.step(
                    block_state,
                    partial(_report_residual_stats, scheduler.settings, stride),
                ),
                **metric_exprs,
            )
            pushes += int(checkpointer.figures["pushed"])
            if not checkpointer.figures["pushing"]:
                break
            amount_expr, rounds = scheduler.next_rounds(
                checkpointer.figures, ITERATIONS_PER_SAVE
            )
            if amount_expr != "residual":
                decay_inputs = _extract_columns(
                    blocks, block_state, residual="double", latest="double"
                )
                block_state = block_state.union(
                    blocks.pack(
                        decay_inputs.selectExpr("page", f"{amount_expr} AS amount")
                    )
                )
    final_state = _extract_columns(
        blocks, block_state, residual="double", passed="double", reached="boolean"
    ).filter("reached")
    deltas = state.join(
        final_state.selectExpr("page", "residual AS rest", "passed AS more"), "page"
    ).selectExpr(
        "page", "inflow + (more + rest - residual) AS inflow", "passed + more AS passed"
    )
    return deltas, {
        "rounds": scheduler.rounds,
        "pushes": pushes,
        "reached_pages": int(checkpointer.figures["reached_pages"]),
    }


def _extract_columns(
    blocks: LinkBlocks, block_state: DataFrame, **column_types: str
) -> DataFrame:
    schema = ", ".join(map(" ".join, column_types.items()))
    return blocks.rows(
        block_state.filter(F.col("name").isin(*column_types)),
        lambda block: {name: block[name] for name in column_types},
        schema,
    )


def _run_block_push_round(settings: PushSettings, last: bool, block: Block) -> None:
    """Run one push round on a block, first adding the previous round's contributions unless just checkpointed."""
    inflow, pushes = (
        (block.summed("shares"), block["pushes"])
        if "pushes" in block
        else (0.0, np.zeros(1, np.int64))
    )
    residuals = block["residual"] + inflow
    amounts = np.where(
        np.abs(residuals) > settings.bound,
        block["amount"] if "amount" in block else residuals,
        0,
    )
    block.push("shares", settings.damping * amounts / np.maximum(block.sizes, 1))
    block.keep(
        residual=residuals - amounts,
        passed=block["passed"] + amounts,
        reached=block["reached"] | (inflow != 0) | (amounts != 0),
        pushes=pushes + np.count_nonzero(amounts),
    )
    if last:
        block.keep(latest=amounts)


def _report_residual_stats(settings: PushSettings, stride: int, block: Block) -> None:
    """Add the last round's contributions, then report residual metrics and every `stride`-th sorted decay rate."""
    inflow = block.summed("shares")
    last_amounts = block["latest"]
    residuals = block["residual"] + inflow
    reached = block["reached"] | (inflow != 0)
    is_active = np.abs(residuals) > settings.bound
    is_still_active = is_active & (last_amounts != 0)
    block.keep(
        residual=residuals, passed=block["passed"], reached=reached, latest=last_amounts
    )
    block.report(
        reached_pages=reached.sum(),
        pushing=is_active.sum(),
        pushed=block["pushes"],
        unsettled=np.abs(residuals).sum(),
        decays=np.sort(residuals[is_still_active] / last_amounts[is_still_active])[
            stride // 2 :: stride
        ],
    )


def _with_stored_residuals(
    state: DataFrame, subgraph: DataFrame, damping: float
) -> DataFrame:
    """For pages with no ``out_degree`` yet, fill it in and add the residual left over from earlier refreshes."""
    stored = subgraph.selectExpr(
        "page", "array_size(targets) AS links", "inflow - passed AS balance"
    )
    return state.join(stored, "page", "full").selectExpr(
        "page",
        "nvl(inflow, 0) AS inflow",
        "coalesce(out_degree, links, 0) AS out_degree",
        f"nvl(residual, 0) + nvl2(out_degree, 0, {1 - damping!r}D + nvl(balance, 0)) AS residual",
        "nvl(passed, 0) AS passed",
        "nvl(latest, 0) AS latest",
        "nvl(pushes, 0) AS pushes",
        "nvl(reached, false) AS reached",
    )


def _leap(quartiles: list[float] | None, damping: float) -> str | None:
    """Return SQL for the extrapolated push amount, or None unless the last round's decay rate quartiles agree."""
    q1, decay, q3 = quartiles or (0, 0, 0)
    decay = min(decay, damping)
    margin = _DECAY_TOLERANCE * (1 - decay)
    if decay <= 0 or q3 - q1 >= margin:
        return None
    return f"residual / IF(abs(try_divide(residual, latest) - {decay!r}D) < {margin!r}D, {1 - decay!r}D, 1)"


def _run_push_round(
    state: DataFrame, links: Adjacency, amount_expr: str, damping: float
) -> DataFrame:
    """Return the state after all pages push `amount_expr` simultaneously. The amount is recorded as ``latest``."""
    contribution = f"{damping!r}D * amount / out_degree"
    agg_exprs = (
        f"sum(IF(own, inflow, {contribution})) AS inflow",
        "max(IF(own, out_degree, NULL)) AS out_degree",
        f"sum(IF(own, residual - amount, {contribution})) AS residual",
        "sum(IF(own, passed + amount, 0)) AS passed",
        "sum(IF(own, amount, 0)) AS latest",
        "sum(IF(own, pushes + int(amount != 0), 0)) AS pushes",
        "any(reached OR amount != 0) AS reached",
    )
    messages = links.gather(
        state.selectExpr("*", f"{amount_expr} AS amount"), senders="amount != 0"
    )
    return messages.groupBy("page").agg(*map(F.expr, agg_exprs))
