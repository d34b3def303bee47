"""PageRank that checkpoints every iteration so that an interrupted run can be resumed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.graph.pagerank import RankFlow
from tallyline.storage.scratch import write_table
from tallyline.storage.versions import VersionedFolder


def run_or_resume(
    checkpoints: VersionedFolder,
    read_adjacency_lists: Callable[[], DataFrame],
    iterations: int,
    damping: float,
) -> tuple[DataFrame, int | None]:
    """Return the ranks after `iterations` iterations, and the iteration resumed from (None for a fresh run).

    Each iteration is one version in `checkpoints`. The first also stores the graph, so `read_adjacency_lists` is only
    called on a fresh run, and a resumed run cannot mix two snapshots of the feed.
    """
    checkpoint = resume_from = checkpoints.current()
    if resume_from is None:
        draft = checkpoints.draft()
        flow = RankFlow.uniform(
            LinkGraph(write_table(read_adjacency_lists(), f"{draft.path}/graph")),
            damping,
        )
        ranks = write_table(flow.initial_ranks, f"{draft.path}/ranks")
        checkpoint = checkpoints.commit(
            draft, iteration=0, damping=damping, start=draft.number
        )
    elif (
        resume_from.note["damping"] == damping
        and resume_from.note["iteration"] <= iterations
    ):
        adjacency_lists = checkpoints.spark.read.parquet(
            f"{checkpoints.path(resume_from.note['start'])}/graph"
        )
        flow = RankFlow.uniform(LinkGraph(adjacency_lists), damping)
        ranks = checkpoints.spark.read.parquet(f"{resume_from.path}/ranks")
    else:
        raise ValueError(
            f"{checkpoints.root} holds a run that cannot lead to this one: {resume_from.note}"
        )

    for iteration in range(checkpoint.note["iteration"] + 1, iterations + 1):
        draft = checkpoints.draft()
        ranks = write_table(flow.step(ranks), f"{draft.path}/ranks")
        checkpoint = checkpoints.commit(
            draft, **{**checkpoint.note, "iteration": iteration}
        )
    return ranks.select("page", "rank"), (
        resume_from.note["iteration"] if resume_from else None
    )
