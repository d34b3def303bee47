"""Incremental PageRank tests, checked against a direct solution of the linear system."""

import random

import numpy as np
import pytest

from tallyline import metrics
from tallyline.incremental.ranks import merge_ranks, read_ranks
from tallyline.operators.graph import residual_push
from tallyline.operators.graph.residual_push import PushSettings, push_residuals
from tallyline.plans.merges import pagerank_refresh
from tallyline.sources.feeds import SCHEMAS
from tallyline.storage.tables import Store
from tests.comparison import sql_rows
from tests.feeds import make_delivery_rows, create_df, write_tables

# Start of the second and third stages, in days since 1 March 2023.
MAY, JUNE = 61, 92

# Damping factor low enough for ranks to converge in a few iterations.
QUICK = 0.2


def exact_ranks(
    lines: list[tuple[float, str]], damping: float = 0.8
) -> dict[int, float]:
    parsed_lines = (
        [int(token) for token in line.replace(":", " ").split()]
        for _, line in sorted(lines, key=lambda row: row[0])
    )
    adjacency = {page: targets for page, *targets in parsed_lines}
    page_index = {
        page: i for i, page in enumerate(set(adjacency).union(*adjacency.values()))
    }
    coefficients = np.eye(len(page_index))
    for page, targets in adjacency.items():
        for target in targets:
            coefficients[page_index[target], page_index[page]] -= damping / len(targets)
    return dict(
        zip(
            page_index,
            np.linalg.solve(
                coefficients,
                np.full(len(page_index), (1 - damping) / max(1, len(adjacency))),
            ),
        )
    )


def get_stage_ranks(ranks_df, stage: int) -> dict[int, float]:
    return dict(ranks_df.filter(f"stage = {stage}").select("page", "rank").collect())


def write_link_feed(directory, lines: list[tuple[float, str]]):
    return write_tables(directory, {"link_lines": make_delivery_rows(lines)})


def test_stages_are_within_tolerance_and_rerun_is_idempotent(spark, tmp_path):
    rng = random.Random(1)
    adjacency = (
        [str(int(rng.paretovariate(0.4))) for _ in range(rng.randrange(7))]
        for _ in range(400)
    )
    lines = [
        (rng.randrange(100), f"{rng.randrange(150)}: {' '.join(targets)}")
        for targets in adjacency
    ]
    # Edge cases: a rank sink gains an out-link, an undeclared target loses its only in-link, a link list is emptied, and timestamps tie.
    lines += [
        (0, "-1: -2"),
        (0, "-2: -1 -2 -2"),
        (0, "-3: -9 -1"),
        (MAY, "-3: -1"),
        (JUNE, "-2: 1"),
        (JUNE, "-3:"),
    ]
    lines += [(MAY - 0.001, "-4: 1"), (MAY - 0.001, "-4: 2")]
    inputs = write_link_feed(tmp_path, [*lines, (99, "-4: junk")])
    with metrics.collect() as job_metrics:
        result = pagerank_refresh(spark, inputs, output=tmp_path / "store")
    assert result.dtypes == [("stage", "int"), ("page", "bigint"), ("rank", "double")]
    for stage, end in enumerate((MAY, JUNE, 1000), 1):
        assert get_stage_ranks(result, stage) == pytest.approx(
            exact_ranks([row for row in lines if row[0] < end]), rel=1e-4
        )
        assert (
            min(
                job_metrics[f"pagerank_refresh.stage_{stage}.{name}"]
                for name in ("changed_pages", "rounds")
            )
            > 0
        )
    expected = {
        (stage, page): rank
        for stage, page, rank in sql_rows(inputs, "staged_ranks", "FROM staged_ranks")
    }
    assert {
        (stage, page): rank for stage, page, rank in result.collect()
    } == pytest.approx(expected, rel=1e-4)
    assert -9 in get_stage_ranks(result, 1) and -9 not in get_stage_ranks(result, 2)

    assert sorted(
        pagerank_refresh(spark, inputs, output=tmp_path / "store").collect()
    ) == sorted(result.collect())
    assert Store(spark, tmp_path / "store").batches() == 3


def test_refresh_cost_scales_with_change_size(spark, tmp_path):
    def refresh(*lines: tuple[float, str]) -> dict:
        applied_lines.extend(lines)
        with metrics.collect() as write_metrics, store.change() as transaction:
            merge_metrics = merge_ranks(
                transaction,
                create_df(spark, make_delivery_rows(lines), SCHEMAS["link_lines"]),
                PushSettings(QUICK),
            )
        assert dict(read_ranks(store.snapshot()).collect()) == pytest.approx(
            exact_ranks(applied_lines, QUICK), rel=1e-4
        )
        return merge_metrics | write_metrics

    # The graph is strongly connected, so any change slightly affects every exact rank.
    store = Store(spark, tmp_path, part_rows=100)
    applied_lines = []
    initial = refresh(
        *(
            (0, f"{page}: {(page + 1) % 3000} {(page + 3) % 3000}")
            for page in range(3000)
        )
    )
    incremental = refresh((1, "1500: 1490 1490"), (1, "1510: 1511 1513"))
    assert (initial["changed_pages"], incremental["changed_pages"]) == (3000, 1)
    assert (
        incremental["reached_pages"] < 40
        and incremental["pushes"] < initial["pushes"] / 200
    )
    assert (
        incremental["link_lists.rewritten_share"] < 0.1
        and incremental["rank_flows.rewritten_share"] < 0.1
    )

    replay = refresh((1, "1500: 1490 1490"), (0, "1500: 7"))
    assert (replay["changed_pages"], replay["rounds"]) == (
        0,
        0,
    ) and "rank_flows.rewritten_share" not in replay


def count_pushes_to_converge(
    spark, adjacency: list[list[int]], settings: PushSettings
) -> int:
    """Compute PageRank from scratch, verify it and return the push count. Page i links to ``adjacency[i]``."""
    rows = [(page, targets, 0.0, 0.0) for page, targets in enumerate(adjacency)]
    graph = create_df(
        spark, rows, "page bigint, targets array<bigint>, inflow double, passed double"
    )
    flows, push_metrics = push_residuals(
        graph.select("page", "inflow"), lambda _: graph, len(adjacency), settings
    )
    ranks = {
        row.page: (1 - settings.damping + row.inflow) / len(adjacency)
        for row in flows.collect()
    }
    lines = [
        (0, " ".join(map(str, [page, *targets])))
        for page, targets in enumerate(adjacency)
    ]
    assert ranks == pytest.approx(
        exact_ranks(lines, settings.damping), rel=settings.tolerance
    )
    return push_metrics["pushes"]


def test_extrapolation_reduces_pushes_when_residuals_decay_uniformly(spark):
    adjacency = np.random.default_rng(5).integers(500, size=(500, 8)).tolist()
    extrapolated_pushes, baseline_pushes = (
        count_pushes_to_converge(spark, adjacency, PushSettings(leaps=enabled))
        for enabled in (True, False)
    )
    assert extrapolated_pushes < baseline_pushes / 3


def test_ranks_converge_when_extrapolation_overshoots(spark, monkeypatch):
    # On this cycle, extrapolating this far every ten iterations would make the residuals diverge.
    monkeypatch.setattr(residual_push, "_leap", lambda *_: "3000 * residual")
    assert count_pushes_to_converge(
        spark, [[1], [2], [0]], PushSettings(0.5, tolerance=0.01, max_rounds=60)
    )


def test_stages_can_be_empty_and_late_data_does_not_change_closed_stages(
    spark, tmp_path
):
    lines = [(MAY, "1: 2"), (JUNE, "3: 1"), (0, "4: 1")]
    options = {"damping": QUICK, "output": tmp_path / "store"}
    result = pagerank_refresh(
        spark, write_link_feed(tmp_path / "early", lines[:1]), **options
    )
    assert [len(get_stage_ranks(result, stage)) for stage in (1, 2, 3)] == [0, 2, 2]
    pagerank_refresh(spark, write_link_feed(tmp_path / "later", lines[:2]), **options)

    # The feed no longer contains the earlier lines, so the refresh must rely on stored state.
    result = pagerank_refresh(
        spark,
        write_tables(tmp_path / "late", {"link_lines": make_delivery_rows(lines)[2:]}),
        **options,
    )
    for stage, count in enumerate((0, 1, 3), 1):
        assert get_stage_ranks(result, stage) == pytest.approx(
            exact_ranks(lines[:count], QUICK), rel=1e-4
        )
    with pytest.raises(ValueError, match="damping and tolerance"):
        pagerank_refresh(
            spark,
            write_link_feed(tmp_path / "more", [*lines, (JUNE, "5:")]),
            output=tmp_path / "store",
        )


def test_empty_or_malformed_feed_returns_no_ranks(spark, empty, tmp_path):
    assert pagerank_refresh(spark, empty).isEmpty()
    assert pagerank_refresh(spark, write_link_feed(tmp_path, [(0, "junk")])).isEmpty()
