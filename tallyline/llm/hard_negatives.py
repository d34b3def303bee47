"""Hard negative mining: find rows with a different label that score almost as high against an anchor as a positive.

Each vector is augmented with an extra coordinate so that its norm equals the maximum norm. Its score against an anchor
then decreases as the angle between them increases, so a score window maps to an annulus around the anchor, which a
`Gnat` can search.

The top-level tree is built from a sample, and its distance ranges are computed over all rows. Its leaves are called
*cells*, and each anchor is routed only to the cells that the ranges cannot prune. Each task builds a subtree from a
cell's rows and computes exact integer inner products for the unpruned leaves. Positives are found the same way among
rows with the anchor's label, using the score of the k-th best positive in the anchor's own cell as the lower bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm.gnat import FAN_OUT, Gnat, cosines_to_angles
from tallyline.llm.vectors import (
    collect_sample,
    nonzero_columns,
    to_matrix,
    cogroup_in_tiles,
    row_slices,
)
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import top_per_group
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize, materialize_with_metrics

# Sentinel: every score lies strictly between -_INT64_MAX and _INT64_MAX.
_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class MiningSettings:
    """Mining parameters: the number of `positives` per anchor and of `negatives` per positive. A negative must score
    between `lowest_percent` and `highest_percent` of its positive's score, inclusive.

    `sample_rows` caps the sample used to build the top-level tree, which bounds the tree's size. `tile` is the number
    of (anchors, candidates) a task holds at a time, and `leaf_size` is the number of rows per leaf. These three
    settings do not affect the results.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    sample_rows: int = 32_768
    tile: tuple[int, int] = (16_384, 16_384)
    leaf_size: int = 256

    def __post_init__(self) -> None:
        sizes = (
            self.positives,
            self.negatives,
            self.sample_rows,
            self.leaf_size,
            *self.tile,
        )
        if min(sizes) < 1 or self.lowest_percent > self.highest_percent:
            raise ValueError(
                f"sizes must be positive and the percentages in order: {self}"
            )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "vector",
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) using exact search.

    Vectors are integer arrays (see `top_k_search.quantize`), and a score is the inner product with the anchor. Rows
    are ranked by descending score, with ties broken by ascending id. An anchor's positives are the top-ranked rows
    with the same label, excluding itself. Each positive's negatives are the top-ranked rows with a different label in
    its score window, ranked from 1. If fewer rows qualify than requested, all are returned. With the default
    percentages, a positive that scores below zero has an empty window.

    Rows with a null id, label, vector or vector component are dropped. Rows are deduplicated by id, keeping the
    smallest (label, vector). Short and empty vectors are zero-padded. Other columns are ignored, and empty input
    returns no rows. Raises OverflowError if vector norms are large enough that a score could overflow 64 bits.
    """
    valid_df, stats = materialize_with_metrics(
        _select_valid_rows(df, is_anchor, id_column, label_column, vector_column),
        count=F.count("*"),
        width=F.expr("nvl(max(size(vector)), 0)"),
        radius=F.expr(
            "sqrt(greatest(1, max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))))"
        ),
    )
    if stats["radius"] >= 2**31:
        raise OverflowError("the vectors are too long for scores of 64 bits")
    sphere = SphereProjection(stats["width"], stats["radius"])
    anchors = valid_df.filter("is_anchor").drop("is_anchor")
    candidates, stats = materialize_with_metrics(
        _drop_excess_duplicates(valid_df, settings), count=F.count("*")
    )
    cells, top_tree = _partition_into_cells(
        candidates, stats["count"], sphere, settings
    )
    metrics.record("hard_negatives.searched_rows", stats["count"])
    metrics.record("hard_negatives.cells", top_tree.leaf_count)

    positives = materialize(_find_positives(anchors, cells, top_tree, sphere, settings))
    routed = _route_anchors_to_cells(
        anchors.join(_build_score_windows(positives, settings), "id"),
        top_tree,
        sphere,
        "cells_per_anchor",
    )
    negatives = _top_k_in_windows(
        routed, cells, "cell", sphere, settings, same_label=False
    )
    return negatives.join(positives, ["id", "window"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "position AS rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _select_valid_rows(
    df: DataFrame,
    is_anchor: Column,
    id_column: str,
    label_column: str,
    vector_column: str,
) -> DataFrame:
    """Drop rows containing nulls and deduplicate by id, returning (id, label, vector, is_anchor)."""
    typed_df = df.select(
        F.col(id_column).cast("bigint"),
        F.col(label_column),
        F.col(vector_column).cast("array<bigint>"),
        is_anchor,
    ).toDF("id", "label", "vector", "is_anchor")
    non_null_df = typed_df.filter(
        "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduplicated_df = non_null_df.groupBy("id").agg(
        F.min(F.struct("label", "vector")), F.bool_or("is_anchor")
    )
    return deduplicated_df.toDF("id", "row", "is_anchor").select(
        "id", "row.*", "is_anchor"
    )


def _drop_excess_duplicates(valid_df: DataFrame, settings: MiningSettings) -> DataFrame:
    """Return the candidates (id, label, vector). Duplicates always tie, so only their lowest ids can make the top k."""
    max_duplicates = max(settings.positives + 1, settings.negatives)
    return top_per_group(valid_df, ["label", "vector"], max_duplicates, "id").select(
        "id", "label", "vector"
    )


def _build_score_windows(positives: DataFrame, settings: MiningSettings) -> DataFrame:
    """Return (id, lowest, highest): the bounds of each anchor's score windows, ordered by the rank of the positive."""
    decimal_score = "CAST(positive_score AS decimal(19, 0))"
    lowest = (
        f"bigint(ceil({decimal_score} * {settings.lowest_percent} / 100)) AS lowest"
    )
    highest = (
        f"bigint(floor({decimal_score} * {settings.highest_percent} / 100)) AS highest"
    )
    bounds = F.expr(
        f"sort_array(collect_list(struct(window, {lowest}, {highest}))) AS ends"
    )
    return (
        positives.groupBy("id").agg(bounds).select("id", "ends.lowest", "ends.highest")
    )


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors with at most `width` components and a norm of at most `radius` onto the unit sphere."""

    width: int
    radius: float

    def integers(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the unprojected vectors as an int64 matrix."""
        return to_matrix(rows["vector"], self.width, np.int64)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Scale candidate vectors and append a coordinate that gives them unit norm."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.clip(1 - np.vecdot(scaled, scaled), 0, 1))]
        )


class ScoreWindows:
    """Tracks the score windows of a batch of anchors, the equivalent annuli, and the running top `k` per window."""

    def __init__(
        self, anchors: pa.Table | pa.RecordBatch, sphere: SphereProjection, k: int
    ):
        self.vectors = sphere.integers(anchors)
        norms = np.maximum(1, np.linalg.norm(self.vectors, axis=1, keepdims=True))
        self.centres = np.column_stack([self.vectors / norms, np.zeros(len(norms))])

        counts = pc.list_value_length(anchors["lowest"]).to_numpy()
        self._lowest, self._highest = (
            to_matrix(anchors[bound], counts.max(), np.int64)
            for bound in ("lowest", "highest")
        )
        self._lowest[np.arange(counts.max()) >= counts[:, None]] = _INT64_MAX
        self._scales = norms * sphere.radius
        self.inner = cosines_to_angles(self._highest / self._scales)
        self.outer = np.where(
            self._lowest <= self._highest,
            cosines_to_angles(self._lowest / self._scales),
            -np.inf,
        )
        self._scores, self._ids = np.full((2, *self._lowest.shape, k), -_INT64_MAX)

    def offer(
        self,
        anchor_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Merge candidate `scores` into the anchors' top k. A full window's lower bound rises to its k-th score."""
        lowest = self._lowest[anchor_indices, :, None]
        highest = self._highest[anchor_indices, :, None]
        in_window = (
            (lowest <= scores[:, None])
            & (scores[:, None] <= highest)
            & eligible[:, None]
        )
        rows, windows = np.nonzero(in_window.any(axis=2))
        idx = anchor_indices[rows], windows
        scores = np.hstack(
            [
                self._scores[idx],
                np.where(in_window[rows, windows], scores[rows], -_INT64_MAX),
            ]
        )
        ids = np.hstack([self._ids[idx], np.broadcast_to(ids, (len(rows), len(ids)))])
        top_k = np.lexsort((ids, -scores))[:, : self._ids.shape[2]]
        self._scores[idx], self._ids[idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self._lowest[idx] = np.maximum(self._lowest[idx], self._scores[idx][:, -1])
        self.outer[idx] = cosines_to_angles(self._lowest[idx] / self._scales[idx[0], 0])

    def found(self, anchor_ids: np.ndarray) -> pa.Table:
        """Return the current top-k matches as (id, window, found_id, score)."""
        anchor_indices, windows, _ = matches = np.nonzero(self._scores > -_INT64_MAX)
        columns = (
            anchor_ids[anchor_indices],
            windows.astype(np.int32),
            self._ids[matches],
            self._scores[matches],
        )
        return pa.table(list(columns), ["id", "window", "found_id", "score"])


class Subtree:
    """A search tree over one task's rows (id, label, vector). `multiplied` counts the scores computed after pruning."""

    def __init__(self, candidates: pa.Table, sphere: SphereProjection, leaf_size: int):
        self._sphere = sphere
        self._ids = candidates["id"].to_numpy()
        self._vectors = sphere.integers(candidates)
        self._known_labels = candidates["label"].unique()
        self._labels = self._numbered(candidates["label"])
        points = sphere.points(self._vectors)
        self._tree = Gnat(points, leaf_size)
        leaf_ids = self._tree.leaves(points)
        self._tree.cover(points, leaf_ids)
        self._rows = np.split(
            np.argsort(leaf_ids),
            np.cumsum(np.bincount(leaf_ids, minlength=self._tree.leaf_count)),
        )
        self.multiplied = 0

    def search(self, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
        """Return each window's top `k` rows, excluding the anchor. `same_label` selects its label or all others."""
        windows = ScoreWindows(anchors, self._sphere, k)
        ids = anchors["id"].to_numpy()
        labels = self._numbered(anchors["label"])

        def scan_leaf(leaf: int, queries: np.ndarray) -> None:
            for chunk in row_slices(
                len(self._rows[leaf]), len(queries) * windows.outer.shape[1]
            ):
                rows = self._rows[leaf][chunk]
                eligible = (labels[queries, None] == self._labels[rows]) == same_label
                scores = self._products(windows.vectors[queries], self._vectors[rows])
                windows.offer(
                    queries,
                    self._ids[rows],
                    scores,
                    eligible & (ids[queries, None] != self._ids[rows]),
                )

        # Scan each anchor's own leaf first, since it narrows the windows the most.
        anchor_leaves = self._tree.leaves(windows.centres)
        for leaf in np.unique(anchor_leaves):
            scan_leaf(leaf, np.flatnonzero(anchor_leaves == leaf))
        for leaf, queries in self._tree.search(
            windows.centres, windows.inner, windows.outer
        ):
            scan_leaf(leaf, queries[anchor_leaves[queries] != leaf])
        return windows.found(ids)

    def _numbered(self, labels: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(labels, self._known_labels).fill_null(-1).to_numpy()

    def _products(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Prefer float64, which is much faster and exact for integers below 2**53."""
        self.multiplied += len(anchors) * len(candidates)
        dtype = np.float64 if self._sphere.radius < 2**26 else np.int64
        return (anchors.astype(dtype) @ candidates.astype(dtype).T).astype(np.int64)


def _top_k_in_windows(
    anchors: DataFrame,
    candidates: DataFrame,
    group_key: str,
    sphere: SphereProjection,
    settings: MiningSettings,
    same_label: bool,
) -> DataFrame:
    """Return (id, window, found_id, score, position) for each window's top k rows across its anchor's groups."""
    k = settings.positives if same_label else settings.negatives

    def search_tile(anchor_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        tree = Subtree(candidate_tile, sphere, settings.leaf_size)
        chunks = row_slices(
            len(anchor_tile), settings.positives * max(settings.leaf_size, k)
        )
        return pa.concat_tables(
            [tree.search(anchor_tile[chunk], k, same_label) for chunk in chunks]
        )

    schema = "id bigint, window int, found_id bigint, score bigint"
    matches = cogroup_in_tiles(
        anchors, candidates, group_key, settings.tile, search_tile, schema
    )
    return top_per_group(matches, ["id", "window"], k, F.desc("score"), "found_id")


def _find_positives(
    anchors: DataFrame,
    cells: DataFrame,
    top_tree: Gnat,
    sphere: SphereProjection,
    settings: MiningSettings,
) -> DataFrame:
    """Return each anchor's positives as (id, window, positive_id, positive_score).

    If an anchor's own cell has too few positives, fall back to searching every cell that contains its label.
    """

    def search_same_label(routed: DataFrame) -> DataFrame:
        # The key is unique per cell within a label. Collisions across labels are safe, as the search filters by label.
        keyed_dfs = (
            df.selectExpr("*", "xxhash64(label) ^ cell AS part")
            for df in (routed, cells)
        )
        return _top_k_in_windows(*keyed_dfs, "part", sphere, settings, same_label=True)

    unbounded = anchors.withColumns(
        {"lowest": F.lit([-_INT64_MAX]), "highest": F.lit([_INT64_MAX])}
    )
    local_matches = search_same_label(
        materialize(unbounded.withColumn("cell", _cell_id(top_tree, sphere)))
    )
    lower_bounds = materialize(
        local_matches.filter(F.col("position") == settings.positives).select(
            "id", "score"
        )
    )
    bounded = (
        unbounded.join(lower_bounds, "id")
        .withColumn("lowest", F.array("score"))
        .drop("score")
    )
    fallback = join_lookup(
        unbounded.join(lower_bounds, "id", "left_anti"),
        cells.select("label", "cell").distinct(),
        ["label"],
    )
    matches = search_same_label(
        _route_anchors_to_cells(
            bounded, top_tree, sphere, "cells_for_positives"
        ).unionByName(fallback)
    )
    return matches.selectExpr(
        "id",
        "position - 1 AS window",
        "found_id AS positive_id",
        "score AS positive_score",
    )


def _cell_id(top_tree: Gnat, sphere: SphereProjection) -> Column:
    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            top_tree.leaves(sphere.points(to_matrix(vectors, sphere.width)))
        )

    return assign_cell("vector")


def _partition_into_cells(
    candidates: DataFrame,
    row_count: int,
    sphere: SphereProjection,
    settings: MiningSettings,
) -> tuple[DataFrame, Gnat]:
    """Return the materialized rows with a ``cell`` column, and the top-level tree with ranges covering all rows."""
    sample = sphere.points(
        sphere.integers(
            collect_sample(candidates, row_count, settings.sample_rows, 0, "id")
        )
    )
    rows_per_cell = min(
        settings.tile[1],
        max(
            settings.leaf_size,
            row_count // get_shuffle_partitions(candidates.sparkSession),
        ),
    )
    top_tree = Gnat(
        sample, max(FAN_OUT, len(sample) * rows_per_cell // max(1, row_count))
    )

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_tree.cover(
                sphere.points(sphere.integers(batch)), batch["cell"].to_numpy()
            )
        indices = np.flatnonzero(np.isfinite(top_tree.low))
        yield pa.record_batch(
            {
                "range": indices,
                "low": top_tree.low.flat[indices],
                "high": top_tree.high.flat[indices],
            }
        )

    cells = materialize(candidates.withColumn("cell", _cell_id(top_tree, sphere)))
    ranges = cells.select("vector", "cell").mapInArrow(
        compute_ranges, "range bigint, low double, high double"
    )
    indices, low, high = (
        column.to_numpy()
        for column in ranges.groupBy("range").agg(F.min("low"), F.max("high")).toArrow()
    )
    top_tree.low.flat[indices], top_tree.high.flat[indices] = low, high
    return cells, top_tree


def _route_anchors_to_cells(
    anchors: DataFrame, top_tree: Gnat, sphere: SphereProjection, metric_name: str
) -> DataFrame:
    """Pair each anchor with every ``cell`` that may contain a row in one of its windows.

    Records the mean number of cells per anchor under `metric_name`.
    """

    @F.arrow_udf("array<int>")
    def find_candidate_cells(
        vectors: pa.Array, lowest: pa.Array, highest: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"vector": vectors, "lowest": lowest, "highest": highest}
        )
        cells = []
        for chunk in row_slices(len(batch), top_tree.leaf_count):
            windows = ScoreWindows(batch[chunk], sphere, 1)
            cell_mask = np.zeros((len(windows.centres), top_tree.leaf_count), bool)
            for cell, queries in top_tree.search(
                windows.centres, windows.inner, windows.outer
            ):
                cell_mask[queries, cell] = True
            cells.append(nonzero_columns(cell_mask))
        return pa.concat_arrays(cells)

    routed = anchors.withColumn(
        "cells", find_candidate_cells("vector", "lowest", "highest")
    )
    routed, stats = materialize_with_metrics(routed, visits=F.avg(F.size("cells")))
    metrics.record(f"hard_negatives.{metric_name}", stats["visits"] or 0.0)
    return routed.withColumn("cell", F.explode("cells")).drop("cells")
