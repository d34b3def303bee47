"""Vectors as tasks handle them, and bringing two sets of them together in tiles of a bounded size."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.draws import lot
from tallyline.llm.texts import sizes_to_offsets
from tallyline.operators.joins import join_lookup
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize

# The most numbers in a matrix that a task builds in one step.
_MAX_MATRIX_CELLS = 2**21


def is_finite_vector(vector: Column | str) -> Column:
    """Whether a vector is there, and all its components are there and finite."""
    return F.coalesce(
        ~F.arrays_overlap(vector, F.lit([math.nan, math.inf, -math.inf])), F.lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Vectors without nulls as rows, filled up with zeros to `width`."""
    rows = np.zeros((len(vectors), width), dtype)
    sizes = pc.list_value_length(vectors).to_numpy()
    rows[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return rows


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """`values`, cut into consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def nonzero_columns(marks: np.ndarray) -> pa.ListArray:
    """For each row of a boolean matrix, the numbers of the columns that are set."""
    return list_array(np.nonzero(marks)[1].astype(np.int32), marks.sum(axis=1))


def row_slices(rows: int, cells_per_row: int) -> Iterator[slice]:
    """Cut so many rows into ranges for which a matrix of this width stays small."""
    step = max(1, _MAX_MATRIX_CELLS // max(1, cells_per_row))
    return (slice(start, min(rows, start + step)) for start in range(0, rows, step))


def collect_sample(
    rows: DataFrame, count: int, at_most: int, seed: int, key: str
) -> pa.Table:
    """Collect about, and never more than, `at_most` of the `count` rows. The draw depends on their `key` alone."""
    ticket = lot(seed, key)
    return (
        rows.filter(F.pmod(ticket, F.lit(max(1, count))) < at_most)
        .orderBy(ticket, key)
        .limit(at_most)
        .toArrow()
    )


def cogroup_in_tiles(
    visitors: DataFrame,
    members: DataFrame,
    group: str,
    tile: tuple[int, int],
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """The results of `work` on the visitors and the members of each `group`, of which neither is ever empty.

    A call gets about as many of each as `tile` says, at most. A larger group is cut by the column ``id`` into a grid of
    tiles for different tasks, in which each visitor meets each member once. Both sides are read twice.
    """
    counted = visitors.selectExpr(group, "true AS visiting").union(
        members.selectExpr(group, "false")
    )
    grids = counted.groupBy(group).agg(
        F.expr(f"ceil(count_if(visiting) / {tile[0]}) AS tile_rows"),
        F.expr(f"ceil(count_if(NOT visiting) / {tile[1]}) AS tile_columns"),
    )
    grids, place = materialize(grids.filter("tile_rows > 0 AND tile_columns > 0")), (
        group,
        "tile_row",
        "tile_column",
    )

    def dealt(side: DataFrame, own: str, every: str):
        # The aliases tell the two sides' columns apart where they come from the same table.
        copies = join_lookup(side, grids, [group]).selectExpr(
            *(f"{name} AS {name}" for name in side.columns),
            f"pmod(xxhash64(id), {own}s) AS {own}",
            f"explode(sequence(0L, {every}s - 1)) AS {every}",
        )
        # A fixed number of partitions, because adaptive coalescing goes by the bytes and not by the work.
        return copies.repartition(
            get_shuffle_partitions(side.sparkSession), *place
        ).groupBy(*place)

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        return work(some, others) if len(some) and len(others) else pa.table({})

    sides = dealt(visitors, "tile_row", "tile_column").cogroup(
        dealt(members, "tile_column", "tile_row")
    )
    return sides.applyInArrow(meet, schema)
