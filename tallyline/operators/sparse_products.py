"""Exact top-k dot products between sparse vectors, using tiled matrix multiplication.

Vectors are packed into blocks, and each pair of blocks is multiplied in one task. Only the blocks and each vector's top
matches are shuffled, never the full product. The work is quadratic in the number of vectors; task memory is bounded.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph.blocks import concat_ranges
from tallyline.storage.scratch import materialize

ENTRIES_PER_BLOCK = 3_000_000
VECTORS_PER_BLOCK = 16_384

# Smaller tables are also split to keep all cores busy, down to this many entries per block.
MIN_ENTRIES_PER_BLOCK = 20_000

# Words shared by more than this fraction of a tile's vector pairs use dense multiplication, up to _MAX_DENSE_CELLS.
_DENSITY_THRESHOLD = 1 / 400
_MAX_DENSE_CELLS = 2**24

# Maximum number of products a task holds in memory at once.
_CHUNK_SIZE = 2**20

_ARRAY_DTYPES = {
    "ids": np.int64,
    "sizes": np.int64,
    "columns": np.int32,
    "weights": np.float64,
}


def compute_top_dot_products(
    queries: DataFrame, corpus: DataFrame, n: int
) -> DataFrame:
    """Return positive dot products with other vectors as (id, other_id, product), a superset of each query's top `n`.

    Both inputs are materialized (id, word, weight) rows with integer ids and positive weights. Products are compared to
    six decimal places, with ties broken by highest id.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    right, grid_cols = _build_csr_blocks(corpus, math.ceil(math.sqrt(2 * parallelism)))
    left, grid_rows = (
        (right, grid_cols) if queries is corpus else _build_csr_blocks(queries, 1)
    )
    first_tile = f"block * {grid_cols}"
    left = left.selectExpr(
        "*",
        f"explode(sequence({first_tile}, {first_tile} + {grid_cols - 1})) AS tile",
        "0 AS side",
    )
    right = right.selectExpr(
        "*",
        f"explode(sequence(block, {grid_rows * grid_cols - 1}, {grid_cols})) AS tile",
        "1 AS side",
    )
    tiles = left.union(right).repartitionById(grid_rows * grid_cols, "tile")
    return tiles.mapInArrow(
        partial(_top_products_in_tile, n), "id bigint, other_id bigint, product double"
    )


def _build_csr_blocks(entries: DataFrame, target_blocks: int) -> tuple[DataFrame, int]:
    """Hash-partition vectors into CSR blocks. Return one materialized row per non-empty block, and the block count."""
    entries = entries.toDF("id", "word", "weight").selectExpr(
        "bigint(id)", "binary(string(word))", "double(weight)"
    )
    entries = entries.toDF("id", "word", "weight")
    nnz, num_vectors = entries.agg(F.count("*"), F.approx_count_distinct("id")).first()
    lower_bounds = (
        nnz / ENTRIES_PER_BLOCK,
        num_vectors / VECTORS_PER_BLOCK,
        min(target_blocks, nnz / MIN_ENTRIES_PER_BLOCK),
        1,
    )
    num_blocks = math.ceil(max(lower_bounds))
    partitioned = entries.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(id), {num_blocks}))")
    ).repartitionById(num_blocks, "block")
    schema = ", ".join(
        [
            "block int, words array<binary>",
            *(f"{name} binary" for name in _ARRAY_DTYPES),
        ]
    )
    return materialize(partitioned.mapInArrow(_encode_csr_block, schema)), num_blocks


def _encode_csr_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode a block in compressed sparse row (CSR) format, by descending id. ``columns`` indexes into ``words``."""
    if batches := list(batches):
        entries = pa.Table.from_batches(batches).sort_by([("id", "descending")])
        words = entries["word"].combine_chunks().dictionary_encode()
        ids, sizes = np.unique(entries["id"].to_numpy(), return_counts=True)
        arrays = (
            ids[::-1],
            sizes[::-1],
            words.indices.to_numpy(),
            entries["weight"].to_numpy(),
        )
        yield pa.record_batch(
            {
                "block": entries["block"][:1].combine_chunks(),
                "words": pa.ListArray.from_arrays(
                    [0, len(words.dictionary)], words.dictionary
                ),
                **{
                    name: [np.asarray(array, dtype).tobytes()]
                    for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
                },
            }
        )


def _top_products_in_tile(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = {
        batch["side"][row].as_py(): batch.slice(row, 1)
        for batch in batches
        for row in range(len(batch))
    }
    if len(blocks) < 2:
        return
    left, right = (
        {
            name: np.frombuffer(blocks[side][name][0].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        for side in (0, 1)
    )
    words = blocks[1]["words"][0].values
    column_map = (
        pc.index_in(blocks[0]["words"][0].values, words)
        .fill_null(len(words))
        .to_numpy()
    )
    left["columns"] = column_map[left["columns"]]
    for ids, products in _products(left, right, len(words) + 1):
        products[ids[:, None] == right["ids"]] = 0
        scores = np.floor(products * 1e6 + 0.5) + (products > 0)
        rows = np.arange(len(ids))
        matches = []
        while len(matches) < n and len(rows):
            best = scores.argmax(axis=1)
            rows = rows[scores[rows, best[rows]] > 0]
            matches.append((rows, best[rows]))
            scores[matches[-1]] = 0
        if matches:
            rows, best = np.concatenate(matches, axis=1)
            yield pa.record_batch(
                {
                    "id": ids[rows],
                    "other_id": right["ids"][best],
                    "product": products[rows, best],
                }
            )


def _products(
    left: dict, right: dict, words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids of each chunk of `left` vectors and their dot products with all `right` vectors."""
    num_right = len(right["ids"])
    left_freq, right_freq = (
        np.bincount(side["columns"], minlength=words) for side in (left, right)
    )
    dense_cols = np.argsort(-left_freq * right_freq)[: _MAX_DENSE_CELLS // num_right]
    dense_cols = dense_cols[
        (left_freq * right_freq)[dense_cols]
        > _DENSITY_THRESHOLD * len(left["ids"]) * num_right
    ]
    dense_index = np.full(words, -1)
    dense_index[dense_cols] = np.arange(len(dense_cols))

    def to_dense(
        rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((rows[-1] + 1, len(dense_cols)))
        is_dense = dense_index[columns] >= 0
        np.add.at(
            matrix, (rows[is_dense], dense_index[columns[is_dense]]), weights[is_dense]
        )
        return matrix

    right_rows = np.repeat(np.arange(num_right, dtype=np.int32), right["sizes"])
    right_matrix = to_dense(right_rows, right["columns"], right["weights"])
    by_word = np.argsort(right["columns"])
    right_rows = right_rows[by_word]
    right_weights = right["weights"][by_word]
    word_offsets = np.cumsum(right_freq) - right_freq
    right_freq[dense_cols] = 0
    offsets = np.r_[0, np.cumsum(left["sizes"])]
    chunk_rows = max(1, _CHUNK_SIZE // max(num_right, len(dense_cols)))
    for start in range(0, len(left["ids"]), chunk_rows):
        sizes = left["sizes"][start : start + chunk_rows]
        columns, weights = (
            left[name][offsets[start] : offsets[start + len(sizes)]]
            for name in ("columns", "weights")
        )
        rows, counts = np.repeat(np.arange(len(sizes)), sizes), right_freq[columns]
        products = to_dense(rows, columns, weights) @ right_matrix.T
        for part in np.split(
            np.arange(len(rows)),
            np.flatnonzero(np.diff(np.cumsum(counts) // (_CHUNK_SIZE // 16))) + 1,
        ):
            postings = concat_ranges(word_offsets[columns[part]], counts[part])
            cells = (
                np.repeat(rows[part] * num_right, counts[part]) + right_rows[postings]
            )
            np.add.at(
                products.reshape(-1),
                cells,
                np.repeat(weights[part], counts[part]) * right_weights[postings],
            )
        yield left["ids"][start : start + chunk_rows], products
