"""A graph stored as a sparse matrix in row blocks, for iterative algorithms that make many passes over all links.

Pages and their adjacency lists are range-partitioned into blocks of roughly equal work. Each block is stored as a few
integer arrays, including a routing table for its targets. An iteration then shuffles one *message* of values, without
ids, per pair of linked blocks instead of one row per link. A hub's shards may span multiple blocks, in which case it is
a *split* page in each of them.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.storage.scratch import materialize

LINKS_PER_BLOCK = 2_000_000

# Smaller graphs get one block per core, provided each block has about this many links or more.
LINKS_WORTH_A_BLOCK = 50_000

# For range partitioning, an adjacency list gets one extra unit of weight per this many links.
_LINKS_PER_WEIGHT = 16

_MESSAGE_SCHEMA = (
    "block int, sender int, name string, kind string, data binary, figure double"
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": "int32",
        "sender": "int32",
        "name": "string",
        "kind": "string",
        "data": "binary",
        "figure": "float64",
    }
)
_ARRAY_COLUMNS = ("sizes", "ends", "slots", "outward", "inward", "sharers")


class Block:
    """A task-local view of one block: its links and its incoming messages.

    Pages and distinct targets are each indexed from 0. `sizes` holds the length of each page's adjacency list, and
    `ends` holds the concatenated target indices of those lists. `split` holds the indices of the split pages, and
    `borrowed` is 1 if the first page starts in an earlier block.
    """

    def __init__(self, links: pa.Table, messages: pa.Table):
        self.sizes, self.ends, self._slots, outbound, inbound, peers = (
            _decode_int32_array(links, name) for name in _ARRAY_COLUMNS
        )
        self._outward, self._inward = (
            {
                block_id: slice(start, stop)
                for block_id, start, stop in spans.reshape(-1, 3).tolist()
            }
            for spans in (outbound, inbound)
        )
        self._target_count = int(outbound[2::3].max(initial=0))
        self._sharers = dict(peers.reshape(-1, 2).tolist())
        self.split = np.unique(peers[1::2])
        self.borrowed = links["borrowed"][0].as_py()
        self._number = links["block"][0].as_py()
        self._heard = defaultdict(dict)
        self._sent = []
        headers = (messages[name].to_pylist() for name in ("name", "sender", "kind"))
        for name, sender, dtype, data in zip(*headers, messages["data"]):
            array_names = name.split()
            for array_name, values in zip(
                array_names,
                np.split(np.frombuffer(data.as_py(), dtype), len(array_names)),
            ):
                self._heard[array_name][sender] = values

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a state array saved by the previous step or loaded by `LinkBlocks.pack`."""
        return self._heard[name][self._number]

    def __contains__(self, name: str) -> bool:
        return bool(self._heard[name])

    def keep(self, **arrays: np.ndarray) -> None:
        """Save arrays as state for this block's next step."""
        for name, values in arrays.items():
            self._send(self._number, name, values)

    def keep_together(self, **arrays: np.ndarray) -> None:
        """Like `keep`, but in a single message. The arrays must have equal length and are promoted to a common dtype."""
        self._send(self._number, " ".join(arrays), np.stack(list(arrays.values())))

    def report(self, **metrics: float | np.ndarray) -> None:
        """Emit one row per metric value, to be selected with `figure` and aggregated across blocks."""
        for name, values in metrics.items():
            self._sent += [
                (None, self._number, name, None, None, float(value))
                for value in np.ravel(values)
            ]

    def push(self, name: str, amounts: np.ndarray) -> None:
        """Send each page's amount along all its links. The next step reads the totals with `summed`."""
        sums = np.bincount(
            self.ends, np.repeat(amounts, self.sizes), self._target_count
        )
        for receiver, span in self._outward.items():
            self._send(receiver, name, sums[span])

    def summed(self, name: str) -> np.ndarray:
        """Return the sum of the amounts pushed to each page."""
        partial_sums = [
            np.empty(0),
            *(self._heard[name][sender] for sender in self._inward),
        ]
        return np.bincount(
            self._slots, np.concatenate(partial_sums), len(self.sizes)
        ).astype(float, copy=False)

    def push_bits(self, name: str, bitmasks: np.ndarray) -> None:
        """Send each page's 64-bit mask along all its links. The next step reads the merged masks with `united`."""
        link_masks = np.repeat(bitmasks, self.sizes)
        target_masks = np.zeros(self._target_count, np.int64)
        active_links = np.flatnonzero(link_masks)
        np.bitwise_or.at(
            target_masks, self.ends[active_links], link_masks[active_links]
        )
        for receiver, span in self._outward.items():
            if target_masks[span].any():
                self._send(receiver, name, target_masks[span])

    def united(self, name: str) -> np.ndarray:
        """Return the bitwise OR of the masks pushed to each page."""
        bitmasks = np.zeros(len(self.sizes), np.int64)
        for sender, span in self._inward.items():
            bitmasks[self._slots[span]] |= self._heard[name].get(sender, 0)
        return bitmasks

    def publish(self, name: str, values: np.ndarray) -> None:
        """Send each page's value to the blocks that link to it. The next step reads the values with `of_targets`."""
        for receiver, span in self._inward.items():
            self._send(receiver, name, values[self._slots[span]])

    def of_targets(self, name: str, kind: type = np.int64) -> np.ndarray:
        """Return the value published by each target."""
        values = np.empty(self._target_count, kind)
        for sender, span in self._outward.items():
            values[span] = self._heard[name][sender]
        return values

    def share(self, name: str, part: Callable[[int], np.ndarray]) -> None:
        """Send this block's `part` of each split page to the other blocks that contain the page."""
        for receiver, page in self._sharers.items():
            self._send(receiver, name, part(page))

    def shared(self, name: str, page: int) -> list[np.ndarray]:
        """Return the parts of a split page received from other blocks."""
        return [
            self._heard[name][sender]
            for sender, split_page in self._sharers.items()
            if split_page == page
        ]

    def own_targets(self) -> np.ndarray:
        """Return each target's local page index, or -1 if it is not in this block."""
        page_indices = np.full(self._target_count, -1)
        if self._number in self._outward:
            page_indices[self._outward[self._number]] = self._slots[
                self._inward[self._number]
            ]
        return page_indices

    def sources(self) -> np.ndarray:
        """Return the source page index of each link."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def parcels(self) -> pa.Table:
        """Return all outgoing messages, including saved state and reported metrics."""
        columns = list(zip(*self._sent)) or [()] * len(_MESSAGE_ARROW_SCHEMA)
        return pa.table(
            [list(column) for column in columns], schema=_MESSAGE_ARROW_SCHEMA
        )

    def _send(self, receiver: int, name: str, values: np.ndarray) -> None:
        self._sent.append(
            (receiver, self._number, name, values.dtype.str, values.tobytes(), None)
        )


class LinkBlocks:
    """A block-partitioned graph built from materialized adjacency `lists` (page, targets, and optionally shard).

    `pages` must include every target page. `link_count` is the approximate number of links. Ids are integers or strings.
    """

    def __init__(self, lists: DataFrame, pages: DataFrame, link_count: int):
        self._id_type = dict(pages.dtypes)["page"]
        storage_type = self._kind = "binary" if self._id_type == "string" else "bigint"
        blocks = materialize(
            _partition_by_range(lists, pages, storage_type, link_count).mapInArrow(
                _numbered,
                f"block int, pages array<{storage_type}>, targets array<{storage_type}>, borrowed int, sizes binary, ends binary",
            )
        )
        id_ranges = sorted(
            blocks.selectExpr("block", "pages[0]", "element_at(pages, -1)").collect()
        )
        bounds = self._bounds = [
            pa.array(column).to_numpy(zero_copy_only=False)
            for column in zip(*id_ranges)
        ]
        self.has_split_pages = any(
            prev[2] == curr[1] for prev, curr in zip(id_ranges, id_ranges[1:])
        )
        self._tasks = id_ranges[-1][0] + 1 if id_ranges else 1
        target_requests = blocks.select("block", "targets").mapInArrow(
            partial(_emit_target_requests, bounds),
            f"block int, sender int, pages array<{storage_type}>",
        )
        cogrouped = self._grouped(blocks).cogroup(self._grouped(target_requests))
        schema = ", ".join(
            [
                f"block int, pages array<{storage_type}>, borrowed int",
                *(f"{name} binary" for name in _ARRAY_COLUMNS),
            ]
        )
        self._stored = materialize(
            cogrouped.applyInArrow(
                lambda block_row, requests: _build_routing_table(
                    bounds, block_row, requests
                ),
                schema,
            )
        )
        self._links = self._dealt(
            self._stored.select("block", "borrowed", *_ARRAY_COLUMNS)
        ).sortWithinPartitions("block")

    @contextmanager
    def cached(self) -> Iterator["LinkBlocks"]:
        """Persist the links on the executors to avoid reshuffling them for every checkpoint."""
        try:
            self._links.persist().count()
            yield self
        finally:
            self._links.unpersist()

    def pack(self, rows: DataFrame) -> DataFrame:
        """Pack the numeric columns of `rows` (one row per ``page``) into per-block messages. Missing values become 0."""
        bounds = self._bounds
        value_cols = [name for name in rows.columns if name != "page"]
        rows = rows.select(F.col("page").cast(self._kind), *value_cols)
        assigned_rows = rows.mapInArrow(
            partial(_assign_blocks, bounds),
            rows.withColumn("block", F.lit(None).cast("int")).schema,
        )

        def pack_block(block_row: pa.Table, page_values: pa.Table) -> pa.Table:
            indices = pc.index_in(
                block_row["pages"][0].values, page_values["page"].combine_chunks()
            )
            block_id = block_row["block"][0].as_py()
            messages = []
            for name in value_cols:
                values = (
                    page_values[name]
                    .take(indices)
                    .fill_null(pa.scalar(0).cast(page_values[name].type))
                    .to_numpy()
                )
                headers = {
                    "block": block_id,
                    "sender": block_id,
                    "name": name,
                    "kind": values.dtype.str,
                }
                messages.append({**headers, "data": values.tobytes()})
            return pa.Table.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)

        block_pages = self._grouped(self._stored.select("block", "pages"))
        return block_pages.cogroup(self._grouped(assigned_rows)).applyInArrow(
            pack_block, _MESSAGE_SCHEMA
        )

    def step(self, messages: DataFrame, step_fn: Callable[[Block], None]) -> DataFrame:
        """Run `step_fn` on each block with its incoming messages, and return the outgoing messages."""

        def run_step(links: pa.Table, inbox: pa.Table) -> pa.Table:
            step_fn(block := Block(links, inbox))
            return block.parcels()

        grouped_messages = self._grouped(messages.filter("block IS NOT NULL"))
        return (
            _realias_columns(self._links)
            .groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(run_step, _MESSAGE_SCHEMA)
        )

    def rows(
        self,
        messages: DataFrame,
        read: Callable[[Block], dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Apply `read` to each block and return a DataFrame with ``page`` and the columns in `schema`.

        If `read` includes ``page`` as block-local indices, it may return any number of rows. Otherwise it must return
        one row per page, and a split page is emitted only by its first block.
        """

        def unpack_block(links: pa.Table, inbox: pa.Table) -> pa.Table:
            columns = read(Block(links, inbox))
            pages = links["pages"][0].values
            if "page" in columns:
                return pa.table({**columns, "page": pages.take(columns["page"])})
            return pa.table({"page": pages, **columns}).slice(
                links["borrowed"][0].as_py()
            )

        cogrouped = self._grouped(self._stored).cogroup(
            self._grouped(messages.filter("block IS NOT NULL"))
        )
        result = cogrouped.applyInArrow(unpack_block, f"page {self._kind}, {schema}")
        return result.withColumn("page", F.col("page").cast(self._id_type))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._tasks, "block")

    def _grouped(self, rows: DataFrame) -> GroupedData:
        return _realias_columns(self._dealt(rows)).groupBy("block")


def figure(name: str) -> Column:
    """Select the values that blocks reported for the named metric from a DataFrame of messages."""
    return F.when(F.col("name") == name, F.col("figure"))


def downcast_integers(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size) for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _realias_columns(rows: DataFrame) -> DataFrame:
    """Re-alias every column to avoid ambiguous references between DataFrames that share lineage."""
    return rows.select(*(F.col(name).alias(name) for name in rows.columns))


def _decode_int32_array(row: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(row[name][0].as_buffer(), np.int32)


def _encode_int32_array(integers) -> list[bytes]:
    return [np.asarray(integers, np.int32).tobytes()]


def _partition_by_range(
    lists: DataFrame, pages: DataFrame, kind: str, link_count: int
) -> DataFrame:
    """Range-partition the adjacency lists into (page, shard, targets, block) rows, with one block per partition."""
    num_cores = lists.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        num_cores * math.ceil(link_count / LINKS_PER_BLOCK / num_cores),
        math.ceil(link_count / LINKS_WORTH_A_BLOCK),
    )
    rows = lists.unionByName(
        pages.selectExpr("page", "0L AS shard"), allowMissingColumns=True
    )
    weight_sql = f"explode(sequence(0L, nvl(array_size(targets), 0) DIV {_LINKS_PER_WEIGHT})) AS weight"
    weighted = rows.selectExpr("*", weight_sql).selectExpr(
        f"CAST(page AS {kind}) AS page",
        "nvl(shard, 0) AS shard",
        f"CAST(IF(weight = 0, targets, NULL) AS array<{kind}>) AS targets",
    )
    return weighted.repartitionByRange(max(num_blocks, 2), "page", "shard").withColumn(
        "block", F.spark_partition_id()
    )


def _dictionary_encode(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids and the index of each input id in that dictionary."""
    encoded = ids.combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _to_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a block's adjacency lists into a single row."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches).sort_by(
        [("page", "ascending"), ("shard", "ascending")]
    )
    (pages, page_indices), (targets, target_indices) = _dictionary_encode(
        rows["page"]
    ), _dictionary_encode(pc.list_flatten(rows["targets"]))
    yield pa.record_batch(
        {
            "block": rows["block"][:1].combine_chunks(),
            "pages": _to_list_array(pages),
            "targets": _to_list_array(targets),
            "borrowed": pa.array([min(rows["shard"][0].as_py(), 1)], pa.int32()),
            "sizes": _encode_int32_array(
                np.bincount(
                    page_indices,
                    pc.list_value_length(rows["targets"]).fill_null(0).to_numpy(),
                )
            ),
            "ends": _encode_int32_array(target_indices),
        }
    )


def _homes(bounds: list[np.ndarray], ids: pa.Array) -> list[tuple[int, int, int]]:
    """Return a (block, start, stop) slice of the sorted `ids` for each block that contains any of them."""
    (block_ids, min_ids, max_ids), ids = bounds, ids.to_numpy(zero_copy_only=False)
    spans = zip(
        block_ids.tolist(),
        ids.searchsorted(min_ids).tolist(),
        ids.searchsorted(max_ids, "right").tolist(),
    )
    return [(block_id, start, stop) for block_id, start, stop in spans if start < stop]


def _emit_target_requests(
    bounds: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one request per pair of linked blocks, listing the receiver's pages that the sender links to."""
    for batch in batches:
        for sender, targets in zip(batch["block"].to_pylist(), batch["targets"]):
            for block_id, start, stop in _homes(bounds, targets.values):
                headers = {"block": np.int32([block_id]), "sender": np.int32([sender])}
                yield pa.record_batch(
                    {**headers, "pages": _to_list_array(targets.values[start:stop])}
                )


def _assign_blocks(
    bounds: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the page's ``block`` to each row, replicating the rows of split pages once per block."""
    for batch in batches:
        (block_ids, min_ids, max_ids), ids = bounds, batch["page"].to_numpy(
            zero_copy_only=False
        )
        starts = max_ids.searchsorted(ids)
        block_counts = min_ids.searchsorted(ids, "right") - starts
        assigned_blocks = pa.array(
            block_ids[concat_ranges(starts, block_counts)], pa.int32()
        )
        yield batch.take(np.repeat(np.arange(len(ids)), block_counts)).append_column(
            "block", assigned_blocks
        )


def _build_routing_table(
    bounds: list[np.ndarray], block_row: pa.Table, requests: pa.Table
) -> pa.Table:
    """Replace a block's target ids with its routing table.

    ``outward`` maps each destination block to its slice of this block's targets. ``slots`` lists the indices of the
    local pages that are linked to, and ``inward`` maps each source block to its slice of ``slots``. ``sharers`` lists
    the other blocks that contain this block's split pages.
    """
    block_id = block_row["block"][0].as_py()
    pages = block_row["pages"][0].values
    requests = requests.sort_by("sender")
    lengths = pc.list_value_length(requests["pages"]).to_numpy()
    boundary_blocks = (
        (span[0], page)
        for page in sorted({0, len(pages) - 1})
        for span in _homes(bounds, pages.slice(page, 1))
    )
    routes = {
        "slots": pc.index_in(pc.list_flatten(requests["pages"]), pages).to_numpy(),
        "outward": _homes(bounds, block_row["targets"][0].values),
        "inward": np.column_stack(
            [
                requests["sender"].to_numpy(),
                lengths.cumsum() - lengths,
                lengths.cumsum(),
            ]
        ),
        "sharers": [
            (peer_id, page) for peer_id, page in boundary_blocks if peer_id != block_id
        ],
    }
    retained_columns = {
        name: block_row[name] for name in block_row.column_names if name != "targets"
    }
    return pa.table(
        {
            **retained_columns,
            **{name: _encode_int32_array(values) for name, values in routes.items()},
        }
    )
