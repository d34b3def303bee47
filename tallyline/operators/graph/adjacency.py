"""Materialized link graphs and message passing along their links.

Links are stored as one array per page, so an iteration joins and sorts one row per page, and the arrays are only
exploded just before a partial aggregation. This handles skew from pages with a high in-degree. Pages with a high
out-degree are split into shards that are processed by different tasks.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph.blocks import LinkBlocks
from tallyline.operators.graph.degrees import explode_links, compute_page_degrees
from tallyline.operators.joins import join_lookup, broadcast_if_small
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize, materialize_with_metrics

LINKS_PER_SHARD = 50_000

# This many links justify a separate task, even though AQE would coalesce a partition with so few bytes.
MIN_LINKS_PER_TASK = 10_000

# Upper bound on the length of a page's adjacency list, by direction.
_FANOUTS = {
    "outbound": "out_degree",
    "inbound": "in_degree",
    "both": "in_degree + out_degree",
}


class Adjacency:
    """Materialized adjacency lists (page, targets) for one link direction.

    `hubs` holds (page, shards) for pages with a sharded list, or is None if there are none. With hubs, `lists` also has
    a ``shard`` column. `link_count` is the approximate number of links; if omitted, the lists are not repartitioned.
    """

    def __init__(self, lists: DataFrame, hubs: DataFrame | None, link_count: int = 0):
        self.lists = lists
        self.hubs = hubs
        self.key = ["page"] if hubs is None else ["page", "shard"]
        num_partitions = get_shuffle_partitions(lists.sparkSession)
        partitioned = (
            lists.repartition(num_partitions, *self.key)
            if link_count >= num_partitions * MIN_LINKS_PER_TASK
            else lists
        )
        # A sort-merge join reuses the partitioning of the previous hop's aggregation, so each hop needs one shuffle.
        self._join_side = partitioned.hint("merge")

    def edges(self) -> DataFrame:
        """Return one (src, dst) row per link."""
        return explode_links(self.lists)

    def sizes(self) -> DataFrame:
        """Return (page, size) for each page that has an adjacency list."""
        return self.lists.groupBy("page").agg(F.sum(F.size("targets")).alias("size"))

    def send(self, state: DataFrame) -> DataFrame:
        """Send each page's `state` row to its targets, keeping the same columns with ``page`` set to the receiver."""
        payload_cols = [name for name in state.columns if name != "page"]
        return self._with_targets(state, "inner").selectExpr(
            "explode(targets) AS page", *payload_cols
        )

    def gather(self, state: DataFrame, senders: str = "true") -> DataFrame:
        """Like `send` for rows matching the `senders` predicate; every page also gets its own row, flagged ``own``."""
        payload_cols = [name for name in state.columns if name != "page"]
        is_first_shard = "true" if self.hubs is None else "shard = 0"
        receivers = f"IF({senders} AND targets IS NOT NULL, concat(array(page), targets), array(page))"
        return (
            self._with_targets(state, "left")
            .selectExpr(
                f"posexplode({receivers}) AS (place, page)",
                f"{is_first_shard} AS first_shard",
                *payload_cols,
            )
            .filter("place > 0 OR first_shard")
            .selectExpr("page", "place = 0 AS own", *payload_cols)
        )

    def _with_targets(self, state: DataFrame, how: str) -> DataFrame:
        if self.hubs is not None:
            shard_ids = F.expr("explode(sequence(0, nvl(shards, 1) - 1))")
            state = (
                state.join(self.hubs, "page", "left")
                .withColumn("shard", shard_ids)
                .drop("shards")
            )
        return state.join(self._join_side, self.key, how)


class LinkGraph:
    """A graph backed by materialized adjacency lists (page, targets). Each view is computed lazily and cached."""

    def __init__(self, lists: DataFrame, links_per_shard: int = LINKS_PER_SHARD):
        self.lists = lists
        self.links_per_shard = links_per_shard
        self._blocks: dict[str, LinkBlocks] = {}

    @classmethod
    def of(
        cls, lists: DataFrame, links_per_shard: int = LINKS_PER_SHARD
    ) -> "LinkGraph":
        """Materialize the adjacency lists and build a graph from them."""
        return cls(materialize(lists.select("page", "targets")), links_per_shard)

    @classmethod
    def of_edges(cls, edges: DataFrame) -> "LinkGraph":
        """Build a graph from an edge list (src, dst)."""
        return cls.of(edges.selectExpr("src AS page", "array(dst) AS targets"))

    @cached_property
    def _census(self) -> tuple[DataFrame, dict[str, int]]:
        hub_counts = {
            name: F.expr(f"count_if({fanout} > {self.links_per_shard})")
            for name, fanout in _FANOUTS.items()
        }
        totals = {
            "pages": F.count("*"),
            "declared": F.count_if("declared"),
            "links": F.expr("nvl(sum(in_degree), 0)"),
        }
        return materialize_with_metrics(
            compute_page_degrees(self.lists), **totals, **hub_counts
        )

    @property
    def pages(self) -> DataFrame:
        """One (page, declared, in_degree, out_degree) row for every page id in the graph."""
        return self._census[0]

    @property
    def totals(self) -> dict[str, int]:
        """Counts of ``pages``, ``declared`` pages and ``links``, plus the hub count for each direction."""
        return self._census[1]

    @property
    def page_count(self) -> int:
        """The number of distinct page ids in the graph."""
        return self._census[1]["pages"]

    @property
    def declared_count(self) -> int:
        """The number of pages that have their own adjacency row in the input."""
        return self._census[1]["declared"]

    @cached_property
    def as_written(self) -> Adjacency:
        """All links, including duplicates. A page may have multiple rows, so use this only with `Adjacency.send`."""
        hubs = self._hubs("outbound")
        if hubs is None:
            return self._adjacency(self.lists, None)
        shard_size = self.links_per_shard
        slices = self.lists.selectExpr(
            "*", f"explode(sequence(1, size(targets) + 1, {shard_size})) AS start"
        ).selectExpr(
            "page",
            f"slice(targets, start, {shard_size}) AS targets",
            "monotonically_increasing_id() AS serial",
        )
        return self._adjacency(
            materialize(_assign_shards(slices, hubs, F.col("serial")).drop("serial")),
            hubs,
        )

    @cached_property
    def forward(self) -> Adjacency:
        """Each page's distinct targets."""
        return self._collect(explode_links(self.lists), "outbound")

    @cached_property
    def backward(self) -> Adjacency:
        """The distinct pages that link to each page."""
        return self._collect(explode_links(self.lists).select("dst", "src"), "inbound")

    @cached_property
    def undirected(self) -> Adjacency:
        """Each page's distinct neighbours in either direction, excluding self-loops."""
        bidirectional_sql = (
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        return self._collect(
            explode_links(self.lists)
            .filter("src != dst")
            .selectExpr(bidirectional_sql),
            "both",
        )

    def blocks(self, view: str) -> LinkBlocks:
        """Return the named view partitioned into blocks, for algorithms that make many passes over all links."""
        if view not in self._blocks:
            link_count = self.totals["links"] * (2 if view == "undirected" else 1)
            self._blocks[view] = LinkBlocks(
                getattr(self, view).lists, self.pages, link_count + self.page_count
            )
        return self._blocks[view]

    def _adjacency(self, lists: DataFrame, hubs: DataFrame | None) -> Adjacency:
        return Adjacency(lists, hubs, self._census[1]["links"])

    def _hubs(self, direction: str) -> DataFrame | None:
        hub_count = self._census[1][direction]
        if not hub_count:
            return None
        shard_count_sql = (
            f"ceil(({_FANOUTS[direction]}) / {self.links_per_shard}) AS shards"
        )
        return broadcast_if_small(
            materialize(
                self.pages.selectExpr("page", shard_count_sql).filter("shards > 1")
            ),
            hub_count,
        )

    def _collect(self, edges: DataFrame, direction: str) -> Adjacency:
        """Group edges into deduplicated adjacency lists. Hubs are salted first, so no list far exceeds the shard size."""
        hubs = self._hubs(direction)
        links = edges.toDF("page", "target")
        if hubs is not None:
            links = _assign_shards(links, hubs, F.col("target"))
        lists = links.groupBy(*links.drop("target").columns).agg(
            F.collect_set("target").alias("targets")
        )
        return self._adjacency(materialize(lists), hubs)


def _assign_shards(df: DataFrame, hubs: DataFrame, shard_key: Column) -> DataFrame:
    shard = F.pmod(F.xxhash64(shard_key), F.expr("nvl(shards, 1)"))
    return (
        join_lookup(df, hubs, ["page"], "left")
        .withColumn("shard", shard)
        .drop("shards")
    )
