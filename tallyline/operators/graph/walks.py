"""Weighted counts of short walks between given node pairs, without expanding either node's full neighbourhood."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize


class Walks:
    """Computes weighted walk counts on an undirected graph of distinct `edges` (node, other), each listed once.

    A walk's weight is the product of the weights of its intermediate nodes. `weight` computes a node's weight from its
    ``degree``. If `traversable_edges` is given, walks use only those edges; the others still count towards the degrees.
    """

    def __init__(
        self,
        edges: DataFrame,
        weight: Column,
        traversable_edges: DataFrame | None = None,
    ):
        symmetrize_expr = (
            "inline(array(struct(a AS node, b AS via), struct(b AS node, a AS via)))"
        )
        traversable_edges = edges if traversable_edges is None else traversable_edges
        all_arcs, traversable_arcs = (
            df.toDF("a", "b").selectExpr(symmetrize_expr)
            for df in (edges, traversable_edges)
        )
        self._degrees = materialize(
            all_arcs.groupBy("node").agg(F.count("*").alias("degree"))
        )
        node_weights = self._degrees.select(
            F.col("node").alias("via"), "degree", weight.alias("weight")
        )
        self._steps = materialize(join_lookup(traversable_arcs, node_weights, ["via"]))

    def between(self, pairs: DataFrame, length: int) -> DataFrame:
        """Return (a, b, strength), the total weight of walks of `length` edges, for the distinct `pairs` (a, b).

        Pairs with no such walk are omitted. Each step expands the lower-degree endpoint, so a hub's edges are only
        looked up unless the other endpoint is also a hub. Endpoint pairs are deduplicated before each expansion.
        """
        pairs = pairs.toDF("a", "b")
        for endpoint in "ab":
            pairs = join_lookup(
                pairs, self._degrees.toDF(endpoint, f"degree_{endpoint}"), [endpoint]
            )
        pairs = materialize(
            pairs.select("a", "b", *_ends("a", "degree_a", "b", "degree_b"))
        )
        return join_lookup(
            pairs, self._strengths(pairs, length), ["node", "far"]
        ).select("a", "b", "strength")

    def _strengths(self, pairs: DataFrame, length: int) -> DataFrame:
        """Recursively compute (node, far, strength) for pairs with the columns produced by `_ends`."""
        if length == 1:
            return self._steps.selectExpr("node", "via AS far", "1D AS strength")
        expanded = (
            pairs.select("node", "far", "far_degree")
            .distinct()
            .join(self._steps, "node")
        )
        original_pair = F.struct("node", "far").alias("start")
        next_pairs = materialize(
            expanded.select(
                original_pair, "weight", *_ends("via", "degree", "far", "far_degree")
            )
        )
        return (
            join_lookup(
                next_pairs, self._strengths(next_pairs, length - 1), ["node", "far"]
            )
            .groupBy("start")
            .agg(F.expr("sum(weight * strength) AS strength"))
            .select("start.*", "strength")
        )


def _ends(node_a: str, degree_a: str, node_b: str, degree_b: str) -> list[Column]:
    """Order two endpoints by degree: ``node`` is the lower, and ``far`` is the higher, with degree ``far_degree``."""
    endpoint_structs = f"struct({degree_a} AS degree, {node_a} AS node), struct({degree_b} AS degree, {node_b} AS node)"
    lower = F.expr(f"least({endpoint_structs})")
    higher = F.expr(f"greatest({endpoint_structs})")
    return [
        lower["node"].alias("node"),
        higher["node"].alias("far"),
        higher["degree"].alias("far_degree"),
    ]
