"""Shortest and longest paths in few iterations by contracting sparse, high-diameter graphs, such as paginated archives.

The problem is represented as a table of terms (src, dst, fixed, term). A page's value is the minimum (or maximum) over
its terms: the fixed term is used as is, and every other term is added to the value of ``src``. A low-degree page can be
eliminated by substituting its terms into those of its successors. Eliminating an independent set of pages at once
shrinks a chain or ladder graph by a constant fraction. The remaining pages are solved by iterative relaxation, and the
eliminated pages by back-substitution into the terms they had when they were eliminated.
"""

import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.draws import lot
from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Number of hops run as a single query between checkpoints.
HOPS_PER_CHECKPOINT = 8

# Maximum total degree (in plus out) for a page to be eligible for elimination.
MAX_LINKS = 16

CONTRACTIONS_BETWEEN_HOPS = 6

_UNREACHED_VALUE = "named_struct('length', double('inf'), 'origin', bigint(NULL))"


def solve_by_contraction(
    initial_values: DataFrame, edges: DataFrame, link_length: int, longest: bool
) -> DataFrame:
    """Return (page, value): the minimum of each page's initial value and its predecessors' values plus `link_length`.

    `initial_values` is (page, value), where value is a struct (length double, origin bigint), and `edges` is (src, dst)
    between those pages. With `longest`, take the maximum instead, which is infinite for pages reachable from a cycle.
    """
    agg_fn = F.max if longest else F.min
    edge_term = f"named_struct('length', {link_length}D, 'origin', bigint(NULL))"
    fixed_terms = initial_values.selectExpr(
        "page AS src", "page AS dst", "true AS fixed", "value AS term"
    )
    terms = materialize(
        fixed_terms.union(edges.selectExpr("src", "dst", "false", edge_term))
    )
    values = (
        initial_values.selectExpr("page", f"{_UNREACHED_VALUE} AS value")
        if longest
        else initial_values
    )
    eliminated_terms = []
    checkpointer = IterationCheckpointer()
    can_contract = True
    for num_contractions in itertools.chain(
        [0], itertools.repeat(CONTRACTIONS_BETWEEN_HOPS)
    ):
        values = _relax_values(terms, values, agg_fn, checkpointer)
        if not checkpointer.figures["changed"]:
            break
        for _ in range(num_contractions):
            if can_contract:
                relevant_terms = (
                    terms if longest else terms.filter("fixed OR src != dst")
                )
                contracted = _contract_terms(
                    relevant_terms, len(eliminated_terms), agg_fn
                )
                flagged_terms, stats = materialize_with_metrics(
                    contracted, gone=F.count_if("gone")
                )
                terms = flagged_terms.filter("NOT gone").drop("gone")
                can_contract = stats["gone"] > 0
                eliminated_terms.append(flagged_terms.filter("gone").drop("gone"))
    if not eliminated_terms:
        return values

    solved = values.selectExpr(
        "page AS src", "page AS dst", "true AS fixed", "value AS term"
    )
    terms = materialize(reduce(DataFrame.unionByName, eliminated_terms, solved))
    checkpointer = IterationCheckpointer()
    values = terms.filter("fixed").selectExpr("dst AS page", "term AS value")
    while checkpointer.figures.get("changed", True):
        values = _relax_values(terms, values, agg_fn, checkpointer)
    return values


def _relax_values(
    terms: DataFrame,
    values: DataFrame,
    agg_fn: Callable[[Column], Column],
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Relax all terms for several hops, then checkpoint the values and record how many ``changed`` in the last hop."""
    candidate = F.expr(
        "IF(fixed, term, named_struct('length', value.length + term.length, 'origin', value.origin))"
    )
    for _ in range(HOPS_PER_CHECKPOINT):
        values = (
            join_lookup(terms, values.selectExpr("page AS src", "value"), ["src"])
            .groupBy(F.col("dst").alias("page"))
            .agg(
                agg_fn(candidate).alias("value"),
                F.expr("max(IF(fixed, value, NULL)) AS before"),
            )
        )
    return checkpointer.save(
        values, changed=F.expr("count_if(NOT value <=> before)")
    ).drop("before")


def _contract_terms(
    terms: DataFrame, seed: int, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Eliminate an independent set of pages. Return the contracted terms plus those pages' terms, flagged ``gone``."""
    independent_set = _select_independent_set(
        terms.filter("NOT fixed").select("src", "dst"), seed
    )
    eliminated = join_lookup(terms, independent_set.toDF("dst"), ["dst"], "left_semi")
    outgoing = terms.filter("NOT fixed").selectExpr(
        "src AS dst", "dst AS receiver", "term.length AS further"
    )
    shortcuts = join_lookup(outgoing, eliminated, ["dst"]).selectExpr(
        "IF(fixed, receiver, src) AS src",
        "receiver AS dst",
        "fixed",
        "named_struct('length', term.length + further, 'origin', term.origin) AS term",
    )
    for side in ("src", "dst"):
        terms = join_lookup(terms, independent_set.toDF(side), [side], "left_anti")
    remaining = (
        terms.unionByName(shortcuts)
        .groupBy("src", "dst", "fixed")
        .agg(agg_fn("term").alias("term"))
    )
    return remaining.withColumn("gone", F.lit(False)).unionByName(
        eliminated.withColumn("gone", F.lit(True))
    )


def _select_independent_set(edges: DataFrame, seed: int) -> DataFrame:
    """Select non-adjacent, low-degree pages that have no self-links.

    A candidate is selected if it sorts before all neighbouring candidates by degree, then by a seeded random draw.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(src AS page, dst AS other), struct(dst AS page, src AS other)))"
    )
    candidates = (
        endpoints.groupBy("page")
        .agg(F.count("*").alias("links"), F.expr("any(page = other) AS looped"))
        .filter(f"links <= {MAX_LINKS} AND NOT looped")
        .select("page", F.struct("links", lot(seed, "page"), "page").alias("claim"))
    )
    priorities = join_lookup(endpoints, candidates, ["page"]).selectExpr(
        "explode(array(page, other)) AS page", "claim"
    )
    return (
        priorities.groupBy("page")
        .agg(F.min("claim").alias("first"))
        .filter("first.page = page")
        .select("page")
    )
