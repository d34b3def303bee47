"""Exact co-occurrence counts for item pairs, avoiding a full self-join of very large groups.

Two filters limit the number of candidate pairs. Items below the minimum support cannot appear in the result. A pair
that shares at least t groups must also share one outside the t - 1 largest groups of either item (prefix filtering;
Chaudhuri, Ganti and Kaushik, 2006). Each item's largest groups are therefore excluded from candidate generation, and
are looked up afterwards for the candidate pairs only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup, add_column_suffix, tiled_join
from tallyline.operators.ranking import top_per_group
from tallyline.storage.scratch import materialize, materialize_with_metrics

# Up to this size, self-joining a group is cheaper than looking up its members afterwards.
MAX_SMALL_GROUP_SIZE = 256

_PAIR_COLUMNS = ("item_a", "item_b", "support_a", "support_b")


def find_cooccurring_pairs(
    members: DataFrame,
    min_shared: int,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_shared` groups.

    `members` is a materialized table of distinct (group, item) rows with a ``weight``, the number of times the group
    counts. The result is (item_a, item_b, support_a, support_b, shared), with item_a < item_b. An item's support is the
    total weight of its groups.
    """
    supports = (
        members.groupBy("item")
        .agg(F.sum("weight").alias("support"))
        .filter(f"support >= {min_shared}")
    )
    frequent = join_lookup(
        join_lookup(members, supports, ["item"]),
        _compute_group_sizes(members),
        ["group"],
    )
    frequent, stats = materialize_with_metrics(
        frequent, in_large_groups=F.count_if(F.col("size") > max_small_group_size)
    )
    if stats["in_large_groups"] and min_shared > 1:
        pairs = _count_pairs_with_skew(frequent, min_shared, max_small_group_size)
    else:
        pairs = _count_pairs(frequent)
    return pairs.filter(f"shared >= {min_shared}")


def _compute_group_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")


def _count_pairs(members: DataFrame) -> DataFrame:
    left = add_column_suffix(members, "a", "item", "support")
    right = add_column_suffix(members, "b", "item", "support").drop("weight")
    joined = tiled_join(
        left, right, ["group"], ids=("item_a", "item_b"), sizes=("size", "size")
    )
    return (
        joined.filter("item_a < item_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("shared"))
    )


def _count_pairs_with_skew(
    members: DataFrame, min_shared: int, max_small_group_size: int
) -> DataFrame:
    large_groups = members.filter(f"size > {max_small_group_size}")
    excluded = materialize(
        top_per_group(large_groups, ["item"], min_shared - 1, F.desc("size"), "group")
        .withColumn(
            "so_far",
            F.sum("weight").over(Window.partitionBy("item").orderBy("position")),
        )
        .filter(f"so_far < {min_shared}")
        .select("item", "group", "weight")
    )
    remaining = large_groups.join(excluded, ["group", "item"], "left_anti").drop("size")
    pairs = _count_pairs(
        members.filter(f"size <= {max_small_group_size}").unionByName(
            join_lookup(remaining, _compute_group_sizes(remaining), ["group"])
        )
    )

    excluded_by_item = excluded.groupBy("item").agg(
        F.collect_list("group").alias("missed"), F.sum("weight").alias("slack")
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, add_column_suffix(excluded_by_item, side), [f"item_{side}"], "left"
        )
    lookups = pairs.filter(
        f"shared + nvl(slack_a, 0) + nvl(slack_b, 0) >= {min_shared}"
    ).selectExpr(
        *_PAIR_COLUMNS,
        "shared",
        """inline_outer(concat(
            transform(nvl(missed_a, array()), g -> named_struct('group', g, 'item', item_b)),
            transform(
                array_except(nvl(missed_b, array()), nvl(missed_a, array())),
                g -> named_struct('group', g, 'item', item_a))))""",
    )
    return (
        join_lookup(
            lookups,
            large_groups.select("group", "item", "weight"),
            ["group", "item"],
            "left",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("max(shared) + nvl(sum(weight), 0) AS shared"))
    )
