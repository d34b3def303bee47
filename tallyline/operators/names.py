"""Fuzzy matching of visitor names by edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup, add_column_suffix
from tallyline.storage.scratch import materialize

# A wildcard pattern's hash combines its block of this many characters with a single hash of the surrounding text.
# Hashing every pattern in full would be quadratic in the text length.
BLOCK_LENGTH = 256


def find_single_edit_pairs(df: DataFrame, text_col: str, *group_cols: str) -> DataFrame:
    """Find row pairs with equal `group_cols` whose `text_col` differs by one inserted, deleted or replaced code point.

    `df` must be materialized and unique on `text_col` within each group. All columns other than `group_cols` are
    returned with ``_a`` and ``_b`` suffixes, where ``_a`` is the row whose text sorts first.
    """
    keyed = df.withColumn("key", F.xxhash64(text_col, *group_cols))
    patterns = generate_wildcard_patterns(keyed, text_col, *group_cols)
    pattern_matches = add_column_suffix(patterns, "a", "key").join(
        add_column_suffix(patterns, "b", "key").hint("merge"), "pattern"
    )
    pairs = pattern_matches.filter("key_a != key_b").select("key_a", "key_b").distinct()
    value_cols = [name for name in keyed.columns if name not in group_cols]
    pairs = join_lookup(
        join_lookup(pairs, add_column_suffix(keyed, "a", *value_cols), ["key_a"]),
        add_column_suffix(keyed, "b", *value_cols),
        ["key_b", *group_cols],
    )
    return pairs.filter(
        f"{text_col}_a < {text_col}_b AND levenshtein({text_col}_a, {text_col}_b, 1) = 1"
    ).drop("key_a", "key_b")


def generate_wildcard_patterns(
    df: DataFrame, text_col: str, *group_cols: str
) -> DataFrame:
    """Return (key, pattern), with one hash for each way to insert a wildcard or substitute it for a character.

    Texts share a pattern only if they are one edit apart, regardless of their length or any common substrings.
    """
    last_start = f"greatest(length({text_col}) + inserted - 1, 0)"
    prefix = f"left({text_col}, start)"
    suffix = f"substr({text_col}, start + {BLOCK_LENGTH + 1} - inserted)"
    blocks = (
        df.selectExpr("*", "explode(array(0, 1)) AS inserted")
        .selectExpr("*", f"explode(sequence(0, {last_start}, {BLOCK_LENGTH})) AS start")
        .select(
            "key",
            "inserted",
            F.expr(
                f"substr({text_col}, start + 1, {BLOCK_LENGTH} - inserted) AS block"
            ),
            F.xxhash64(*group_cols, "start", F.expr(prefix), F.expr(suffix)).alias(
                "around"
            ),
        )
        .filter("length(block) + inserted > 0")
    )
    wildcard_positions = blocks.selectExpr(
        "*", "explode(sequence(0, length(block) + inserted - 1)) AS place"
    )
    pattern_expr = "xxhash64(around, place, left(block, place), substr(block, place + 2 - inserted))"
    return wildcard_positions.selectExpr("key", f"{pattern_expr} AS pattern")


def find_name_variants(visits: DataFrame, min_length: int = 4) -> DataFrame:
    """Find pairs of last names at edit distance 1 that share a first name, ignoring case and surrounding spaces."""
    names = materialize(
        visits.selectExpr(
            "lower(trim(first_name)) AS first_name", "lower(trim(last_name)) AS last"
        )
        .filter(f"first_name != '' AND length(last) >= {min_length}")
        .groupBy("first_name", "last")
        .agg(F.count("*").alias("lines"))
    )
    return find_single_edit_pairs(names, "last", "first_name").select(
        "first_name", "last_a", "last_b", "lines_a", "lines_b"
    )
