"""Top-k lists, ranks and quantiles that never sort a large table or group in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import join_lookup
from tallyline.storage.scratch import materialize


def take_first_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first `n` rows in ascending order of `order_by`, with a 1-based ``position``."""
    return _numbered(df.orderBy(*order_by).limit(n), order_by)


def take_last_rows(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """Return the last `n` rows in ascending order of `order_by`. The largest row gets the highest ``position``."""
    return _numbered(df.orderBy(*map(F.desc, order_by)).limit(n), order_by)


def _numbered(small_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*small_df.columns).alias("row")
    )
    sorted_entries = small_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(F.posexplode("entries")).selectExpr(
        "col.row.*", "pos + 1 AS position"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so even a hot key shuffles only `n` rows from each partition.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def add_ascending_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: the number of rows with a strictly smaller `count_col`, which must hold non-negative integers.

    Ranks are computed on a histogram of the values, bucketed by powers of two. Each bucket gets a leading sentinel row
    with the total of all lower buckets, so its cumulative sum can be computed independently.
    """
    histogram = df.groupBy(count_col).agg(
        F.count("*").alias("rows"), F.length(F.bin(count_col)).alias("own_band")
    )
    bucketed = (
        histogram.withColumn("band", F.expr("explode(sequence(own_band, 63))"))
        .groupBy(
            "band", F.expr(f"IF(band = own_band, {count_col}, -1)").alias(count_col)
        )
        .agg(F.sum("rows").alias("rows"))
    )
    rank = F.sum("rows").over(Window.partitionBy("band").orderBy(count_col)) - F.col(
        "rows"
    )
    return join_lookup(df, bucketed.select(count_col, rank.alias("rank")), [count_col])


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: str,
    amount: Column,
) -> DataFrame:
    """Add the running total (``so_far``) and overall total (``total``) of `amount` within each group.

    Rows are ordered by (`bucket`, `order_by`). Buckets are summed independently and only their subtotals are combined
    in one task, so a group can be any size as long as `bucket` splits it up. Group columns must not be null.
    """
    bucket_keys = [*group_cols, "_band"]
    bucketed = df.withColumns({"_band": bucket, "_amount": amount})
    by_group = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *bucket_keys,
            (F.sum("_amount").over(by_group.orderBy("_band")) - F.col("_amount")).alias(
                "_before"
            ),
            F.sum("_amount").over(by_group).alias("total"),
        )
    )
    local_sums = bucketed.withColumn(
        "_within",
        F.sum("_amount").over(Window.partitionBy(*bucket_keys).orderBy(order_by)),
    )
    return join_lookup(local_sums, offsets, bucket_keys).selectExpr(
        *df.columns, "_before + _within AS so_far", "total"
    )


def add_row_numbers(df: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``position`` in ascending order of the unique `key`, numbering range partitions in parallel."""
    ranges = materialize(
        df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    )
    numbered = add_running_total(
        ranges.withColumn("_all", F.col("_range") >= 0),
        ["_all"],
        F.col("_range"),
        key,
        F.lit(1),
    )
    return numbered.selectExpr(*df.columns, "so_far AS position")


def histogram_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate a cumulative histogram (``so_far``, ``total``) to the value at position ceil(quantile * total)."""
    return F.expr(
        f"min(IF(so_far * {quantile.denominator} >= total * {quantile.numerator}, {value_col}, NULL))"
    )
