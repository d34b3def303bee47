"""Poisson bootstrap estimates of the sampling variability of means and their ranking.

Each resample gives every row a Poisson(1) weight, so all resamples can be generated in one pass without knowing the
row count. Rows are first aggregated by value, and n rows with the same value get a single Poisson(n) weight. The cost
therefore scales with the number of distinct values rather than the number of rows.

Random draws are hash-based, and sums are either exact or computed in a fixed order. The same input and seed produce
identical results, regardless of row order or partitioning.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.draws import lot
from tallyline.session import get_shuffle_partitions
from tallyline.storage.scratch import materialize

MIN_RESAMPLES = 100

# Up to this mean, Poisson draws use inverse CDF sampling; the tail probability beyond the maximum draw is below 1e-12.
# Larger means use a skew-corrected normal approximation, with an error below 0.001 for any probability.
_MAX_INVERSION_MEAN = 12
_MAX_POISSON_DRAW = 44

_FIXED_POINT_SCALE = 1_000_000


def with_poisson_draws(df: DataFrame, num_resamples: int) -> DataFrame:
    """Replicate each row per ``resample`` and add ``drawn``, a Poisson draw with mean ``count`` (a positive integer).

    The draw is seeded only by the row's bigint ``ticket`` and the resample number.
    """
    cdf_arrays = []
    for mean in range(1, _MAX_INVERSION_MEAN + 1):
        pmf = (
            math.exp(-mean) * mean**k / math.factorial(k)
            for k in range(_MAX_POISSON_DRAW)
        )
        cdf_arrays.append(
            f"array({', '.join(f'{cum_prob!r}D' for cum_prob in accumulate(pmf))})"
        )

    def build_uniform_sql(stream: int) -> str:
        return f"((shiftrightunsigned(xxhash64(ticket, resample, {stream}), 12) + 0.5D) / {2**52})"

    inverse_cdf_sql = " ".join(
        f"WHEN uniform < below[{k}] THEN {k}" for k in range(_MAX_POISSON_DRAW)
    )
    normal_sql = f"IF(below IS NULL, sqrt(-2 * ln(uniform)) * cos(2 * pi() * {build_uniform_sql(1)}), 0)"
    approx_sql = "greatest(0, floor(count + 0.5D + sqrt(count - 0.125D) * normal + (normal * normal - 1) / 6))"
    return (
        df.selectExpr(
            "*",
            f"get(array({', '.join(cdf_arrays)}), try_cast(count - 1 AS int)) AS below",
        )
        .selectExpr("*", f"explode(sequence(1, {num_resamples})) AS resample")
        .selectExpr("*", f"{build_uniform_sql(0)} AS uniform")
        .selectExpr("*", f"{normal_sql} AS normal")
        .selectExpr(
            "*",
            f"CASE WHEN below IS NULL THEN {approx_sql} {inverse_cdf_sql} ELSE {_MAX_POISSON_DRAW} END AS drawn",
        )
        .select(*df.columns, "resample", "drawn")
    )


def estimate_win_probabilities(
    df: DataFrame,
    group_cols: Sequence[str],
    variant_col: str,
    value_col: str,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the probability that each variant has the highest mean in its group.

    Returns (`group_cols`, `variant_col`, count, mean, std_error, win_chance).

    `value_col` is numeric with up to six decimal places; rows where it is null are ignored. ``mean`` is the observed
    mean, and ``std_error`` is its standard deviation across resamples. Within a resample, variants tied for the highest
    mean split the win, and variants with no sampled rows are excluded. A group's probabilities sum to 1. Their standard
    error is at most 0.5 / sqrt(`num_resamples`), unless the group is so small that many resamples are empty.
    """
    if num_resamples < MIN_RESAMPLES:
        raise ValueError(
            f"at least {MIN_RESAMPLES} resamples are needed, not {num_resamples}"
        )
    keys = "contest", "rival"
    input_df = df.select(
        F.struct(*group_cols), variant_col, F.col(value_col).cast("decimal(18, 6)")
    ).toDF(*keys, "value")
    histogram = materialize(
        input_df.filter("value IS NOT NULL").groupBy(*keys, "value").count()
    )

    # Range partitioning gives each task few variants, so few partial sums are shuffled. Resample 0 is the observed data.
    partitioned = histogram.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, "value"
    )
    draws = with_poisson_draws(
        _split_decimal_values(partitioned).withColumn(
            "ticket", lot(seed, *keys, "value")
        ),
        num_resamples,
    )
    observed = _split_decimal_values(histogram).selectExpr(
        "*", "0 AS resample", "count AS drawn"
    )
    means = _compute_resample_means(
        draws.drop("ticket").unionByName(observed), [*keys, "resample"]
    )

    resample_window = Window.partitionBy("contest", "resample")
    outcomes = (
        means.withColumn("won", F.col("mean") == F.max("mean").over(resample_window))
        .withColumn(
            "wins", F.col("won").cast("int") / F.count_if("won").over(resample_window)
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(resample, drawn, double(mean) / {_FIXED_POINT_SCALE} AS mean, wins)))"
            )
        )
        .toDF(*keys, "outcomes")
        .selectExpr(
            *keys,
            "outcomes[0] AS whole",
            f"slice(outcomes, 2, {num_resamples}) AS resampled",
        )
    )

    def build_sum_sql(term: str) -> str:
        return f"aggregate(resampled, 0D, (total, one) -> total + {term})"

    bias, mse = (
        f"{build_sum_sql(f'pow(one.mean - whole.mean, {power})')} / size(resampled)"
        for power in (1, 2)
    )
    return outcomes.selectExpr(
        *keys,
        "whole",
        f"sqrt(greatest(0, {mse} - pow({bias}, 2))) AS std_error",
        f"CAST({build_sum_sql('one.wins')} AS decimal(24, 12)) AS wins",
    ).selectExpr(
        "contest.*",
        f"rival AS {variant_col}",
        "whole.drawn AS count",
        "whole.mean",
        "std_error",
        "double(wins) / double(sum(wins) OVER (PARTITION BY contest)) AS win_chance",
    )


def _split_decimal_values(histogram: DataFrame) -> DataFrame:
    """Split each value into integer ``units`` and ``millionths`` columns, which sum much faster than decimals."""
    return histogram.selectExpr(
        "*",
        "bigint(value) AS units",
        f"bigint(value % 1 * {_FIXED_POINT_SCALE}) AS millionths",
    )


def _compute_resample_means(draws: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return (`group_cols`, drawn, mean) for groups with at least one sampled row.

    Means are decimals in millionths, so equal fractions compare equal.
    """
    sums = draws.groupBy(*group_cols).agg(
        F.sum("drawn").alias("drawn"),
        *(F.expr(f"sum(drawn * {part}) AS {part}") for part in ("units", "millionths")),
    )
    total_sql = f"CAST(units AS decimal(19, 0)) * {_FIXED_POINT_SCALE} + millionths"
    return sums.filter("drawn > 0").selectExpr(
        *group_cols, "drawn", f"({total_sql}) / drawn AS mean"
    )
