"""Mean-shift change point detection by exact penalised segmentation (PELT; Killick, Fearnhead and Eckley, 2012).

Rows are first aggregated by series and date, so the length of a series is its number of dates rather than its row
count. A single fold over the dates then tracks, for each candidate start of the last segment, the optimal segmentation
of the preceding dates. A candidate is pruned once it is provably worse than adding a change point, so the result
remains exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.search import let
from tallyline.session import get_shuffle_partitions

# Costs within this relative tolerance are treated as equal, to allow for rounding error.
_TIE_TOLERANCE = 1e-13

_MAX_INT32 = 2**31 - 1


def segment_series(
    df: DataFrame,
    series_col: str,
    date: Column,
    value_col: str,
    min_dates: int = 7,
    penalty: float = 2.0,
) -> DataFrame:
    """Compute the minimum-cost segmentation of each series.

    Returns one row (`series_col`, period, first_date, last_date, count, mean) per segment, numbered from 1.

    Each segment contains at least `min_dates` dates with data, unless the series is shorter. The cost is the sum of the
    rows' squared deviations from their segment mean, plus `penalty` * series variance * ln(series row count) per
    segment. Ties are broken by fewest segments, then earliest change points. `value_col` is numeric with up to six
    decimal places. Rows with a null series, date or value are ignored.
    """
    if min_dates < 1 or penalty < 0:
        raise ValueError(
            f"min_dates must be positive and the penalty not negative, not {min_dates} and {penalty}"
        )
    input_df = (
        df.select(series_col, date, F.col(value_col).cast("decimal(18, 6)"))
        .toDF("series", "date", "value")
        .dropna()
    )
    daily_stats = input_df.groupBy("series", "date").agg(
        F.count("*").alias("count"),
        F.sum("value").alias("total"),
        F.var_pop("value").alias("variance"),
    )
    # Use a fixed partition count: AQE coalesces by data size, which is small here, and ignores the cost of the search.
    running_sums = _with_running_sums(
        daily_stats.repartition(get_shuffle_partitions(df.sparkSession), "series")
    )
    day_struct = F.struct(
        "number", "rows_so_far", "excess_so_far", "date", "count", "total"
    )
    series_df = running_sums.groupBy("series").agg(
        F.sort_array(F.collect_list(day_struct)).alias("days"),
        (F.expr("sum(squares) / sum(count) * ln(sum(count))") * penalty).alias(
            "penalty"
        ),
    )
    return (
        series_df.select(
            "series",
            "days",
            _find_optimal_change_points(
                F.col("days"), F.col("penalty"), min_dates
            ).alias("cuts"),
        )
        .selectExpr("series", "cuts", "inline(days)")
        .groupBy(
            "series", F.expr("size(filter(cuts, cut -> cut < number)) + 1 AS period")
        )
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("count").alias("count"),
            F.expr("double(sum(total)) / sum(count) AS mean"),
        )
        .withColumnRenamed("series", series_col)
    )


def _with_running_sums(daily_stats: DataFrame) -> DataFrame:
    """Add each date's index (``number``), running sums, and squared deviations from the series mean (``squares``).

    Values are centred on the rounded series mean and summed exactly, which avoids precision loss when the mean is large.
    """
    series_window = Window.partitionBy("series")
    running_window = series_window.orderBy("date")
    row_count = F.sum("count").over(series_window)
    rounded_mean = (F.sum("total").over(series_window) / row_count).cast(
        "decimal(18, 6)"
    )
    centred = daily_stats.withColumn(
        "excess", F.col("total") - rounded_mean * F.col("count")
    )
    deviation = (
        F.expr("double(excess) / count")
        - F.sum("excess").over(series_window).cast("double") / row_count
    )
    return centred.withColumns(
        {
            "number": F.row_number().over(running_window),
            "rows_so_far": F.sum("count").over(running_window),
            "excess_so_far": F.sum("excess").over(running_window).cast("double"),
            "squares": F.col("count") * (F.col("variance") + deviation * deviation),
        }
    )


def _find_optimal_change_points(
    days: Column, penalty: Column, min_dates: int
) -> Column:
    """Return the index of the last date of each segment, including the final segment.

    The total sum of squares is the same for every segmentation and is omitted, so a segment's cost is
    -(excess ** 2) / row count. A *candidate* holds the optimal segmentation of the dates up to its ``number``, and can
    start a segment that ends no later than index ``until``.
    """

    def build_candidate(day: Column, cost: Column, change_points: Column) -> Column:
        running_sums = (
            day[name].alias(name) for name in ("number", "rows_so_far", "excess_so_far")
        )
        return F.struct(
            *running_sums,
            cost.alias("cost"),
            change_points.alias("cuts"),
            F.lit(_MAX_INT32).alias("until"),
        )

    def process_day(candidates: Column, day: Column) -> Column:
        def compute_cost(candidate: Column) -> Column:
            """Return the total cost with a last segment from `candidate` to this day, or null if it is too short."""
            gain = F.pow(day.excess_so_far - candidate.excess_so_far, 2) / (
                day.rows_so_far - candidate.rows_so_far
            )
            return F.when(
                day.number - candidate.number >= min_dates, candidate.cost - gain
            )

        def update_candidates(min_cost: Column) -> Column:
            tie_threshold = min_cost + _TIE_TOLERANCE * (F.abs(min_cost) + penalty)
            best = F.filter(
                candidates, lambda candidate: compute_cost(candidate) <= tie_threshold
            )
            sort_keys = F.transform(
                best,
                lambda candidate: F.struct(
                    F.size(candidate.cuts), candidate.cuts.alias("cuts")
                ),
            )

            # A candidate dominated by a change point here can be pruned once a segment from here is long enough.
            def set_expiry(candidate: Column) -> Column:
                expiry = F.when(
                    compute_cost(candidate) > tie_threshold + penalty,
                    day.number + min_dates - 1,
                )
                return candidate.withField("until", F.least(candidate.until, expiry))

            active = F.filter(
                F.transform(candidates, set_expiry),
                lambda candidate: candidate.until > day.number,
            )
            new_candidate = build_candidate(
                day,
                min_cost + penalty,
                F.array_append(F.array_min(sort_keys).cuts, day.number),
            )
            return F.when(min_cost.isNull(), candidates).otherwise(
                F.concat(active, F.array(new_candidate))
            )

        return let(
            F.array_min(F.transform(candidates, compute_cost)), update_candidates
        )

    zero_sums = F.expr("struct(0 AS number, 0L AS rows_so_far, 0D AS excess_so_far)")
    initial_candidates = F.array(
        build_candidate(zero_sums, F.lit(0.0), F.array().cast("array<int>"))
    )
    return F.element_at(F.aggregate(days, initial_candidates, process_day), -1).cuts
