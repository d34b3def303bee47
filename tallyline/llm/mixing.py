"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, each document's expected copy count is target / source size. A cumulative sum of these counts is
computed per source, starting from a random offset, and a document is emitted once for each integer boundary that its
interval of the sum crosses. Its copy count is therefore the expected count rounded down or up. Documents are sorted by
size, which stratifies the sample by size and keeps the sampled word count close to the target.

To distribute the cumulative sum, each source is split into ordered bands that separate tasks process; only the band
totals are combined in a single task. Size classes are salted, so neither a skewed source nor many documents of equal
size produce an oversized band.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.draws import lot
from tallyline.llm.texts import word_count
from tallyline.operators.joins import join_lookup, broadcast_if_small
from tallyline.operators.ranking import add_row_numbers
from tallyline.storage.scratch import materialize_with_metrics

# Expected copy counts are summed as fixed-point integers at this scale, and weights as decimals, so that results do
# not depend on summation order.
_FIXED_POINT_SCALE = 2**24
_DECIMAL_TYPE = "decimal(38,18)"

_SIZE_CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and word budget for a mixture of sources.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget is `total_share` times the corpus word
    count, allocated by weight. Each source is capped at `max_repeats` times its own word count, and any excess is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf
            for value in (*weights, self.total_share, self.max_repeats)
        ):
            raise ValueError(
                f"a mixture needs weights, and its numbers must be finite and not negative: {self}"
            )


def assign_copies(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Return (document, size, source_size, target, copies) per row; ``document`` is a struct of the `carried` columns.

    Sizes and targets are word counts. Null is treated as a source of its own. Null or empty text has size 0 and gets
    no copies. Text is never truncated, so one very long document can make its source miss the target by that
    document's size. Duplicate rows and rows with a null id count as separate documents. Documents of equal size are
    ordered by a hash of id and text, so the result is deterministic for a given input and seed, regardless of
    partitioning. Columns in `carried` may have any name, including output column names. Empty input returns no rows.
    """
    num_salts = max(1, math.ceil(math.sqrt(docs.count()) / 32))
    # source_key is never null and sorts the null source last.
    sized_df = docs.select(
        F.struct(*carried).alias("document"),
        F.coalesce(
            F.concat(F.lit("0"), F.col(source_column).cast("string")), F.lit("1")
        ).alias("source_key"),
        word_count(text_column).alias("size"),
        lot(mixture.seed, id_column, text_column).alias("lot"),
    )
    size_class = F.floor(F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    banded_df = sized_df.withColumn(
        "band", size_class * num_salts + F.pmod("lot", F.lit(num_salts))
    )
    band_key = ["source_key", "band"]

    bands, stats = materialize_with_metrics(
        banded_df.groupBy(*band_key).agg(
            F.count("*").alias("documents"), F.sum("size").alias("words")
        ),
        rows=F.count("*"),
        text_bytes=F.expr("nvl(sum(octet_length(source_key)), 0)"),
    )
    band_plan = broadcast_if_small(_plan_bands(bands, mixture), **stats)

    band_window = (
        Window.partitionBy(*band_key)
        .orderBy("size", "lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = banded_df.join(band_plan, band_key).withColumn(
        "reached", F.col("before") + F.sum("expected").over(band_window)
    )
    copies_expr = f"reached DIV {_FIXED_POINT_SCALE} - (reached - expected) DIV {_FIXED_POINT_SCALE}"
    return cumulative_df.selectExpr(
        "document", "size", "source_size", "target", f"{copies_expr} AS copies"
    )


def mix(docs: DataFrame, mixture: Mixture, **columns: str) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated according to its copy count from `assign_copies`."""
    copy_counts = assign_copies(docs, mixture, **columns).filter("copies > 0")
    return copy_counts.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def _plan_bands(bands: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each band's ``expected`` copies per document and the cumulative sum ``before`` it, offset included."""
    sources = bands.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    expected = F.expr(
        f"IF(words > 0, bigint(round(target / source_size * {_FIXED_POINT_SCALE})), 0)"
    )
    band_total = F.col("documents") * F.col("expected")
    prefix_sum = (
        F.sum(band_total).over(Window.partitionBy("source_key").orderBy("band"))
        - band_total
    )
    offset = F.pmod(lot(mixture.seed, "source_key"), F.lit(_FIXED_POINT_SCALE))
    return (
        join_lookup(bands, _with_targets(sources, mixture), ["source_key"])
        .withColumn("expected", expected)
        .select(
            "source_key",
            "band",
            "source_size",
            "target",
            "expected",
            (offset + prefix_sum).alias("before"),
        )
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` word count to a table with one row per source. The number of sources is unbounded.

    Uses water-filling: the excess from capped sources is redistributed, increasing the words per unit of weight, until
    no more sources reach their cap.
    """
    cap = F.col("source_size") * float(mixture.max_repeats)
    sources, stats = materialize_with_metrics(
        _with_weights(sources, mixture.weights), words=F.sum("source_size")
    )
    budget = mixture.total_share * (stats["words"] or 0)
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        sums = F.sum(F.when(is_capped, F.col("source_size"))), F.sum(
            F.when(~is_capped, F.col("weight").cast(_DECIMAL_TYPE))
        )
        capped_words, uncapped_weight = sources.filter("weight > 0").agg(*sums).first()
        next_level = (
            (budget - mixture.max_repeats * (capped_words or 0))
            / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, level * F.col("weight")))
        level = next_level


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        )
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        F.expr(f"int((position - 1) % {len(weights)})"),
    )
    return add_row_numbers(sources, "source_key").withColumn(
        "weight", round_robin_weight
    )
