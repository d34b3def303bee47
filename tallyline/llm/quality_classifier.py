"""Train a document quality classifier and use it to score a corpus.

The model (see `byte_network`) uses only the raw bytes of a text. It is trained on a bounded sample of the labelled
documents. Scoring covers every byte of every document and runs in the scan stage, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.functions.draws import lot
from tallyline.llm.byte_network import ByteNetwork, fit
from tallyline.llm.texts import text_batch_slices, utf8
from tallyline.operators.joins import broadcast_if_small
from tallyline.storage.scratch import materialize

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 32 * 2**20

# Documents scoring at or above this threshold are accepted.
MIN_QUALITY_SCORE = 0.3

_LONG_TEXT_DIVISOR = 256
_SCORING_BATCH_BYTES = 2**21


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on a random sample of untruncated labelled texts, capped at `max_rows` and `max_bytes`.

    Examples are selected by id, label and length, and only the selected texts are collected to the driver. A text that
    exceeds the remaining byte budget is skipped and selection continues. Texts longer than `max_bytes` / 256 are
    considered last, so a few very long ones cannot displace the rest. A text longer than `max_bytes` is never used for
    training, but is scored as usual. Raises ValueError if both classes are present but the limits allow only one.

    `labels` contains the id and a label of 0 or 1. Other labels, null ids and ids with conflicting labels are ignored,
    and duplicate rows count once. Unless both classes are present, the network predicts the smoothed class prior for
    every text, which is 0.5 for empty input. The same rows and seed give the same network, regardless of partitioning.
    """
    doc_id = F.col(id_column).alias("doc_id")
    label = F.col(label_column).cast("int").alias("label")
    labelled = (
        labels.select(doc_id, label)
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(doc_id).distinct(), "doc_id", "left_semi")
    )
    sampled_labels = _limit_per_label(
        materialize(labelled).withColumn("lot", lot(seed, "doc_id")), max_rows, "lot"
    )
    texts = docs.select(doc_id, utf8(text_column).alias("text"))
    examples = texts.join(
        broadcast_if_small(sampled_labels, 2 * max_rows), "doc_id"
    ).selectExpr(
        "lot",
        "xxhash64(lot, text) AS example",
        "label",
        "octet_length(text) AS bytes",
        "text",
    )
    examples = materialize(examples)
    candidates = _limit_per_label(
        examples.drop("text").distinct(), max_rows, "lot", "example"
    ).collect()

    selected = _select_within_budget(sorted(candidates), max_rows, max_bytes)
    if (
        len({row.label for row in selected})
        < 2
        == len({row.label for row in candidates})
    ):
        raise ValueError(
            f"{max_rows} rows and {max_bytes} bytes are too few for an example of each label"
        )
    selected_keys = pa.table(
        {"example": pa.array([row.example for row in selected], pa.int64())}
    )
    selected_keys = broadcast_if_small(
        docs.sparkSession.createDataFrame(selected_keys), max_rows
    )
    sample = examples.join(selected_keys, "example").dropDuplicates(["example"])
    sample = sample.toArrow().sort_by([("lot", "ascending"), ("example", "ascending")])
    metrics.record("quality_classifier.training_rows", len(sample))
    metrics.record(
        "quality_classifier.oversized_texts",
        sum(row.bytes > max_bytes for row in candidates),
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed)


def _limit_per_label(df: DataFrame, max_rows: int, *order_by: str) -> DataFrame:
    negatives, positives = (
        df.filter(F.col("label") == label).orderBy(*order_by).limit(max_rows)
        for label in (0, 1)
    )
    return negatives.union(positives)


def _select_within_budget(
    candidates: list[Row], max_rows: int, max_bytes: int
) -> list[Row]:
    """Greedily fill the budget: the shortest example per label, then regular ones in input order, then long ones."""
    shortest_by_label = {
        row.label: row for row in sorted(candidates, key=lambda row: -row.bytes)
    }
    selected, remaining_bytes = [], max_bytes
    for row in sorted(
        candidates,
        key=lambda row: (
            row != shortest_by_label[row.label],
            max(row.bytes, max_bytes // _LONG_TEXT_DIVISOR),
        ),
    ):
        if row.bytes <= remaining_bytes and len(selected) < max_rows:
            selected.append(row)
            remaining_bytes -= row.bytes
    return selected


def score(network: ByteNetwork, text: Column | str = "text") -> Column:
    """Return the probability of label 1 for the full text, rounded to nine decimals. Null is scored as empty text."""

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batch_scores = [
            network.probabilities(texts[batch])
            for batch in text_batch_slices(texts, _SCORING_BATCH_BYTES)
        ]
        return pa.array(np.concatenate([np.empty(0), *batch_scores]).round(9))

    return quality_score(utf8(text))


def filter_by_quality_score(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = MIN_QUALITY_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, unchanged. Empty input returns no rows.

    Texts are never truncated, and null is scored as empty text. Duplicate rows are all kept or all dropped.
    """
    return docs.filter(score(network, text_column) >= threshold)
