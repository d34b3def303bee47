"""Corpus preprocessing pipeline: quality filtering, near-deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages but the last return rows
of `docs` unmodified and preserve its schema. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm import (
    jobs,
    mixing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    simhash,
)
from tallyline.llm.vocabularies import tokenizer_file
from tallyline.storage.scratch import IterationCheckpointer


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is treated as empty; without labels, all rows are kept.

    The classifier is trained on the stored labeled documents, so `docs` can be any other batch of texts.
    """
    return quality_classifier.filter_by_quality_score(
        docs, jobs.train_quality_classifier(spark, sf_dir)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive or too short, including null and empty text."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop any duplicate rows of it."""
    return simhash.drop_near_duplicates(docs, jobs.SIMHASH_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to match the source weights. Null is a separate source."""
    return mixing.mix(docs, jobs.MIXTURE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into (doc_id, n_tokens, ids). Null or empty text yields no tokens."""
    encoded = sentence_pieces.encode(docs, tokenizer_file(jobs.SENTENCEPIECE_MODEL))
    return encoded.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, stage in STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir), rows=F.count("*"))
        metrics.record(f"{name}.rows", checkpointer.figures["rows"])
    return docs
