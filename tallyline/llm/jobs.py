"""Jobs that run each operator on its full input table with production settings.

`inputs` is a directory containing the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are
loaded from the `tokenizers` directory, which defaults to ``TOKENIZER_DIR``. See each operator's docstring for how it
handles nulls, empty text and duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.llm import (
    quality_classifier,
    quality_rules,
    sentence_pieces,
    token_counts,
    warc,
    whitening,
)
from tallyline.llm.byte_network import ByteNetwork
from tallyline.llm.cross_entropy import Listed, cross_entropy_difference
from tallyline.llm.embedding_duplicates import CosineSearch, find_duplicate_groups
from tallyline.llm.hard_negatives import mine_hard_negatives
from tallyline.llm.mixing import Mixture, assign_copies
from tallyline.llm.simhash import SimHash, find_near_duplicate_groups
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.top_k_search import quantize, top_inner_products
from tallyline.llm.vocabularies import tokenizer_file
from tallyline.sinks.outputs import Output, resolve_output_folder

MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.5, max_repeats=2)
SIMHASH_SETTINGS = SimHash(shingle_words=3, radius=3)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1

# Reference queries, in the DuckDB dialect, for the two jobs that can be expressed in SQL.
PAGE_ARCHIVES_SQL = """
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    original AS refers_to
FROM (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS original
    FROM pages
)"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM (
    SELECT
        asked.vec_id AS query_id,
        offered.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, offered.vector)]), 0)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
QUALIFY rank <= 5"""


def read_table(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    """Read the named Parquet table from the input directory."""
    return spark.read.parquet(f"{inputs}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_classifier(spark: SparkSession, inputs: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents outside the holdout split."""
    train_labels = read_table(spark, inputs, "labels").filter(~held_out())
    return quality_classifier.train(
        read_table(spark, inputs, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    docs = read_table(spark, inputs, "documents")
    score = quality_classifier.score(train_quality_classifier(spark, inputs))
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted",
        (F.col("score") >= quality_classifier.MIN_QUALITY_SCORE).cast("int"),
    )


def repetition_verdicts(spark: SparkSession, inputs: str) -> DataFrame:
    """Compute each document's text and repetition statistics, and flag whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality_rules.evaluate_rules(read_table(spark, inputs, "documents"))
    repetition_columns = (
        "repeat_chars",
        "longest_repeat",
        "unspaced_repeat_chars",
        "longest_unspaced_repeat",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", *repetition_columns
    )


def cross_entropy_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Score every document by cross-entropy difference between the high-quality documents and the corpus."""
    high_quality_labels = read_table(spark, inputs, "labels").filter(
        (F.col("quality") == 1) & ~held_out()
    )
    return cross_entropy_difference(
        read_table(spark, inputs, "documents"), Listed(high_quality_labels)
    )


def source_mix(spark: SparkSession, inputs: str) -> DataFrame:
    """Compute the number of words each document contributes to the mixture."""
    copy_counts = assign_copies(
        read_table(spark, inputs, "documents"), MIXTURE, carried=["doc_id", "source"]
    )
    return copy_counts.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "document.source",
    )


def simhash_groups(spark: SparkSession, inputs: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, inputs, "documents"), SIMHASH_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_id_files(
    spark: SparkSession,
    inputs: str,
    *,
    output: Output = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = resolve_output_folder(spark, output, "token_id_files")
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizers)
    write_token_files(
        read_table(spark, inputs, "documents"), output_dir, tokenizer, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_archives(
    spark: SparkSession, inputs: str, *, output: Output = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    output_dir = resolve_output_folder(spark, output, "page_archives")
    warc.write_archives(read_table(spark, inputs, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def section_token_counts(
    spark: SparkSession, inputs: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each line of every document."""
    docs = read_table(spark, inputs, "documents")
    ranks_file = tokenizer_file(BYTE_RANKS, tokenizers)
    return token_counts.count_section_tokens(
        docs, token_counts.line_sections("text"), ranks_file
    )


def nearest_embeddings(
    spark: SparkSession, inputs: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is a multiple of `query_every`."""
    vectors = read_table(spark, inputs, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def piece_round_trip(
    spark: SparkSession, inputs: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, returning digests of the token ids and decoded text."""
    model = tokenizer_file(SENTENCEPIECE_MODEL, tokenizers)
    return sentence_pieces.encode(
        read_table(spark, inputs, "documents"), model, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession,
    inputs: str,
    *,
    threshold: float = CosineSearch.threshold,
    recall: float = CosineSearch.recall,
) -> DataFrame:
    """Count each embedding's near duplicates by cosine similarity, and keep the first of each group.

    Set `recall` to 1 for an exact search.
    """
    return find_duplicate_groups(
        read_table(spark, inputs, "embeddings"), CosineSearch(threshold, recall)
    )


def hard_negatives(
    spark: SparkSession, inputs: str, *, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives for each embedding whose id is a multiple of `anchor_every`."""
    embeddings = read_table(spark, inputs, "embeddings").withColumn(
        "vector", quantize("embedding", 256)
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_every == 0)


def whitened_embeddings(
    spark: SparkSession, inputs: str, *, components: int = 32
) -> DataFrame:
    """Apply PCA whitening: project the embeddings onto their top principal components, scaled to unit variance."""
    embeddings = read_table(spark, inputs, "embeddings")
    model = whitening.fit(embeddings, components)
    metrics.record("whitening.explained", sum(model.explained))
    metrics.record("whitening.identity_error", model.identity_error(embeddings))
    return embeddings.select("vec_id", model.apply("embedding").alias("whitened"))


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        repetition_verdicts,
        cross_entropy_scores,
        source_mix,
        simhash_groups,
        token_id_files,
        page_archives,
        section_token_counts,
        nearest_embeddings,
        piece_round_trip,
        embedding_duplicates,
        hard_negatives,
        whitened_embeddings,
    )
}
