"""Test the corpus pipeline end to end, and each stage on edge-case and empty inputs."""

from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyline import metrics
from tallyline.llm import jobs
from tallyline.llm.vocabularies import tokenizer_file
from tests.llm.corpus import prose, table
from tests.parallel import parametrize_concurrently


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 300) for doc_id in range(60)}
    garbled = {
        doc_id: "@@ ".join(prose(doc_id, 300).split()) for doc_id in range(100, 130)
    }
    duplicates = {203: clean[7], 204: clean[8].replace(".\n", ". ")}
    unlabeled = {200: prose(200, 50) * 4, 201: "too short", 202: None, **duplicates}
    rows = [
        (doc_id, text, f"source{doc_id % 3}")
        for doc_id, text in (clean | garbled | unlabeled).items()
    ]
    table(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | garbled if doc_id % 2
    ]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    with metrics.collect() as stats:
        result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert stats["quality_classifier.rows"] <= 65
    assert (stats["quality_rules.rows"], stats["simhash_near_dedup.rows"]) == (62, 60)
    # The first source is capped at 40 copies, and the other two split the remaining 50 in a 2:1 ratio.
    source_counts = Counter(row.doc_id % 3 for row in result)
    assert (
        source_counts[0] == 40
        and source_counts[1] in (33, 34)
        and source_counts[2] in (16, 17)
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(jobs.SENTENCEPIECE_MODEL))
    )
    assert all(
        row.ids == tokenizer.encode(clean[row.doc_id]) and row.n_tokens == len(row.ids)
        for row in result
    )


def test_classifier_scores_new_batch_by_text_not_doc_id(spark, tmp_path):
    def make_batch(first_seed: int, clean_parity: int) -> list[tuple]:
        texts = enumerate(prose(first_seed + offset, 200) for offset in range(40))
        return [
            (doc_id, text if doc_id % 2 == clean_parity else "@@ ".join(text.split()))
            for doc_id, text in texts
        ]

    table(spark, make_batch(0, clean_parity=1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered_df = corpus_pipeline.classify_quality(
        spark, table(spark, make_batch(100, clean_parity=0)), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 40, 2))


@parametrize_concurrently(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_and_empty_inputs(
    spark, odd_docs, tmp_path, name, stage
):
    # Label the prose as high quality and the short edge-case texts as low quality.
    labels = [
        *((doc_id, int(doc_id >= 100)) for doc_id in (*range(17), *range(100, 111))),
        (111, None),
    ]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = odd_docs.withColumn("source", F.expr("IF(doc_id % 2 = 0, 'even', NULL)"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(spark, docs, str(tmp_path))
    rows = result_df.collect()
    assert rows and stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    if name == "quality_classifier":
        # Edge-case text 6 is normal prose apart from its whitespace, so either prediction is acceptable.
        doc_id_counts = Counter(row.doc_id for row in rows if row.doc_id != 6)
        assert doc_id_counts == Counter(
            [*range(100, 112), 2**62 + 1, -7, -7, -7, 200, 200, None]
        )
