"""Test source mixing against hand-computed targets and systematic sampling invariants."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline.functions.draws import lot
from tallyline.llm import jobs
from tallyline.llm.mixing import Mixture, assign_copies, mix
from tests.comparison import assert_same_rows
from tests.llm.corpus import table, split_words
from tests.parallel import parametrize_concurrently

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def group_by_source(rows) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


@parametrize_concurrently(
    ("mixture", "targets"),
    [
        # B hits its cap immediately. Its excess brings the null source to its cap, and the other two split the remainder.
        (
            Mixture((5, 2, 1), 1.5),
            {"B": 20, "a": 530 * 2 / 3, "𠀋": 530 / 3, None: 500},
        ),
        (Mixture((1,), 3), {"B": 20, "a": 480, "𠀋": 400, None: 500}),
        (
            Mixture({"a": 3, None: 1, "missing": 9}, 0.4, max_repeats=1),
            {"B": 0, "a": 210, "𠀋": 0, None: 70},
        ),
        (Mixture({"a": 0}), {"B": 0, "a": 0, "𠀋": 0, None: 0}),
    ],
)
def test_targets_redistribute_excess_from_capped_sources(spark, mixture, targets):
    sizes = {"a": 240, None: 250, "𠀋": 200, "B": 10}
    docs = table(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        SOURCE_DOCS_SCHEMA,
    )
    rows = assign_copies(docs, mixture).collect()
    assert {row.document.source: row.source_size for row in rows} == sizes
    assert {row.document.source: row.target for row in rows} == pytest.approx(targets)


def test_copy_counts_match_sequential_prefix_sum_per_source(spark):
    input_rows = [
        (doc_id, "w " * (doc_id**2 % 97), ("a", "b", None)[doc_id % 7 % 3])
        for doc_id in range(900)
    ]
    docs = table(spark, input_rows, SOURCE_DOCS_SCHEMA).withColumn(
        "lot", lot(3, "doc_id", "text")
    )
    docs = docs.withColumn("offset", lot(3, F.expr("nvl(concat('0', source), '1')")))
    rows = (
        assign_copies(docs, Mixture((5, 2, 1), 1.1, seed=3))
        .select("document.*", "*")
        .collect()
    )
    for group in group_by_source(rows).values():
        # Sampling rates and offsets are multiples of 2**-24, so these sums are exact.
        rate = round(group[0].target / group[0].source_size * 2**24) / 2**24
        running_total = group[0].offset % 2**24 / 2**24
        for row in sorted(group, key=lambda row: (row.size, row.lot)):
            previous_total = running_total
            running_total = running_total + rate * (row.size > 0)
            assert row.copies == math.floor(running_total) - math.floor(previous_total)
    assert {row.copies for row in rows} == {0, 1, 2}


def test_source_mix_job_meets_each_target_within_tolerance(spark, medium):
    result = jobs.source_mix(spark, medium).collect()
    sizes = [
        (row.doc_id, len(split_words(row.text)))
        for row in jobs.read_table(spark, medium, "documents").collect()
    ]
    assert_same_rows([row[:2] for row in result], sizes)
    assert sum(
        rows[0].target for rows in group_by_source(result).values()
    ) == pytest.approx(1.5 * sum(dict(sizes).values()))
    for rows in group_by_source(result).values():
        rate = rows[0].target / rows[0].source_size
        assert rate <= 2 and {row.copies for row in rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row["size"] for row in rows
        )


def test_skewed_source_with_identical_texts_is_spread_across_partitions(
    spark, settings, capsys
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", "'same text' AS text", "'hot' AS source"
    )
    copies_df = assign_copies(docs, Mixture((1,), total_share=1.25))
    partition_totals = (
        copies_df.groupBy(F.spark_partition_id())
        .agg(F.sum("copies").alias("copies"))
        .collect()
    )
    assert sum(row.copies for row in partition_totals) == 500_000
    assert max(row.copies for row in partition_totals) < 0.35 * 500_000
    copies_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_sampling_depends_on_seed_but_not_partitioning(spark, settings):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('w ', id % 7) AS text", "string(id % 3) AS source"
    )
    baseline = mix(docs, Mixture((5, 2, 1))).collect()
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(mix(docs.repartition(5), Mixture((5, 2, 1))), baseline)
    assert Counter(mix(docs, Mixture((5, 2, 1), seed=1)).collect()) != Counter(baseline)


def test_preserves_values_of_edge_case_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("source", F.expr("IF(doc_id % 2 = 0, '', NULL)"))
    assert_same_rows(
        mix(docs, Mixture((1,), total_share=2)),
        2 * [row for row in docs.collect() if split_words(row.text)],
    )
    assert mix(no_docs, jobs.MIXTURE).isEmpty()


def test_corpus_without_words_gets_zero_copies(spark):
    copies_df = assign_copies(
        table(spark, [(1, None, "a"), (2, " ", None)], SOURCE_DOCS_SCHEMA), jobs.MIXTURE
    )
    assert_same_rows(copies_df.drop("document"), [(0, 0, 0.0, 0)] * 2)


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": math.nan}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)
