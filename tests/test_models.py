"""Model tests, evaluated on held-out rows or against synthetic ground truth."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tallyline import metrics
from tallyline.models import related
from tallyline.models.identities import person_histories
from tallyline.models.supervised import TIP_PREDICTOR, TRIP_FIELDS
from tallyline.plans import learning
from tallyline.sources.layouts import TRIPS
from tests.comparison import assert_same_rows, sql_rows
from tests.feeds import (
    make_book_rows,
    make_trip_line,
    make_visit_line,
    write_tables,
    write_text,
)
from tests.parallel import parametrize_concurrently

WORD_RULES = {"stop_words": ["the"], "delimiter_lines": [" "]}


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_tip_model_outperforms_mean_baseline(spark, medium, tmp_path):
    result = learning.tip_model(spark, medium, output=tmp_path / "out")
    expected = sql_rows(
        medium, "trips", "SELECT line_id, day(dropoff_ts) > 24, tip::DOUBLE FROM trips"
    )
    assert_same_rows(result.drop("predicted_tip"), expected)
    rows = to_pandas(result)
    held_out = rows[rows.held_out]
    mae = (held_out.tip - held_out.predicted_tip).abs().mean()
    assert np.isfinite(rows.predicted_tip).all()
    assert mae <= 0.4 * (held_out.tip - rows.tip[~rows.held_out].mean()).abs().mean()
    assert json.loads((tmp_path / "out" / "quality.json").read_text())[
        "mean_abs_error"
    ] == pytest.approx(mae)

    # The saved model must score trips with unseen or missing feature values.
    edge_cases = [
        make_trip_line("2023-03-01 08:00:00", "1", fare=fare, payment=payment)
        for fare in ("", "0", "-5")
        for payment in ("", "99")
    ]
    examples = TIP_PREDICTOR.examples(
        TRIPS.read(spark, write_text(tmp_path, trip_lines=edge_cases), *TRIP_FIELDS)
    )
    assert np.isfinite(
        to_pandas(TIP_PREDICTOR.score(examples, f"{tmp_path}/out/model")).predicted_tip
    ).sum() == len(edge_cases)


def planted_tips(flipped: bool) -> dict:
    """Build trips that are paid by card and tipped on even days. `flipped` inverts the held-out labels."""
    tipped = {day: (day % 2 == 0) != (flipped and day > 24) for day in range(1, 31)}
    lines = [
        make_trip_line(
            f"2023-03-{day} 8:0:0", str(2 * tipped[day]), payment=str(1 + day % 2)
        )
        for day in tipped
    ]
    return {"trip_lines": [*lines, "cut,line"]}


def planted_no_shows(flipped: bool) -> dict:
    """Build visits where appointments on even days are at 8:00 and are all no-shows."""
    no_show = {day: (day % 2 == 0) != (flipped and day > 24) for day in range(1, 31)}
    lines = [
        make_visit_line(
            arrival="" if no_show[day] else "?",
            appointment=f"3/{day}/2023 {8 + day % 2}:00",
        )
        for day in no_show
    ]
    return {"visit_lines": [*lines, make_visit_line(appointment="soon")]}


def planted_acceptance(flipped: bool) -> dict:
    """Build posts where questions with an even ID have a tag and an accepted answer."""
    accepted = {n: (n % 2 == 0) != (flipped and n % 5 == 0) for n in range(1, 31)}
    lines = [
        f"1,{n},{'99' if accepted[n] else ''},,,{'' if n % 2 else 'Easy'}"
        for n in accepted
    ]
    return {"post_lines": [*lines, "2,98,,97,,"]}


@parametrize_concurrently(
    ("job", "planted"),
    [
        (learning.tip_model, planted_tips),
        (learning.no_show_model, planted_no_shows),
        (learning.solved_question_model, planted_acceptance),
    ],
)
def test_learns_synthetic_rule_without_holdout_leakage(spark, tmp_path, job, planted):
    predictions, flipped_predictions = (
        [
            row[-1]
            for row in sorted(
                job(spark, write_text(tmp_path / str(flip), **planted(flip))).collect()
            )
        ]
        for flip in (False, True)
    )
    assert len(predictions) == 30
    assert max(predictions[0::2]) < 0.5 < min(predictions[1::2])
    assert flipped_predictions == pytest.approx(predictions, abs=1e-6)


@parametrize_concurrently(
    ("job", "view", "labels", "least_area"),
    [
        (
            learning.no_show_model,
            "visits",
            "SELECT line_id, day(appointment_ts) > 24, arrival_raw = '' FROM visits WHERE appointment_ts IS NOT NULL",
            0.68,
        ),
        (
            learning.solved_question_model,
            "questions",
            "SELECT question_id, question_id % 5 = 0, accepted_answer_id IS NOT NULL FROM questions",
            0.8,
        ),
    ],
    ids=["no_shows", "solved_questions"],
)
def test_classifiers_meet_min_auc_and_are_calibrated(
    spark, medium, job, view, labels, least_area
):
    with metrics.collect() as job_metrics:
        result = job(spark, medium)
    assert_same_rows(result.drop("probability"), sql_rows(medium, view, labels))
    rows = to_pandas(result.toDF("id", "held_out", "label", "probability"))
    training = rows[~rows.held_out]
    held_out = rows[rows.held_out]
    auc = area_under_roc(held_out.label, held_out.probability)
    assert rows.probability.between(0, 1).all()
    assert abs(training.probability.mean() - training.label.mean()) <= 0.01
    assert auc >= least_area
    assert job_metrics[f"{job.__name__}.quality"]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_question_clusters_explain_most_variance(spark, medium, tmp_path):
    result = learning.question_clusters(spark, medium, output=tmp_path / "centres")
    features_sql = (
        "SELECT question_id, score, answers, coalesce(best_score, 0) FROM questions"
    )
    assert_same_rows(
        result.drop("cluster"), sql_rows(medium, "questions", features_sql)
    )
    rows = to_pandas(result)
    raw_features = rows[["score", "answers", "best_score"]]
    features = np.sign(raw_features) * np.log1p(raw_features.abs())
    inertia = (
        ((features - features.groupby(rows.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    assert set(rows.cluster) == set(range(8))
    assert (rows.groupby(list(raw_features)).cluster.nunique() == 1).all()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/centres").select("cluster", "size"),
        Counter(rows.cluster).items(),
    )


@parametrize_concurrently(
    ("scores", "kinds"), [([], 0), ([""], 1), (["", "0", "-70", "70"], 3)]
)
def test_fewer_distinct_questions_than_clusters(spark, tmp_path, scores, kinds):
    inputs = write_text(
        tmp_path,
        post_lines=["junk", *(f"1,{n},,,{score}," for n, score in enumerate(scores))],
    )
    clusters = [
        row.cluster for row in learning.question_clusters(spark, inputs).collect()
    ]
    assert (len(clusters), len(set(clusters))) == (len(scores), kinds)


def test_missing_clique_edge_is_top_suggestion(spark, tmp_path):
    edges = {
        (a, b)
        for start in (10, 20)
        for a in range(start, start + 7)
        for b in range(start, start + 7)
    }
    lines = [f"{a}: {b} {b}" for a, b in edges - {(10, 11), (22, 25)}]
    inputs = write_text(tmp_path, link_lines=[*lines, "1: 1", "2:", "junk"])
    top_suggestions = learning.link_suggestions(
        spark, inputs, n=1, hold_out=False
    ).collect()
    assert {(10, 11, 1), (22, 25, 1)} <= set(map(tuple, top_suggestions))
    assert all(row.page >= 10 for row in top_suggestions)


def test_link_suggestion_recall_exceeds_popularity_baseline(spark, medium):
    edges = set(
        sql_rows(medium, "edges", "SELECT src, dst FROM edges WHERE src <> dst")
    )
    held_out = {edge for edge in edges if sum(edge) % 10 == 0}
    training = edges - held_out
    in_degree = Counter(dst for _, dst in training)
    popular = sorted(in_degree, key=lambda page: (in_degree[page], page), reverse=True)[
        :300
    ]
    baseline = {
        (page, target)
        for page in {src for src, _ in training}
        for target in [
            candidate
            for candidate in popular
            if candidate != page and (page, candidate) not in training
        ][:10]
    }

    with metrics.collect() as job_metrics:
        rows = learning.link_suggestions(spark, medium).collect()
    suggested = {(row.page, row.target) for row in rows}
    positions = defaultdict(list)
    for row in rows:
        positions[row.page].append(row.position)
    assert (
        len(suggested) == len(rows)
        and not suggested & training
        and all(page != target for page, target in suggested)
    )
    assert positions.keys() == {src for src, _ in training}
    assert all(
        sorted(ranks) == list(range(1, 11))[: len(ranks)]
        for ranks in positions.values()
    )
    assert len(suggested & held_out) >= 1.75 * len(baseline & held_out)
    assert job_metrics["link_suggestions.recovered_share"] == pytest.approx(
        len(suggested & held_out) / len(held_out)
    )


@parametrize_concurrently(("count", "topics"), [(2, 2), (3, 3), (4, 8)])
def test_recovers_synthetic_topics(spark, tmp_path, count, topics):
    rng = random.Random(3)
    true_topics = ("sea", "war", "art", "law")
    books = [
        (book, f"the {true_topics[book % count]}{rng.randrange(30)} very")
        for book in range(60)
        for _ in range(40)
    ]
    tables = {
        "book_lines": make_book_rows([*books, (60, "unique"), (61, None)]),
        **WORD_RULES,
    }
    doc_topics = to_pandas(
        learning.book_topics(spark, write_tables(tmp_path, tables), topics=topics)
    )
    assert doc_topics.groupby("book_id").share.sum().to_dict() == pytest.approx(
        dict.fromkeys(range(61), 1)
    )
    for book in (
        doc_topics.loc[doc_topics.groupby("book_id").share.idxmax()]
        .query("book_id < 60")
        .itertuples()
    ):
        assert {word[:3] for word in book.leading_words} == {
            true_topics[book.book_id % count]
        }


def test_top_topic_words_cooccur_in_books(spark, data_root, tmp_path):
    inputs = data_root / "sf0.1"
    postings = sql_rows(
        inputs,
        "book_words",
        "SELECT word, list(DISTINCT book_id) FROM book_words GROUP BY word",
    )
    books = {word: set(ids) for word, ids in postings}
    learning.book_topics(spark, inputs, output=tmp_path / "out")
    topics = [
        row.leading_words
        for row in spark.read.parquet(f"{tmp_path}/out/topics").collect()
    ]
    jaccard_scores = [
        np.mean(
            [
                len(books[a] & books[b]) / len(books[a] | books[b])
                for a, b in combinations(words, 2)
            ]
        )
        for words in topics
    ]
    assert len({word for words in topics for word in words}) >= 190
    assert np.median(jaccard_scores) >= 0.4


def test_name_variants_merge_only_with_sufficient_evidence(spark, tmp_path):
    # Synthetic visitors as (name, booking) pairs.
    visitors = [
        *[("MARLOWE,EDITH,K", f"M{number}") for number in range(6)],
        *[
            (name, "")
            for name in (
                "marlowe , Edith,k",
                "MARLOWE,EDITH,",
                "MARLOW,EDITH,K",
                "MARLOWE,EDYTH,K",
            )
        ],
        # Conflicting middle names, plus an ambiguous variant with no middle name.
        *[(f"STONE,PETER,{middle}", "") for middle in ("A", "B", "")],
        # String similarity is not enough for short names: LI and LU share a co-visitor, while WU and XU share nothing.
        *[
            ("LI,BO,", "L1"),
            ("LI,BO,", ""),
            ("LU,BO,", "L2"),
            ("FRIEND,AMY,", "L1"),
            ("FRIEND,AMY,", "L2"),
        ],
        *[("WU,AL,", ""), ("XU,AL,", "")],
        # Distinct people with near-identical names on the same booking.
        *[("HARTMANN,MARIA,J", "T1"), ("HARTMANN,MARTA,J", "T1")],
    ]
    lines = [
        make_visit_line(name, "", f"1/{n}/2022 9:00", f"HOST,{n}", booking)
        for n, (name, booking) in enumerate(visitors, 1)
    ]
    people = learning.visitor_identities(
        spark, write_text(tmp_path, visit_lines=[*lines, "cut,line"])
    ).collect()
    merged = {
        p.person: (p.spellings, p.first_ts.day, p.last_ts.day, p.visits)
        for p in people
        if p.spellings[1:]
    }
    edith_variants = [
        "MARLOW EDITH K",
        "MARLOWE EDITH ",
        "MARLOWE EDITH K",
        "MARLOWE EDYTH K",
        "marlowe   Edith k",
    ]
    assert merged == {
        "MARLOWE EDITH K": (edith_variants, 1, 10, 10),
        "LI BO ": (["LI BO ", "LU BO "], 14, 16, 3),
    }
    assert sum(row.visits for row in people) == len(lines)


def test_each_name_variant_resolves_to_one_person(spark, awkward):
    people = learning.visitor_identities(spark, awkward).collect()
    visit_counts = dict(
        sql_rows(
            awkward,
            "visits",
            "SELECT visitor, count(appointment_ts) FROM visits GROUP BY visitor",
        )
    )
    assert sorted(spelling for row in people for spelling in row.spellings) == sorted(
        visit_counts
    )
    assert all(
        row.person in row.spellings
        and row.visits == sum(map(visit_counts.get, row.spellings))
        for row in people
    )


def test_shared_covisitor_merges_names_in_small_groups_but_not_large_tours(spark):
    # Each of three short names has a variant in another group of the same size. The two groups share one synthetic co-visitor.
    group_sizes = {
        "LI,BO": 12,
        "LU,BO": 12,
        "WU,AL": 13,
        "XU,AL": 13,
        "NG,ED": 5000,
        "NO,ED": 5000,
    }
    group_dfs = []
    for name, size in group_sizes.items():
        filler_name_expr = f"hex(xxhash64(id, '{name}')) || ','"
        visitor_expr = f"CASE id WHEN 0 THEN '{name}' WHEN 1 THEN 'FRIEND,{name[-2:] * 3}' ELSE {filler_name_expr} END"
        group_dfs.append(
            spark.range(size).selectExpr(
                f"'{name}' AS booking", f"{visitor_expr} AS visitor"
            )
        )
    name_exprs = (
        "split(visitor, ',')[0] AS last_name",
        "split(visitor, ',')[1] AS first_name",
        "'' AS mid_name",
    )
    visits = reduce(DataFrame.union, group_dfs).selectExpr(
        "*", *name_exprs, "'TOUR DESK' AS host", "now() AS appointment_ts"
    )
    merged = person_histories(visits).where("size(spellings) > 1").select("spellings")
    assert_same_rows(merged, [(["LI,BO", "LU,BO"],), (["WU,AL", "XU,AL"],)])


def compute_cosine_similarities(input_dir) -> tuple[list[int], np.ndarray]:
    counts = pd.DataFrame(
        sql_rows(
            input_dir,
            "book_words",
            "SELECT book_id, word, count(*) FROM book_words GROUP BY ALL",
        )
    )
    (rows, books), (columns, _) = pd.factorize(counts[0]), pd.factorize(counts[1])
    tfidf = np.zeros((len(books), columns.max() + 1))
    tfidf[rows, columns] = (
        counts[2] * np.log(len(books) / np.bincount(columns))[columns]
    )
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
    return list(books), tfidf @ tfidf.T * (1 - np.eye(len(books)))


def test_related_books_approximate_nearest_neighbours(spark, data_root):
    books, similarities = compute_cosine_similarities(data_root / "sf0.1")
    rows = sorted(
        learning.related_books(spark, data_root / "sf0.1").collect(),
        key=lambda row: (row[0], row.position),
    )
    assert [row.similarity for row in rows] == pytest.approx(
        [similarities[tuple(map(books.index, row[:2]))] for row in rows]
    )
    assert rows == sorted(
        rows,
        key=lambda row: (row.book_id, -round(row.similarity, 6), -row.related_book_id),
    )
    assert {row.book_id for row in rows} == {
        book
        for book, top_score in zip(books, similarities.max(axis=1))
        if top_score > 0
    }
    assert (
        sum(row.similarity for row in rows)
        >= 0.95 * np.sort(similarities)[:, -5:].sum()
    )


def test_related_books_search_expands_until_quality_threshold_is_met(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(related, "FIRST_BREADTH", 1)
    monkeypatch.setattr(related, "REQUIRED_QUALITY", 0.9999)
    rng = random.Random(1)
    lines = [
        (book, " ".join(["all", *rng.sample("abcdefghijkl", 5)])) for book in range(12)
    ]
    inputs = write_tables(
        tmp_path,
        {
            "book_lines": make_book_rows([*lines, (12, "all alone"), (13, "the")]),
            **WORD_RULES,
        },
    )
    books, similarities = compute_cosine_similarities(inputs)
    result = learning.related_books(spark, inputs, n=1).select("book_id", "similarity")
    assert_same_rows(
        result,
        [
            (book, float(top_score))
            for book, top_score in zip(books, similarities.max(axis=1))
            if book < 12
        ],
    )


def write_zipf_corpus(directory, num_books: int):
    """Write Zipf-distributed books with no topic structure for the search to exploit. One book has many duplicates."""
    word_ids = np.random.default_rng(num_books).zipf(1.15, (num_books, 40)) % 5000
    lines = [
        (book, " ".join(f"w{word}" for word in word_ids[max(book, 8)]))
        for book in range(num_books)
    ]
    lines += [(-1, "alone"), (-2, "two"), (-3, "two")]
    return write_tables(directory, {"book_lines": make_book_rows(lines), **WORD_RULES})


def exact_neighbours(input_dir) -> list[tuple]:
    books, similarities = compute_cosine_similarities(input_dir)
    nearest = np.lexsort(
        (np.broadcast_to(books, similarities.shape), similarities.round(6))
    )[:, :-6:-1]
    ranked = (
        (i, j, rank)
        for i, neighbours in enumerate(nearest)
        for rank, j in enumerate(neighbours, 1)
    )
    return [
        (books[a], books[b], float(similarities[a, b]), rank)
        for a, b, rank in ranked
        if similarities[a, b]
    ]


def test_related_books_are_exact_at_full_recall(spark, tmp_path):
    inputs = write_zipf_corpus(tmp_path, 600)
    assert_same_rows(
        learning.related_books(spark, inputs, recall=1), exact_neighbours(inputs)
    )


def test_related_books_report_recall_and_meet_target_on_large_corpus(spark, tmp_path):
    inputs = write_zipf_corpus(tmp_path, 2500)
    with metrics.collect() as job_metrics:
        retrieved_pairs = {
            row[:2] for row in learning.related_books(spark, inputs).collect()
        }
    recall = np.mean([row[:2] in retrieved_pairs for row in exact_neighbours(inputs)])
    assert recall >= 0.9 and job_metrics[
        "related_books.audited_recall"
    ] == pytest.approx(recall, abs=0.04)


def test_pickup_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    hourly_sql = "SELECT pickup_zone, date_trunc('hour', pickup_ts), count(*) FROM trips WHERE {} GROUP BY ALL"
    counts = sql_rows(
        data_root / "sf0.1",
        "trips",
        hourly_sql.format("pickup_zone IS NOT NULL AND pickup_ts IS NOT NULL"),
    )
    counts, cutoff = {(zone, hour): n for zone, hour, n in counts}, datetime(
        2023, 4, 24
    )
    with metrics.collect() as job_metrics:
        rows = learning.zone_demand_forecast(spark, data_root / "sf0.1").collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 336 * len({zone for zone, hour in counts if hour < cutoff})
    )
    assert all(
        row.pickups == counts.get(row[:2], 0) and 0 <= row.forecast < 1e6
        for row in rows
    )
    week = timedelta(7)
    last_week = [
        counts.get((zone, cutoff - week + (hour - cutoff) % week), 0)
        for zone, hour, _, _ in rows
    ]
    pickups, forecast = np.array([row[2:] for row in rows]).T
    mse = {
        "forecast": np.mean((forecast - pickups) ** 2),
        "baseline": np.mean((last_week - pickups) ** 2),
    }
    assert mse["forecast"] <= 0.52 * mse["baseline"]
    assert job_metrics["zone_demand_forecast.errors"] == pytest.approx(mse)


def test_forecast_ignores_trips_after_cutoff_and_outlier_dates(spark, tmp_path):
    def run_forecast(*pickups: tuple[str, str]) -> list:
        lines = [
            make_trip_line("2023-05-01 0:0:0", "1", f"{time}:00:00", zone)
            for time, zone in pickups
        ]
        inputs = write_text(tmp_path / str(len(lines)), trip_lines=lines)
        return (
            learning.zone_demand_forecast(spark, inputs, hours=10)
            .where("pickups + forecast > 1e-9")
            .collect()
        )

    monday_pickups = [(f"2023-04-{day} 08", "7") for day in (3, 10, 17)] * 2
    out_of_range_pickups = [
        ("1970-01-01 03", "7"),
        ("2023-04-24 00", "7"),
        ("2023-04-24 08", "8"),
    ]
    expected = [
        (7, datetime(2023, 4, 24, 0), 1, 0.0),
        (7, datetime(2023, 4, 24, 8), 0, 2.0),
    ]
    assert_same_rows(run_forecast(*monday_pickups, *out_of_range_pickups), expected)
    assert run_forecast(*out_of_range_pickups[1:]) == []
