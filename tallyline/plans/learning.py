"""Machine learning jobs: prediction, forecasting, clustering, topic modelling, recommendation and entity resolution."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline import metrics
from tallyline.models import (
    demand,
    identities,
    question_kinds,
    related,
    suggestions,
    supervised,
)
from tallyline.models.topics import fit_topic_model
from tallyline.operators.graph.adjacency import LinkGraph
from tallyline.operators.posts import join_answer_stats
from tallyline.operators.words import compute_tf_idf
from tallyline.plans.posts import current_posts
from tallyline.sinks.outputs import Output, require_new_output_folder
from tallyline.sources.feeds import Inputs, read_feed
from tallyline.sources.graphs import read_adjacency_lists
from tallyline.sources.layouts import TRIPS, VISITS
from tallyline.sources.side_inputs import read_word_rules
from tallyline.storage import files
from tallyline.storage.scratch import materialize, write_table


def _train_and_score(
    predictor: supervised.Predictor, rows: DataFrame, folder: str, job: str
) -> DataFrame:
    """Write ``model``, ``predictions`` and ``quality.json`` under `folder`, and return the predictions."""
    examples = materialize(predictor.examples(rows))
    predictor.train(examples, f"{folder}/model")
    predictions = write_table(
        predictor.score(examples, f"{folder}/model"), f"{folder}/predictions"
    )
    eval_metrics = predictor.quality(predictions)
    files.write_note(
        rows.sparkSession, f"{folder}/quality.json", json.dumps(eval_metrics)
    )
    metrics.record(f"{job}.quality", eval_metrics)
    return predictions


def tip_model(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Predict each trip's tip from its fare, payment type, vendor, hour and zone. Days after the 24th are held out."""
    folder = require_new_output_folder(spark, output, "tip_model")
    return _train_and_score(
        supervised.TIP_PREDICTOR,
        TRIPS.read(spark, inputs, *supervised.TRIP_FIELDS),
        folder,
        "tip_model",
    )


def no_show_model(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Predict visitor no-shows from booking features only. Days after the 24th are held out."""
    folder = require_new_output_folder(spark, output, "no_show_model")
    visits = VISITS.read(spark, inputs, *supervised.VISIT_FIELDS)
    return _train_and_score(
        supervised.NO_SHOW_PREDICTOR, visits, folder, "no_show_model"
    )


def solved_question_model(
    spark: SparkSession, inputs: Inputs, *, output: Output = None
) -> DataFrame:
    """Predict from tag, score and answers whether a question has an accepted answer. Every fifth id is held out."""
    folder = require_new_output_folder(spark, output, "solved_question_model")
    questions = join_answer_stats(current_posts(spark, inputs))
    return _train_and_score(
        supervised.SOLVED_QUESTION_PREDICTOR, questions, folder, "solved_question_model"
    )


def question_clusters(
    spark: SparkSession,
    inputs: Inputs,
    *,
    kinds: int = 8,
    seed: int = 0,
    output: Output = None,
) -> DataFrame:
    """Group questions into `kinds` clusters by score and answer statistics, and write cluster centroids and sizes."""
    folder = require_new_output_folder(spark, output, "question_clusters")
    questions = join_answer_stats(current_posts(spark, inputs)).select(
        "question_id", *question_kinds.FEATURE_COLUMNS
    )
    assignments = question_kinds.assign_clusters(
        materialize(questions.fillna({"best_score": 0})), kinds, seed
    )
    write_table(question_kinds.centres(assignments), folder)
    return assignments


def book_topics(
    spark: SparkSession,
    inputs: Inputs,
    *,
    topics: int = 20,
    seed: int = 0,
    output: Output = None,
) -> DataFrame:
    """Fit a topic model and return each book's topic distribution joined with each topic's top words.

    Writes the top words to ``topics`` and the distributions to ``mixes``.
    """
    folder = require_new_output_folder(spark, output, "book_topics")
    words = read_word_rules(spark, inputs).words(
        read_feed(spark, inputs, "book_lines"), "book_id"
    )
    top_words, topic_distributions = fit_topic_model(words, topics, seed=seed)
    joined = write_table(topic_distributions, f"{folder}/mixes").join(
        write_table(top_words, f"{folder}/topics"), "topic"
    )
    return joined.select("book_id", "topic", "share", "leading_words")


def related_books(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n: int = 5,
    recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Recommend up to `n` related books for each book by TF-IDF similarity.

    `recall` is the target fraction of true nearest neighbours to find, measured on a sample. Use 1 for exact results.
    """
    words = read_word_rules(spark, inputs).words(
        read_feed(spark, inputs, "book_lines"), "book_id"
    )
    return related.related_books(compute_tf_idf(words), n, recall, seed)


def zone_demand_forecast(
    spark: SparkSession,
    inputs: Inputs,
    *,
    cut_off: str = "2023-04-24",
    hours: int = 336,
) -> DataFrame:
    """Forecast pickups per zone for `hours` hours starting at `cut_off`, and return forecasts alongside actuals."""
    trips = TRIPS.read(spark, inputs, "pickup_ts", "pickup_zone")
    return demand.forecast_pickups(trips, datetime.fromisoformat(cut_off), hours)


def link_suggestions(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n: int = 10,
    hold_out: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Suggest up to `n` new links for each page that already has links.

    With `hold_out`, links whose source and target ids sum to a multiple of 10 are held out, and the recall of the
    suggestions on those links is recorded as a metric.
    """
    holdout_condition = "(page + target) % 10 = 0" if hold_out else "false"
    adjacency_lists = materialize(
        read_adjacency_lists(spark, inputs).selectExpr(
            "page",
            f"filter(targets, target -> target != page AND NOT ({holdout_condition})) AS visible",
            f"filter(targets, target -> target != page AND {holdout_condition}) AS hidden",
        )
    )
    train_graph = LinkGraph(adjacency_lists.selectExpr("page", "visible AS targets"))
    suggested_links = materialize(suggestions.suggest_links(train_graph, n, seed))
    holdout_links = adjacency_lists.selectExpr("page", "explode(hidden) AS target")
    metrics.record(
        "link_suggestions.recovered_share",
        suggestions.recovered_share(suggested_links, holdout_links),
    )
    return suggested_links


def visitor_identities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve name variants to one identity per person, and return each person's visit history."""
    return identities.person_histories(
        VISITS.read(spark, inputs, *identities.VISIT_FIELDS)
    )
