"""Incremental tables for current posts, post history, per-tag totals and answers joined to their questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.incremental.appends import read_batch_dates
from tallyline.operators.posts import (
    ANSWER,
    POST_FIELDS,
    QUESTION,
    THREAD_FIELDS,
    get_latest_posts,
    summarise_threads,
)
from tallyline.operators.versions import build_version_history
from tallyline.sources.layouts import POSTS
from tallyline.storage.tables import Change, Table

CURRENT_POSTS = Table(
    "posts",
    "post_id bigint, post_type bigint, accepted_answer_id bigint, parent_id bigint, score bigint, tag string, "
    "line_id bigint, first_delivered_at timestamp_ntz, delivered_at timestamp_ntz",
    key=("post_id",),
    place="post_id",
)


def merge_posts(change: Change, lines: DataFrame) -> None:
    """Upsert the latest record for each post, preserving its earliest delivery time."""
    updates = (
        POSTS.records(lines, *POST_FIELDS)
        .drop("line")
        .withColumn("first_delivered_at", F.col("delivered_at"))
    )
    change.merge(
        CURRENT_POSTS,
        updates,
        lambda df: get_latest_posts(df, first_seen="first_delivered_at"),
    )


_STATE = "post_type bigint, accepted_answer_id bigint, parent_id bigint, score bigint, tag string"

POST_STATES = Table(
    "post_states",
    f"post_id bigint, {_STATE}, line_id bigint, delivered_at timestamp_ntz",
    key=("post_id",),
    place="post_id",
)
POST_HISTORY = Table(
    "post_history",
    f"post_id bigint, version int, {_STATE}, line_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    key=("post_id",),
    place="post_id",
)


def merge_post_history(change: Change, lines: DataFrame) -> None:
    """Maintain the SCD Type 2 history of each post, recomputing all versions of the posts in the batch.

    This requires storing the state from every record: a no-op record starts a new version if a late-arriving record
    with different values sorts immediately before it.
    """
    _, states = change.merge(
        POST_STATES, POSTS.records(lines, *POST_FIELDS), lambda df: df
    )
    change.replace(
        POST_HISTORY,
        build_version_history(
            states, "post_id", [name for name in POST_FIELDS if name != "post_id"]
        ),
    )


THREADS = Table(
    "threads",
    "question_id bigint, question struct<delivered_at timestamp_ntz, line_id bigint, tag string, accepted boolean>, "
    "answers bigint",
    key=("question_id",),
    place="question_id",
)
TAG_TOTALS = Table(
    "tag_totals",
    "tag string, solved bigint, unsolved bigint, answers bigint",
    key=("tag",),
)


def merge_tag_totals(change: Change, lines: DataFrame) -> None:
    """Update per-tag question and answer counts by retracting each changed thread's old counts and adding the new."""
    before, after = change.merge(
        THREADS,
        summarise_threads(POSTS.records(lines, *THREAD_FIELDS)),
        _aggregate_threads,
    )
    change.add_up(
        TAG_TOTALS,
        _tag_total_deltas(after, 1).union(_tag_total_deltas(before, -1)),
        keep="solved + unsolved > 0",
    )


def _aggregate_threads(threads: DataFrame) -> DataFrame:
    return threads.groupBy("question_id").agg(
        F.max("question").alias("question"), F.sum("answers").alias("answers")
    )


def _tag_total_deltas(threads: DataFrame, sign: int) -> DataFrame:
    return threads.filter("question IS NOT NULL").selectExpr(
        "question.tag",
        f"IF(question.accepted, {sign}, 0) AS solved",
        f"IF(question.accepted, 0, {sign}) AS unsolved",
        f"{sign} * answers AS answers",
    )


# An answer record is joined to the question records delivered at most this many days before or after it.
MATCH_WINDOW_DAYS = 30

THREAD_LINES = Table(
    "thread_lines",
    "question_id bigint, post_type bigint, post_id bigint, line_id bigint, tag string, delivered_at timestamp_ntz, "
    "delivered_on date",
    date_column="delivered_on",
)
TAGGED_ANSWERS = Table(
    "tagged_answers",
    "answer_line_id bigint, question_line_id bigint, answer_id bigint, question_id bigint, tag string",
)


def merge_tagged_answers(change: Change, lines: DataFrame) -> None:
    """Incrementally join answers to questions, appending the pairs in which at least one record is new.

    Existing records are only read for dates within the match window. Unlike a stream-stream join, this does not drop
    out-of-order data, and adaptive query execution can split a skewed question's answers across tasks.
    """
    posts = POSTS.records(lines, *THREAD_FIELDS).filter(
        f"post_type IN ({QUESTION}, {ANSWER})"
    )
    question_id = F.expr(f"IF(post_type = {QUESTION}, post_id, parent_id)")
    new = change.append(
        THREAD_LINES,
        posts.withColumns(
            {"question_id": question_id, "delivered_on": clock.date_of("delivered_at")}
        ),
    )
    old = read_batch_dates(change, THREAD_LINES, new, margin=MATCH_WINDOW_DAYS)
    change.append(
        TAGGED_ANSWERS,
        _join_answers_to_questions(new, old.union(new)).union(
            _join_answers_to_questions(old, new)
        ),
    )


def _join_answers_to_questions(
    answer_lines: DataFrame, question_lines: DataFrame
) -> DataFrame:
    answers = answer_lines.filter(f"post_type = {ANSWER}").selectExpr(
        "question_id",
        "line_id AS answer_line_id",
        "post_id AS answer_id",
        "delivered_at AS answered_at",
    )
    questions = question_lines.filter(f"post_type = {QUESTION}").selectExpr(
        "question_id", "line_id AS question_line_id", "tag", "delivered_at AS asked_at"
    )
    within_window = f"abs(answered_at - asked_at) <= INTERVAL {MATCH_WINDOW_DAYS} DAYS"
    return answers.join(questions, "question_id").filter(within_window)
