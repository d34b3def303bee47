"""Question and answer statistics per thread and per tag, and validation of accepted answers.

Answers are aggregated before they are joined to questions, so a question with a third of all answers costs no more than
any other.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import clock
from tallyline.operators.as_of import as_of_join
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import (
    take_first_rows,
    top_per_group,
    histogram_quantile,
)
from tallyline.operators.versions import build_version_history
from tallyline.storage.scratch import materialize, materialize_with_metrics

# The two post types that make up a thread.
QUESTION = 1
ANSWER = 2

THREAD_FIELDS = ("post_type", "post_id", "accepted_answer_id", "parent_id", "tag")
POST_FIELDS = (
    "post_type",
    "post_id",
    "accepted_answer_id",
    "parent_id",
    "score",
    "tag",
)
TAG_STATS_COLUMNS = (
    "tag",
    "solved",
    "avg_answers_solved",
    "unsolved",
    "avg_answers_unsolved",
)


def summarise_threads(posts: DataFrame) -> DataFrame:
    """Return the answer record count and the latest question record (struct ``question``) per ``question_id``.

    ``ever_accepted`` is true if any record of the question has an accepted answer id. Summaries of different
    deliveries can be merged with ``sum(answers)`` and ``max(question)``.
    """
    question_struct = (
        "struct(delivered_at, line_id, tag, accepted_answer_id IS NOT NULL AS accepted)"
    )
    return (
        posts.filter(f"post_type IN ({QUESTION}, {ANSWER})")
        .groupBy(
            F.expr(f"IF(post_type = {QUESTION}, post_id, parent_id) AS question_id")
        )
        .agg(
            F.expr(
                f"max(IF(post_type = {QUESTION}, {question_struct}, NULL)) AS question"
            ),
            F.expr(f"count_if(post_type = {ANSWER}) AS answers"),
            F.expr(
                f"any(post_type = {QUESTION} AND accepted_answer_id IS NOT NULL) AS ever_accepted"
            ),
        )
    )


def build_threads(posts: DataFrame) -> DataFrame:
    """Return one row per question id or answer parent id. The tag is empty if there is no question record."""
    return summarise_threads(posts).selectExpr(
        "question_id",
        "question IS NOT NULL AS has_question",
        "nvl(question.tag, '') AS tag",
        "nvl(question.accepted, false) AS accepted",
        "answers",
        "ever_accepted",
    )


def _aggregate_by_solved_status(threads: DataFrame, is_solved: Column) -> DataFrame:
    """Compute `TAG_STATS_COLUMNS`, plus the totals ``answers_solved`` and ``answers_unsolved``."""
    aggregates = []
    for status, condition in (("solved", is_solved), ("unsolved", ~is_solved)):
        answers = F.when(condition, F.col("answers"))
        aggregates += [
            F.count(answers).alias(status),
            F.sum(answers).alias(f"answers_{status}"),
            F.avg(answers).alias(f"avg_answers_{status}"),
        ]
    return threads.groupBy("tag").agg(*aggregates)


def tag_popularity(threads: DataFrame) -> DataFrame:
    """Aggregate solved and unsolved threads per tag. Solved requires an answer and ``ever_accepted``."""
    return _aggregate_by_solved_status(threads, F.expr("ever_accepted AND answers > 0"))


def compute_tag_acceptance(threads: DataFrame, n: int = 30) -> DataFrame:
    """Return the top `n` tags by solved questions. Solved only requires an accepted id; orphan answers are dropped."""
    tag_stats = _aggregate_by_solved_status(
        threads.filter("has_question"), F.col("accepted")
    )
    return take_first_rows(
        tag_stats.select(*TAG_STATS_COLUMNS), n, -F.col("solved"), "tag"
    )


def compute_tag_status_averages(threads: DataFrame) -> DataFrame:
    """Compute question count, answer count and average answers per question, by tag and accepted status."""
    return (
        threads.filter("has_question")
        .groupBy("tag", "accepted")
        .agg(F.count("*").alias("questions"), F.sum("answers").alias("answers"))
        .withColumn("avg_answers", F.expr("answers / questions"))
    )


def get_latest_posts(posts: DataFrame, first_seen: str = "delivered_at") -> DataFrame:
    """Return the latest record for each post, with the post's earliest `first_seen` as ``first_delivered_at``."""
    record = F.struct(
        "delivered_at", "line_id", *(name for name in POST_FIELDS if name != "post_id")
    )
    latest = posts.groupBy("post_id").agg(
        F.max(record).alias("latest"), F.min(first_seen).alias("first_delivered_at")
    )
    return latest.select("post_id", "latest.*", "first_delivered_at")


def join_answer_stats(latest_posts: DataFrame) -> DataFrame:
    """Join each question to its answer count, best answer score and best answer id. Null scores count as 0."""
    answer_stats = (
        latest_posts.filter(f"post_type = {ANSWER}")
        .groupBy(F.col("parent_id").alias("post_id"))
        .agg(
            F.count("*").alias("answers"),
            F.expr("max(struct(nvl(score, 0) AS score, post_id AS id)) AS best"),
        )
    )
    return (
        latest_posts.filter(f"post_type = {QUESTION}")
        .join(answer_stats, "post_id", "left")
        .selectExpr(
            "post_id AS question_id",
            "tag",
            "accepted_answer_id",
            "accepted_answer_id IS NOT NULL AS accepted",
            "nvl(score, 0) AS score",
            "nvl(answers, 0) AS answers",
            "best.score AS best_score",
            "best.id AS best_answer_id",
        )
    )


def audit_accepted_answers(latest_posts: DataFrame) -> DataFrame:
    """Classify each accepted answer as ``missing``, ``other_question`` (wrong parent), ``outscored`` or ``best``."""
    answers = latest_posts.filter(f"post_type = {ANSWER}").selectExpr(
        "post_id AS accepted_answer_id", "parent_id", "nvl(score, 0) AS accepted_score"
    )
    questions = join_answer_stats(latest_posts).filter("accepted")
    return join_lookup(questions, answers, ["accepted_answer_id"], "left").selectExpr(
        "question_id",
        "accepted_answer_id",
        "answers",
        "best_score",
        """CASE WHEN parent_id IS NULL THEN 'missing'
                WHEN parent_id != question_id THEN 'other_question'
                WHEN accepted_score < best_score THEN 'outscored'
                ELSE 'best' END AS status""",
    )


def get_top_questions_per_tag(latest_posts: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most answered questions per tag, breaking ties by highest id."""
    questions = join_answer_stats(latest_posts).select(
        "question_id", "tag", "answers", "accepted", "best_answer_id"
    )
    return top_per_group(
        questions, ["tag"], n, F.desc("answers"), F.desc("question_id")
    )


def compute_tag_answer_delays(latest_posts: DataFrame) -> DataFrame:
    """Compute total and answered question counts per tag, with the median and p90 of days to first answer.

    Posts have no event timestamp, so delays are measured between first deliveries. An answer delivered before its
    question counts as 0 days. Percentiles are exact, computed from a histogram of the delays.
    """
    first_answers = (
        latest_posts.filter(f"post_type = {ANSWER}")
        .groupBy(F.col("parent_id").alias("post_id"))
        .agg(F.min("first_delivered_at").alias("answered_at"))
    )
    days = F.expr(
        "nvl2(answered_at, greatest(datediff(date(answered_at), date(first_delivered_at)), 0), NULL) AS days"
    )
    questions = latest_posts.filter(f"post_type = {QUESTION}").join(
        first_answers, "post_id", "left"
    )
    histogram = questions.groupBy("tag", days).count()
    answered = F.sum(F.expr("nvl2(days, count, 0)"))
    by_tag = Window.partitionBy("tag")
    return (
        histogram.withColumns(
            {
                "so_far": answered.over(by_tag.orderBy("days")),
                "total": answered.over(by_tag),
            }
        )
        .groupBy("tag")
        .agg(
            F.sum("count").alias("questions"),
            answered.alias("answered"),
            histogram_quantile("days", Fraction(1, 2)).alias("median_days"),
            histogram_quantile("days", Fraction(9, 10)).alias("p90_days"),
        )
    )


def count_monthly_questions_per_tag(posts: DataFrame) -> DataFrame:
    """Return month-end snapshots of question counts per tag as (tag, month_start, questions, accepted).

    Snapshots are not computed month by month. Each question version emits a +1 delta when it becomes valid and a -1
    when it expires, and the running totals of these deltas have at most one row per tag and month.
    """
    records, metrics = materialize_with_metrics(
        posts.drop("line").withColumn(
            "accepted", F.expr("int(accepted_answer_id IS NOT NULL)")
        ),
        last_month=F.max(clock.month_of("delivered_at")),
    )
    deltas = "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)"
    by_month = Window.partitionBy("tag").orderBy("month")
    end_month = F.coalesce(
        F.add_months(F.lead("month").over(by_month), -1), F.lit(metrics["last_month"])
    )
    return (
        build_version_history(records, "post_id", ["post_type", "tag", "accepted"])
        .filter(f"post_type = {QUESTION}")
        .selectExpr("tag", "accepted", deltas)
        .filter("moment IS NOT NULL")
        .groupBy("tag", clock.month_of("moment").alias("month"))
        .agg(
            F.expr("sum(step) AS questions"), F.expr("sum(step * accepted) AS accepted")
        )
        .withColumns(
            {
                "until": end_month,
                **{
                    name: F.sum(name).over(by_month)
                    for name in ("questions", "accepted")
                },
            }
        )
        .filter("questions > 0")
        .selectExpr(
            "tag",
            "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month_start",
            "questions",
            "accepted",
        )
    )


def join_question_state(posts: DataFrame) -> DataFrame:
    """As-of join each answer record to its question's latest record from the same or an earlier delivery.

    ``status`` is ``known`` on a match, ``early`` if the question only arrived later, and ``orphan`` if it never did.
    """
    state_cols = ["tag", "score", "accepted_answer_id"]
    question_id = f"IF(post_type = {QUESTION}, post_id, parent_id) AS question_id"
    records = materialize(
        posts.selectExpr(
            "post_type", question_id, "delivered_at", "line_id", "post_id", *state_cols
        )
    )
    answers = records.filter(f"post_type = {ANSWER}").drop("post_type", *state_cols)
    questions = records.filter(f"post_type = {QUESTION}").drop("post_type", "post_id")
    return as_of_join(
        answers, questions, ["question_id"], "delivered_at", tie_break=["line_id"]
    ).selectExpr(
        "line_id AS answer_line_id",
        "post_id AS answer_id",
        "question_id",
        "CASE WHEN before IS NOT NULL THEN 'known' WHEN after IS NOT NULL THEN 'early' ELSE 'orphan' END AS status",
        "before.line_id AS question_line_id",
        *(f"before.{name}" for name in state_cols),
    )
