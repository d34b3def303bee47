"""Three predictors that share one workflow: train, save, reload, score, and evaluate on held-out rows.

Each is a linear model over hashed features. Feature hashing needs no pass to index categories, handles unseen values at
scoring time, and keeps the model size independent of the data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import clock

# Rows dated after this day of their month are held out.
LAST_TRAINING_DAY = 24

TRIP_FIELDS = ("dropoff_ts", "pickup_zone", "payment_type", "fare", "tip")
VISIT_FIELDS = (
    "arrival_raw",
    "appointment_ts",
    "booked_ts",
    "access_type",
    "group_size",
    "building",
)

_FEATURE_PREFIX = "feature_"


@dataclass(frozen=True)
class Predictor:
    """Defines how the model for one target is trained, applied and evaluated.

    `examples` builds rows with ``held_out``, a ``label`` in [0, 1] and the features. `result` converts the model's output
    into the rows to return, and `quality` computes evaluation metrics on the held-out subset of those rows.
    """

    examples: Callable[[DataFrame], DataFrame]
    hashed_features: int
    learner: Callable[[], Estimator]
    result: Callable[[DataFrame], DataFrame]
    quality: Callable[[DataFrame], dict[str, float | None]]

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model on the rows that are not held out, and save it."""
        # Add one featureless example per label as a weak prior, so the fit is well defined with little or no data.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label"
        )
        feature_cols = [
            name for name in examples.columns if name.startswith(_FEATURE_PREFIX)
        ]
        training = examples.filter("NOT held_out").select("label", *feature_cols)
        hasher = FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=self.hashed_features,
        )
        Pipeline(stages=[hasher, self.learner()]).fit(
            training.unionByName(prior, allowMissingColumns=True)
        ).save(path)

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Load the saved model and apply it to `examples`."""
        return self.result(PipelineModel.load(path).transform(examples))


def _features(columns: Mapping[str, Column]) -> list[Column]:
    """Add the feature prefix to each column. Numbers are treated as continuous, strings as categorical; nulls are ignored."""
    return [
        column.alias(f"{_FEATURE_PREFIX}{name}") for name, column in columns.items()
    ]


def _to_categorical(column: Column | str) -> Column:
    return F.concat_ws("", column)


def signed_log(name: str) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses heavy tails on both sides of zero."""
    return F.expr(f"signum({name}) * log1p(abs({name}))")


def _positive_class_probability() -> Column:
    return vector_to_array("probability")[1].alias("probability")


def _build_classifier() -> Estimator:
    # Without standardisation, regularisation shrinks the coefficients of rare categories most.
    return LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=40, tol=1e-4
    )


def _build_ranking_evaluator(
    label_col: str,
) -> Callable[[DataFrame], dict[str, float | None]]:
    def evaluate(scored: DataFrame) -> dict[str, float | None]:
        held_out = scored.filter("held_out").selectExpr(
            f"double({label_col}) AS label", "probability"
        )
        stats = held_out.selectExpr(
            "count(*) AS held_out_rows",
            "avg(label) AS observed_share",
            "avg(probability) AS predicted_share",
        ).first()
        has_both_classes = stats["observed_share"] not in (None, 0, 1)
        auc = (
            BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
                held_out
            )
            if has_both_classes
            else None
        )
        return {**stats.asDict(), "area_under_roc": auc}

    return evaluate


# The label is the tip-to-fare ratio, capped at 1 so that a few outliers do not distort the fit.
# Trips with a null or zero fare use this amount as the denominator instead.
_DEFAULT_FARE = 10.0
_PREDICTED_TIP = "base * greatest(prediction, 0) AS predicted_tip"


def _build_tip_examples(trips: DataFrame) -> DataFrame:
    base_fare = F.expr(f"nvl(nullif(double(fare), 0), {_DEFAULT_FARE}D)")
    is_card_payment = F.expr("payment_type = 1")
    card_features = {
        "vendor": F.col("vendor"),
        "hour": F.hour("dropoff_ts"),
        "zone": F.col("pickup_zone"),
    }
    return trips.select(
        "line_id",
        (F.day(clock.date_of("dropoff_ts")) > LAST_TRAINING_DAY).alias("held_out"),
        F.expr("double(tip) AS tip"),
        base_fare.alias("base"),
        F.greatest(F.least(F.col("tip") / base_fare, F.lit(1.0)), F.lit(0.0)).alias(
            "label"
        ),
        *_features({"payment": _to_categorical("payment_type")}),
        *_features(
            {
                f"card_{name}": F.when(is_card_payment, _to_categorical(column))
                for name, column in card_features.items()
            }
        ),
    )


def _evaluate_tip_predictions(scored: DataFrame) -> dict[str, float | None]:
    training_mean = scored.filter("NOT held_out").agg(F.avg("tip")).scalar()
    errors = scored.filter("held_out").select(
        F.expr("abs(tip - predicted_tip) AS model"),
        F.abs(F.col("tip") - training_mean).alias("plain"),
    )
    metric_exprs = (
        "count(*) AS held_out_rows",
        "avg(model) AS mean_abs_error",
        "avg(plain) AS mean_abs_error_of_average",
    )
    return errors.selectExpr(*metric_exprs).first().asDict()


TIP_PREDICTOR = Predictor(
    examples=_build_tip_examples,
    hashed_features=1024,
    learner=lambda: LinearRegression(solver="normal", regParam=1e-4),
    result=lambda df: df.selectExpr("line_id", "held_out", "tip", _PREDICTED_TIP),
    quality=_evaluate_tip_predictions,
)


def _build_no_show_examples(visits: DataFrame) -> DataFrame:
    lead_days = clock.seconds_between("booked_ts", "appointment_ts") / clock.DAY
    log_lead_days = F.when(lead_days >= 0, F.log1p(lead_days))
    features = {
        "notice": log_lead_days,
        "notice_band": _to_categorical(F.floor(2 * log_lead_days)),
        "hour": _to_categorical(F.hour("appointment_ts")),
        "weekday": clock.weekday_name("appointment_ts"),
        "access_type": F.col("access_type"),
        "group_band": _to_categorical(F.floor(F.log2("group_size"))),
        "building": F.col("building"),
    }
    return visits.filter("appointment_ts IS NOT NULL").select(
        "line_id",
        (F.day(clock.date_of("appointment_ts")) > LAST_TRAINING_DAY).alias("held_out"),
        F.expr("arrival_raw = '' AS no_show"),
        F.expr("double(arrival_raw = '') AS label"),
        *_features(features),
    )


NO_SHOW_PREDICTOR = Predictor(
    examples=_build_no_show_examples,
    hashed_features=2**13,
    learner=_build_classifier,
    result=lambda df: df.select(
        "line_id", "held_out", "no_show", _positive_class_probability()
    ),
    quality=_build_ranking_evaluator("no_show"),
)


def _build_question_examples(questions: DataFrame) -> DataFrame:
    numeric_features = {
        name: signed_log(name) for name in ("score", "answers", "best_score")
    }
    binned_features = {
        f"{name}_band": _to_categorical(F.floor(2 * column))
        for name, column in numeric_features.items()
    }
    return questions.select(
        "question_id",
        F.expr("question_id % 5 = 0 AS held_out"),
        "accepted",
        F.expr("double(accepted) AS label"),
        *_features(
            {"tag": F.lower(F.trim("tag")), **numeric_features, **binned_features}
        ),
    )


SOLVED_QUESTION_PREDICTOR = Predictor(
    examples=_build_question_examples,
    hashed_features=2**15,
    learner=_build_classifier,
    result=lambda df: df.select(
        "question_id", "held_out", "accepted", _positive_class_probability()
    ),
    quality=_build_ranking_evaluator("accepted"),
)
