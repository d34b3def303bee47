"""K-means clustering of questions by score, number of answers and best answer score."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.models.supervised import signed_log
from tallyline.storage.scratch import materialize_with_metrics

FEATURE_COLUMNS = ("score", "answers", "best_score")


def assign_clusters(
    questions: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column to a materialized DataFrame that contains the `FEATURE_COLUMNS`.

    Most feature vectors are duplicated many times, so the model is fitted on the distinct points, weighted by count.
    """
    feature_vector = array_to_vector(F.array(*map(signed_log, FEATURE_COLUMNS)))
    points, stats = materialize_with_metrics(
        questions.groupBy(*FEATURE_COLUMNS).count(), points=F.count("*")
    )
    if not stats["points"]:
        return questions.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        predictionCol="cluster",
        tol=1e-2,
        solver="row",
    )
    model = kmeans.fit(points.withColumn("features", feature_vector))
    return model.transform(questions.withColumn("features", feature_vector)).drop(
        "features"
    )


def centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, on the signed log scale used for clustering."""
    means = (F.avg(signed_log(name)).alias(f"log_{name}") for name in FEATURE_COLUMNS)
    return clustered.groupBy("cluster").agg(F.count("*").alias("size"), *means)
