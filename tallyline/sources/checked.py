"""Reading a feed while accounting for its malformed lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyline import metrics
from tallyline.sources.feeds import Inputs, read_feed
from tallyline.sources.layouts import Layout, filter_valid
from tallyline.storage.scratch import materialize_with_metrics


class ValidatedScan:
    """A single-pass feed scan that skips and counts malformed lines, or fails on the first one if `strict` is set.

    Build the result from `records` and pass it to `finish`. The count is collected in the same pass and reported as the
    ``<feed>.skipped`` metric. Like any Spark metric, it may overcount if a stage is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        layout: Layout,
        *columns: str,
        strict: bool = False,
        read: Callable[[SparkSession, Inputs, str], DataFrame] = read_feed,
    ):
        self._feed = layout.feed
        self._observation = Observation()
        self._parsed = layout.parse(read(spark, inputs, layout.feed), *columns)
        if strict:
            error_message = F.format_string(
                f"malformed line in {layout.feed} (%s): %.200s", "defect", "line"
            )
            self._parsed = self._parsed.filter(
                F.isnull(F.assert_true(F.isnull("defect"), error_message))
            )
        self.records = filter_valid(
            self._parsed.observe(self._observation, F.count("defect").alias("skipped"))
        )

    def finish(self, result_df: DataFrame) -> DataFrame:
        """Materialize and return `result_df`, recording the number of skipped lines."""
        materialized_df, result_metrics = materialize_with_metrics(
            result_df, rows=F.count("*")
        )
        if result_metrics["rows"]:
            skipped_count = self._observation.get["skipped"]
        else:
            # Adaptive query execution prunes the stages upstream of an empty result, which also drops their metrics.
            skipped_count = self._parsed.agg(F.count("defect")).first()[0]
        metrics.record(f"{self._feed}.skipped", skipped_count)
        return materialized_df
