"""SparkSession builders and the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SORTED_BUCKETS = "spark.sql.legacy.bucketedTableScan.outputOrdering"

SETTINGS = {
    # Adaptive query execution (AQE) sizes shuffle partitions, broadcasts small join sides and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid re-sorting the buckets of a stored graph in joins.
    SORTED_BUCKETS: "true",
    # A stored table has about a hundred partitions, which are faster to list on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording a Python call site for every column expression makes iterative plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across loop iterations, so it is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tallyline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int | str = "*",
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session with a few small shuffle partitions, for development and tests."""
    local_defaults = {
        "spark.driver.memory": memory,
        SHUFFLE_PARTITIONS: "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return build_session(
        master=f"local[{cores}]", settings={**local_defaults, **(settings or {})}
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE will not resize.

    Uses ``spark.sql.shuffle.partitions``, or one partition per core if it is unset in local mode.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_single_machine(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
