"""Output folder resolution for jobs."""

import os

from pyspark.sql import SparkSession

from tallyline import metrics
from tallyline.storage import files, scratch

# A job's output folder. If None, the job writes to a new folder under ``spark.checkpoint.dir``.
Output = str | os.PathLike | None


def resolve_output_folder(spark: SparkSession, output: Output, job: str) -> str:
    """Resolve the output folder for a job that may update or overwrite the output of a previous run."""
    folder = (
        scratch.new_scratch_path(spark, job)
        if output is None
        else str(output).rstrip("/")
    )
    metrics.record(f"{job}.output", folder)
    return folder


def require_new_output_folder(spark: SparkSession, output: Output, job: str) -> str:
    """Resolve the output folder for a job that must not modify previous output, failing fast if it already exists."""
    if output is not None and files.exists(spark, str(output)):
        raise FileExistsError(f"the output folder {output} already exists")
    return resolve_output_folder(spark, output, job)
