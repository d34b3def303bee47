"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They are written as Parquet tables. That cuts the lineage, outlives any executor, and tells the planner the true size
of the result, so that it is broadcast only if it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyline.session import is_single_machine
from tallyline.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[TemporaryFolder]] = ContextVar("to_clean")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only single-machine sessions fall back to a temporary directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return spark.sparkContext.getCheckpointDir()


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{_unique_name(prefix)}"


@contextmanager
def cleaned() -> Iterator[list[TemporaryFolder]]:
    """Yield a list that tracks the directories of results materialized in this context, and delete them on exit.

    A job's returned DataFrame may depend on them, so consume it inside the block. Job output directories are retained.
    """
    folders: list[TemporaryFolder] = []
    token = _pending_cleanup.set(folders)
    try:
        yield folders
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            folder.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so the result can be reused without recomputation."""
    return IterationCheckpointer().save(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates over all rows in the same pass."""
    checkpointer = IterationCheckpointer()
    return checkpointer.save(rows, **aggregates), checkpointer.figures


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint on disk.

    Each save deletes the previous checkpoint, so DataFrames that depend on it can no longer be used.
    """

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None
        self.figures: dict[str, Any] = {}

    def save(self, df: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Checkpoint `df` and return a DataFrame that reads it back. Aggregate values are stored in `figures`.

        Aggregates are observed in the write stage, where Spark counts each partition once even if its task is retried.
        """
        spark = df.sparkSession
        observation = Observation()
        if aggregates:
            df = df.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        folder = TemporaryFolder(
            spark, get_checkpoint_folder(spark), _unique_name("scratch")
        )
        _pending_cleanup.get([]).append(folder)
        try:
            checkpoint_df = write_table(df, f"{folder.path}/rows")
        except Exception:
            folder.remove()
            raise
        if self._folder:
            self._folder.remove()
        self._folder, self.figures = folder, observation.get if aggregates else {}
        return checkpoint_df

    def size(self) -> int:
        """Return the on-disk size of the latest checkpoint in bytes."""
        return self._folder.size()
