"""Locate tokenizer files and broadcast them to the executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def tokenizer_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_loader(
    spark: SparkSession, path: str | os.PathLike, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a function that tasks call to deserialize the file with `load`. The result is cached per Python worker.

    The file is read on the driver and broadcast, so executors need no local copy. Its size is fixed by the vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_load() -> T:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = load(cache["content"])
        return cache["loaded"]

    return get_or_load
