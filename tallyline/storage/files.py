"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import bisect
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Sibling directory where output is archived when a later run replaces it.
SUPERSEDED = "_superseded"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_numbered_paths(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count paths numbered from 1, assuming no gaps. Uses exponential search to avoid a directory listing."""
    upper_bound = 1
    while exists(spark, path_of(upper_bound)):
        upper_bound *= 2
    return bisect.bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not exists(spark, path_of(number)),
    )


def publish(spark: SparkSession, finished: str, path: str) -> None:
    """Move a fully written file or directory to `path` in a single rename. The destination must not exist."""
    fs, target_path = _resolve(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, finished)[1], target_path):
        raise OSError(f"could not rename {finished} to {path}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve(spark, f"{path}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    publish(spark, f"{path}.pending", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary directory that must not already exist, so it is always safe for this object to delete.

    The default `name` is hidden from Spark readers. When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str | None = None):
        self._spark = spark
        self._name = name or f"_pending-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self._name}"
        fs, hadoop_path = _resolve(spark, self.path)
        if fs.exists(hadoop_path):
            raise FileExistsError(self.path)
        fs.mkdirs(hadoop_path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def moved_with_parent(self, parent: str) -> "TemporaryFolder":
        """Update `path` after the parent directory has been published as `parent`."""
        self.path = f"{parent}/{self._name}"
        return self

    def size(self) -> int:
        """Return the total size of the directory's files in bytes."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def staged(spark: SparkSession, folder: str, *, replace: bool = False) -> Iterator[str]:
    """Yield a staging path that is published as `folder` on success and deleted on failure.

    With `replace`, any output at `folder` at publish time is archived alongside it as the next
    ``_superseded/<name>-<n>``.
    """
    parent, _, name = qualify_path(spark, folder).rpartition("/")

    def get_archive_path(number: int) -> str:
        return f"{parent}/{SUPERSEDED}/{name}-{number:06d}"

    with TemporaryFolder(spark, parent) as staging_dir:
        yield f"{staging_dir.path}/{name}"
        if replace and exists(spark, folder):
            publish(
                spark,
                folder,
                get_archive_path(count_numbered_paths(spark, get_archive_path) + 1),
            )
        publish(spark, f"{staging_dir.path}/{name}", folder)
