"""Versioned state storage for jobs that may be interrupted.

Each attempt writes to the next numbered subdirectory and adds a commit marker on completion. Readers use the latest
committed version, so partial writes are never visible, a failed attempt leaves the previous version current, and no
deletes are needed. Assumes a single writer. An old version's contents may be deleted to reclaim space, but its
directory must remain because version numbers must be contiguous.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tallyline.storage import files

COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """A numbered version directory and its commit metadata."""

    number: int
    path: str
    note: dict[str, Any]


class VersionedFolder:
    """A directory of numbered versions: ``v000001``, ``v000002`` and so on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, number: int) -> str:
        """Return a version's directory."""
        return f"{self.root}/v{number:06d}"

    def numbers(self) -> range:
        """Return all version numbers, including uncommitted versions."""
        return range(1, files.count_numbered_paths(self.spark, self.path) + 1)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in reversed(self.numbers()):
            marker_path = f"{self.path(number)}/{COMMIT_MARKER}"
            if files.exists(self.spark, marker_path):
                return Version(
                    number,
                    self.path(number),
                    json.loads(files.read_text(self.spark, marker_path)),
                )
        return None

    def draft(self) -> Version:
        """Return the next version to write. Readers ignore it until it is committed."""
        number = self.numbers().stop
        return Version(number, self.path(number), {})

    def commit(self, draft: Version, **metadata: Any) -> Version:
        """Commit a fully written draft with `metadata`, making it the current version."""
        files.write_note(
            self.spark, f"{draft.path}/{COMMIT_MARKER}", json.dumps(metadata)
        )
        return Version(draft.number, draft.path, metadata)
