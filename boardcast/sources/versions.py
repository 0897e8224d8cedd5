"""Atomic publishing of versioned outputs.

A job never overwrites its previous output. It writes to a new version directory under the output
path and adds a publish marker once the write is complete. Readers use the latest published
version, so they never see partial output, and a failed job leaves the previous version in place.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from boardcast.sources import files

PUBLISH_MARKER_FILE = "_PUBLISHED.json"
VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A published version directory and the metadata recorded by its job."""

    number: int
    folder: str
    details: dict[str, Any]


class DraftVersion:
    """A staging directory for the version after ``previous``, hidden from readers until published."""

    def __init__(self, spark: SparkSession, path: str, previous: Version | None):
        self._spark = spark
        self._number = previous.number + 1 if previous else 1
        self.name = f"v{self._number:08d}-{uuid4().hex[:8]}"
        self._own = files.ManagedFolder(spark, f"{path}/{self.name}")
        self.folder = self._own.path
        self.details: dict[str, Any] = {}

    def publish(self) -> Version:
        """Write the publish marker, making this the current version for readers."""
        files.write_json(
            self._spark, f"{self.folder}/{PUBLISH_MARKER_FILE}", self.details
        )
        return Version(self._number, self.folder, self.details)

    def remove(self) -> None:
        """Delete the directory of a version that was aborted or that no later version needs."""
        self._own.remove()


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest version published under ``path``, or None if there is none."""
    for name in reversed(files.list_child_names(spark, path)):
        version_match = VERSION_NAME_PATTERN.fullmatch(name)
        marker_path = f"{path}/{name}/{PUBLISH_MARKER_FILE}"
        if version_match and files.exists(spark, marker_path):
            return Version(
                int(version_match[1]),
                f"{path}/{name}",
                files.read_json(spark, marker_path),
            )
    return None


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest published version directory under ``path``, falling back to ``path``.

    Passing a specific version's directory therefore pins a reader to that version.
    """
    version = get_current_version(spark, path)
    return version.folder if version else path


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[DraftVersion]:
    """Yield a draft version under ``path``, publishing it on success and deleting it on error."""
    draft = DraftVersion(spark, path, get_current_version(spark, path))
    try:
        yield draft
    except Exception:
        draft.remove()
        raise
    draft.publish()
