"""Atomic commits for Parquet tables: write data to new folders, then commit a version.

A commit is a small numbered manifest in `<table>/_versions` that lists the folders to read. It is
written last, so readers see either the old or the new version in full, even if a write fails.
"""

import json
import logging
from itertools import takewhile
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

from faultmart.sources.folders import Folder

logger = logging.getLogger(__name__)

_FOLDER_PREFIX = "rows-"


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table during this write; committing would overwrite its change."""


class Version(NamedTuple):
    """A table snapshot. Version 0 has no folders and represents a table that was never written."""

    number: int = 0
    folders: Any = None


def new_folder_name() -> str:
    """Generate a data folder name that is unique across all writes, including uncommitted ones."""
    return f"{_FOLDER_PREFIX}{uuid4().hex}"


class VersionLog:
    """The commit log of one table.

    A version's label identifies the run or batch that wrote it, so retries can skip committed work.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._table = Folder(spark, table_path)
        self._files = Folder(spark, f"{table_path}/_versions")

    def latest(self, label: str | None = None) -> Version:
        """Return the latest version, or the latest with the given label."""
        manifest_name = self._files.last_name(
            f"*,{'*' if label is None else quote(label, safe='')}.json"
        )
        return self._named(manifest_name)

    def before(self, label: str) -> Version:
        """Return the version preceding the first one with the given label."""
        suffix = f",{quote(label, safe='')}.json"
        earlier_manifests = takewhile(
            lambda name: not name.endswith(suffix), self._files.names()
        )
        return self._named(max(earlier_manifests, default=None))

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return self.latest(label).number > 0

    def add(self, folders: Any, label: str, after: Version) -> None:
        """Commit the folders as a new version, provided that `after` is still the latest."""
        if self.latest().number != after.number:
            raise ConcurrentWriteError(
                f"{self._table.path} changed after version {after.number}"
            )
        manifest_name = f"{after.number + 1:010},{quote(label, safe='')}.json"
        self._files.add_text(manifest_name, json.dumps(folders))
        logger.info(
            "%s is now at version %d, %r", self._table.path, after.number + 1, label
        )

    def unused_folders(self, keep: int) -> list[str]:
        """List folders unreferenced by the latest `keep` versions. Do not call during a write."""
        if keep < 1:
            raise ValueError("the newest version must be kept")
        retained_manifests = "".join(
            map(self._files.read_text, self._files.names()[-keep:])
        )
        data_folders = (
            name for name in self._table.names() if name.startswith(_FOLDER_PREFIX)
        )
        return [
            f"{self._table.path}/{name}"
            for name in data_folders
            if name not in retained_manifests
        ]

    def _named(self, manifest_name: str | None) -> Version:
        if not manifest_name:
            return Version()
        return Version(
            int(manifest_name.partition(",")[0]),
            json.loads(self._files.read_text(manifest_name)),
        )
