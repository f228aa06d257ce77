"""Progress tracking that lets a restarted load skip the steps it has already published."""

from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame

from faultmart.sources.folders import Folder
from faultmart.sources.partitioned import PartitionedTable


def fingerprint_inputs(dfs: Iterable[DataFrame], settings: object = None) -> str:
    """Hash the settings together with each input file's path, size and modification time."""
    files = [
        Folder(df.sparkSession, unquote(uri))
        for df in dfs
        for uri in sorted(df.inputFiles())
    ]
    return _digest([(file.path, *file.size_and_time()) for file in files], settings)


class LoadProgress:
    """Tracks the completed steps of a load of the given runs. Disabled without a `fingerprint`.

    Each step writes a hidden, empty marker file to its partitions. The marker's name hashes the
    fingerprint, the partition's file names, and the runs' file names in `last`, the table published
    last. A marker is therefore invalidated when the input or partition changes or the load completes.
    """

    def __init__(
        self, fingerprint: str | None, runs: Sequence[str], last: PartitionedTable
    ):
        self._runs = runs
        self._load = fingerprint and _digest(
            fingerprint, [folder.names() for folder in self._folders(last)]
        )

    def once(self, publish: Callable[[], None], *tables: PartitionedTable) -> None:
        """Call `publish` unless every run already has a valid marker in every table."""
        if not self._load:
            publish()
        elif not all(map(self._is_published, tables)):
            publish()
            for table in tables:
                self._add_receipts(table)

    def _is_published(self, table: PartitionedTable) -> bool:
        published = [
            folder
            for folder in self._folders(table)
            if folder.has(self._receipt(folder))
        ]
        return len(published) == len(self._runs)

    def _add_receipts(self, table: PartitionedTable) -> None:
        for folder in self._folders(table):
            folder.add_text(self._receipt(folder), "")

    def _folders(self, table: PartitionedTable) -> list[Folder]:
        partition_paths = table.partitions()
        return [
            Folder(table.spark, partition_paths[run])
            for run in self._runs
            if run in partition_paths
        ]

    def _receipt(self, partition: Folder) -> str:
        return f"_published-{_digest(self._load, partition.names())}"


def _digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()
