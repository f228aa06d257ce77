"""Append-only Parquet tables that are read through a SQL view."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.sources.catalog import CatalogEntry
from faultmart.sources.folders import Folder
from faultmart.sources.partitioned import PartitionedTable
from faultmart.sources.versions import Version, VersionLog, new_folder_name

ROWS_PER_TASK = 500_000

_COMPACTED = "compacted"


@dataclass(frozen=True)
class AppendedTable:
    """A merge-on-read table where appending late rows scales with batch size, not table size.

    Each batch is written to its own partition without reading or modifying existing data. `view` is
    the query template that merges all appended rows, referenced as `{rows}`, into one row per key.
    It must return the table's columns and give the same result if some rows were already merged.

    If the view aggregates, `grouped_by` lists its grouping keys. Few rows share a key, so map-side
    aggregation would only hold them all in memory. Rows are first repartitioned by key instead,
    with the number of partitions based on the row count.
    """

    spark: SparkSession
    path: str
    schema: StructType
    view: str
    entry: CatalogEntry | None = None
    grouped_by: Sequence[str] = ()

    @cached_property
    def versions(self) -> VersionLog:
        """The version log of batch folders. Each compaction creates a new folder."""
        return VersionLog(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with one row per key, matching the catalog view."""
        version = self.versions.latest()
        if not version.number:
            return schemas.empty(self.spark, self.schema)
        return self.spark.sql(
            self._query(version, self.spark.sparkContext.defaultParallelism)
        )

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been appended."""
        version = self.versions.latest()
        return (
            version.number > 0 and label in self._batches(version.folders).partitions()
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append a batch atomically, skipping it if the label already exists."""
        if not self.versions.latest().number:
            self.compact()
        if not self.has(label):
            batches = self._batches(self.versions.latest().folders)
            batches.replace(rows.withColumn("batch", F.lit(label)), [label])
            # An empty batch writes no partition, so create the folder to mark it as processed.
            Folder(self.spark, f"{batches.path}/batch={quote(label, safe='')}").create()

    def compact(self) -> None:
        """Rewrite the table with one row per key. Must not run concurrently with an append."""
        version = self.versions.latest()
        new_folder = new_folder_name()
        self.read().write.parquet(f"{self.path}/{new_folder}/batch={_COMPACTED}")
        if version.number:
            # Keep compacted batches as empty partitions so that appends remain idempotent.
            for partition_dir in Folder(
                self.spark, f"{self.path}/{version.folders}"
            ).names():
                Folder(self.spark, f"{self.path}/{new_folder}/{partition_dir}").create()
        self.versions.add(new_folder, label="", after=version)
        if self.entry and self.entry.exists():
            self.register()

    def register(self) -> None:
        """Create the catalog view if the table has been written. The view picks up later batches."""
        version = self.versions.latest()
        if version.number:
            # The view's partition count is fixed until it is registered again.
            min_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.entry.create_view(self._query(version, min_partitions))

    def _batches(self, folder: str) -> PartitionedTable:
        schema = schemas.table(self.schema, batch=schemas.TEXT)
        return PartitionedTable(
            self.spark, f"{self.path}/{folder}", schema, partition_by="batch"
        )

    def _query(self, version: Version, min_partitions: int) -> str:
        escaped_path = f"{self.path}/{version.folders}".replace("`", "``")
        relation = f"parquet.`{escaped_path}`"
        if keys := ", ".join(self.grouped_by):
            [row_count] = self.spark.sql(f"SELECT count(*) FROM {relation}").first()
            num_partitions = max(math.ceil(row_count / ROWS_PER_TASK), min_partitions)
            relation = f"(SELECT /*+ REPARTITION({num_partitions}, {keys}) */ * FROM {relation})"
        return self.view.format(rows=relation)
