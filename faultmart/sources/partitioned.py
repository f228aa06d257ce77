"""Partitioned Parquet tables published with dynamic partition overwrite."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.sources.catalog import CatalogEntry
from faultmart.sources.folders import Folder

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def with_audit_columns(df: DataFrame, partition: str | Column) -> DataFrame:
    """Add the load timestamp and the partition value, a literal or a column such as a run date."""
    return df.withColumns(
        {
            "etl_inserted": F.localtimestamp(),
            "partition": F.lit(partition).cast("string"),
        }
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one folder per value of `partition_by`.

    Spark stages a write in a hidden folder and swaps the partitions in on commit, so readers never
    see incomplete output and reruns do not duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    entry: CatalogEntry | None = None
    partition_by: str = "partition"

    def partitions(self) -> dict[str, str]:
        """Map each existing partition value to its path, in lexicographic order."""
        prefix = f"{self.partition_by}="
        names = (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(prefix)
        )
        return dict(
            sorted((unquote(n.removeprefix(prefix)), f"{self.path}/{n}") for n in names)
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing files in the others."""
        partition_paths = self.partitions()
        paths = [
            partition_paths[name]
            for name in partition_paths
            if partitions is None or name in partitions
        ]
        if not paths:
            return schemas.empty(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def files(self) -> DataFrame:
        """List each data file's partition and name (`file`) without opening the files."""
        if not (paths := list(self.partitions().values())):
            return self.read().select(self.partition_by, F.lit("").alias("file"))
        listing_schema = f"{_BINARY_FILE_SCHEMA}, `{self.partition_by}` string"
        files_df = self.spark.read.load(
            paths, "binaryFile", listing_schema, basePath=self.path
        )
        return files_df.select(
            self.partition_by, F.col("_metadata.file_name").alias("file")
        )

    def publish(self, df: DataFrame, partition: str) -> None:
        """Add audit columns and overwrite the partition; an empty DataFrame truncates it."""
        self.replace(with_audit_columns(df, partition), [partition])

    def replace(self, df: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Overwrite every partition present in `df` in one pass, leaving the others unchanged.

        Partitions listed in `partitions` are overwritten even if `df` has no rows for them.
        """
        partition_paths = self.partitions()
        target_folders = [
            Folder(self.spark, partition_paths[name])
            for name in partitions
            if name in partition_paths
        ]
        files_before = [folder.names() for folder in target_folders]
        writer = schemas.conform(df, self.schema).write.partitionBy(self.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

        # Dynamic overwrite skips partitions with no new rows, so truncate those left unchanged.
        for folder, files in zip(target_folders, files_before, strict=True):
            if folder.names() == files:
                empty_df = schemas.empty(self.spark, self.schema).drop(
                    self.partition_by
                )
                empty_df.write.parquet(folder.path, mode="overwrite")
        self._announce()
        logger.info(
            "published %s to %s", ", ".join(partitions) or "partitions", self.path
        )

    def empty(self, partition: str) -> None:
        """Truncate the partition if it exists."""
        if partition in self.partitions():
            self.replace(schemas.empty(self.spark, self.schema), [partition])

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        writer = schemas.conform(df, self.schema).write.partitionBy(self.partition_by)
        writer.parquet(self.path, mode="append")
        self._announce()

    def register(self) -> None:
        """Register the table and its existing partitions in the catalog."""
        Folder(self.spark, self.path).create()
        self.entry.create(self.schema, self.path, self.partition_by)
        self.entry.add_partitions(self.partition_by, list(self.partitions()))

    def _announce(self) -> None:
        if self.entry and self.entry.exists():
            self.entry.add_partitions(self.partition_by, list(self.partitions()))
