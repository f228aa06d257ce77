"""Versioned Parquet tables where every change writes a full snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultmart import schemas
from faultmart.operators.upsert import apply_upsert
from faultmart.sources.catalog import CatalogEntry
from faultmart.sources.versions import Version, VersionLog, new_folder_name


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table for fleet-sized data, where one delivery touches most keys anyway.

    A failed write leaves the table unchanged, and earlier versions stay readable.
    """

    spark: SparkSession
    path: str
    schema: StructType
    entry: CatalogEntry | None = None

    @cached_property
    def versions(self) -> VersionLog:
        """The table's version log."""
        return VersionLog(self.spark, self.path)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the latest version, or the latest with the given label."""
        version = self.versions.latest(label)
        if label is not None and not version.number:
            raise LookupError(f"{self.path} has no version labelled {label!r}")
        return self._rows_of(version)

    def read_before(self, label: str) -> DataFrame:
        """Read the version preceding the first one with the given label."""
        return self._rows_of(self.versions.before(label))

    def beside(self, suffix: str, schema: StructType) -> "VersionedTable":
        """Return a companion table stored at `<path>_<suffix>`."""
        return VersionedTable(self.spark, f"{self.path}_{suffix}", schema)

    def start_from(self, df: DataFrame) -> None:
        """Write `df` as the initial version, unless the table already has one."""
        if not self.versions.latest().number:
            self._write(df, label="", after=Version())

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table by committing `df` as a new version."""
        self._write(df, label, after=self.versions.latest())

    def upsert(
        self, source_df: DataFrame, keys: Sequence[str], label: str = ""
    ) -> None:
        """Replace rows that match the source on `keys` and insert unmatched source rows.

        Duplicate keys in the source fail the write and leave the table unchanged.
        """
        base_version = self.versions.latest()
        merged_df = apply_upsert(
            self._rows_of(base_version), schemas.conform(source_df, self.schema), keys
        )
        self._write(merged_df, label, after=base_version)

    def register(self) -> None:
        """Create the catalog entry, which then tracks the latest version."""
        self.start_from(schemas.empty(self.spark, self.schema))
        location = f"{self.path}/{self.versions.latest().folders}"
        self.entry.create(self.schema, location)
        self.entry.point_to(location)

    def _rows_of(self, version: Version) -> DataFrame:
        if not version.number:
            return schemas.empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{version.folders}"
        )

    def _write(self, df: DataFrame, label: str, after: Version) -> None:
        folder_name = new_folder_name()
        schemas.conform(df, self.schema).write.parquet(f"{self.path}/{folder_name}")
        self.versions.add(folder_name, label, after)
        if self.entry and self.entry.exists():
            self.entry.point_to(f"{self.path}/{folder_name}")
