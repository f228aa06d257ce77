"""Catalog entries that expose stored tables to SQL. The catalog never manages their data files."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    quoted_name = _quote_identifier(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_name} LOCATION {_quote_literal(location)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """An external Parquet table, or a view over Parquet files, in the session's catalog."""

    spark: SparkSession
    database: str
    table: str

    @property
    def name(self) -> str:
        """The qualified name, quoted for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def exists(self) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(
        self, schema: StructType, location: str, partition_by: str | None = None
    ) -> None:
        """Create the external table if it does not exist."""
        column_defs = (
            f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_by)})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(column_defs)}) "
            f"USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
        )

    def create_view(self, query: str) -> None:
        """Create or replace the view using the given query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def drop(self) -> None:
        """Drop the table if it exists, leaving its data files in place."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def add_partitions(self, column: str, values: list[str]) -> None:
        """Register new partitions and refresh the table to invalidate cached file listings."""
        if values:
            specs = (
                f"PARTITION ({_quote_identifier(column)} = {_quote_literal(value)})"
                for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def point_to(self, location: str) -> None:
        """Set the table location used by subsequent reads."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(location)}"
        )

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per column, along with the table's row count."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        table_df = self.spark.table(self.name)
        column_structs = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(name in metadata.get("partition_columns", ())).alias(
                    "is_partition"
                ),
            )
            for name, data_type in table_df.dtypes
        )
        row_count_df = table_df.agg(F.count("*").alias("table_rows"))
        return row_count_df.select(F.inline(F.array(*column_structs)), "table_rows")
