"""Streaming tables built from raw log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultmart import schemas
from faultmart.functions.records import has_sensor, has_time
from faultmart.operators.log_parser import parse_log, validate_log
from faultmart.operators.mart import aggregate_by_mart_key, with_means
from faultmart.schemas import AUDIT, TEXT
from faultmart.sources.folders import Folder
from faultmart.sources.partitioned import with_audit_columns
from faultmart.streaming.base import MergingTable, StreamingTable


class LogLayers(StreamingTable):
    """Appends each line to `bronze` and to either `silver` or `quarantine`.

    The layers are partitions of a single file sink, which logs the files each batch commits. Each
    line is therefore read, parsed and written once, and a batch commits to all layers atomically.
    """

    name = "log_layers"
    _SCHEMA = schemas.table(schemas.REJECTED_LINE, schemas.RECORD, AUDIT, layer=TEXT)
    _COLUMNS = {
        "bronze": schemas.LOG_LINE,
        "silver": schemas.RECORD,
        "quarantine": schemas.REJECTED_LINE,
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        target_layer = F.when(F.isnull("reason"), "silver").otherwise("quarantine")
        validated_df = validate_log(with_audit_columns(stream, F.col("run_date")))
        exploded_df = validated_df.withColumn(
            "layer", F.explode(F.array(F.lit("bronze"), target_layer))
        )

        def mask_by_layer(col_name: str) -> Column:
            layers = [
                layer
                for layer, schema in self._COLUMNS.items()
                if col_name in schema.names
            ]
            return F.when(F.col("layer").isin(layers), F.col(col_name)).alias(col_name)

        data_cols = map(
            mask_by_layer, [*schemas.REJECTED_LINE.names, *schemas.RECORD.names]
        )
        return exploded_df.select(*data_cols, *AUDIT.names, "layer")

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        parquet_writer = writer.format("parquet").option("path", f"{self.path}/rows")
        return parquet_writer.partitionBy("layer", "partition")

    def read(self, layer: str = "silver") -> DataFrame:
        folder = Folder(self.spark, f"{self.path}/rows")
        schema = self._COLUMNS[layer]
        if not folder.names():
            return schemas.empty(self.spark, schemas.table(schema, AUDIT))
        df = self.spark.read.schema(self._SCHEMA).parquet(folder.path)
        return df.filter(F.col("layer") == layer).select(*schema.names, *AUDIT.names)


class DeduplicatedLines(MergingTable):
    """Deduplicates log lines, no matter how late a duplicate arrives.

    The state store tracks the first and last batch timestamp for each line, and a line is new when
    the two are equal. Unlike `dropDuplicates`, this partially aggregates before the shuffle, so a
    heavily duplicated line doesn't cause task skew.
    """

    name = "unique_lines"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines_df = stream.select("value", F.current_timestamp().alias("batch_time"))
        flagged_df = lines_df.groupBy("value").agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )
        return parse_log(flagged_df.filter("is_new"))


class LiveMart(MergingTable):
    """Incrementally maintains the daily failure mart for a fixed `resolve_sensor_owners` result."""

    name = "live_failure_mart"

    def __init__(self, spark: SparkSession, root: str, owners: DataFrame):
        super().__init__(spark, root)
        self._owners = owners

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_log(stream).select(schemas.RECORD.names)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return with_means(aggregate_by_mart_key(batch_df, self._owners))

    def read(self) -> DataFrame:
        return super().read().select(schemas.MART.names)


class SensorStatus(MergingTable):
    """Tracks each sensor's failure count and latest record, upserting changed rows per batch."""

    name = "sensor_status"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        record = F.struct(
            F.col("created_at_dt").alias("last_seen"),
            F.col("log_level").alias("last_level"),
            F.col("temperature").alias("last_temperature"),
            F.col("vibration").alias("last_vibration"),
        )
        return (
            parse_log(stream)
            .filter(has_time() & has_sensor())
            .groupBy("sensor_id")
            .agg(
                F.count("*").alias("failures"),
                F.min("created_at_dt").alias("first_seen"),
                F.max(record).alias("latest"),
            )
            .select("sensor_id", "failures", "first_seen", "latest.*")
        )
