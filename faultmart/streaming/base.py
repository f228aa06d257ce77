"""Base classes for streaming tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from faultmart.live_tables import live_table
from faultmart.sources.scratch import scratch_scope


class StreamingTable(ABC):
    """A table written by a streaming query, stored with its checkpoint at `<root>/live/<name>`."""

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.path = f"{root}/live/{self.name}"
        self.checkpoint = f"{self.path}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before it is written to the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    def consume(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Resume from the checkpoint, process all available data, and stop.

        If `every` is set to a trigger interval such as "5 minutes", run until the query is stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
        )
        query = self.sink(writer).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class MergingTable(StreamingTable):
    """A stream whose micro-batches are appended to the live table of the same name."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to append for a micro-batch of the prepared stream."""
        return batch_df

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, then free the scratch space used to compute them."""
        table = live_table(self.spark, self.root, self.name)
        if table.has(str(batch_id)):
            # The batch was committed before a restart, but must still run to update the state store.
            batch_df.write.format("noop").save(mode="append")
            return
        with scratch_scope():
            table.append(self.changes(batch_df, batch_id), str(batch_id))

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.merge)

    def read(self) -> DataFrame:
        return live_table(self.spark, self.root, self.name).read()
