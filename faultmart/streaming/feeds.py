"""Streaming ingestion from an input table's files into a streaming table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.sources.folders import Folder, escape_glob
from faultmart.sources.inputs import INPUT_SCHEMAS, Inputs
from faultmart.streaming.base import StreamingTable

# Streams the named input table into the target and returns the target's content.
Feed = Callable[[Inputs, str, StreamingTable], DataFrame]

BATCH_BYTES = 64 << 30


def follow(
    inputs: Inputs,
    name: str,
    target: StreamingTable,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    trial_first: bool = False,
) -> DataFrame:
    """Stream the input table's files in place into `target`, resuming from its checkpoint.

    Each batch is capped at `batch_bytes`, and also at half the table size when catching up. If
    `every` is set to an interval such as "5 minutes", poll for new files until the query is stopped.

    With `trial_first`, a new stream processes one file, stops and resumes, to catch a schema
    mismatch or an unreadable checkpoint before starting on a large backlog.
    """
    table = Folder(inputs.spark, inputs.path(name))
    staging = _StagingFolder(inputs, name, f"{target.path}/inbox")
    is_first_run = not Folder(inputs.spark, target.checkpoint).exists()
    if is_first_run and len(files := table.first_files(2)) == 1:
        staging.adopt(files[0])
    staging.deal_new_rows()
    if not every:
        batch_bytes = min(batch_bytes, table.size_of(".") // 2 or batch_bytes)

    def build_stream(file_glob: str) -> DataFrame:
        def read_stream(folder: Folder, **rate_limit: int) -> DataFrame:
            # By default Spark ignores a file that is a week older than the newest one it has read.
            options = {
                "maxFileAge": "36500d",
                "pathGlobFilter": file_glob,
                **rate_limit,
            }
            reader = inputs.spark.readStream.schema(INPUT_SCHEMAS[name])
            return reader.options(**options).parquet(folder.path)

        if not (source_file := staging.source()):
            return read_stream(table, maxBytesPerTrigger=batch_bytes)
        staged_df = read_stream(staging, maxFilesPerTrigger=staging.files_per_batch())
        if source_file.path == table.path:
            return staged_df
        is_unstaged = F.col("_metadata.file_path") != source_file.uri
        return staged_df.unionByName(
            read_stream(table, maxBytesPerTrigger=batch_bytes).filter(is_unstaged)
        )

    if trial_first and is_first_run:
        for trial_file in (staging if staging.source() else table).first_files(1):
            target.consume(build_stream(escape_glob(trial_file.rpartition("/")[2])))
    target.consume(build_stream("*"), every)
    return target.read()


class _StagingFolder(Folder):
    """Staging area for a table that started as a single file, which Spark would read as one batch.

    The rows are repartitioned into several files. Files added to the table later are read in place.
    """

    _FILES, _BATCHES = 12, 3

    def __init__(self, inputs: Inputs, name: str, path: str):
        super().__init__(inputs.spark, path)
        self._inputs, self._name = inputs, name

    def adopt(self, source_path: str) -> None:
        if not self.source():
            self.add_text("_source", source_path)

    def source(self) -> Folder | None:
        if not self.has("_source"):
            return None
        return Folder(self._inputs.spark, self.read_text("_source"))

    def files_per_batch(self) -> int:
        return math.ceil(min(len(self.names()) or 1, self._FILES) / self._BATCHES)

    def deal_new_rows(self) -> None:
        """Append source rows not yet staged, in case the source was replaced by a larger file."""
        source = self.source()
        if not (source and source.exists()) or self.has(
            marker := f"_dealt-{source.modified_at()}"
        ):
            return
        df = self._inputs.read(self._name).filter(
            F.col("_metadata.file_path") == source.uri
        )
        if self.names():
            df = df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(self.path))
        df.repartition(self._FILES).write.parquet(self.path, mode="append")
        self.add_text(marker, "")
