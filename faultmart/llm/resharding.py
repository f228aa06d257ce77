"""Reshard a corpus to a new shard count or new shard sizes with minimal data movement."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultmart.llm.min_cost_flow import solve_min_cost_flow
from faultmart.operators.joins import Lookup
from faultmart.sources.folders import escape_glob
from faultmart.sources.scratch import materialize

_ID_BYTES = 8
# Documents per run. A byte offset is resolved to a run first, then to a document within that run.
_RUN_LENGTH = 4096


def document_size() -> Column:
    """Return the document size in bytes: the UTF-8 length of `text` (0 if null) plus the id."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + _ID_BYTES


class Transfer(NamedTuple):
    """A block of `size` bytes to move, beginning at byte offset `start` of the source shard."""

    source: int
    target: int
    start: int
    size: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus in which each shard is a sequence of Parquet files.

    The manifest has one row per file: `path`, `shard`, `rows` (the row count) and `first_slot`
    (the position of the file's first document within the shard).
    """

    manifest: DataFrame
    schema: StructType

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, count: int) -> "Shards":
        """Assign a Parquet table's files to at most `count` shards, round-robin in path order."""
        table = spark.read.parquet(path)
        file_index = F.row_number().over(Window.orderBy("path")) - 1
        files = _count_rows(table).withColumn("shard", file_index % count)
        return cls(
            _with_first_slots(files, F.col("path")), table.drop("shard", "slot").schema
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load the shards that `reshard` wrote to `folder`."""
        schema = spark.read.parquet(f"{folder}/schema").schema
        return cls(spark.read.parquet(f"{folder}/manifest"), schema)

    def read(self) -> DataFrame:
        """Read all documents with their `shard` and `slot` (contiguous 0-based position in it)."""
        spark = self.manifest.sparkSession
        paths = [
            escape_glob(unquote(uri))
            for (uri,) in self.manifest.select("path").collect()
        ]
        table = spark.read.schema(self.schema).parquet(*paths)
        metadata = table.metadataColumn("_metadata")
        docs = table.select(
            F.struct("*").alias("document"),
            metadata["file_path"].alias("path"),
            metadata["row_index"].alias("row"),
        )
        slot = F.col("first_slot") + F.col("row")
        joined = Lookup(self.manifest, "path").join_to(docs)
        return joined.select("document.*", "shard", slot.alias("slot"))


def _count_rows(table: DataFrame, *keys: str) -> DataFrame:
    path = table.metadataColumn("_metadata")["file_path"]
    return table.groupBy(path.alias("path"), *keys).agg(F.count("*").alias("rows"))


def _exclusive_cumsum(
    amount: str, partition_cols: Sequence[str], *order: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window) - F.col(amount)


def _with_first_slots(files: DataFrame, *order: Column) -> DataFrame:
    first_slot = _exclusive_cumsum("rows", ["shard"], *order)
    return materialize(
        files.select("path", "shard", "rows", first_slot.alias("first_slot"))
    )


def plan_transfers(
    sizes: dict[int, int],
    capacities: Sequence[int],
    cost_fn: Callable[[int, int], int] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit shard `sizes` within `capacities`, in bytes.

    Moving a byte costs `cost_fn(source, target)`, 1 by default; leaving it in place costs nothing.
    A shard with no capacity is drained. Transfers are always taken from the end of a shard.
    """
    sources = sorted(sizes)
    targets = range(len(capacities))
    cost = np.not_equal.outer(sources, targets).astype(np.int64)
    if cost_fn:
        for row, target in np.argwhere(cost).tolist():
            cost[row, target] = cost_fn(sources[row], target)
    supply = np.array([sizes[source] for source in sources], np.int64)
    flow = solve_min_cost_flow(supply, np.array(capacities, np.int64), cost)

    transfers = []
    for source, outflow in zip(sources, flow, strict=True):
        bytes_by_target = {
            target: int(outflow[target]) for target in np.flatnonzero(outflow).tolist()
        }
        start = bytes_by_target.pop(source, 0)
        for target, size in bytes_by_target.items():
            transfers.append(Transfer(source, target, start, size))
            start += size
    return transfers


def _blocks(transfers: list[Transfer], sizes: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert each transfer to a slot range, assigning each document by its midpoint byte."""
    transfer_plan = sizes.sparkSession.createDataFrame(
        transfers, "shard int, target int, start long, moved long"
    )
    start = F.col("start")
    run_start = F.col("run_start")
    boundary_runs = runs.join(F.broadcast(transfer_plan), "shard").filter(
        (start >= run_start) & (start < run_start + F.col("bytes"))
    )
    midpoint = (
        run_start
        + _exclusive_cumsum("size", ["shard", "start"], "slot")
        + F.expr("size DIV 2")
    )
    first_slots = (
        sizes.join(F.broadcast(boundary_runs), ["shard", "run"])
        .withColumn("ahead", midpoint < start)
        .groupBy("shard", "target", "start")
        .agg((F.min("slot") + F.count_if("ahead")).alias("first"))
    )
    end = F.lead("first", 1, 2**63 - 1).over(
        Window.partitionBy("shard").orderBy("start")
    )
    return materialize(first_slots.select("shard", "target", "first", end.alias("end")))


def reshard(
    old_shards: Shards,
    capacities: int | Sequence[int],
    folder: str,
    cost_fn: Callable[[int, int], int] | None = None,
) -> tuple[Shards, list[Transfer]]:
    """Reshard a corpus to the given byte capacities or, given an int, that many equal shards.

    A minimum-cost flow from the old sizes to the new capacities determines which blocks move. Only
    files that overlap a moved block are rewritten, into the new `folder` and without a shuffle.
    All other files keep their location and slots, and the new manifest references them. Existing
    files are never modified, so the old shards remain readable.

    Documents are never split, so a shard can deviate from its capacity by one document per block
    sent or received. Every row is preserved regardless of its id, including duplicates. Columns
    named `shard` or `slot` are overwritten; all others are preserved.
    """
    spark = old_shards.manifest.sparkSession
    run = F.expr(f"slot DIV {_RUN_LENGTH}").alias("run")
    sizes = materialize(
        old_shards.read().select("shard", run, "slot", document_size().alias("size"))
    )
    runs = sizes.groupBy("shard", "run").agg(F.sum("size").alias("bytes"))
    runs = materialize(
        runs.withColumn("run_start", _exclusive_cumsum("bytes", ["shard"], "run"))
    )
    shard_sizes = dict(runs.groupBy("shard").sum("bytes").collect())
    if isinstance(capacities, int):
        base_size, remainder = divmod(sum(shard_sizes.values()), capacities)
        capacities = [base_size + (shard < remainder) for shard in range(capacities)]

    transfers = plan_transfers(shard_sizes, capacities, cost_fn)
    blocks = _blocks(transfers, sizes, runs)
    first_moved_slots = blocks.groupBy("shard").agg(F.min("first").alias("head"))
    files = old_shards.manifest.join(F.broadcast(first_moved_slots), "shard", "left")
    needs_rewrite = (F.col("first_slot") + F.col("rows") > F.col("head")).eqNullSafe(
        True
    )
    new_files = _rewrite_files(
        replace(old_shards, manifest=files.filter(needs_rewrite)),
        blocks,
        f"{folder}/files",
    )

    files = files.filter(~needs_rewrite).unionByName(
        new_files, allowMissingColumns=True
    )
    spark.createDataFrame([], old_shards.schema).write.parquet(f"{folder}/schema")
    manifest = _with_first_slots(files, F.asc_nulls_last("first_slot"), F.col("path"))
    manifest.write.parquet(f"{folder}/manifest")
    return Shards.load(spark, folder), transfers


def _rewrite_files(
    affected_shards: Shards, blocks: DataFrame, folder: str
) -> DataFrame:
    """Rewrite the affected files partitioned by new shard; return row counts per output file."""
    document = F.struct("*").dropFields("shard", "slot").alias("document")
    docs = affected_shards.read().select(
        document, F.col("shard").alias("source"), "slot"
    )
    in_block = F.expr("source = shard AND slot >= first AND slot < end")
    reassigned = docs.join(F.broadcast(blocks), in_block, "left").select(
        "document.*", F.coalesce("target", "source").alias("shard")
    )
    reassigned.write.partitionBy("shard").parquet(folder)
    return _count_rows(
        reassigned.sparkSession.read.schema(reassigned.schema).parquet(folder), "shard"
    )
