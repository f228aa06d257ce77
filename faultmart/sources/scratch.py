"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from faultmart.sources.folders import TemporaryFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder inside the shared folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_root = tempfile.gettempdir()
    folder = TemporaryFolder(spark, scratch_root, f"faultmart-{purpose}")
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch and read it back, computing it once and truncating lineage."""
    return materialize_with_size(rows)[0]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the number of bytes written."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), folder.size_of(
        "rows"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions until exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
