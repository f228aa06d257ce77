"""Access to the input text tables and tokenizer files used by the jobs."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """Reader for the three input tables, each a file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table, with `doc_id`, `text` and any additional columns."""
        return self.spark.read.parquet(self.path("documents"))

    @property
    def labels(self) -> DataFrame:
        """The `quality` and `toxic` labels (0, 1 or null) for a subset of `doc_id` values."""
        return self.spark.read.parquet(self.path("labels"))

    @property
    def conversations(self) -> DataFrame:
        """The conversations table, with one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self.spark.read.parquet(self.path("conversations"))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string mod `n_folds` is `fold`; false for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
