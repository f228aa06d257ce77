"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Only the histogram of piece lengths is collected to the driver. The broadcast packing plan maps rank
ranges of each length to sequences. Its size is bounded by the capacity, regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultmart.llm.configuration_lp import Configuration, plan_bins
from faultmart.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from faultmart.llm.word_tokenizer import WordTokenizer
from faultmart.sources.scratch import materialize

# Approximate number of salted groups for ranking pieces, plus at most one per distinct length.
_RANKING_GROUPS = 10_000
_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: WordTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id` and split it into pieces of at most `capacity` ids.

    Each piece has a `doc_id`, a zero-based `piece` index, a `start` token offset in the document, a
    `length` and `ids` encoded as little-endian uint32. A null text yields only `end_id`. Duplicate
    rows and null document ids are preserved. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            ids, offsets = tokenizer.encode(sub_batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(sub_batch)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
            )
            piece_offsets = np.append(
                offsets[doc_index] + piece_index * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    doc_id_ddl = docs.select("doc_id").schema.toDDL()
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        split_batches, f"{doc_id_ddl}, piece int, start long, length long, ids binary"
    )


def _runs(bins: Counter[Configuration]) -> pa.Table:
    """Return the rank range, first sequence and offset for each length in each configuration."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for configuration, count in sorted(bins.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * copies,
            )
            runs.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += count
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_FIELDS)).T), _RUN_FIELDS
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign zero-based ranks within each length, salting common lengths to avoid skew."""
    total = sum(histogram.values())
    lengths = pa.array(histogram, pa.int64())
    n_groups = pa.array(
        [n * _RANKING_GROUPS // total + 1 for n in histogram.values()], pa.int64()
    )
    groups = pieces.sparkSession.createDataFrame(
        pa.table({"length": lengths, "groups": n_groups})
    )
    salted = (
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
        .join(F.broadcast(groups), "length")
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), "groups"))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("ahead", rank_offset)
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "piece", "row"
    )
    return (
        salted.withColumn("place", F.row_number().over(group_window))
        .join(F.broadcast(group_offsets), ["length", "group"])
        .selectExpr("row", "length", "ahead + place - 1 AS rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, minimizing the number of sequences.

    Requires `doc_id`, `piece` and a `length` between 1 and `capacity`. Sequence ids and offsets
    within a sequence start at 0 and leave no gaps. Pieces of equal length are ordered by content,
    so the result doesn't depend on row order. Existing `sequence_id` and `offset` columns are
    overwritten and all others are preserved; drop `ids` first if only the plan is needed.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = pieces.sparkSession.createDataFrame(_runs(plan_bins(histogram, capacity)))
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(runs), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, listing `offset`, `doc_id` and `piece` in `pieces`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
