"""Helpers for hashing documents and filtering them by a table of ids."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.sources.scratch import materialize

# Ids are packed into bitmaps of 64 consecutive values. At this limit the broadcast hash table is
# about 140 MB and can represent any subset of 128 million contiguous document ids.
MAX_BROADCAST_BITMAPS = 2_000_000


def text_hash(column: str = "text") -> Column:
    """Hash the full text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(F.coalesce(column, F.lit(""))).alias("text_hash")


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return an id's bitmap index and its bit position within that bitmap."""
    return F.shiftright(doc_id.cast("long"), 6), doc_id.bitwiseAND(63).cast("int")


def filter_by_ids(
    docs: DataFrame,
    ids: DataFrame,
    how: Literal["left_semi", "left_anti"],
    broadcast_threshold: int = MAX_BROADCAST_BITMAPS,
) -> DataFrame:
    """Semi-join or anti-join `docs` with `ids` on `doc_id`. Null ids never match.

    The ids are packed into bitmaps. Uses a broadcast join if there are at most
    `broadcast_threshold` bitmaps, and a sort-merge join otherwise.
    """
    positions = ids.filter("doc_id IS NOT NULL").select(
        *_bitmap_position(F.col("doc_id"))
    )
    bitmaps = materialize(
        positions.toDF("number", "bit")
        .groupBy("number")
        .agg(F.expr("bit_or(1L << bit) AS bits"))
    )
    bitmap_index, bit = _bitmap_position(docs["doc_id"])
    join_condition = (bitmap_index == bitmaps["number"]) & (
        F.getbit(bitmaps["bits"], bit) == 1
    )
    can_broadcast = bitmaps.count() <= broadcast_threshold
    return docs.join(
        bitmaps.hint("broadcast" if can_broadcast else "merge"), join_condition, how
    )
