"""Blocking of 64-bit fingerprints to find similar candidates without an all-pairs comparison."""

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.operators.joins import Lookup
from faultmart.sources.scratch import materialize

BITS = 64
PAGE_SIZE = 512


def block_masks(radius: int, n_blocks: int) -> list[int]:
    """Return one bitmask for each way of excluding `radius` out of `n_blocks` bit blocks.

    Two fingerprints within Hamming distance `radius` differ in at most `radius` blocks, so they
    match under at least one mask. Masks are signed, like Spark's longs.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"a radius of {radius} needs more blocks than that, and at most {BITS}"
        )
    bounds = (BITS * block // n_blocks for block in range(n_blocks + 1))
    single_block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = (
        sum(subset) for subset in combinations(single_block_masks, n_blocks - radius)
    )
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def candidate_tiles(
    df: DataFrame, masks: list[int], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Self-join rows with distinct `fingerprint` values on their masked bits, once per mask.

    The result has the mask index as `table` and two arrays of rows, `left` and `right`. Each
    ordered pair of rows that match under a mask appears in exactly one tile of that table. Skewed
    buckets are hash-partitioned into pages of about `page_size` rows, with one tile per page pair
    (`row`, `column`), so no task has to hold a whole bucket and no candidate is lost.
    """
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    member = F.struct("*").alias("member")
    entries = df.select(member, F.posexplode(keys).alias("table", "key"))
    page_counts = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / page_size).alias("pages")
    )
    skewed_buckets = Lookup(page_counts.filter("pages > 1"), "table", "key")
    page = F.pmod(F.xxhash64("member.fingerprint"), "pages")
    pages = materialize(
        skewed_buckets.join_to(entries, "left")
        .fillna({"pages": 1})
        .groupBy("table", "key", "pages", page.alias("page"))
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .filter("pages > 1 OR size(members) > 1")
    )

    def replicate_pages(
        members_col: str, page_col: str, other_page_col: str
    ) -> DataFrame:
        return pages.select(
            "table",
            "key",
            F.col("page").alias(page_col),
            F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias(other_page_col),
            F.col("members").alias(members_col),
        )

    # Force a sort-merge join: tiles are costly for their size, and a broadcast limits parallelism.
    right = replicate_pages("right", "column", "row").hint("merge")
    return replicate_pages("left", "row", "column").join(
        right, ["table", "key", "row", "column"]
    )
