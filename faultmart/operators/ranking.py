"""Global ranks and exact percentiles that avoid sorting all rows in a single partition."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Readings have two decimals, so a band of this width holds at most 100,000 distinct values.
_BAND_WIDTH = 1000


def with_rank(df: DataFrame, score_col: str, descending: bool = False) -> DataFrame:
    """Add a 1-based rank as `position` and sort by it. Null scores get a null rank.

    Ties share a rank, as in SQL's RANK. Only distinct scores are ranked in a single partition.
    Counts that sum to n have at most sqrt(2n) distinct values, regardless of the number of rows.
    """
    window = Window.orderBy(
        F.desc(score_col) if descending else F.asc(score_col)
    ).rowsBetween(Window.unboundedPreceding, -1)
    ties = df.groupBy(score_col).agg(F.count(score_col).alias("ties"))
    ranks = ties.select(
        score_col, (F.zeroifnull(F.sum("ties").over(window)) + 1).alias("position")
    )
    ranked = df.join(ranks, score_col, "left").select(*df.columns, "position")
    return ranked.orderBy(F.asc_nulls_last("position"))


def _percentile_position(count_expr: str, percent: int) -> Column:
    """Return the 1-based nearest rank of a percentile among n readings: ceil(n * percent / 100)."""
    return F.expr(f"(bigint({count_expr}) * {percent} + 99) DIV 100")


def percentile_of_sorted(array_col: str, percent: int) -> Column:
    """Return the percentile of an array sorted in ascending order, or null if it is empty."""
    return F.get(
        array_col, (_percentile_position(f"size({array_col})", percent) - 1).cast("int")
    )


def build_histogram(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct `reading` per key as `weight`."""
    return readings.groupBy(*keys, "reading").agg(F.count("*").alias("weight"))


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], percents: dict[str, int]
) -> DataFrame:
    """Compute the `readings` count and named percentiles for each non-null key of a histogram.

    Expects the output of `build_histogram` and scales to groups of any size. Counts per value band
    identify the bands that contain the percentile positions; only those are sorted, independently.
    """
    positions = {
        name: _percentile_position("readings", percent)
        for name, percent in percents.items()
    }

    def cumulative_weight(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, 0))

    banded = histogram.withColumn(
        "band", F.floor(F.col("reading").cast("long") / _BAND_WIDTH)
    )
    in_band_conditions = (
        position.between(F.col("below") + 1, F.col("below") + F.col("weight"))
        for position in positions.values()
    )
    target_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("below", cumulative_weight(keys, "band") - F.col("weight"))
        .withColumn("readings", F.sum("weight").over(Window.partitionBy(*keys)))
        .filter(reduce(or_, in_band_conditions))
        .drop("weight")
    )
    cumulative_counts = banded.join(target_bands, [*keys, "band"]).withColumn(
        "reached", F.col("below") + cumulative_weight([*keys, "band"], "reading")
    )
    return cumulative_counts.groupBy(*keys, "readings").agg(
        *(
            F.min(F.when(F.col("reached") >= position, F.col("reading"))).alias(name)
            for name, position in positions.items()
        )
    )
