"""Change point detection on failure rates using optimal partitioning (Jackson et al., 2005)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.analytics.patterns import failures_per_period
from faultmart.functions.clock import day_of


def detect_failure_regimes(
    records: DataFrame, pairs: DataFrame, penalty: float = 20.0
) -> DataFrame:
    """Return the minimum-cost segmentation of each equipment's weekly failure counts.

    Weeks are identified by their Monday. A segment's cost is `penalty` plus the sum of squared
    deviations of its square-root-transformed counts from their mean; the transform stabilizes the
    variance. An optimal segmentation never splits a run of empty weeks, so only the boundaries of
    weeks with failures are candidate change points. This keeps each series short even if a bad
    timestamp falls years before the rest.
    """
    weekly_df = failures_per_period(
        records, pairs, F.trunc(day_of("created_at_dt"), "week"), "week"
    )
    window = Window.partitionBy("equipment_id").orderBy("week")
    sqrt_failures = F.sqrt("failures")

    def build_boundary(day: Column, sqrt_sum: Column, total: Column) -> Column:
        return F.struct(day.alias("day"), sqrt_sum.alias("roots"), total.alias("total"))

    # Each boundary stores cumulative totals for the preceding weeks. Adjacent weeks share one.
    week = F.col("week")
    sqrt_sum = F.sum(sqrt_failures).over(window)
    total = F.sum("failures").over(window)
    is_adjacent = F.lag("week").over(window).eqNullSafe(week - 7)
    week_boundaries = F.array(
        F.when(
            ~is_adjacent,
            build_boundary(week, sqrt_sum - sqrt_failures, total - F.col("failures")),
        ),
        build_boundary(week + 7, sqrt_sum, total),
    )
    boundaries = F.col("cuts")
    segmentations = F.col("best")
    start = boundaries[segmentations[F.col("end")]["previous"]]
    end = boundaries[F.col("end")]
    return (
        weekly_df.select("equipment_id", week_boundaries.alias("edges"))
        .groupBy("equipment_id")
        .agg(
            F.sort_array(F.array_compact(F.flatten(F.collect_list("edges")))).alias(
                "cuts"
            )
        )
        .withColumn("best", _compute_optimal_segmentations(boundaries, penalty))
        .withColumn(
            "end", F.explode(F.array_remove(_backtrack_change_points(segmentations), 0))
        )
        .select(
            "equipment_id",
            start["day"].alias("first_week"),
            (end["day"] - 7).alias("last_week"),
            (end["total"] - start["total"]).alias("failures"),
        )
    )


def _compute_optimal_segmentations(boundaries: Column, penalty: float) -> Column:
    """Return the minimum `cost` up to each boundary and the index of the `previous` change point.

    The sum-of-squares term is constant across segmentations, so it is omitted from the cost.
    """

    def append_optimal(acc: Column, end: Column) -> Column:
        def score_candidate(segmentation: Column, index: Column) -> Column:
            sqrt_sum = end["roots"] - boundaries[index]["roots"]
            explained = (
                sqrt_sum
                * sqrt_sum
                * 7
                / F.datediff(end["day"], boundaries[index]["day"])
            )
            cost = segmentation["cost"] + penalty - explained
            return F.struct(cost.alias("cost"), index.alias("previous"))

        return F.array_append(acc, F.array_min(F.transform(acc, score_candidate)))

    initial = F.array(F.struct(F.lit(0.0), F.lit(0))).cast(
        "array<struct<cost:double,previous:int>>"
    )
    return F.aggregate(
        F.slice(boundaries, 2, F.size(boundaries)), initial, append_optimal
    )


def _backtrack_change_points(segmentations: Column) -> Column:
    """Return the boundary indexes of the optimal segmentation, backtracking from last to first."""
    last_index = F.size(segmentations) - 1

    def backtrack(path: Column, index: Column) -> Column:
        is_predecessor = index == segmentations[F.element_at(path, -1)]["previous"]
        return F.when(is_predecessor, F.array_append(path, index)).otherwise(path)

    return F.aggregate(
        F.sequence(last_index - 1, F.lit(0)),
        F.array(last_index).cast("array<int>"),
        backtrack,
    )
