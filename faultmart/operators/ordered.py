"""Skew-resistant window operations that avoid sorting all of a key's rows in one task.

A standard window sends all rows for a key to a single task. These operators split each key into
consecutive blocks, apply windows within each block, and pass only summaries between blocks.

Callers can supply `block`, a non-null expression that is non-decreasing in the sort order, such as
an hourly time bucket. Otherwise, rows are sorted globally and split by row count, which handles any
distribution at the cost of an extra shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import HOUR, time_bucket
from faultmart.sources.scratch import materialize

_ROWS_PER_BLOCK = 1024


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be re-aggregated or merged pairwise."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum aggregate, which is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum aggregate.

    For a struct whose leading fields are the sort columns, this yields the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum aggregate."""
    return RunningAggregate(value, F.min, F.least)


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column | None
) -> DataFrame:
    if block is None:
        df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        block = F.expr(f"monotonically_increasing_id() DIV {_ROWS_PER_BLOCK}")
        # Range boundaries are sampled, so materialize to keep blocks stable across later reads.
        return materialize(df.withColumn("_block", block))
    return df.withColumn("_block", block)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    block: Column | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same non-null key.

    The current row is excluded. If `reverse` is set, aggregate over the following rows instead.
    """
    blocked_df = _assign_blocks(df, keys, order_by, block)
    prefix_cols = {name: f"_{name}_before_block" for name in aggregates}

    def build_preceding_window(partition_cols: Sequence[str], sort_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if reverse else F.asc, sort_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_totals_df = blocked_df.groupBy(*keys, "_block").agg(
        *(
            agg.aggregate(agg.value).alias(prefix_cols[name])
            for name, agg in aggregates.items()
        )
    )
    cross_block_window = build_preceding_window(keys, ["_block"])
    block_prefixes_df = block_totals_df.withColumns(
        {
            prefix_cols[name]: agg.aggregate(prefix_cols[name]).over(cross_block_window)
            for name, agg in aggregates.items()
        }
    )
    block_window = build_preceding_window([*keys, "_block"], order_by)
    local_scan_df = blocked_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(block_window)
            for name, agg in aggregates.items()
        }
    )
    merged_cols = (
        agg.merge(F.col(prefix_cols[name]), F.col(name)).alias(name)
        for name, agg in aggregates.items()
    )
    return local_scan_df.join(block_prefixes_df, [*keys, "_block"], "left").select(
        *df.columns, *merged_cols
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Join each row to the latest change for its key at or before its timestamp.

    The change is added as the struct `output_col`, which is null if there is no match. `changes`
    must have at most one row per key and timestamp.
    """
    value_cols = [column for column in changes.columns if column not in (key, time_col)]
    change_structs_df = changes.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(time_col, *value_cols).alias("_change")
    )
    combined_df = df.unionByName(
        change_structs_df, allowMissingColumns=True
    ).withColumn("_is_row", F.isnull("_change"))
    # Hash rows with null timestamps across blocks that sort before every change.
    block = F.coalesce(
        time_bucket(time_col, HOUR), -1 - F.pmod(F.hash(*df.columns), F.lit(1000))
    )
    matched_df = prefix_scan(
        combined_df,
        [key],
        [time_col, "_is_row"],
        {output_col: running_max("_change")},
        block,
    )
    return matched_df.filter("_is_row").select(*df.columns, output_col)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    can_merge: Callable[[Column, Column], Column],
    block: Column | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows into one row (gaps and islands).

    Adjacent rows are in the same run if `can_merge(previous, next)` is true. Returns the keys, the
    run's `length`, and `first` and `last` structs with the non-key columns of its first and last
    rows. `order_by` must uniquely identify each row within a key.
    """
    row_struct = F.struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("first")
    single_row_runs_df = (
        _assign_blocks(df, keys, order_by, block)
        .select(*keys, "_block", row_struct.alias("first"))
        .withColumns(
            {
                "_opens_block": F.lag("_block").over(block_window).isNull(),
                "_closes_block": F.lead("_block").over(block_window).isNull(),
            }
        )
        .withColumns({"last": F.col("first"), "length": F.lit(1)})
    )
    extends_previous = can_merge(F.lag("last").over(block_window), F.col("first"))
    block_runs_df = _merge_adjacent_runs(
        single_row_runs_df, [*keys, "_block"], extends_previous
    )

    # Only the first and last runs in a block can merge across block boundaries.
    is_interior = ~F.col("_opens_block") & ~F.col("_closes_block")
    candidates_df = block_runs_df.filter(
        ~is_interior | (F.col("length") >= min_length)
    ).withColumn("_inside", F.when(is_interior, F.col("_block")))
    cross_block_window = Window.partitionBy(*keys, "_inside").orderBy("first")
    extends_previous = F.col("_opens_block") & can_merge(
        F.lag("last").over(cross_block_window), F.col("first")
    )
    runs_df = _merge_adjacent_runs(candidates_df, [*keys, "_inside"], extends_previous)
    return runs_df.filter(F.col("length") >= min_length).select(
        *keys, "first", "last", "length"
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_cols: list[str], extends_previous: Column
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs_df.withColumn("_starts", ~extends_previous.eqNullSafe(True))
        .withColumn("_run", F.count_if("_starts").over(cumulative_window))
        .groupBy(*partition_cols, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.bool_or("_opens_block").alias("_opens_block"),
            F.bool_or("_closes_block").alias("_closes_block"),
        )
    )
