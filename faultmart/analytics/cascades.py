"""Rank likely root causes with PageRank, propagating scores from later failures to earlier ones.

Within an equipment and calendar hour, a sensor leads those whose first error follows its own by at
most two minutes. The edge count is quadratic in the sensors failing in an hour, so edges are never
materialized. A sensor's followers occupy a contiguous time range, so a sum over them is computed
as the difference of two prefix sums.
"""

import math
from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import HOUR, time_bucket, time_bucket_start
from faultmart.functions.records import is_error
from faultmart.operators.attribution import join_to_equipment
from faultmart.operators.components import connected_components, build_sensor_anchors
from faultmart.operators.joins import Lookup
from faultmart.sources.scratch import cached, materialize

DAMPING = 0.85
CASCADE_WINDOW = timedelta(seconds=120)

_MICROSECOND = timedelta(microseconds=1)
_CASCADE_WINDOW_MICROS = CASCADE_WINDOW // _MICROSECOND
_HOUR_MICROS = HOUR // _MICROSECOND
_INSTANT_KEY = ["equipment_id", "hour", "offset"]
_ONSETS_PER_BATCH = 100_000
_RANK_SCHEMA = "sensor_id string, leads long, follows long, score double"


def rank_cascade_origins(
    records: DataFrame,
    pairs: DataFrame,
    tolerance: float = 1e-10,
    task_limit: int = 1_000_000,
) -> DataFrame:
    """Return the `leads` and `follows` counts and PageRank `score` of each sensor in a cascade.

    Scores propagate only between equipment that shares sensors. Connected components with at most
    `task_limit` onsets are solved within a task, and larger ones by distributed iteration. Both
    iterate until no score changes by more than the relative `tolerance`.
    """
    onsets = materialize(_find_onsets(records, pairs))
    components = Lookup(_find_connected_components(onsets), "equipment_id")
    labelled = components.join_to(onsets)
    total_onsets, max_size = (
        components.rows.agg(F.sum("onsets"), F.max("part_onsets")).fillna(0).first()
    )

    # Batch small components together. Any that would fill a sizeable share of a batch gets its own.
    component_hash = F.xxhash64("part")
    num_batches = math.ceil(total_onsets / _ONSETS_PER_BATCH) or 1
    is_small = F.col("part_onsets") < _ONSETS_PER_BATCH / 10
    batch_id = F.when(is_small, F.pmod(component_hash, F.lit(num_batches))).otherwise(
        component_hash
    )
    ranks = (
        labelled.filter(F.col("part_onsets") <= task_limit)
        .select(*onsets.columns, batch_id.alias("batch"))
        .groupBy("batch")
        .applyInArrow(_make_solver(tolerance), _RANK_SCHEMA)
    )
    if max_size > task_limit:
        oversized = materialize(
            labelled.filter(F.col("part_onsets") > task_limit).select(onsets.columns)
        )
        ranks = ranks.unionByName(_iterate_on_cluster(oversized, tolerance))
    return ranks


def _sum_between(column: str, start: int, end: int) -> Column:
    """Sum `column` per equipment and hour over (`start`, `end`] microseconds from each row."""
    hour_window = Window.partitionBy("equipment_id", "hour").orderBy("offset")
    upper, lower = (
        F.zeroifnull(
            F.sum(column).over(
                hour_window.rangeBetween(Window.unboundedPreceding, bound)
            )
        )
        for bound in (end, start)
    )
    return upper - lower


def _find_onsets(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each sensor's first error per equipment and hour, if it leads or follows another."""
    offset_in_hour = F.min("created_at_dt") - time_bucket_start(F.col("hour"), HOUR)
    first_errors = (
        records.filter(is_error())
        .withColumn("hour", time_bucket("created_at_dt", HOUR))
        .groupBy("sensor_id", "hour")
        .agg((offset_in_hour * 1_000_000).cast("long").alias("offset"))
    )
    onsets = join_to_equipment(first_errors, pairs)
    edge_counts = (
        onsets.groupBy(_INSTANT_KEY)
        .count()
        .select(
            *_INSTANT_KEY,
            _sum_between("count", 0, _CASCADE_WINDOW_MICROS).alias("leads"),
            _sum_between("count", -_CASCADE_WINDOW_MICROS - 1, -1).alias("follows"),
        )
    )
    return onsets.join(edge_counts.filter("leads + follows > 0"), _INSTANT_KEY)


def _find_connected_components(onsets: DataFrame) -> DataFrame:
    """Return each equipment's onset count, component (`part`) and total onsets in the component."""
    pairs = materialize(onsets.groupBy("equipment_id", "sensor_id").count())
    components = connected_components(
        build_sensor_anchors(pairs).join_to(pairs), "equipment_id", "anchor"
    )
    equipment = (
        pairs.groupBy("equipment_id")
        .agg(F.sum("count").alias("onsets"))
        .join(components, F.col("equipment_id") == F.col("node"), "left")
        .select(
            "equipment_id",
            "onsets",
            F.coalesce("component", "equipment_id").alias("part"),
        )
    )
    component_sizes = equipment.groupBy("part").agg(
        F.sum("onsets").alias("part_onsets")
    )
    return Lookup(component_sizes, "part").join_to(equipment)


def _make_solver(tolerance: float) -> Callable[[pa.Table], pa.Table]:
    """Build a power iteration solver for whole components, as a closure so it pickles by value."""

    def solve(onsets: pa.Table) -> pa.Table:
        onsets = onsets.sort_by([(name, "ascending") for name in _INSTANT_KEY])
        sensors = onsets["sensor_id"].combine_chunks().dictionary_encode()
        equipment_idx = (
            onsets["equipment_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        hour = onsets["hour"].to_numpy()
        offset = onsets["offset"].to_numpy()

        # Map all (equipment, hour) groups to one timeline, padded so no window spans two groups.
        is_group_start = np.r_[
            False, (np.diff(equipment_idx) != 0) | (np.diff(hour) != 0)
        ]
        timeline = np.cumsum(is_group_start) * 2 * _HOUR_MICROS + offset
        start_idx = np.searchsorted(timeline, timeline, side="right")
        end_idx = np.searchsorted(
            timeline, timeline + _CASCADE_WINDOW_MICROS, side="right"
        )

        sensor_idx = sensors.indices.to_numpy()
        leads, follows = (
            np.bincount(sensor_idx, onsets[name].to_numpy()).astype(np.int64)
            for name in ("leads", "follows")
        )
        # Propagate only the score delta, so rounding errors in the prefix sums shrink along with it.
        score = delta = np.full(len(leads), 1 - DAMPING)
        while np.any(delta > tolerance * score):
            prefix_sums = np.r_[
                0.0, np.cumsum((delta / np.maximum(follows, 1))[sensor_idx])
            ]
            delta = DAMPING * np.bincount(
                sensor_idx, prefix_sums[end_idx] - prefix_sums[start_idx]
            )
            score = score + delta
        return pa.table(
            {
                "sensor_id": sensors.dictionary,
                "leads": leads,
                "follows": follows,
                "score": score,
            }
        )

    return solve


def _iterate_on_cluster(onsets: DataFrame, tolerance: float) -> DataFrame:
    """Run the `_make_solver` iteration as Spark jobs, tracking the score residual in `change`.

    The onsets are partitioned once for their two joins. Each iteration is a single action that
    writes one row per sensor and observes the metrics needed for the next iteration.
    """
    score = F.col("score")
    change = F.col("change")
    decline = F.col("decline")
    metric_exprs = [
        F.count_if(F.abs(change - decline) > (score + change) * tolerance).alias(
            "unsettled"
        ),
        F.sum(F.abs(change)).alias("remaining"),
        F.sum(change * change).alias("change_squared"),
        F.sum(change * decline).alias("product"),
        F.sum(decline * decline).alias("decline_squared"),
    ]
    sensors = (
        onsets.groupBy("sensor_id")
        .agg(F.sum("leads").alias("leads"), F.sum("follows").alias("follows"))
        .withColumns({"score": F.lit(0.0), "change": F.lit(1 - DAMPING)})
    )
    columns = ["sensor_id", *_INSTANT_KEY]
    baseline_residual = math.inf
    with (
        cached(
            onsets.filter("follows > 0").select(columns).repartition("sensor_id")
        ) as followers,
        cached(
            onsets.filter("leads > 0").select(columns).repartition(*_INSTANT_KEY)
        ) as leaders,
    ):
        while True:
            observation = Observation()
            propagated = materialize(
                sensors.join(
                    _propagate_to_leaders(followers, leaders, sensors),
                    "sensor_id",
                    "left",
                )
                .withColumn("decline", change - DAMPING * F.zeroifnull("passed"))
                .drop("passed")
                .observe(observation, *metric_exprs)
            )
            metrics, step_size = observation.get, 1.0
            # Unit steps always converge, so require the residual to halve between extrapolations.
            if metrics["unsettled"] and metrics["remaining"] < baseline_residual / 2:
                step_size = _extrapolation_factor(metrics)
                baseline_residual = (
                    baseline_residual if step_size == 1 else metrics["remaining"]
                )
            sensors = propagated.withColumns(
                {
                    "score": score + change * step_size,
                    "change": change - decline * step_size,
                }
            )
            if not metrics["unsettled"]:
                return sensors.withColumn("score", score + change).drop(
                    "change", "decline"
                )


def _propagate_to_leaders(
    followers: DataFrame, leaders: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Sum the `change` contributions of each leading sensor's followers into `passed`."""
    contributions = sensors.filter("follows > 0").selectExpr(
        "sensor_id", "change / follows AS share"
    )
    window_sums = (
        followers.join(contributions, "sensor_id")
        .unionByName(leaders, allowMissingColumns=True)
        .groupBy(_INSTANT_KEY)
        .agg(F.sum("share").alias("share"))
        .select(
            *_INSTANT_KEY,
            _sum_between("share", 0, _CASCADE_WINDOW_MICROS).alias("passed"),
        )
    )
    leader_sums = leaders.join(window_sums, _INSTANT_KEY)
    return leader_sums.groupBy("sensor_id").agg(F.sum("passed").alias("passed"))


def _extrapolation_factor(metrics: dict[str, float]) -> float:
    """Return the step size, where a unit step reduces each `change` by its `decline`.

    Once all residuals decay at about the same rate, one extrapolated step sums the geometric
    series. It is used only if it leaves less than half the squared residual of a unit step.
    """

    def squared_residual(step_size: float) -> float:
        reduction = step_size * (
            2 * metrics["product"] - step_size * metrics["decline_squared"]
        )
        return metrics["change_squared"] - reduction

    optimal_step = metrics["product"] / metrics["decline_squared"]
    return (
        optimal_step
        if squared_residual(optimal_step) < 0.5 * squared_residual(1)
        else 1.0
    )
