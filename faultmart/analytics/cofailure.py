"""Cluster sensors by co-occurring failures and equipment by shared sensors."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultmart.functions.clock import time_bucket
from faultmart.functions.records import is_error
from faultmart.operators.attribution import deduplicate_pairs, join_to_equipment
from faultmart.operators.components import (
    symmetrize_edges,
    connected_components,
    build_sensor_anchors,
)
from faultmart.operators.joins import Lookup, self_join_pairs
from faultmart.sources.scratch import materialize

TIME_BUCKET = timedelta(minutes=5)


def find_cofailing_pairs(
    records: DataFrame, pairs: DataFrame, min_shared: int = 3, block_size: int = 128
) -> DataFrame:
    """Return pairs of co-failing sensors on the same equipment, with their Jaccard index.

    A pair must have errors in at least `min_shared` common time buckets. Errors are self-joined on
    equipment and bucket, and `self_join_pairs` splits skewed buckets into blocks.
    """
    bucket = time_bucket("created_at_dt", TIME_BUCKET).alias("slot")
    error_buckets = records.filter(is_error()).select("sensor_id", bucket).distinct()
    # The window partitions are bounded: at most one row per sensor every five minutes.
    with_counts = error_buckets.withColumn(
        "slots", F.count("*").over(Window.partitionBy("sensor_id"))
    )
    candidates = join_to_equipment(
        with_counts.filter(F.col("slots") >= min_shared), pairs
    ).select("equipment_id", "slot", F.struct("sensor_id", "slots").alias("sensor"))
    overlaps = (
        self_join_pairs(
            materialize(candidates), ["equipment_id", "slot"], "sensor", block_size
        )
        .groupBy("equipment_id", "a", "b")
        .agg(F.count("*").alias("shared_slots"))
    )
    union_size = F.col("a.slots") + F.col("b.slots") - F.col("shared_slots")
    return (
        overlaps.filter(F.col("shared_slots") >= min_shared)
        .select(
            F.col("a.sensor_id").alias("sensor_a"),
            F.col("b.sensor_id").alias("sensor_b"),
            "shared_slots",
            F.col("a.slots").alias("slots_a"),
            F.col("b.slots").alias("slots_b"),
            (F.col("shared_slots") / union_size).alias("similarity"),
        )
        .distinct()
    )


def cluster_sensors(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find connected components of `find_cofailing_pairs`, labelled by their smallest sensor id."""
    edges = materialize(
        find_cofailing_pairs(records, pairs).select("sensor_a", "sensor_b")
    )
    members = connected_components(edges, "sensor_a", "sensor_b")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    symmetric_edges = symmetrize_edges(edges, "sensor_a", "sensor_b")
    degrees = symmetric_edges.groupBy("node").agg(F.count("*").alias("links"))
    return (
        Lookup(clusters, "component")
        .join_to(members)
        .join(degrees, "node")
        .select(F.col("node").alias("sensor_id"), "cluster_id", "cluster_size", "links")
    )


def cluster_equipment(records: DataFrame, sensor_lists: DataFrame) -> DataFrame:
    """Cluster equipment by sensors ever shared or moved, counting each record in one cluster."""
    pairs = materialize(
        deduplicate_pairs(sensor_lists.filter("equipment_id IS NOT NULL"))
    )
    anchors = build_sensor_anchors(pairs)
    anchored_pairs = anchors.join_to(pairs)
    components = connected_components(anchored_pairs, "equipment_id", "anchor")

    is_anchor = F.col("equipment_id") == F.col("anchor")
    anchor_failures = (
        anchors.rows.join(records.groupBy("sensor_id").count(), "sensor_id")
        .groupBy(F.col("anchor").alias("equipment_id"))
        .agg(F.sum("count").alias("failures"))
    )
    members = materialize(
        anchored_pairs.groupBy("equipment_id")
        .agg(F.count_if(is_anchor).alias("sensors"))
        .join(anchor_failures, "equipment_id", "left")
        .join(
            components.withColumnRenamed("node", "equipment_id"), "equipment_id", "left"
        )
        .withColumn("component", F.coalesce("component", "equipment_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("equipment_id").alias("set_id"),
        F.count("*").alias("set_size"),
        F.sum("sensors").alias("set_sensors"),
        F.zeroifnull(F.sum("failures")).alias("set_failures"),
    )
    labelled = members.select("component", "equipment_id")
    return Lookup(clusters, "component").join_to(labelled).drop("component")
