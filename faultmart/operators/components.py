"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultmart.operators.joins import Lookup
from faultmart.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions as (`node`, `neighbour`) rows."""
    directed_edges = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(F.inline(F.array(*directed_edges)))


def _build_undirected_graph(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return materialize(
        symmetrize_edges(edges, src_col, dst_col).filter("node != neighbour").distinct()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` connected to another with its `component`, identified by a member node.

    In each iteration, every node is labelled with the lowest-hashing node among itself and its
    neighbours, and nodes with the same label are merged. The graph shrinks by a constant factor
    regardless of topology, so even a long chain needs only a logarithmic number of iterations.
    """
    graph = _build_undirected_graph(edges, src_col, dst_col)
    label_history: list[DataFrame] = []
    while not label_history or not graph.isEmpty():
        ranked_endpoints = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(label_history))).alias("rank"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("node", "neighbour")
        )
        min_hash_node = F.min(F.least(*ranked_endpoints))["id"].alias("component")
        labels = Lookup(graph.groupBy("node").agg(min_hash_node), "node")
        relabelled_df = graph.filter("node < neighbour")
        for _endpoint in ("node", "neighbour"):
            joined_df = labels.join_to(relabelled_df, skewed_like=graph)
            relabelled_df = joined_df.selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        graph = _build_undirected_graph(relabelled_df, "node", "neighbour")
        label_history.append(labels.rows)

    components = label_history.pop()
    for labels_df in reversed(label_history):
        merged_df = labels_df.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        final_label = F.coalesce("merged_into", "component")
        components = merged_df.select("node", final_label.alias("component"))
    return components


def build_sensor_anchors(pairs: DataFrame) -> Lookup:
    """Build a lookup from each sensor to its `anchor`, the lowest equipment ID paired with it.

    Linking all of a sensor's equipment to the anchor gives the same components as pairwise links.
    """
    anchors = pairs.groupBy("sensor_id").agg(F.min("equipment_id").alias("anchor"))
    return Lookup(anchors, "sensor_id")
