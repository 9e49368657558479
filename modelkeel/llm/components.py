"""Distributed connected components, without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.llm.execution import salted_join, stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its component's minimum ID, omitting the minimum node itself.

    Each iteration picks every node's smallest neighbor as its parent, repoints the node to its grandparent, and
    rewires its other edges to the parents of their endpoints (based on Liu and Tarjan, 2019). The edge count never
    grows and path lengths roughly halve, until each component is a star centered on its minimum ID.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("target"),
    )
    edges = stored(edges.filter("node != target").distinct())
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, target, target, NULL) AS (id, parent)"
        )
        degrees = [
            F.count("parent").alias("n_out"),
            F.count_if(F.isnull("parent")).alias("n_in"),
        ]
        nodes = stored(
            endpoints.groupBy("id").agg(F.min("parent").alias("parent"), *degrees)
        )
        if nodes.filter("n_out > 1 OR n_out = 1 AND n_in > 0").isEmpty():
            return edges.toDF("doc_id", "component_id")
        sources = nodes.filter("n_out > 0").selectExpr("id AS node", "parent", "n_out")
        targets = nodes.filter("n_in > 0").selectExpr(
            "id AS target", "coalesce(parent, id) AS above", "n_in"
        )
        edges = salted_join(edges, sources, "node", uses="n_out", by="target")
        edges = salted_join(edges, targets, "target", uses="n_in", by="node")
        new_src = F.expr("if(target = parent, node, parent)")
        edges = edges.select(
            F.greatest(new_src, "above").alias("node"),
            F.least(new_src, "above").alias("target"),
        )
        edges = stored(edges.filter("node != target").distinct())
