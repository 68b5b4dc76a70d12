"""Connected components over DataFrames of edges.

Labels start as the node itself and repeatedly take the smallest label among
a node's neighbours, then jump to the label of their label (pointer
jumping), which halves path lengths each round, so the number of rounds grows
with the logarithm of the component diameter. Each round is a join and a
grouped ``min`` (combined map-side); a node of very high degree is handled
by adaptive skew-join splitting, never gathered into one task. The label
table is checkpointed every round to keep the plan short; the only value that
reaches the driver is the count of labels that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.session import checkpoint_root

def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: component = smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` of the
    same type (undirected; duplicates and self loops allowed). Edge ends that
    are not in ``nodes`` are added as nodes.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    # The edge table is stored first, so building the edges (often the
    # costliest step) runs once and the node list reads the stored copy.
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    all_nodes = (
        nodes.select("node")
        .unionByName(both.select(F.col("src").alias("node")))
        .distinct()
    )
    labels = all_nodes.select("node", F.col("node").alias("label")).checkpoint()
    # Labels only ever decrease and are node ids, so the loop ends; it stops
    # at the first round that changes no label.
    changed = 1
    while changed:
        # Each node's own row carries its current label as ``__old``, so the
        # grouped min also yields the previous label and the change flag
        # needs no second join.
        via_edges = both.join(labels, both["src"] == labels["node"]).select(
            both["dst"].alias("node"), labels["label"], F.lit(None).cast(labels.schema["label"].dataType).alias("__old")
        )
        prop = (
            via_edges.unionByName(labels.select("node", "label", F.col("label").alias("__old")))
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("__old").alias("__old"))
        )
        hop = prop.select(F.col("node").alias("__n"), F.col("label").alias("__l"))
        jumped = prop.join(hop, prop["label"] == hop["__n"], "left").select(
            prop["node"],
            F.least(prop["label"], F.coalesce(hop["__l"], prop["label"])).alias("label"),
            prop["__old"],
        )
        nxt = jumped.withColumn("__changed", F.col("label") != F.col("__old")).checkpoint()
        changed = nxt.where(F.col("__changed")).limit(1).count()
        labels = nxt.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))
