"""Connected components of a bipartite graph (nodes linked through shared keys).

Min-label propagation with pointer jumping: every node starts labelled with
itself; each round a key takes the least label of its nodes, each node the
least label of its keys, and each label is then replaced by its own label
(which halves chains). Every step is a join or a grouped ``min`` with partial
aggregation, so a key shared by a third of all nodes is reduced map-side
before it is shuffled. Labels are replaced by a broadcast while few have to be, so
that the nodes of a giant component don't meet in one task. Each round is stored in
the shared folder; only counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.joins import broadcast_if_small
from filingflow.sources.tables import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``key`` (a node
    linked to a key; nodes sharing a key are connected). Returns ``node``,
    ``component``.
    """
    edges = stored(edges.select("node", "key").distinct(), "component-edges")
    labels = stored(nodes.select("node", F.col("node").alias("label")).distinct(), "component-labels")
    while True:  # labels only ever decrease
        key_label = (edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl")))
        node_label = (edges.join(key_label, "key").groupBy("node").agg(F.min("kl").alias("nl")))
        stepped = stored(labels.join(node_label, "node", "left")
                               .select("node", F.least("label", F.coalesce("nl", "label")).alias("label"),
                                       F.col("label").alias("old")), "component-labels")
        if stepped.where("label != old").isEmpty():
            return stepped.select("node", F.col("label").alias("component"))
        # Labels whose own node has a lesser one. The label of a giant component soon has none, and then isn't here.
        moves = stored(stepped.select("label").distinct()
                              .join(stepped.select(F.col("node").alias("label"), F.col("label").alias("to")), "label")
                              .where("to != label"), "component-moves")
        labels = (stepped.join(broadcast_if_small(moves), "label", "left")
                         .select("node", F.coalesce("to", "label").alias("label")))
