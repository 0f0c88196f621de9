"""Connected components of a bipartite graph, computed with DataFrame joins.

Nodes of the first kind (e.g. users) take the least first-kind node reachable
from them as their component label. Each round moves labels across the edges in
both directions with a join and a min-aggregation, then lets every node take the
label of its label (a shortcut that halves long chains), and stops when no label
changes. Labels only decrease and always name a node of the same component, so
the fixed point is the least node of each component; with the shortcut the
number of rounds grows with the logarithm of the longest chain. Labels are
checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, left: str, right: str,
                         checkpoint: bool = True) -> DataFrame:
    """Return (left, component) for every left node of ``edges``.

    ``edges`` holds distinct (left, right) pairs with no NULLs. The loop runs until
    no label changes; every round is two shuffles over the edges, and the number
    of rounds grows with the graph's diameter, not its size.
    """
    edges = edges.select(left, right).distinct()
    if checkpoint:
        edges = edges.checkpoint()
    labels = edges.select(left).distinct().withColumn("component", F.col(left))
    while True:
        right_labels = (
            edges.join(labels, left)
            .groupBy(right).agg(F.min("component").alias("component"))
        )
        hop = (
            edges.join(right_labels, right)
            .groupBy(left).agg(F.min("component").alias("component"))
        )
        if checkpoint:
            hop = hop.checkpoint()
        label_of_label = hop.select(F.col(left).alias("_target"),
                                    F.col("component").alias("_further"))
        new_labels = (
            hop.join(label_of_label, F.col("component") == F.col("_target"), "left")
            .select(left, F.least("component", "_further").alias("component"))
        )
        if checkpoint:
            new_labels = new_labels.checkpoint()
        changed = (
            new_labels.alias("n").join(labels.alias("o"), left)
            .where(F.col("n.component") != F.col("o.component"))
            .limit(1).count()
        )
        labels = new_labels
        if changed == 0:
            return labels
