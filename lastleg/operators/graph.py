"""Connected components of a bipartite graph, by min-label propagation.

Vertices on both sides carry the smallest left-side id reachable so far.
Each round is two grouped minimum aggregations over the edges (combined on
the map side, so a vertex with a third of all edges is no hot spot), and the
labels are checkpointed every round so lineage stays short.  Rounds stop
when no label changes; their number grows with the graph's diameter, not
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, left: str, right: str):
    """Label every vertex with the smallest ``left`` id of its component.

    Returns ``(left_labels, right_labels)``: DataFrames ``(left, label)`` and
    ``(right, label)``.
    """
    e = edges.select(left, right).distinct().checkpoint()
    labels = e.select(left).distinct().withColumn("label", F.col(left)).checkpoint()
    while True:
        right_labels = e.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        updated = (e.join(right_labels, right).groupBy(left).agg(F.min("label").alias("new"))
                   .join(labels, left)
                   .select(left, F.least("new", "label").alias("label"), (F.col("new") < F.col("label")).alias("ch")))
        updated = updated.checkpoint()
        changed = updated.where("ch").limit(1).count()
        labels = updated.drop("ch")
        if changed == 0:
            break
    right_labels = e.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
    return labels, right_labels
