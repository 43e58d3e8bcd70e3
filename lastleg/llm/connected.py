"""Connected components of large graphs, and cutting of long plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.session import work_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so lost executors cost no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` of every node that is not the smallest of its component.

    Alternates two star contractions: neighbours above a node are tied to the
    smallest neighbour, then those below it.  Edges never grow in number, and
    the rounds grow with the logarithm of the graph's size.  Self-loops, nulls
    and repeated edges change nothing.
    """
    links = cut(edges.where(F.col(left) != F.col(right))
                .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = mark
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        above = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = above.groupBy("u").agg(F.min("v").alias("low"))
        below = above.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = cut(below.where("u != v").distinct())
