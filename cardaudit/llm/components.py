"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def components(edges: DataFrame) -> DataFrame:
    """Map each vertex of ``edges`` (columns ``a`` and ``b``, any order) to one vertex of its component.

    Returns ``node, root``.  In each round every vertex merges into the
    neighbour, or itself, that comes first in a random order drawn for the
    round, and edges are redrawn between merged vertices.  Each round removes
    a constant share of the vertices that still have edges, also on long
    chains.  Neighbours are combined by a ``min`` before the shuffle, so a
    vertex with very many edges is no burden.
    """
    edges = staged(edges.select("a", "b").where("a <> b"), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    number = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(number)), F.col(c).alias("v"))
        both = edges.union(edges.select("b", "a"))
        merged = staged(both.groupBy("a").agg(F.min(rank("b")).alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", rank("a"))["v"].alias("into")), "merged")
        moved = labels.join(merged, labels.root == merged.node, "left").select(
            labels.node, F.coalesce("into", "root").alias("root"))
        if number:
            labels = staged(moved, "labels")
        else:
            labels = merged.withColumnRenamed("into", "root")
        to_a, to_b = merged.toDF("a", "new_a"), merged.toDF("b", "new_b")
        edges = staged(edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "edges")
        number += 1
    return labels
