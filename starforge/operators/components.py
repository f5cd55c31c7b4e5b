"""Connected components of a graph given as a table of links.

Links are rewired in turns, as in the alternating large-star and small-star
algorithm: each node hands its neighbours the smallest node it knows. Every
turn keeps the components and brings all nodes closer to the smallest one, so
the number of turns grows with the logarithm of the longest chain of links. It
ends when every node links to its component's smallest node and nothing
changes. Each turn is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def _rewired(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: the larger ones, or the smaller ones and the node."""
    around = links.select(F.col("a").alias("node"), F.col("b").alias("other"))  # a > b
    if large:
        around = around.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = around.join(least, "node")
    if large:
        moved = joined.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another.

    ``edges`` has the columns ``a`` and ``b`` of one type that can be ordered;
    direction, repeats and links of a node to itself do not matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def kept(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = links.checkpoint()
        return links, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, state = kept(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while state != before:
        before = state
        links, state = kept(_rewired(_rewired(links, large=True), large=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` of ``nodes`` with the smallest node of its component."""
    return nodes.select("node").distinct().join(component_roots(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
