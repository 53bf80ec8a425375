"""Connected components of a large graph, by alternating stars.

Each round hooks every node to the smallest node around it (large star, then
small star) until each component is one star around its smallest node.  Edges
live in written tables, so no plan grows with the rounds and a lost executor
costs one round at most; only a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared scratch space and read it back."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hook the neighbours of each node ``a`` (the larger ones, or the smaller and itself) to the smallest."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(turned) if large else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(smallest, "a")
    if large:
        hooked = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hooked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return hooked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``: long, in any order).

    Returns ``node`` and ``root``, the smallest node of its component, for all
    nodes that are not their component's smallest.  Repeated edges, loops and
    edges with a null end change nothing.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "edges")
    seen = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == seen or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = found
        edges = stored(_star(_star(edges, large=True), large=False), "edges")
