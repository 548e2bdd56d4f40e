"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b).

    ``component`` is the smallest node reachable. Nodes can be of any orderable
    type; edges with a null end and loops are ignored, so a node without an edge
    to another node has no row.

    Alternates two rewrites until the edges no longer change: every node links
    its larger neighbours to its smallest one, then its smaller neighbours and
    itself to the smallest of them. Both keep the components and halve distances,
    so a chain of n links takes about log(n) rounds. The edge table never grows
    beyond its first size, no neighbour list is gathered in one place, and each
    round is checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    large, small = F.greatest(a, b), F.least(a, b)
    links = edges.where(F.col(a) != F.col(b)).select(large.alias("u"), small.alias("v")).distinct().checkpoint()
    state = None
    while state != (state := _fingerprint(links)):
        links = _link_smaller(_link_larger(links)).distinct().checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    nearest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(nearest, "u").where(F.col("v") != F.col("m"))
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        nearest.select("u", F.col("m").alias("v"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for two edge tables with the same rows."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
