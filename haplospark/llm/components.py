"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.session import stage


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, and no link leads to a node that has one."""
    repeated = links.groupBy("node").count().where("count > 1").select("node")
    chained = links.join(links.select(F.col("node").alias("root")), F.col("low") == F.col("root"), "left_semi")
    return repeated.union(chained.select("node")).isEmpty()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Add to each (node, low) row the smallest ``low`` of its node."""
    smallest = links.groupBy("node").agg(F.min("low").alias("least"))
    return links.join(smallest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Edges are turned into
    stars in alternating rounds: neighbours above a node move to that node's
    smallest neighbour, then neighbours below it do.  No step gathers a node's
    neighbours in one place, and the number of edges never grows, so a node may
    have any number of them.  Null ends and loops are left out; an empty table
    has no components.
    """
    a, b = edges.columns
    links = stage(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
                  .distinct())
    while not _settled(links):
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        above = (_to_smallest(both).where("low > node")
                 .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        below = _to_smallest(above)
        links = stage(below.select(F.col("low").alias("node"), F.col("least").alias("low"))
                      .unionByName(below.select("node", F.col("least").alias("low")))
                      .where("node != low").distinct())
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)
