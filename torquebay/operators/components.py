"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.session import materialize


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex it is connected to.

    Returns one row ``(vertex, component)`` per vertex that occurs in an edge
    with two non-null ends; an edge from a vertex to itself keeps that vertex.

    Each round maps every vertex to its neighbour of lowest priority (a hash
    that changes by round) and contracts the edges, which removes a constant
    share of the vertices, so long chains take a logarithmic number of rounds.
    Rounds go on until no edge is left.  The maps are then composed backwards.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    current = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                          "edges")
    vertices = current.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    maps = []
    while not (open_edges := current.where("a <> b")).isEmpty():
        priority = lambda v: F.struct(F.xxhash64(F.lit(len(maps)), v).alias("p"), F.col(v).alias("v"))
        both = open_edges.select("a", "b").union(open_edges.select("b", "a"))
        nearest = (both.groupBy(F.col("a").alias("vertex"))
                   .agg(F.least(F.min(priority("b")), F.first(priority("a")))["v"].alias("parent")))
        maps.append(materialize(nearest, "parents"))
        parent = maps[-1]
        moved = (open_edges.join(parent.select(F.col("vertex").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(parent.select(F.col("vertex").alias("b"), F.col("parent").alias("pb")), "b"))
        current = materialize(moved.where("pa <> pb")
                              .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
                              "edges")
    if not maps:
        return vertices.select("vertex", F.col("vertex").alias("component"))
    roots = maps[-1].select("vertex", F.col("parent").alias("root"))
    for parent in reversed(maps[:-1]):
        later = roots.select(F.col("vertex").alias("parent"), "root")
        roots = (parent.join(later, "parent", "left")
                 .select("vertex", F.coalesce("root", "parent").alias("root")))
    roots = materialize(vertices.join(roots, "vertex", "left")
                        .select("vertex", F.coalesce("root", "vertex").alias("root")), "roots")
    smallest = roots.groupBy("root").agg(F.min("vertex").alias("component"))
    return roots.join(smallest, "root").select("vertex", "component")
