"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest member, of every node of the undirected ``edges`` (``a, b``).

    Each round every node joins the first node, in a random order, within two
    edges of it, and joined nodes become one. A star is done in one round, a
    long path in a number of rounds that grows as the logarithm of its length.
    Nodes without an edge to another node are left out; repeated edges do no harm.
    """
    edges = written(edges.where("a <> b").select("a", "b").distinct())
    members = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(rank("b")).alias("first")).select("a", F.least(rank("a"), "first").alias("first"))
        # The node itself is two edges away, so its own choice is among its neighbours' ones.
        joined = written(both.join(near.withColumnRenamed("a", "b"), "b").groupBy(F.col("a").alias("node"))
                         .agg(F.min("first")["id"].alias("into")))
        step = lambda df, c: (df.join(joined.withColumnRenamed("node", c), c, "left")
                              .withColumn(c, F.coalesce("into", c)).drop("into"))
        if members is None:
            members = joined.select(F.col("node").alias("id"), F.col("into").alias("at"))
        else:
            members = written(step(members, "at"))
        edges = written(step(step(edges, "a"), "b").where("a <> b").select("a", "b").distinct())
    if members is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    least = members.groupBy("at").agg(F.min("id").alias("component"))
    return members.join(least, "at").select("id", "component")
