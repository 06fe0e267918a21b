"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its least id.

    Each round hangs every node under its least neighbour, follows these pointers twice, and
    replaces the ends of the links by where they lead. Links within one node vanish, so the
    graph shrinks by half or more each round, and stars vanish at once. Every node sends one
    partial minimum per task, so a node with very many links is no burden.
    """
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = saved(edges.distinct(), "links")
    names = None
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("id"), F.col("b").alias("other"))
        ends = ends.union(edges.select("b", "a"))
        parents = saved(
            ends.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("up")),
            "parents",
        )
        for _ in range(2):
            above = parents.select(F.col("id").alias("up"), F.col("up").alias("top"))
            parents = parents.join(above, "up").select("id", F.col("top").alias("up"))
        parents = saved(parents, "parents")
        if names is None:
            names = parents.withColumnRenamed("up", "component")
        else:
            lifted = names.join(parents.select(F.col("id").alias("component"), "up"), "component", "left")
            names = lifted.select("id", F.coalesce("up", "component").alias("component"))
        names = saved(names, "components")
        up_a = parents.select(F.col("id").alias("a"), F.col("up").alias("top_a"))
        up_b = parents.select(F.col("id").alias("b"), F.col("up").alias("top_b"))
        lifted = edges.join(up_a, "a").join(up_b, "b").where("top_a <> top_b")
        edges = saved(
            lifted.select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct(),
            "links",
        )
    if names is None:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    return names
