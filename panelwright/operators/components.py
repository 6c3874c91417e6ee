"""Connected components of a graph given as a table of edges.

Alternating large-star and small-star steps: each step links every node's
neighbours to the smallest node in its neighbourhood, so chains shorten
geometrically and the number of rounds grows with the logarithm of the graph's
size.  Rounds go on until the edges no longer change.  A step is a partially
aggregated ``min`` and an equality join, so a node with very many neighbours is
reduced map-side and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelwright.session import work_folder


def _relink(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges (node, smaller) linked to the smallest node around ``node``."""
    around = edges
    if both_ways:
        around = edges.union(edges.select(F.col("smaller").alias("node"), F.col("node").alias("smaller")))
    least = around.groupBy("node").agg(F.min("smaller").alias("least"))
    linked = around.join(least, "node")
    if both_ways:  # neighbours above the node
        least_of_all = F.least("node", "least")
        out = linked.filter("smaller > node").select(F.col("smaller").alias("node"), least_of_all.alias("smaller"))
    else:
        out = (linked.filter("smaller > least").select(F.col("smaller").alias("node"), F.col("least").alias("smaller"))
               .union(least.select("node", F.col("least").alias("smaller")))).distinct()
    return out


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) per node of an edge; the component is its smallest node.

    Edges with a null end are ignored; a node linked only to itself is in no row.
    """
    spark = edges.sparkSession
    folder = work_folder(spark, "components")

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, dict]:
        state = Observation()
        hashes = F.xxhash64("node", "smaller").cast("decimal(38,0)")
        frame.observe(state, F.count("*").alias("n"), F.sum(hashes).alias("hashes")).write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}"), state.get

    ordered = (edges.filter(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smaller")).distinct())
    current, state = stored(ordered, "edges")
    step = 0
    while state["n"]:
        step += 1
        current, new = stored(_relink(_relink(current, True), False), f"round={step}")
        if new == state:
            break
        state = new
    roots = current.select(F.col("smaller").alias("node")).distinct()
    return (current.select("node", F.col("smaller").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
