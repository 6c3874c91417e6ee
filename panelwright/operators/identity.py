"""Stable system identities: connected components of the name-id graph.

Nodes are the names and the ids of the distinct (name, id) pairs of a
jurisdiction; each pair is an edge.  An identity is named by its smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.operators.components import connected_components


def _node(kind: str, column: str) -> Column:
    """A node's key; ids ("0") sort before names ("1")."""
    return F.concat_ws("\0", F.lit(kind), "jurisdiction", column)


def system_identity_components(systems: DataFrame) -> DataFrame:
    """One row per (name, id) pair with its identity (smallest id of its component)."""
    pairs = systems.select("jurisdiction", "name", "id").dropna().distinct()
    keyed = pairs.withColumn("node", _node("0", "id"))
    classes = connected_components(keyed.withColumn("named", _node("1", "name")), "node", "named")
    named = (keyed.join(classes, "node")
             .select("jurisdiction", "name", "id", F.substring_index("component", "\0", -1).alias("identity")))
    sizes = named.groupBy("jurisdiction", "identity").agg(
        F.countDistinct("id").alias("n_ids"), F.countDistinct("name").alias("n_names"))
    return (named.join(sizes, ["jurisdiction", "identity"])
            .select("jurisdiction", "name", "id", "identity", "n_ids", "n_names"))
