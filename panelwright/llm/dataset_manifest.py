"""Merkle trees over a dataset, so that any changed row can be told from the root alone.

A row's leaf is a hash of its values.  The leaves of each tree, in order, are grouped into
runs of ``FANOUT`` nodes; a run's hash is a node of the next level, up to a single one, the
subroot.  The subroots, in the order of their trees, form one more tree, whose top is
the root.  All hashes are SHA-256, and nodes are hashed as lower-case hex text.

Every level is a table.  Window columns with fixed offsets, masked by a node's slot in its
run, hold the nodes before and after it; the first node of each run hashes the run.  A window
covers ``WINDOW`` nodes and never cuts a run, so a tree of any size is spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.storage import numbered_as_written, stored

FANOUT = 8
WINDOW = FANOUT ** 4
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEP = "struct<before:string,after:string>"


def leaf_hash(*values: Column) -> Column:
    """The hash of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the other nodes of the runs above it."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(path: Column) -> Column:
    """The hash of all other nodes of the runs above a leaf, from the leaf's run up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _in_order(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with the column ``at``: their number in ascending order of ``keys``, nulls first."""
    return numbered_as_written(stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), name), "at")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the other nodes of each node's run, joined."""
    order = Window.partitionBy("tree", F.floor(F.col("pos") / WINDOW)).orderBy("pos")
    slot = F.col("pos") % FANOUT
    before = [F.when(slot >= k, F.lag("node", k).over(order)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < FANOUT, F.lead("node", k).over(order)) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _climb(leaves: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the tops, with siblings, and the tops (tree, height, node).

    ``leaves`` has tree, pos (from 0), n (leaves of the tree) and node; ``largest`` is the largest n.
    """
    levels, tops, nodes = [], [], leaves
    top = lambda: nodes.filter("n = 1").select("tree", F.lit(len(levels)).alias("height"), "node")
    while largest > 1:
        tops.append(top())
        levels.append(stored(_with_siblings(nodes.filter("n > 1")), "tree_level"))
        nodes = levels[-1].filter(F.col("pos") % FANOUT == 0).select(
            "tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n"),
            F.sha2(F.concat("node", "after"), 256).alias("node"))
        largest = -(-largest // FANOUT)
    tops.append(top())
    return levels, stored(reduce(DataFrame.unionByName, tops), "tree_tops")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves, each with its ``path`` to the root and the columns of its tree's row in ``tops``.

    ``tops`` has tree, height, path and further columns.
    """
    shared = [c for c in tops.columns if c not in ("tree", "height")]
    above = None
    for height in range(len(levels), 0, -1):
        ends = tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("pos"), *shared)
        above = ends if above is None else above.select(ends.columns).unionByName(ends)
        parents = above.withColumnsRenamed({"tree": "__tree", "pos": "__pos"})
        nodes = levels[height - 1]
        joined = nodes.join(parents, (F.col("tree") == F.col("__tree")) & (F.floor(F.col("pos") / FANOUT) == F.col("__pos")))
        own = F.array(F.struct("before", "after")).cast(f"array<{_STEP}>")
        above = joined.withColumn("path", F.concat(own, "path")).drop("__tree", "__pos", "before", "after")
    return above


def merkle_manifest(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path``, and the columns ``keep``.

    A tree holds the rows of one ``lang`` by ascending ``doc_id``; trees are in order of ``lang``,
    both with nulls first.  Rows that share a doc_id are ordered by their leaf; every row is a leaf,
    repeated rows included.  ``path`` lists, from the leaf up, the nodes before and after it in
    each run; see ``folded_root`` and ``proof_hash``.  An empty table gives no rows.
    """
    keep = keep or []
    kept = [F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    leaves = stored(docs.select("doc_id", "lang", leaf_hash(*(F.col(c) for c in COLUMNS)).alias("node"), *kept), "leaves")
    placed = _in_order(leaves, ["lang", "doc_id", "node"], "ordered_leaves")
    trees = placed.groupBy("lang").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    trees = stored(_in_order(trees, ["first"], "trees").withColumnRenamed("at", "tree"), "numbered_trees")
    sizes = trees.agg(F.max("n").alias("largest"), F.count("*").alias("trees")).first()
    named = trees.withColumnRenamed("lang", "__lang")
    leaves = (placed.join(named, F.col("lang").eqNullSafe(F.col("__lang")))
              .withColumn("pos", F.col("at") - F.col("first")).drop("lang", "__lang", "at", "first"))
    levels, tops = _climb(leaves, sizes["largest"] or 0)

    roots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(sizes["trees"]).alias("n"), "node")
    upper, top = _climb(roots, sizes["trees"])
    top = top.select("tree", "height", F.col("node").alias("root"), F.array().cast(f"array<{_STEP}>").alias("path"))
    if upper:
        above = _descend(upper, top).select(F.col("pos").alias("__tree"), "path", "root")
    else:
        above = top.select(F.col("tree").alias("__tree"), "path", "root")
    tops = stored(tops.join(above, F.col("tree") == F.col("__tree"))
                  .select("tree", "height", F.col("node").alias("subroot"), "path", "root"), "subroots")

    alone = leaves.filter("n = 1").join(tops.drop("height"), "tree")
    rows = alone if not levels else _descend(levels, tops).select(alone.columns).unionByName(alone)
    return rows.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path",
                       *(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)))
