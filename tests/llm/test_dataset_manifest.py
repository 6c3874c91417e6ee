"""Trees compared with ones built node by node, for sizes around the fan-out's powers."""

import hashlib

import pytest
from pyspark.sql import functions as F

from panelwright.llm.dataset_manifest import COLUMNS, folded_root, leaf_hash, merkle_manifest, proof_hash
from tests.llm.samples import frame


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(nodes):
    """The top and, for every node, its siblings up to the top."""
    place, path = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for i, p in enumerate(place):
            start = p // 8 * 8
            path[i] += "".join(nodes[start:p] + nodes[p + 1:start + 8])
            place[i] = p // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], path


def check(docs):
    rows, first = docs.collect(), lambda v: (v is not None, v or 0)
    langs = sorted({r.lang for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted((first(r.doc_id), leaf(r), r.doc_id) for r in rows if r.lang == lang)
        trees[lang] = mine, *tree([r[1] for r in mine])
    root, tops = tree([trees[lang][1] for lang in langs])
    wanted = sorted((str(doc_id), node, top, root, digest(below + above), root)
                    for (mine, top, paths), above in zip(trees.values(), tops) for (_, node, doc_id), below in zip(mine, paths))
    got = merkle_manifest(docs.withColumn("again", leaf_hash(*(F.col(c) for c in COLUMNS))), keep=["again"])
    got = got.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")), folded_root(F.col("again"), F.col("path")))
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == wanted


def test_odd_rows(spark):
    check(frame(spark))


@pytest.mark.parametrize("sizes", [[1], [1, 1], [8, 9, 1], [65, 2, 513]])
def test_trees_of_many_sizes(spark, sizes):
    rows = [(i * 7 % 1000, f"Text {i}", f"l{k}" if k else None, "web", i, None, None, None) for k, n in enumerate(sizes) for i in range(n)]
    check(frame(spark, rows))


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, f"Text {i}", "en", "web", i, None, None, None) for i in range(20)]
    docs = frame(spark, rows)
    changed = docs.withColumn("n_chars", F.when(F.col("doc_id") == 3, 0).otherwise(F.col("n_chars")))
    found = changed.select(F.col("doc_id").alias("id"), leaf_hash(*(F.col(c) for c in COLUMNS)).alias("found"))
    proofs = merkle_manifest(docs)
    wrong = proofs.join(found, F.col("doc_id") == F.col("id")).filter(folded_root(F.col("found"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]
    assert merkle_manifest(changed).first().root != proofs.first().root


def test_no_rows(spark):
    assert merkle_manifest(frame(spark, [])).count() == 0
