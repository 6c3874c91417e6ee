import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelwright.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def run(spark, rows, count=20):
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, count).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def brute_force(rows, count=20):
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            usable[i] = np.float32(v).astype(float)
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    return {q: sorted(((i, score(usable[q], v)) for i, v in usable.items() if i != q), key=lambda x: (-x[1], x[0]))[:count]
            for q in usable if q % 20 == 0}


def test_small_and_odd_tables_are_exact(spark):
    """Vectors made up for the test, with copies, ties and unusable ones."""
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)], "x") for i in range(150)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0], "x") for i in range(200, 300)]
    rows += [(400, None, ""), (420, [], ""), (440, [0.0] * 4, ""), (460, [1.0, None, 0.0, 0.0], ""), (480, [float("nan")] * 4, ""),
             (500, [float("inf"), 0.0, 0.0, 0.0], ""), (None, [1.0] * 4, ""), (20, rows[20][1], "again")]
    assert run(spark, rows) == brute_force(rows)
    assert run(spark, []) == {}
    assert run(spark, rows[:3]) == brute_force(rows[:3])


def test_recall_over_many_lists(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    x = centres[rng.integers(0, 40, 6000)] + 0.6 * rng.normal(size=(6000, 24))
    rows = [(i, [float(v) for v in row], None) for i, row in enumerate(x)]
    got = run(spark, rows)
    score = x[::20] @ x.T
    hits = []
    for n, row in enumerate(score):
        row[20 * n] = -np.inf
        best = set(np.argsort(-row)[:20].tolist())
        assert len(got[20 * n]) == 20
        hits.append(len(best & {i for i, _ in got[20 * n]}) / 20)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("width", [20, 64])
def test_recall_without_clusters_in_hundreds_of_lists(spark, width):
    """Directions spread evenly, made up for the test: neighbours lie in many of the 250 lists."""
    x = np.random.default_rng(9).normal(size=(50_000, width))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))})
    found = nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 250 == 0).toPandas()
    score = x[::250] @ x.T
    score[np.arange(len(score)), np.arange(0, len(x), 250)] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    got = found.groupby("query_id")["vec_id"].agg(set)
    assert (found.groupby("query_id").size() == 20).all() and len(got) == len(best)
    assert np.mean([len(got[250 * n] & set(row.tolist())) / 20 for n, row in enumerate(best)]) >= 0.9
