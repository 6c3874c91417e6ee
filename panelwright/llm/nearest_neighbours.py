"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors are grouped around centroids of about equal load.  A vector near the border
between groups is put in the lists of several centroids, so a search needs fewer
lists.  The centroids are small enough for memory; a vector finds its lists through a
graph of near centroids.  Spark joins queries and vectors by list, and scores are
computed on the original vectors in double precision.

How many lists a query must read depends on how the vectors lie: few if they are
clustered, most of them if they spread evenly in many dimensions.  So the true
neighbours of some queries are found first, and every query reads as many lists as
hold ``RECALL`` of those.  Where that is a large share of all lists, queries are
compared with the whole table instead, which is exact and moves fewer rows.

Adding one coordinate that brings all vectors to the same length makes the largest
inner product the smallest distance.  Of equal vectors only the first few ids can be among
the nearest, so only those are indexed, and equal queries are searched once.  The vectors
and the queries of a list are cut into blocks, so a crowded region is spread over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.storage import stored

SAMPLE = 20_000       # vectors the centroids are fitted on
LIST_SIZE = 200       # vectors for which a further centroid is made
MAX_CENTROIDS = 8192  # what the fit and the graph hold in memory
REPLICAS = 4          # most lists of one vector
REPLICA_RATIO = 1.15  # a vector joins lists up to this many times its nearest distance
CHECKED = 200         # queries whose true neighbours tell how many lists to read
RECALL = 0.95         # share of these neighbours that the lists must hold
WHOLE_SHARE = 0.25    # from this share of the lists on, the whole table is compared
BLOCK = 20_000        # vectors of one list, and queries, compared in one task
LISTED = "list long, key long, vector array<double>"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of a and b."""
    square = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """k-means whose centroids charge vectors the more, the more vectors they have."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    charge = np.zeros(len(centroids))
    for _ in range(rounds):
        nearest = np.concatenate([(distances(part, centroids) + charge).argmin(1)
                                  for part in np.array_split(sample, math.ceil(len(sample) / 2048))])
        load = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(load[:, None] > 0, sums / np.maximum(load, 1)[:, None], centroids)
        spread = np.linalg.norm(sample - centroids[nearest], axis=1).mean()
        charge += 0.05 * spread * (load * len(centroids) / len(sample) - 1).clip(-1, 3)
    return centroids


@dataclass
class CentroidGraph:
    """Centroids linked to their near neighbours and a few random ones."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, near: int = 12, far: int = 4) -> CentroidGraph:
        n, rng = len(centroids), np.random.default_rng(13)
        near = min(near, n - 1)
        links = [np.concatenate([np.argsort(row, kind="stable")[1:near + 1] for row in distances(part, centroids)]).reshape(-1, near)
                 for part in np.array_split(centroids, math.ceil(n / 1024))] if near else [np.zeros((n, 0), int)]
        return cls(centroids, np.hstack([np.vstack(links), rng.integers(0, n, (n, far))]),
                   rng.choice(n, min(n, 2 * math.isqrt(n) + 8), replace=False))

    def search(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids found for each point, nearest first, and their distances.

        Best-first search: keep the nearest centroids seen, and look at the links of
        the nearest one not yet looked at until none is left.
        """
        count = min(count, len(self.centroids))
        width = min(max(2 * count, 32), len(self.centroids))
        far = distances(points, self.centroids[self.entries])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        pool, cost = self.entries[order], np.take_along_axis(far, order, 1)
        if pool.shape[1] < width:
            pad = ((0, 0), (0, width - pool.shape[1]))
            pool, cost = np.pad(pool, pad, constant_values=-1), np.pad(cost, pad, constant_values=np.inf)
        done = ~np.isfinite(cost)
        rows = np.arange(len(points))
        while len(rows):
            at = np.where(done[rows], np.inf, cost[rows]).argmin(1)
            rows, at = (x[~done[rows, at]] for x in (rows, at))
            if not len(rows):
                break
            done[rows, at] = True
            new = self.links[pool[rows, at]]
            new_cost = np.linalg.norm(self.centroids[new] - points[rows, None], axis=2)
            every = np.hstack([pool[rows], new])
            # Of equal centroids the first stays: the one that may have been looked at.
            by_id = np.argsort(every, axis=1, kind="stable")
            sorted_ = np.take_along_axis(every, by_id, 1)
            again = np.zeros(every.shape, bool)
            np.put_along_axis(again, by_id, np.hstack([np.zeros((len(rows), 1), bool), sorted_[:, 1:] == sorted_[:, :-1]]), 1)
            every_cost = np.where(again, np.inf, np.hstack([cost[rows], new_cost]))
            every_done = np.hstack([done[rows], np.zeros(new.shape, bool)]) | again
            best = np.argsort(every_cost, axis=1, kind="stable")[:, :width]
            pool[rows], cost[rows], done[rows] = (np.take_along_axis(x, best, 1) for x in (every, every_cost, every_done))
        return pool[:, :count], cost[:, :count]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column in double precision, shorter ones filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _postings(vectors: DataFrame, graph, width: int, reach: float) -> DataFrame:
    """Rows (list, key, vector): the posting lists each vector is in."""

    def run(batches):
        index = graph.value
        for whole in batches:
            for batch in (whole.slice(i, 2048) for i in range(0, len(whole), 2048)):
                x = _matrix(batch.column("vector"), width)
                found, cost = index.search(_lengthened(x, reach), 2 * REPLICAS)
                use = cost <= cost[:, :1] * REPLICA_RATIO
                use[:, 0] = True
                for j in range(1, found.shape[1]):  # leave out a list whose centroid is nearer to a chosen one than to the vector
                    apart = np.linalg.norm(index.centroids[found[:, :j]] - index.centroids[found[:, j]][:, None], axis=2)
                    use[:, j] &= ~((apart < cost[:, j:j + 1]) & use[:, :j]).any(1) & (use[:, :j].sum(1) < REPLICAS)
                row, at = np.nonzero(use)
                yield _listed(batch, row, found[row, at])

    return vectors.select("key", "vector").mapInArrow(run, LISTED)


def _listed(batch: pa.RecordBatch, row: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(lists, pa.int64()), batch.column("key").take(pa.array(row)),
                                       batch.column("vector").take(pa.array(row))], names=["list", "key", "vector"])


def _lengthened(x: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with the coordinate that brings them all to length ``reach``."""
    return np.hstack([x, np.sqrt(np.maximum(reach**2 - (x**2).sum(1), 0))[:, None]])


def _query_distances(x: np.ndarray, centroids: np.ndarray, reach: float) -> np.ndarray:
    """Distances of queries, brought to the length of the indexed vectors, to all centroids."""
    return distances(np.hstack([x * (reach / np.linalg.norm(x, axis=1))[:, None], np.zeros((len(x), 1))]), centroids)


def _probes(queries: DataFrame, graph, width: int, reach: float, count: int) -> DataFrame:
    """Rows (list, key, vector): the ``count`` posting lists nearest to each query."""
    step = min(512, max(1, 65_536 // count))

    def run(batches):
        centroids = graph.value.centroids
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, len(whole), step)):
                cost = _query_distances(_matrix(batch.column("vector"), width), centroids, reach)
                nearest = np.argpartition(cost, count - 1, axis=1)[:, :count]
                yield _listed(batch, np.repeat(np.arange(len(batch)), count), nearest.reshape(-1))

    return queries.select("key", "vector").mapInArrow(run, LISTED)


def lists_to_read(postings: DataFrame, queries: DataFrame, centroids: np.ndarray, width: int, reach: float, count: int) -> int:
    """How many of the nearest lists hold ``RECALL`` of the true neighbours of some queries."""
    some = queries.select("key", "vector").orderBy(F.xxhash64("key")).limit(CHECKED).toArrow().combine_chunks()
    if not len(some):
        return 1
    asking, y = some.column("key").to_numpy(), _matrix(some.column("vector").combine_chunks(), width)
    order = np.argsort(_query_distances(y, centroids, reach), axis=1, kind="stable")
    place = np.empty(order.shape, np.int32)  # of each list in the order in which a query reads them
    np.put_along_axis(place, order, np.arange(len(centroids), dtype=np.int32)[None], 1)
    most = (count + 1) * REPLICAS            # a vector may be in several lists

    def run(batches):
        best = [np.zeros((len(y), 0)), np.zeros((len(y), 0), np.int64), np.zeros((len(y), 0), np.int32)]
        for batch in batches:
            score = y @ _matrix(batch.column("vector"), width).T
            new = [score, np.broadcast_to(batch.column("key").to_numpy(), score.shape), place[:, batch.column("list").to_numpy()]]
            best = [np.hstack(x) for x in zip(best, new)]
            if best[0].shape[1] > most:
                top = np.argpartition(-best[0], most - 1, axis=1)[:, :most]
                best = [np.take_along_axis(x, top, 1) for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asking, best[0].shape[1])), *(pa.array(x.reshape(-1)) for x in best)],
                                         names=["query", "score", "key", "place"])

    found = (postings.select("list", "key", "vector").mapInArrow(run, "query long, score double, key long, place int")
             .filter("key != query").groupBy("query", "key").agg(F.max("score").alias("score"), F.min("place").alias("place")))
    nearest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    places = sorted(r.place for r in found.withColumn("r", nearest).filter(F.col("r") <= count).select("place").collect())
    return places[math.ceil(RECALL * len(places)) - 1] + 1 if places else 1


def best_products(queries: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of the ``most`` best vectors of each query, ties in the vectors' order.

    A matrix product finds the candidates.  Its rounding depends on the shape of the
    matrices, so they are scored again, summed in the order of the coordinates.
    """
    rough = queries @ vectors.T
    if len(vectors) > most:
        least = np.partition(rough, len(vectors) - most, axis=1)[:, len(vectors) - most]
        slack = 4 * queries.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        row, at = np.nonzero(rough >= (least - slack)[:, None])
    else:
        row, at = (x.reshape(-1) for x in np.indices(rough.shape))
    score = np.zeros(len(row))
    for a, b in zip(queries.T, vectors.T):
        score += a[row] * b[at]
    order = np.lexsort((at, -score, row))
    row, at, score = row[order], at[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[best], at[best], score[best]


def _best_of_block(width: int, most: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ["query", "key", "score"]
        queries, vectors = queries.combine_chunks(), vectors.combine_chunks().sort_by("key")
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(queries) and len(vectors):
            x = _matrix(vectors.column("vector").combine_chunks(), width)
            key, query = vectors.column("key").to_numpy(), queries.column("key").to_numpy()
            y = _matrix(queries.column("vector").combine_chunks(), width)
            for part in range(0, len(query), 256):
                row, at, score = best_products(y[part:part + 256], x, most)
                found[0].append(query[part + row])
                found[1].append(key[at])
                found[2].append(score)
        return pa.table([np.concatenate(x) for x in found], names=names)

    return run


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product for each row that ``is_query`` holds for.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id.  A row is no neighbour of its own id.  Rows with a null id, or whose vector is
    null, empty, all zero or holds a null or non-finite value, take no part; of
    repeated ids one row counts.  Vectors of different length are compared over the
    shorter one's coordinates.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
              .filter(finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"]))
    # Equal vectors: the smallest ids stand for all; the smallest of them is the vector's key.
    usable = stored(usable, "vectors")
    ranked = usable.withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("nth") <= count + 1)
    firsts = stored(ranked, "first_vectors")
    distinct = firsts.filter("nth = 1").select(F.col("id").alias("key"), "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, reach, n = usable.agg(F.max(F.size("vector")), F.sqrt(F.max(length)), F.count("*")).first()
    spark = vectors.sparkSession
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy(F.xxhash64("key")).limit(SAMPLE).toArrow().combine_chunks()
    x = _matrix(sample.column("vector").combine_chunks(), width)
    centroids = balanced_centroids(_lengthened(x, reach), min(MAX_CENTROIDS, math.ceil(n / LIST_SIZE)))
    graph = spark.sparkContext.broadcast(CentroidGraph.build(centroids))

    postings = stored(_postings(distinct, graph, width, reach), "postings")
    asked = stored(usable.filter("asks").groupBy("vector").agg(F.min("id").alias("key")), "queries")
    read = lists_to_read(postings, asked, centroids, width, reach, count)
    blocks = lambda rows: F.ceil(rows / BLOCK).cast("int")
    if read >= WHOLE_SHARE * len(centroids):
        sizes = {"list": F.lit(0), "blocks": blocks(F.lit(distinct.count())), "parts": blocks(F.lit(asked.count()))}
        postings, probes = distinct.withColumns(sizes), asked.withColumns(sizes)
    else:
        probes = stored(_probes(asked, graph, width, reach, read), "probes")
        sizes = (postings.groupBy("list").agg(blocks(F.count("*")).alias("blocks"))
                 .join(probes.groupBy("list").agg(blocks(F.count("*")).alias("parts")), "list"))
        postings, probes = postings.join(sizes, "list"), probes.join(sizes, "list")
    # Each block of a list's vectors meets each part of its queries.
    one = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cell = ["list", "block", "part"]
    postings = postings.select("list", "key", "vector", one("blocks").alias("block"), each("parts").alias("part"))
    probes = probes.select("list", "key", "vector", each("blocks").alias("block"), one("parts").alias("part"))
    hits = (probes.groupBy(cell).cogroup(postings.groupBy(cell))
            .applyInArrow(_best_of_block(width, count + 1), "query long, key long, score double")).distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    hits = hits.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= count + 1).drop("r")
    # From vectors back to ids, on both sides.
    ids = firsts.join(firsts.filter("nth = 1").select(F.col("vector").alias("v"), F.col("id").alias("key")), F.col("vector") == F.col("v")).select("key", "id")
    spread = hits.join(ids, "key").withColumn("r", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    spread = spread.filter(F.col("r") <= count + 1).select("query", "id", "score")
    queries = usable.filter("asks").select("vector", F.col("id").alias("query_id")).join(
        asked.select(F.col("vector").alias("v"), F.col("key").alias("query")), F.col("vector") == F.col("v")).select("query", "query_id")
    answer = queries.join(spread, "query").filter("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (answer.withColumn("rank", rank).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
