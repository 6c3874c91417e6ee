"""Near-duplicate classes of documents from weighted MinHash signatures.

A document is the weighted set of its five-word shingles, each weighing as often
as it occurs.  DartMinHash throws hashed darts at the plane of weight and rank: a
shingle owns the darts below its weight, and each signature coordinate keeps the
owned dart of the lowest rank.  Darts of a shingle arrive in order of rank, so a
document throws about as many darts as its signature needs, however long it is.
Two documents agree in a coordinate with the probability of their weighted Jaccard
similarity (sum of smaller weights over sum of larger ones).

Signatures are cut into bands; documents that agree in a whole band share a bucket.
A bucket is sorted by the signature's next coordinates, which puts the most similar
documents side by side, and each is first compared with its neighbours only.  Every band
sorts anew, so most documents of one class find each other this way.  Where a bucket then
still holds several classes, the documents outside its largest one are compared with all of
the bucket, in blocks, so that no link between classes is lost.  Every link is checked on
the shingles themselves.  Equal texts are one node from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import stored
from panelwright.llm.words import find_words, mix, pair_hash, shingles, slices
from panelwright.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 4 coordinates miss a pair of similarity 0.8 once in 37,000 times.
BANDS, ROWS = 20, 4
#: Documents before and after it in a sorted bucket that a document is compared with at first.
NEIGHBOURS = 6
#: Shingle bytes of a bucket that one task compares at a time.
BLOCK_BYTES = 32 << 20


def _uniform(h: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1] drawn from hashes."""
    return ((mix(h + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def weighted_shingles(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and number of occurrences."""
    value, owner = shingles(find_words(texts), width)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])])[:len(value)])
    return value[first], owner[first], np.diff(np.append(first, len(value)))


def dart_minhash(element: np.ndarray, owner: np.ndarray, weight: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures (n_sets x size) of weighted sets; a set without elements gets zeros."""
    total = np.bincount(owner, weight, n_sets)
    signature = np.zeros((n_sets, size), np.uint64)
    pending = total > 0
    darts = size * (np.log(size) + 3)
    # Weights are cut into cells [0, 1), [1, 3), [3, 7), ...: each a stream of darts of its own.
    top = np.floor(np.log2(np.maximum(weight, 1e-300) + 1)).astype(np.int64)
    top -= (2.0**top - 1 >= weight) & (top > 0)
    at = np.repeat(np.arange(len(element)), top + 1)
    cell = np.arange(len(at)) - np.repeat(np.cumsum(top + 1) - (top + 1), top + 1)
    stream = pair_hash(element[at], cell.astype(np.uint64))
    low, wide = 2.0**cell - 1, 2.0**cell
    while pending.any():
        limit = np.where(pending, darts / np.maximum(total, 1e-300), 0)
        active = np.flatnonzero(pending[owner[at]])
        rank, state = np.zeros(len(active)), stream[active]
        found_set, found_rank, found = [], [], []
        while len(active):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(_uniform(state, 1)) / wide[active]
            near = rank < limit[owner[at[active]]]
            active, rank, state = active[near], rank[near], state[near]
            hit = low[active] + _uniform(state, 2) * wide[active] <= weight[at[active]]
            found_set.append(owner[at[active[hit]]])
            found_rank.append(rank[hit])
            found.append(state[hit])
        sets, ranks, hashes = map(np.concatenate, (found_set, found_rank, found))
        place = sets * size + (mix(hashes + np.uint64(3)) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((ranks, place))
        places, first = np.unique(place[order], return_index=True)
        drawn = np.zeros(n_sets * size, np.uint64)
        drawn[places] = hashes[order][first] | np.uint64(1)
        drawn = drawn.reshape(n_sets, size)
        full = pending & (drawn != 0).all(axis=1)
        signature[full] = drawn[full]
        pending &= ~full  # an empty coordinate: throw more darts, which leaves the lowest ranks as they are
        darts *= 2
    return signature


def next_coordinates(signature: np.ndarray, bands: int) -> np.ndarray:
    """For each band, the first four coordinates after it as one number that sorts by them in turn."""
    rows = signature.shape[1] // bands
    after = (np.arange(1, bands + 1) * rows)[:, None] + np.arange(4)
    short = (mix(signature) >> np.uint64(48))[:, after % signature.shape[1]]
    return (short << np.array([48, 32, 16, 0], np.uint64)).sum(axis=2, dtype=np.uint64)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.shape[1] // bands
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for row in range(rows):
        out = pair_hash(out, signature[:, row::rows])
    return out


def _buckets(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """Rows (bucket, next, node), one per band of each text with words."""

    def run(batches):
        for batch, values in slices(batches, size=1 << 20):
            element, owner, weight = weighted_shingles(values)
            signature = dart_minhash(element, owner, weight.astype(float), len(values), bands * rows)
            keys, after = band_keys(signature, bands), next_coordinates(signature, bands)
            some = np.isin(np.arange(len(values)), owner)
            node = batch.column("node").to_numpy(zero_copy_only=False)[some]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[some].reshape(-1).view(np.int64)) for x in (keys, after)), pa.array(np.repeat(node, bands))],
                names=["bucket", "next", "node"])

    return texts.mapInArrow(run, "bucket long, next long, node long")


def _contents(texts: DataFrame) -> DataFrame:
    """Each text's shingles as a sorted array: an element per occurrence."""

    def run(batches):
        for batch, values in slices(batches):
            element, owner, weight = weighted_shingles(values)
            at = np.repeat(np.arange(len(element)), weight)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(weight) - weight, weight)
            item, of = (pair_hash(element[at], nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32), owner[at]
            order = np.lexsort((item, of))
            edges = np.searchsorted(of, np.arange(len(values) + 1))
            item = item[order]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([item[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                names=["node", "items"])

    return texts.mapInArrow(run, "node long, items binary")


def _similar(pairs: DataFrame, at_least: float) -> DataFrame:
    """Of rows (a, b, items_a, items_b), the pairs whose weighted similarity is high enough."""

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("items_a").to_pylist(), batch.column("items_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                small, large = sorted((len(x), len(y)))
                if small < at_least * large:
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= at_least * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that stand next to each other in a bucket.

    Rows are sorted over the whole cluster, so a crowded bucket spreads over many tasks.
    The first and last node of each task are paired with themselves: their neighbours may
    be in another task, so they have to be looked at again.
    """

    def run(batches):
        before = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            bucket, node = (np.concatenate([old, batch.column(c).to_numpy()]) for old, c in zip(before, ("bucket", "node")))
            new = np.diff(bucket, prepend=~bucket[:1]).astype(bool) | np.diff(node, prepend=~node[:1]).astype(bool)
            bucket, node = bucket[new], node[new]  # copies stand next to each other
            if not len(before[0]):
                yield pa.RecordBatch.from_arrays([pa.array(node[:1])] * 2, names=["a", "b"])
            before = [bucket[-NEIGHBOURS:], node[-NEIGHBOURS:]]
            for step in range(1, NEIGHBOURS + 1):
                x, y = node[:-step], node[step:]
                use = (bucket[:-step] == bucket[step:]) & (x != y)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)[use]), pa.array(np.maximum(x, y)[use])], names=["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(before[1][-1:])] * 2, names=["a", "b"])

    order = ["bucket", "next", "node"]
    return buckets.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long").distinct()


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (bucket, node, class, bytes) of crowded buckets placed in blocks that one task can hold.

    All pairs of a bucket's classes have a document outside its largest class.  These are
    ``asked``: each meets every document of the bucket in one of the blocks (part, of).
    """
    sizes = rows.groupBy("bucket", "class").agg(F.sum("bytes").alias("bytes"))
    sizes = sizes.groupBy("bucket").agg(F.max_by("class", F.struct("bytes", "class")).alias("largest"),
                                        F.sum("bytes").alias("all"), F.max("bytes").alias("most"))
    count = lambda size: F.greatest(F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("int")
    placed = rows.join(sizes, "bucket").select(
        "bucket", "node", "class", (F.col("class") != F.col("largest")).alias("asked"),
        count(F.col("all") - F.col("most")).alias("parts"), count(F.col("all")).alias("ofs"))
    part, of = F.pmod(F.xxhash64("node", F.lit(1)), "parts"), F.pmod(F.xxhash64("node", F.lit(2)), "ofs")
    line = lambda n, cell: F.transform(F.sequence(F.lit(0), F.col(n) - 1), cell)
    cell = lambda i, j: F.struct(i.cast("int").alias("part"), j.cast("int").alias("of"))
    cells = line("parts", lambda i: cell(i, of))
    cells = F.when(F.col("asked"), F.array_union(cells, line("ofs", lambda j: cell(part, j)))).otherwise(cells)
    return (placed.withColumn("own", part).withColumn("cell", F.explode(cells))
            .select("bucket", "cell.part", "cell.of", "node", "class",
                    (F.col("asked") & (F.col("own") == F.col("cell.part"))).alias("asked")))


def _links_between_classes(blocks: DataFrame, at_least: float) -> DataFrame:
    """Pairs (a, b) of classes of which documents in one block are similar enough."""

    def run(table: pa.Table) -> pa.Table:
        of, asked = table.column("class").to_numpy(), table.column("asked").to_numpy()
        items = table.column("items").to_pylist()
        size = np.fromiter(map(len, items), np.int64, len(items)) // 4
        end = np.cumsum(size)
        start = end - size
        item = np.unique(np.frombuffer(b"".join(items), np.uint32), return_inverse=True)[1]
        marked = np.zeros(item.max() + 1, bool)
        found = [np.zeros((0, 2), np.int64)]
        for x in np.flatnonzero(asked):
            own = item[start[x]:end[x]]
            marked[own] = True
            common = np.add.reduceat(marked[item], start, dtype=np.int64)
            marked[own] = False
            near = np.unique(of[(common >= at_least * (size[x] + size - common)) & (of != of[x])])
            found.append(np.stack([np.minimum(near, of[x]), np.maximum(near, of[x])], axis=1))
        a, b = np.unique(np.concatenate(found), axis=0).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return blocks.groupBy("bucket", "part", "of").applyInArrow(run, "a long, b long")


def _merged(classes: DataFrame, bands: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """``classes`` after following the links between documents that share a bucket but no class."""
    rows = (bands.select("bucket", "node").join(classes.hint("merge"), "node", "left")
            .select("bucket", "node", F.coalesce("component", "node").alias("class")))
    rows = stored(rows, "classed_bands")
    several = rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    crowded = rows.join(several.select("bucket").hint("merge"), "bucket", "left_semi").distinct()
    sized = contents.select("node", F.octet_length("items").cast("long").alias("bytes"))
    blocks = _blocks(stored(crowded.join(sized, "node"), "crowded_buckets"))
    links = _links_between_classes(blocks.join(contents, "node"), similarity)
    joined = stored(connected_components(links, "a", "b"), "joined_classes")
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    alone = joined.join(classes, "node", "left_anti")
    return (classes.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
            .union(alone.select("node", "component")))


def duplicate_links(texts: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Classes (node, component) of near-duplicates among rows (node, text); equal nodes have equal texts."""
    buckets = stored(_buckets(texts, bands, rows), "bands")
    pairs = stored(_candidates(buckets), "pairs")
    # The wanted nodes grow with the corpus: join them by sorting at every size, never by broadcast.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().hint("merge")
    unique = texts.groupBy("node").agg(F.first("text").alias("text"))
    contents = stored(_contents(unique.join(wanted, "node", "left_semi")), "contents")
    links = _similar(
        pairs.join(contents.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
        .join(contents.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b"), similarity)
    return _merged(stored(connected_components(links, "a", "b"), "classes"), buckets, contents, similarity)


def near_duplicate_classes(docs: DataFrame, keep: list[str] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """The columns ``keep`` (default doc_id), ``class_key`` and ``class_id`` per row.

    Documents with the same ``class_id``, the smallest doc_id of the class, are
    linked by copies or chains of near copies.  ``class_key`` identifies the class
    even if doc_ids repeat.  A null text counts as empty, and all texts without
    any character are copies of each other; texts of fewer than five words are
    compared as a whole.  A class whose doc_ids are all null has a null class_id.
    """
    keep = keep or ["doc_id"]
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    classes = duplicate_links(docs.select(F.xxhash64(text).alias("node"), text.alias("text")), similarity)
    rows = docs.select(*keep, F.xxhash64(text).alias("__node"), docs["doc_id"].alias("__id"))
    firsts = rows.groupBy("__node").agg(F.min("__id").alias("__first"))
    members = stored(firsts.join(classes, F.col("__node") == F.col("node"), "left")
                     .select("__node", F.coalesce("component", "__node").alias("class_key"), "__first"), "members")
    named = members.join(members.groupBy("class_key").agg(F.min("__first").alias("class_id")), "class_key")
    return rows.join(named.select("__node", "class_key", "class_id"), "__node").select(*keep, "class_key", "class_id")
