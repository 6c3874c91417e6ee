"""Best-fit packing of documents into training sequences under conflict rules.

Documents are packed longest first.  Open bins are ordered by the room they have
left; the search starts at the tightest bin that has room and goes on to the next
larger one until a bin is compatible.  Each bin carries bitmaps: of the duplicate
clusters in it, which may not come twice, and of its sources, each at most
``per_source`` times.  A document longer than a bin fills bins of its own, and its
rest is packed like any other document.

Rows are dealt to groups of about ``GROUP_ROWS`` by a hash and packed group by group,
so the work spreads at any size; a group leaves a few bins partly empty.  If the documents
have an order of training, groups are consecutive stretches of it and bins are numbered along it.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.words import word_count

CAPACITY = 2048
PER_SOURCE = 4
GROUP_ROWS = 4096


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Bin and place of each item; items are in packing order and fit an empty bin."""
    room: dict[int, list[int]] = defaultdict(list)  # bins by room left
    rooms = 0                                       # bit r is set if a bin has room r
    left: list[int] = []
    used: list[list[int]] = []                      # per bin: clusters, then sources found once, twice, ...
    bits: dict = {}
    bins, places, count = [], [], []
    for length, source, cluster in zip(lengths, sources, clusters):
        cluster_bit = 1 << bits.setdefault(("cluster", cluster), len(bits))
        source_bit = 1 << bits.setdefault(("source", source), len(bits))
        at, found = rooms >> length << length, None
        while at and found is None:
            lowest = (at & -at).bit_length() - 1
            for i in room[lowest]:
                if not used[i][0] & cluster_bit and not used[i][per_source] & source_bit:
                    found = i
                    break
            at &= at - 1
        if found is None:
            found = len(left)
            left.append(capacity)
            used.append([0] * (per_source + 1))
            count.append(0)
        else:
            room[left[found]].remove(found)
            if not room[left[found]]:
                rooms &= ~(1 << left[found])
        left[found] -= length
        if left[found]:
            room[left[found]].append(found)
            rooms |= 1 << left[found]
        used[found][0] |= cluster_bit
        times = next(k for k in range(1, per_source + 1) if not used[found][k] & source_bit)
        used[found][times] |= source_bit
        bins.append(found)
        places.append(count[found])
        count[found] += 1
    return bins, places


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE,
                   cluster: str | None = None, order: str | None = None, size: str | None = None) -> DataFrame:
    """One row per piece of a document: where it comes from and where it goes.

    Returns ``doc_id``, ``piece`` (from 0), ``start_word``, ``n_words``, ``bin_id`` and
    ``place`` in the bin.  Sizes are words; ``size`` names a column that has them, in which case
    ``text`` is only read if there is no ``cluster``.  ``cluster`` names a column of duplicate
    classes; by default equal texts are duplicates of each other.  ``order`` names a column that
    numbers the documents from 0 in the order of training; sequences are then trained on by
    ``bin_id``.  A document without words has one row with a null bin.  Equal rows count
    as different documents.
    """
    text = lambda: F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (F.xxhash64(text()) if cluster is None else F.xxhash64(cluster)).alias("cluster"),
        (word_count(text()) if size is None else F.col(size)).cast("long").alias("size"),
        (F.lit(0) if order is None else F.col(order)).cast("long").alias("turn"))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(rest=group["size"] % capacity, full=group["size"] // capacity)
        group = group.sort_values(["rest", "doc_id", "cluster"], ascending=[False, True, True], ignore_index=True)
        some = group[group["rest"] > 0]
        bins, places = best_fit(some["rest"].tolist(), some["source"].tolist(), some["cluster"].tolist(), capacity, per_source)
        start = key[0] << 32
        out = [pd.DataFrame({"doc_id": some["doc_id"], "piece": some["full"], "start_word": some["full"] * capacity,
                             "n_words": some["rest"], "bin_id": start + np.array(bins, np.int64), "place": places})]
        times = group["full"].to_numpy()
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        out.append(pd.DataFrame({"doc_id": group["doc_id"].repeat(times), "piece": nth, "start_word": nth * capacity, "n_words": capacity,
                                 "bin_id": start + max(bins, default=-1) + 1 + np.arange(len(nth)), "place": 0}))
        none = group[group["size"] == 0]
        out.append(pd.DataFrame({"doc_id": none["doc_id"], "piece": 0, "start_word": 0, "n_words": 0, "bin_id": None, "place": None}))
        if order is not None:  # number the bins by the mean turn of their documents
            turns = np.concatenate([some["turn"], group["turn"].repeat(times)])
            used = np.concatenate([x["bin_id"] for x in out[:2]]).astype(np.int64) - start
            mean = np.bincount(used, turns - group["turn"].min()) / np.bincount(used)
            number = np.empty(len(mean), np.int64)
            number[np.argsort(mean, kind="stable")] = np.arange(len(mean))
            for x, bins in zip(out, np.split(number[used], [len(some)])):
                x["bin_id"] = start + bins
        packed = pd.concat([x.astype("Int64") for x in out], ignore_index=True)
        return packed

    if order is not None:
        dealt = rows.withColumn("group", F.floor(F.col("turn") / GROUP_ROWS))
    else:
        groups = max(1, math.ceil(docs.count() / GROUP_ROWS))
        # The doc_id and the text's hash deal the rows, so that neither many copies nor null ids meet in one group.
        dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "size"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, "doc_id long, piece long, start_word long, n_words long, bin_id long, place long")
