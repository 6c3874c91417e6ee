"""Removal of long passages that an earlier document already has.

Recompression gives equal stretches of text equal names.  Each round names runs of
one symbol, then pairs of a left and a right symbol, where a hash decides a
symbol's side; names are hashes of what they stand for, so every task gives the
same name to the same words without exchanging tables.  After a few rounds a symbol
stands for several words, and symbols in the interior of two equal passages are
the same.

For each symbol we track which words its name and limits depended on.  If a
window of 50 words holds all of those, every other occurrence of the window has the
symbol too.  A symbol found in one text only therefore clears all windows around
it, and only windows without such a symbol are compared, by their own hashes.
Nothing is missed: windows that hold no usable symbol at all are compared as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.llm.storage import stored
from panelwright.llm.words import Words, find_words, mix, pair_hash, powers, slices

WINDOW = 50
ROUNDS = 5
LONGEST_SYMBOL = 16
SHORTEST_SHARED = 3  # shorter symbols are in most texts and clear few windows
_BASE = 0xC2B2AE3D27D4EB4F


def recompress(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols of all texts: name, first word, word after the last, and the words they depend on."""
    name, owner = words.hashes.copy(), words.owner
    begin = np.arange(len(name))
    end, low, high = begin + 1, begin.copy(), begin + 1
    first, last = words.offsets[:-1] - 1, words.offsets[1:] + 1  # beyond the text: never inside a window
    for turn in range(rounds):
        if not len(name):
            break
        # Runs.  Whether a symbol is in a run depends on the run and its two neighbours.
        start = np.concatenate([[True], (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])])
        at = np.flatnonzero(start)
        to = np.append(at[1:], len(name))
        before, after = np.maximum(at - 1, 0), np.minimum(to, len(name) - 1)
        run_low = np.where((at > 0) & (owner[before] == owner[at]), low[before], first[owner[at]])
        run_high = np.where((to < len(name)) & (owner[after] == owner[at]), high[after], last[owner[at]])
        length = to - at
        joined = (length > 1) & (end[to - 1] - begin[at] <= LONGEST_SYMBOL)
        run = np.cumsum(start) - 1
        low, high = run_low[run], run_high[run]
        name[at[joined]] = pair_hash(name[at[joined]], length[joined].astype(np.uint64))
        end[at[joined]] = end[to[joined] - 1]
        keep = start | ~joined[run]
        name, owner, begin, end, low, high = (x[keep] for x in (name, owner, begin, end, low, high))
        # Pairs.  A left symbol looks at its right neighbour only, a right symbol at its left one.
        left = (mix(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        beside = owner[1:] == owner[:-1]
        pair = beside & left[:-1] & ~left[1:] & (end[1:] - begin[:-1] <= LONGEST_SYMBOL)
        next_high = np.append(np.where(beside, high[1:], last[owner[:-1]]), last[owner[-1]])
        previous_low = np.concatenate([[first[owner[0]]], np.where(beside, low[:-1], first[owner[1:]])])
        high, low = np.where(left, next_high, high), np.where(left, low, previous_low)
        i = np.flatnonzero(pair)
        name[i], end[i], high[i] = pair_hash(name[i], name[i + 1]), end[i + 1], np.maximum(high[i], high[i + 1])
        keep = np.concatenate([[True], ~pair])
        name, owner, begin, end, low, high = (x[keep] for x in (name, owner, begin, end, low, high))
    return name, owner, begin, end, low, high


def landmarks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Symbols that every occurrence of a window around them must have: name, text, low, high."""
    name, owner, begin, end, low, high = recompress(words)
    use = (high - low <= window) & (end - begin >= SHORTEST_SHARED) \
        & (low >= words.offsets[:-1][owner]) & (high <= words.offsets[1:][owner])
    return name[use], owner[use], low[use], high[use]


def window_hashes(words: Words, window: int) -> np.ndarray:
    """Hash of the ``window`` words from each word on, whatever texts they belong to."""
    n = len(words.hashes)
    if n < window:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes) * powers(_BASE, n))])
    return mix((sums[window:] - sums[:-window]) * powers(pow(_BASE, -1, 2**64), n - window + 1))


def _marks(length: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in a range [begin, end)."""
    change = np.bincount(begin, minlength=length + 1) - np.bincount(end, minlength=length + 1)
    return np.cumsum(change)[:length] > 0


def _landmark_rows(texts: DataFrame, window: int) -> DataFrame:
    def run(batches):
        for batch, values in slices(batches):
            name, owner, _, _ = landmarks(find_words(values), window)
            node = batch.column("node").to_numpy(zero_copy_only=False)[owner]
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(node, pa.int64())],
                                             names=["name", "node"])

    return texts.mapInArrow(run, "name long, node long")


def _open_windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows of rows (node, first_id, text, shared) that no symbol of this text alone clears."""

    def run(batches):
        for batch, values in slices(batches):
            words = find_words(values)
            name, owner, low, high = landmarks(words, window)
            shared = batch.column("shared")
            theirs = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            of = np.repeat(np.arange(len(values)), [len(x) if x.is_valid else 0 for x in shared])
            known = np.isin(pair_hash(name, owner.astype(np.uint64)), pair_hash(theirs, of.astype(np.uint64)))
            hashes = window_hashes(words, window)
            start = np.maximum(high - window, words.offsets[:-1][owner])[~known]
            cleared = _marks(len(words.hashes), start, np.maximum(low[~known] + 1, start))[:len(hashes)]
            text = words.owner[:len(hashes)]
            at = np.flatnonzero(~cleared & (words.offsets[1:][text] - np.arange(len(hashes)) >= window))
            text = text[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), batch.column("node").take(pa.array(text)),
                 batch.column("first_id").take(pa.array(text)), pa.array((at - words.offsets[text]).astype(np.int32))],
                names=["hash", "node", "first_id", "place"])

    return texts.mapInArrow(run, "hash long, node long, first_id long, place int")


def _cut(rows: DataFrame, keep: list[str], window: int) -> DataFrame:
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])

    def run(batches):
        for batch, values in slices(batches, "__text"):
            words = find_words(values)
            counts, removed, texts = words.counts, np.zeros(len(values), np.int64), batch.column("__text").to_pylist()
            places, copies = batch.column("__places"), batch.column("__copy").to_pylist()
            for i, n in enumerate(counts):
                if n < window or not (copies[i] or places[i].is_valid):
                    continue
                if copies[i]:
                    removed[i], texts[i] = n, ""
                    continue
                begin = np.asarray(places[i].values)
                gone = _marks(n, begin, begin + window)
                removed[i] = gone.sum()
                a, base = words.offsets[i], words.texts[i]
                # Keep each word with the white space before it.
                stops = words.end[a:a + n] - base
                starts = np.concatenate([[0], stops[:-1]])
                edge = np.flatnonzero(np.diff(~gone, prepend=False, append=False))
                parts = [values[i][starts[x]:stops[y - 1]] for x, y in zip(edge[::2], edge[1::2])]
                texts[i] = b"".join(parts).decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(counts, pa.int64()), pa.array(removed),
                 pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` (default doc_id), ``n_words``, ``n_removed`` and ``kept_text`` per row.

    A word goes if it lies in ``window`` consecutive words that a document with a
    smaller doc_id has too, judged on the input.  Texts of which nothing goes stay
    as they are, a null text stays null and has no words.  A row with a null doc_id
    loses nothing and takes nothing from others; rows with equal doc_ids do not
    count as earlier than each other.
    """
    keep = keep or ["doc_id"]
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    known = docs.filter(docs["doc_id"].isNotNull()).select(
        F.xxhash64(text).alias("node"), docs["doc_id"].cast("long").alias("id"), text.alias("text"))
    marks = stored(_landmark_rows(known.select("node", "text"), window), "symbols")
    shared = (marks.groupBy("name").agg(F.min("node").alias("a"), F.max("node").alias("b"))
              .filter("a != b").select("name"))
    by_text = marks.join(shared, "name").groupBy("node").agg(F.collect_set("name").alias("shared"))
    unique = known.groupBy("node").agg(F.min("id").alias("first_id"), F.first("text").alias("text"))
    windows = stored(_open_windows(unique.join(by_text, "node", "left"), window), "windows")
    earliest = (windows.groupBy("hash").agg(F.min("first_id").alias("earliest"), F.max("first_id").alias("latest"))
                .filter("earliest < latest"))
    places = (windows.join(earliest, "hash").filter("first_id > earliest")
              .groupBy("node").agg(F.collect_list("place").alias("__places")))
    firsts = known.groupBy("node").agg(F.min("id").alias("__first")).join(places, "node", "left")
    rows = docs.select(*keep, docs["text"].cast("string").alias("__text"), docs["doc_id"].alias("__id"),
                       F.when(docs["doc_id"].isNotNull(), F.xxhash64(text)).alias("__node"))
    rows = rows.join(firsts.withColumnRenamed("node", "__node"), "__node", "left").withColumn("__copy", F.coalesce(F.col("__id") > F.col("__first"), F.lit(False)))
    return _cut(rows, keep, window)
