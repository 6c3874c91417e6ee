"""Cross-entropy difference scores from a target and a background language model.

Both models are bigram models with the same vocabulary (all words of the corpus), the same
smoothing (room for unseen words as large as the target text) and, by scaling, the same amount of training text: one learned from all documents
known to be good, the other from all documents.  A document's score is its loss per word
under the target model less that under the background model: the lower, the more it
reads like the good documents rather than like the average.

The models grow with the corpus, so no machine holds them whole.  Documents are dealt to
blocks of bounded size, and the keys of words and word pairs to ranges whose number grows with
the blocks.  A block sends each range the keys it has with their counts; the range adds
them up over all blocks and answers with the totals in the same order, so no key is sent back.
No document is scored with its own counts: they are taken off first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.llm.words import WORD_PATTERN, find_words, pair_hash, slices

SMOOTHING = 100.0
#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20


def ngram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of every word (odd), of the pair it ends (even), and its text; a text's first word follows no word."""
    words = find_words(texts)
    before = np.roll(words.hashes, 1)
    before[words.offsets[:-1][words.counts > 0]] = 0
    return words.hashes | np.uint64(1), pair_hash(before, words.hashes) & ~np.uint64(1), words.owner


class Block:
    """All words of a block's documents, then all their pairs, and the order that sorts them by key.

    Rows without a text only name good documents.
    """

    def __init__(self, rows: pa.Table):
        names_good = pc.is_null(rows.column("__text"))
        good = rows.filter(names_good).column("__id").combine_chunks()
        self.rows = rows = rows.filter(pc.invert(names_good))
        self.good = np.array(pc.is_in(rows.column("__id"), value_set=good).to_pylist(), bool)
        words, pairs, owners, at = [], [], [np.zeros(0, np.int64)], 0
        for _, values in slices(rows.to_batches(), "__text"):
            word, pair, owner = ngram_keys(values)
            words.append(word)
            pairs.append(pair)
            owners.append(owner + at)
            at += len(values)
        self.owner = np.concatenate(owners)
        key = np.concatenate([np.zeros(0, np.uint64), *words, *pairs])
        self.order = np.argsort(key, kind="stable")  # a key's documents stay in order
        key = key[self.order]
        self.new = np.diff(key, prepend=~key[:1]) != 0
        self.keys = key[self.new]
        self.sorted_owner = np.concatenate([self.owner, self.owner])[self.order]

    def per_place(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values given in sorted order, as those of the words and those of the pairs."""
        out = np.empty_like(values)
        out[self.order] = values
        return out[:len(self.owner)], out[len(self.owner):]


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), "zstd", asbytes=True)


def _unpack(packed: list[bytes], sizes: list[int]) -> np.ndarray:
    parts = [pa.decompress(x, n * 8, "zstd", asbytes=True) for x, n in zip(packed, sizes)]
    return np.frombuffer(b"".join(parts), np.int64)


def _block_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """Per block and range of keys: the keys, and how often all and the good documents have them."""

    def run(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        start = np.flatnonzero(block.new)
        everywhere = np.diff(start, append=len(block.new))
        good = block.good[block.sorted_owner]
        target = np.add.reduceat(good, start, dtype=np.int64) if len(start) else everywhere
        part, cut = np.unique((block.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
        spans = [slice(a, b) for a, b in zip(cut, np.append(cut[1:], len(block.keys)))]
        number = rows.column("__block")[0].as_py()
        return pa.table({"block": pa.array([number] * len(part), pa.int64()), "part": pa.array(part.astype(np.int64)),
                         "keys": pa.array([block.keys[x].tobytes() for x in spans], pa.binary()),
                         "everywhere": pa.array([_pack(everywhere[x]) for x in spans], pa.binary()),
                         "target": pa.array([_pack(target[x]) for x in spans], pa.binary())})

    return texts.groupBy("__block").applyInArrow(run, "block long, part long, keys binary, everywhere binary, target binary")


def _totals(counts: DataFrame) -> DataFrame:
    """The counts of each block's keys over all blocks, in the order of the keys."""

    def run(rows: pa.Table) -> pa.Table:
        keys = rows.column("keys").to_pylist()
        sizes = [len(x) // 8 for x in keys]
        _, at = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
        edge = np.cumsum(sizes)[:-1]
        sums = {c: np.bincount(at, _unpack(rows.column(c).to_pylist(), sizes)).astype(np.int64)[at] for c in ("everywhere", "target")}
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "size": pa.array(sizes, pa.int64()),
                         **{c: pa.array([_pack(x) for x in np.split(total, edge)], pa.binary()) for c, total in sums.items()}})

    return counts.groupBy("part").applyInArrow(run, "block long, part long, size long, everywhere binary, target binary")


def losses(single: np.ndarray, pair: np.ndarray, first: np.ndarray, total: np.ndarray, unseen: int) -> np.ndarray:
    """Negative log probability of each word from the counts of it, of its pair and of all words."""
    word = (single + 1) / (total + unseen)
    before = np.where(first, 0, np.roll(single, 1))
    pair = np.minimum(np.where(first, 0, pair), before)
    return -np.log((pair + SMOOTHING * word) / (before + SMOOTHING))


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default doc_id), ``n_words``, ``target_loss``, ``background_loss`` and ``score``.

    Good documents are those that ``labels`` gives quality 1.  Losses are means over the
    words of the whole text, in nats.  A text without words, or null, has null losses and
    score.  Without any good document the target model knows no word and finds all equally likely.
    """
    keep = keep or ["doc_id"]
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    good = labels.filter("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("string").alias("__id")).distinct()
    sizes = docs.select(docs["doc_id"].cast("string").alias("__id"), F.octet_length(text).alias("bytes"),
                        F.regexp_count(text, F.lit(WORD_PATTERN)).alias("words"))
    n_bytes, n_all, n_target = (sizes.join(good.withColumn("good", F.lit(1)), "__id", "left")
                                .agg(F.sum("bytes"), F.sum("words"), F.sum(F.col("words") * F.col("good"))).first())
    n_all, n_target = n_all or 0, n_target or 0
    scale = n_target / n_all if n_target else 1.0
    unseen = n_target or max(n_all, 1)
    blocks = (n_bytes or 0) // BLOCK_BYTES + 1
    # Documents without an id are dealt by their text, so that they do not all meet in one block.
    block = F.pmod(F.xxhash64("__id", F.when(F.col("__id").isNull(), F.col("__text"))), F.lit(blocks))
    texts = docs.select(*keep, docs["doc_id"].cast("string").alias("__id"), text.alias("__text"))
    texts = (texts.unionByName(good.withColumn("__text", F.lit(None).cast("string")), allowMissingColumns=True)
             .withColumn("__block", block))

    def run(rows: pa.Table, totals: pa.Table) -> pa.Table:
        block, totals = Block(rows), totals.sort_by("part")
        sizes, owner = totals.column("size").to_pylist(), block.owner
        n = np.bincount(owner, minlength=len(block.rows))
        first = np.diff(owner, prepend=-1) != 0
        place = np.cumsum(block.new) - 1
        run_start = np.flatnonzero(block.new | (np.diff(block.sorted_owner, prepend=-1) != 0))
        times = np.diff(run_start, append=len(place))
        times = np.repeat(times, times)  # of each key in its document
        means = []
        for model, size, own, by in (("target", n_target, block.good, 1.0), ("everywhere", n_all, np.ones(len(n), bool), scale)):
            left = _unpack(totals.column(model).to_pylist(), sizes)[place] - times * own[block.sorted_owner]
            single, pair = block.per_place(left * by)
            loss = losses(single, pair, first, (size - n * own)[owner] * by, unseen)
            means.append(np.bincount(owner, loss, len(n)) / np.maximum(n, 1))
        return pa.table([*(block.rows.column(c) for c in keep), pa.array(n, pa.int64()),
                         *(pa.array(x, pa.float64(), mask=n == 0) for x in (*means, means[0] - means[1]))],
                        names=[*keep, "n_words", "target_loss", "background_loss", "score"])

    schema = T.StructType([*(texts.schema[c] for c in keep), T.StructField("n_words", T.LongType()),
                           *(T.StructField(c, T.DoubleType()) for c in ("target_loss", "background_loss", "score"))])
    totals = _totals(_block_counts(texts, blocks))
    return texts.groupBy("__block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)
