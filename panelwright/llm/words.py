"""Words of whole batches of texts as NumPy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
All of them are single bytes in UTF-8, so words are found and hashed on the
encoded bytes, for a whole batch at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACES = b" \t\n\x0b\x0c\r"
#: The same words as a pattern for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at a time; bounds the working memory for texts of any length.
BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """An order-sensitive hash of two hashes."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + mix(b + np.uint64(0xA0761D6478BD642F)))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(_BASE, BLOCK + 1)
_INVERSE_POWERS = powers(_BASE_INVERSE, BLOCK + 1)


@dataclass
class Words:
    """Words of several texts: byte spans, hashes and each text's range of words."""

    data: np.ndarray     # the texts' bytes, joined by line feeds
    begin: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    hashes: np.ndarray   # 64-bit hash of each word
    offsets: np.ndarray  # words offsets[i]:offsets[i + 1] belong to text i
    texts: np.ndarray    # bytes texts[i]:texts[i + 1] - 1 are text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def _hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans that are in order and do not overlap."""
    out = np.zeros(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        start = begin[at]
        to = max(int(np.searchsorted(end, start + BLOCK, side="right")), at)
        if to == at:  # a single word longer than a block: hash its blocks in turn
            value = np.uint64(0)
            for lo in range(int(start), int(end[at]), BLOCK):
                part = _BYTE_CODE[data[lo:min(lo + BLOCK, int(end[at]))]]
                part = (part * _POWERS[:len(part)]).sum(dtype=np.uint64)
                value = pair_hash(np.array([value]), part)[0]
            out[at] = value
            at += 1
            continue
        stop = end[to - 1]
        sums = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data[start:stop]] * _POWERS[:stop - start], out=sums[1:])
        b, e = begin[at:to] - start, end[at:to] - start
        out[at:to] = (sums[e] - sums[b]) * _INVERSE_POWERS[b]
        at = to
    return mix(out)


def encoded(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]


def find_words(texts: list[bytes]) -> Words:
    joined = b"\n".join(texts) + b"\n" if texts else b""
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    inside = ~_IS_SPACE[data]
    change = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    begin, end = change[::2], change[1::2]
    return Words(data, begin, end, _hash_spans(data, begin, end), np.searchsorted(begin, starts), starts)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """The number of words of each text, as a column; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return pa.array(np.zeros(len(texts), np.int64))
    visible = ~_IS_SPACE[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    at = bounds - bounds[0]
    inner = at[:-1][at[:-1] < len(visible)]
    begins[inner] = visible[inner]  # a text begins anew after the one before it
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(begins), at)))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        texts = encoded(batch.column(text))
        at = total = 0
        for i, value in enumerate(texts):
            total += len(value)
            if total >= size or i + 1 == len(texts):
                yield batch.slice(at, i + 1 - at), texts[at:i + 1]
                at, total = i + 1, 0


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a text, and the text of each.

    A text with fewer words has one shingle made of all of them; a text without
    words has none.
    """
    n = words.counts
    h, owner = words.hashes, words.owner
    if not len(h):
        return h, owner
    left = words.offsets[1:][owner] - np.arange(len(h))  # words from here to the text's end
    value = h.copy()
    for step in range(1, width):
        value = np.where(left > step, pair_hash(value, np.roll(h, -step)), value)
    keep = (left >= width) | ((n[owner] < width) & (np.arange(len(h)) == words.offsets[:-1][owner]))
    return value[keep], owner[keep]
