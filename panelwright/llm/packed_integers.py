"""Word-aligned packing of integers: as many of the next ones in a 64-bit word as fit.

The top four bits of a word select how many integers it holds, the other 60 bits hold
them in equal widths, the first in the lowest bits.  The last selector is the escape for
integers of more than 30 bits, which have a word of their own.  Integers are packed in
blocks of ``BLOCK``; the number of words of each block is kept, so that any block can be
decoded by itself and many at once.  Blocks are packed side by side with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Integers in a word, by selector; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
_PAD = int(COUNTS[0])
_LIMITS = np.left_shift(np.uint64(1), WIDTHS.astype(np.uint64))
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)


def _least_selector(values: np.ndarray) -> np.ndarray:
    """The first selector whose width holds each value."""
    out = _SMALL[np.minimum(values, np.uint64(0xFFFF))]
    large = np.flatnonzero(values > 0xFFFF)
    out[large] = np.searchsorted(_LIMITS, values[large], side="right")
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks in a row, and the number of words of each block; values lie below 2**60."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if n and int(values.max()) >= 1 << 60:
        raise ValueError("integers of more than 60 bits cannot be packed")
    lanes = np.zeros((blocks, BLOCK + _PAD), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:n] = values
    lanes[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    flat = np.append(lanes.ravel(), np.zeros(_PAD, np.uint64))
    least = _least_selector(flat)
    # the largest count whose window holds no value that is too wide for it
    selector = np.full(len(flat), len(COUNTS) - 1, np.uint8)
    widest, span = least, 1
    for k in range(len(COUNTS) - 2, -1, -1):
        step = int(COUNTS[k]) - span
        widest = np.maximum(widest[:-step], widest[step:])
        span += step
        selector[:len(widest)] -= widest <= k
    # every block advances by a word per round
    starts = np.zeros(len(flat), bool)
    at = np.arange(blocks) * (BLOCK + _PAD)
    end = at + np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    while len(at):
        starts[at] = True
        at = at + COUNTS[selector[at]]
        more = at < end
        at, end = at[more], end[more]
    first = np.flatnonzero(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        rows = np.flatnonzero(chosen == k)
        for j in range(COUNTS[k]):
            words[rows] |= flat[first[rows] + j] << np.uint64(j * WIDTHS[k])
    return words, np.bincount(first // (BLOCK + _PAD), minlength=blocks)


def unpack(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of whole blocks, whose numbers of words are ``sizes``; the last block may end with zeros of padding."""
    lanes = np.zeros((len(sizes), BLOCK + _PAD), np.uint64)
    flat = lanes.ravel()
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    before = np.concatenate([[0], np.cumsum(COUNTS[chosen])])
    begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    place = before[:-1] + np.repeat(np.arange(len(sizes)) * (BLOCK + _PAD) - before[begin], sizes)
    for k in np.unique(chosen):
        rows = np.flatnonzero(chosen == k)
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for j in range(COUNTS[k]):
            flat[place[rows] + j] = (words[rows] >> np.uint64(j * WIDTHS[k])) & mask
    return lanes[:, :BLOCK].ravel()
