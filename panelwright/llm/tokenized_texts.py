"""Token ids of whole texts under a byte-level tokenizer, a batch of texts at a time.

Such a tokenizer first splits a text into short pieces and then encodes each piece by
itself, and running text repeats its pieces.  So each batch is cut into pieces with
array operations, and only pieces that the worker has not met yet reach the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces that a worker keeps, at about 200 bytes each; it starts anew beyond that.
CACHED_PIECES = 350_000
#: Pieces handed to the tokenizer at a time.
ENCODED_AT_ONCE = 10_000

_SPACE, _NEWLINE = 32, 10
_TABLE = np.arange(256)
#: Bytes that surely begin a character other than white space; C2 and E1 to E3 also begin white-space characters.
_BEGINS_VISIBLE = ((_TABLE > 32) & (_TABLE < 127)) | ((_TABLE >= 0xC3) & ~np.isin(_TABLE, (0xE1, 0xE2, 0xE3)))
_VISIBLE_ASCII = (_TABLE > 32) & (_TABLE < 127)
_ALPHANUMERIC = np.isin(_TABLE, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_PUNCTUATION = np.isin(_TABLE, np.frombuffer(b".,;:!?$()", np.uint8))


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a text may be cut before each byte without changing its token ids.

    The tokenizer's pattern always begins a piece (1) at a space before a visible
    character, (2) at a line feed between visible characters and after it, and (3) at
    punctuation after a letter or digit.  Apostrophes are left alone, as they begin
    contractions.  Other boundaries exist, but missing one only makes a piece longer.
    """
    out = np.zeros(len(data), bool)
    if len(data) < 3:
        return out
    visible = _BEGINS_VISIBLE[data]
    out[:-1] = (data[:-1] == _SPACE) & visible[1:]
    alone = (data[1:-1] == _NEWLINE) & visible[2:] & _VISIBLE_ASCII[data[:-2]]
    out[1:-1] |= alone
    out[2:] |= alone
    out[1:] |= _PUNCTUATION[data[1:]] & _ALPHANUMERIC[data[:-1]]
    return out


class TextEncoder:
    """Encodes arrays of texts, keeping the ids of the pieces it has met."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a byte-level tokenizer without normalizer."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends, self.used = np.zeros(1 << 16, np.uint32), [0], 0

    def _learn(self, pieces: list[bytes]) -> None:
        for at in range(0, len(pieces), ENCODED_AT_ONCE):
            some = pieces[at:at + ENCODED_AT_ONCE]
            found = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in some], add_special_tokens=False)]
            ids = np.array(list(chain.from_iterable(found)), np.uint32)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), np.uint32)])
            self.ids[self.used:self.used + len(ids)] = ids
            self.known.update(zip(some, range(len(self.ends) - 1, len(self.ends) - 1 + len(some))))
            self.ends.extend(accumulate(map(len, found[1:]), initial=self.used + len(found[0])))
            self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or bounds[0] == bounds[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        cut = piece_starts(data)
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self._forget()
        place = np.array([self.known.get(x, -1) for x in distinct], np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = np.arange(len(new)) + len(self.ends) - 1
        self._learn([distinct[i] for i in new])
        ends = np.array(self.ends, np.int64)
        place = place[coded.indices.to_numpy()]
        begin, count = ends[place], ends[place + 1] - ends[place]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        first = np.searchsorted(starts, bounds)
        return ids, np.diff(before[first])


@lru_cache(1)
def shared_encoder(definition: str) -> TextEncoder:
    """The encoder that all tasks of a worker process use one after the other."""
    return TextEncoder(definition)
