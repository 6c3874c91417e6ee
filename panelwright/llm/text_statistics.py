"""Counts that describe a text's form, computed for whole texts.

The statistics feed both quality filters.  ``describe`` adds nothing but these
columns to the identifier columns it is asked to keep, so further columns of
the input, whatever their names, do no harm.  A null text counts as empty and
has 0 everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.llm.words import SPACES, Words, find_words, pair_hash, slices

#: Counts in the order ``measure`` returns them.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_digits", "n_punctuation", "n_bars", "n_exclamations", "n_bytes",
          "n_short_words", "n_long_words", "n_distinct_words")


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SPACE = _among(SPACES)
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False  # continuation bytes of UTF-8
_CLASSES = {
    "word_chars": _CHARACTER & ~_SPACE,
    "n_symbols": _among(b"#*$%&|<>"),
    "n_upper": _among(bytes(range(65, 91))),
    "n_digits": _among(bytes(range(48, 58))),
    "n_punctuation": _among(b".,;:!?"),
    "n_bars": _among(b"|"),
    "n_exclamations": _among(b"!"),
}


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive edges."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), edges))


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Per text, the words lying in a ``width``-word window that the text has twice or more."""
    h, owner = words.hashes, words.owner
    covered = np.zeros(len(h) + 1, np.int64)
    at = np.flatnonzero(words.offsets[1:][owner] - np.arange(len(h)) >= width)
    if len(at):
        key = pair_hash(h[at], owner[at].astype(np.uint64))
        for step in range(1, width):
            key = pair_hash(key, h[at + step])
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + width, -1)
    return _per_text(np.cumsum(covered[:-1]) > 0, words.offsets)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    if b"\n" not in text:
        return int(bool(text.strip(SPACES))), 0
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return len(lines), len(lines) - len(set(lines))


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = find_words(texts)
    lengths = words.end - words.begin
    lines = np.array([_lines(x) for x in texts], np.int64).reshape(-1, 2)
    key = pair_hash(words.hashes, words.owner.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    distinct = np.zeros(len(key), bool)
    distinct[first] = True
    out = {name: _per_text(table[words.data], words.texts) for name, table in _CLASSES.items()}
    return out | {
        "n_words": words.counts,
        "n_lines": lines[:, 0],
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeated_words(words),
        "n_bytes": np.diff(words.texts) - 1,
        "n_short_words": _per_text(lengths <= 3, words.offsets),
        "n_long_words": _per_text(lengths >= 12, words.offsets),
        "n_distinct_words": _per_text(distinct, words.offsets),
    }


def describe(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and one long column per count, a row per input row."""
    kept = docs.select(*keep, docs[text].cast("string").alias("__text"))
    schema = T.StructType([*kept.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def run(batches):
        for rows, texts in slices(batches, "__text"):
            counts = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(i) for i in range(len(keep))), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                names=[*keep, *COUNTS])

    return kept.mapInArrow(run, schema)


#: Length-free measures derived from the counts, as SQL expressions.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "bars_per_word": "n_bars / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "upper_per_char": "n_upper / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "long_word_share": "n_long_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(sqrt(n_words), 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "cast(n_words as double)",
}


def with_ratios(described: DataFrame) -> DataFrame:
    """Add the length-free measures as double columns."""
    return described.withColumns({name: F.expr(sql).cast("double") for name, sql in RATIOS.items()})
