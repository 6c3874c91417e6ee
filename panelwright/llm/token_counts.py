"""Token counts of whole texts under a public tokenizer's vocabulary.

The tokenizer never joins characters across white space, so a text's count is the
sum over its white-space-separated pieces.  Two tiers answer for a piece, both
in the task that reads the text, so no pieces are shuffled:

1. a broadcast table with the counts of frequent pieces: the whole words of the
   vocabulary (which its training ranked by frequency), plain, capitalised and
   with a comma or full stop after them;
2. a cache in each Python worker for all other pieces, filled by encoding each
   batch's new pieces together.

The table's size depends on the vocabulary alone.  The cache starts anew when it
has ``CACHE_SIZE`` entries; very long pieces are encoded without being kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from panelwright.llm.words import slices

CACHE_SIZE = 400_000
LONGEST_CACHED = 64
WORD_END = "</w>"


def lengths(tokenizer: Tokenizer, pieces: list[bytes]) -> Iterator[tuple[bytes, int]]:
    texts = [x.decode("utf-8", "replace") for x in pieces]
    return zip(pieces, map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def untruncated(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(definition: str) -> dict[bytes, int]:
    """Counts of the vocabulary's whole words in the forms that running text has."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    words = [x.removesuffix(WORD_END) for x in vocabulary if x.endswith(WORD_END)]
    plain = [x for x in words if len(x) > 1 and x.isascii() and x.isalpha()]
    forms = {form.encode() for x in plain for form in (x, x.capitalize(), f"{x},", f"{x}.")}
    return dict(lengths(untruncated(definition), sorted(forms)))


def count_tokens(docs: DataFrame, definition: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (default doc_id), ``n_bytes`` (UTF-8) and ``n_tokens`` per row.

    ``definition`` is the JSON text of a tokenizer that drops white space.  No
    begin or end tokens are added; special strings inside a text count as the
    tokenizer takes them by default.  A null text counts as empty.
    """
    keep = keep or ["doc_id"]
    kept = docs.select(*keep, docs[text].cast("string").alias("__text"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        text_of_tokenizer, frequent = shared.value
        tokenizer = untruncated(text_of_tokenizer)
        cache: dict[bytes, int] = {}
        for rows, texts in slices(batches, "__text"):
            pieces = [x.split() for x in texts]
            new = {x for each in pieces for x in each}
            new = [x for x in new if x not in frequent and x not in cache]
            if len(cache) + len(new) > CACHE_SIZE:
                cache.clear()
                new = [x for x in {x for each in pieces for x in each} if x not in frequent]
            found = dict(lengths(tokenizer, new))
            cache.update(found)
            totals = [sum(frequent[x] if x in frequent else cache[x] for x in each) for each in pieces]
            for x in found:
                if len(x) > LONGEST_CACHED:
                    del cache[x]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(i) for i in range(len(keep))), pa.array(map(len, texts), pa.int64()),
                 pa.array(totals, pa.int64())], names=[*keep, "n_bytes", "n_tokens"])

    return kept.mapInArrow(run, schema)
