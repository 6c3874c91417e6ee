"""Round trips through packed token files, and token ids compared with those of the tokenizer itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelwright.llm.packed_integers import pack, unpack
from panelwright.llm.token_files import write_token_files
from panelwright.llm.tokenized_texts import TextEncoder
from tests.llm.samples import frame


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("values", [[], [7], [0] * 5000, [2**60 - 1, 0, 2**31, 1] * 700, range(50_000), [1] * 1023 + [2**59]])
def test_packed_integers_come_back(values):
    values = np.array(values, np.uint64)
    words, sizes = pack(values)
    assert (unpack(words, sizes)[:len(values)] == values).all() and sizes.sum() == len(words)


def test_integers_beyond_60_bits_are_refused():
    with pytest.raises(ValueError):
        pack(np.array([2**60], np.uint64))


def test_small_ids_share_words():
    assert len(pack(np.arange(1000, dtype=np.uint64) % 2)[0]) == 17
    assert len(pack(np.full(900, 50_000, np.uint64))[0]) == 300


def test_ids_are_the_tokenizers(definition):
    rng = random.Random(2)
    parts = [" ", " ", "\n", "a", "Zb", "9", ".", ",", "$", "é", "\xa0", "　", "'", "s", "<|endoftext|>", "\t", "日", "(", ")", "×", "😀", "²"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(5000))]
    ids, counts = TextEncoder(definition).encode(pa.array(texts))
    plain = Tokenizer.from_str(definition)
    wanted = [x.ids for x in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == wanted


def test_documents_come_back_in_order(spark, definition, tmp_path):
    docs = frame(spark)
    write_token_files(docs, definition, 2, str(tmp_path / "ids"))
    rows = spark.read.format("token_ids").load(str(tmp_path / "ids")).orderBy("start").collect()
    order = sorted(((r.doc_id is not None, r.doc_id or 0), (r.text is not None, (r.text or "").encode())) for r in docs.collect())
    plain, start = Tokenizer.from_str(definition), 0
    assert len(rows) == len(order)
    for row, ((known, doc_id), (_, text)) in zip(rows, order):
        ids = plain.encode(text.decode(), add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start) == (doc_id if known else None, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, definition, tmp_path):
    write_token_files(frame(spark, []), definition, 2, str(tmp_path / "none"))
    assert spark.read.format("token_ids").load(str(tmp_path / "none")).count() == 0
