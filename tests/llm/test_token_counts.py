import os

import pytest

from panelwright.llm import token_counts
from tests.llm.samples import frame, odd_documents

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not FOLDER, reason="needs a tokenizer file")
def test_counts_equal_the_tokenizer(spark):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    # Strings made up to be awkward: special tokens, contractions, rare white space, capitals.
    extra = ["a <|endoftext|> b", "a<|startoftext|>b <|ENDOFTEXT|>", "I'm can't 'S", "\x85x y", "ΣΑΣ İ ﬁ", "日本語 🙂🙂", "1,234.5"]
    rows = odd_documents() + [(100 + i, t, *(None,) * 6) for i, t in enumerate(extra)]
    plain = token_counts.untruncated(definition)
    want = sorted((str(r[0]), len((r[1] or "").encode()), len(plain.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    got = token_counts.count_tokens(frame(spark, rows), definition).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert token_counts.count_tokens(frame(spark, []), definition).count() == 0
