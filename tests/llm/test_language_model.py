import math
import re
from collections import Counter

import pytest

from panelwright.llm import language_model
from panelwright.llm.language_model import SMOOTHING, score_documents
from tests.llm.samples import frame, odd_documents


def plain_scores(rows, good):
    """Scores by their definition: each document against models of all other documents."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    is_good = [r[0] in good for r in rows]
    count = lambda texts: (Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:])))
    everything, target = count(texts), count([t for t, g in zip(texts, is_good) if g])
    scale = sum(target[0].values()) / sum(everything[0].values())
    out = []
    for text, g in zip(texts, is_good):
        own, loss = count([text]), []
        for (words, pairs), by, known in ((target, 1, g), (everything, scale, True)):
            left = lambda table, key, mine: (table[key] - known * mine[key]) * by
            total = (sum(words.values()) - known * len(text)) * by
            sums = 0
            for before, word in zip([None, *text], text):
                p = (left(words, word, own[0]) + 1) / (total + sum(target[0].values()))
                if before is not None:
                    seen = left(words, before, own[0])
                    p = (min(left(pairs, (before, word), own[1]), seen) + SMOOTHING * p) / (seen + SMOOTHING)
                sums -= math.log(p)
            loss.append(sums / max(len(text), 1))
        out.append((len(text), round(loss[0] - loss[1], 9) if text else None))
    return out


@pytest.mark.parametrize("block_bytes", [500, 16 << 20])
def test_scores_equal_their_definition_however_documents_are_dealt(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    prose = "the cat sat on the mat and the dog sat on the cat while rain fell on the old town".split()
    made_up = [(100 + i, " ".join(prose[(i * k) % len(prose)] for k in range(5 + i)), *[None] * 6) for i in range(30)]
    rows = [r for r in odd_documents() if len(r[1] or "") < 10_000] + made_up
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(130)] + [(102, 1)], "doc_id long, quality int")
    good = {i for i in range(130) if i % 3 == 0} | {102}
    got = [(r.n_words, None if r.score is None else round(r.score, 9)) for r in score_documents(frame(spark, rows), labels).collect()]
    key = lambda x: (x[0], x[1] or 0)
    for found, wanted in zip(sorted(got, key=key), sorted(plain_scores(rows, good), key=key), strict=True):
        assert found[0] == wanted[0] and found[1] == (wanted[1] if wanted[1] is None else pytest.approx(wanted[1], abs=1e-8))
