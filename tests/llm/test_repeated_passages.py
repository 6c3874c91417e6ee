import random

import numpy as np
import pytest

from panelwright.llm.repeated_passages import landmarks, remove_repeated_passages
from panelwright.llm.words import find_words

SCHEMA = "doc_id long, text string, node string"


def brute_force(rows, window=50):
    """Expected (n_words, n_removed, kept words) per row, from all windows of all rows."""
    earliest = {}
    split = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            if i is not None:
                earliest[key] = min(earliest.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if i is not None and earliest[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.append((i, len(words), len(gone), b" ".join(kept).decode()))
    return sorted(out, key=str)


def run(spark, rows):
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.doc_id, r.n_words, r.n_removed, " ".join((r.kept_text or "").split())) for r in got), key=str)


def made_up_rows(seed):
    """Texts made up for the test, with shared passages, copies, runs and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 3)
    passage = [[word() for _ in range(n)] for n in (49, 50, 51, 70, 200)]
    passage += [["the"] * 120, ["x", "y"] * 60]
    rows = []
    for i in range(60):
        words = [word() for _ in range(rng.randint(0, 90))]
        for p in rng.sample(passage, rng.randint(0, 3)):
            words += p[rng.randint(0, 5):] + [word() for _ in range(rng.randint(0, 40))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words), "clashing name"))
    rows += [(100 + i, rows[i][1], None) for i in range(0, 60, 7)]
    return rows + [(3, rows[3][1], None), (4, rows[9][1], None), (200, None, None), (201, "", None),
                   (None, rows[5][1], None), (202, " \n ", None), (203, "w" * 300_000, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up_rows(seed)
    assert run(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_untouched_text_is_returned_as_it_was(spark):
    rows = [(1, "  two\n\nwords ", None)]
    assert remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).first().kept_text == "  two\n\nwords "


def test_equal_windows_have_equal_landmarks():
    rng = np.random.default_rng(3)
    passage = [b"w%d" % x for x in rng.integers(0, 30, 50)]
    texts = [b" ".join([b"a%d" % i for i in rng.integers(0, 30, k)] + passage + [b"b%d" % i for i in rng.integers(0, 9, k)])
             for k in (0, 3, 17, 40)]
    words = find_words(texts)
    name, owner, low, high = landmarks(words, 50)
    inside = []
    for i, k in enumerate((0, 3, 17, 40)):
        start = words.offsets[i] + k
        mine = (owner == i) & (low >= start) & (high <= start + 50)
        inside.append(sorted(zip((low[mine] - start).tolist(), name[mine].tolist())))
    assert inside[0] == inside[1] == inside[2] == inside[3]
