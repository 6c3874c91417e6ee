import random
from collections import Counter

import numpy as np

from panelwright.llm.near_duplicates import band_keys, dart_minhash, near_duplicate_classes

SCHEMA = "doc_id long, text string, class_id string"


def similarity(a, b):
    def bag(text):
        words = (text or "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def expected_classes(rows):
    """Smallest doc_id reachable over copies and pairs of similarity 0.8 or more."""
    group = list(range(len(rows)))
    for i, (_, a, _) in enumerate(rows):
        for j in range(i):
            b = rows[j][1]
            if (a or "") == (b or "") or similarity(a, b) >= 0.8:
                x, y = group[i], group[j]
                group = [y if g == x else g for g in group]
    least = {}
    for g, (doc, *_) in zip(group, rows):
        if doc is not None:
            least[g] = min(least.get(g, doc), doc)
    return sorted(((doc, least.get(g)) for g, (doc, *_) in zip(group, rows)), key=str)


def run(spark, rows):
    found = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.doc_id, r.class_id) for r in found), key=str)


def test_equals_brute_force(spark):
    """Texts made up for the test: originals, copies with few or many edits, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    originals = [[word() for _ in range(rng.randint(60, 300))] for _ in range(25)]
    rows = []
    for i in range(150):
        words = list(rng.choice(originals))
        for _ in range(rng.choice([0, 1, 1, 2, 12])):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words), "clashing name"))
    rows += [(200, None, None), (201, "", None), (202, "a b", None), (203, "a  b", None), (204, "a c", None),
             (7, rows[7][1], None), (None, rows[8][1], None), (None, "alone", None), (205, "spam " * 90_000, None)]
    assert run(spark, rows) == expected_classes(rows)


def test_chain_of_near_copies_is_one_class(spark):
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(40):
        rows.append((i, " ".join(words), None))
        words[i * 5] = f"changed{i}"
    assert {c for _, c in run(spark, rows)} == {0}


def test_empty_table(spark):
    assert run(spark, []) == []


def test_signatures_agree_as_often_as_the_weighted_similarity_says():
    element = np.array([1, 2, 3, 4, 1, 2, 3, 5], np.uint64)
    owner = np.repeat([0, 1], 4)
    weight = np.array([5, 1, 2.5, 1, 3, 1, 2.5, 6])
    signature = dart_minhash(element, owner, weight, 3, 4096)
    share = (signature[0] == signature[1]).mean()
    assert abs(share - 6.5 / 15.5) < 0.03
    assert (signature[:2] != 0).all() and (signature[2] == 0).all()


def test_band_keys_differ_between_bands():
    assert len(np.unique(band_keys(np.ones((1, 8), np.uint64), 4))) == 4


def test_crowded_bucket_keeps_every_link(spark, monkeypatch):
    """One template with edits around the limit, compared without help from sorted neighbours and in many blocks."""
    from panelwright.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 4000)
    rng = random.Random(11)
    template = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(160):
        words = list(template)
        for at in rng.sample(range(120), rng.choice([2, 3, 4, 5])):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words), None))
    expected = expected_classes(rows)
    assert 1 < len({c for _, c in expected}) < len(rows)
    assert run(spark, rows) == expected
