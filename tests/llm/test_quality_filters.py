import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from panelwright.llm.language_model import score_documents
from panelwright.llm.quality_classifier import fit_additive_model, score_quality
from panelwright.llm.quality_rules import apply_quality_rules, learn_rules
from panelwright.llm.text_statistics import RATIOS, describe
from tests.llm.samples import frame, odd_documents

LABELS = "doc_id long, quality int"


def plain_counts(text):
    """The statistics by their definitions, one text at a time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_their_definitions(spark):
    rows = odd_documents()
    got = describe(frame(spark), ["doc_id", "text"]).collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert found == Counter((r[0], *plain_counts(r[1])) for r in rows)


def labelled_documents(spark, n=600):
    """Prose and symbol-ridden lines, made up for the test."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        rows.append((i, (" " if good else "## ").join(word() for _ in range(rng.randint(60, 120))), *("x",) * 2, None, *("x",) * 3))
        labels.append((i, int(good)))
    return frame(spark, rows), spark.createDataFrame(labels, LABELS), dict(labels)


def test_rules_and_scores_separate_made_up_junk(spark):
    docs, labels, truth = labelled_documents(spark)
    judged = apply_quality_rules(docs, labels).collect()
    assert np.mean([(r.rejected_by is None) == truth[r.doc_id] for r in judged]) > 0.98
    scores = score_documents(docs, labels).toPandas()
    good = scores["doc_id"].map(truth) == 1
    assert scores[good]["score"].mean() < scores[~good]["score"].mean()


def test_additive_model_finds_an_interaction():
    rng = np.random.default_rng(2)
    rows = pd.DataFrame(rng.random((6000, 3)), columns=list("abc"))
    label = ((rows["a"] > 0.5) ^ (rows["b"] > 0.5)).astype(int).to_numpy()
    model = fit_additive_model(rows[:4000], label[:4000], list("abc"), n_pairs=2)
    assert ((model.score(rows[4000:]) > 0.5) == label[4000:]).mean() > 0.95


def test_rules_need_proof_on_other_rows():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"a": rng.random(500)})
    assert learn_rules(rows, rng.random(500) < 0.3, ["a"]) == []


@pytest.mark.parametrize("labels", [[], [(None, 1), (3, None), (8, 1)], [(8, 0), (8, 1), (6, 1)]])
def test_odd_documents_and_labels(spark, labels):
    docs, labels = frame(spark), spark.createDataFrame(labels, LABELS)
    assert apply_quality_rules(docs, labels).count() == docs.count()
    scored = score_documents(docs, labels).collect()
    assert len(scored) == docs.count()
    assert all((r.score is None) == (r.n_words == 0) for r in scored)
    model = fit_additive_model(pd.DataFrame(columns=list(RATIOS), dtype=float), np.zeros(0), list(RATIOS))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())


def test_empty_table(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], LABELS)
    assert apply_quality_rules(docs, labels).count() == score_documents(docs, labels).count() == 0
