"""Learned decision lists that reject low-quality documents.

Sequential covering on the measures of labelled documents: grow a conjunction of
threshold conditions on one part of the sample, prune it on the rest, keep it if
it is precise there, take the documents it covers out and go on.  The result
is a short ordered list that people can read and edit, and that Spark evaluates
as one conditional expression without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.labelled import MAX_LABELLED, labelled_measures
from panelwright.llm.text_statistics import RATIOS, describe, with_ratios


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        value = rows[self.measure].to_numpy()
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Reject a document if all conditions hold."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        out = F.lit(True)
        for condition in self.conditions:
            out = out & condition.column()
        return out

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        out = np.ones(len(rows), bool)
        for condition in self.conditions:
            out &= condition.holds(rows)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{c.measure} {'>' if c.above else '<='} {c.threshold:.4g}" for c in self.conditions)


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, measures: list[str], cuts: int) -> tuple[float, Condition | None]:
    """The condition with the largest information gain over the rows left (FOIL's measure)."""
    before = np.log2(max(bad.mean(), 1e-9))
    best: tuple[float, Condition | None] = (1e-9, None)
    for name in measures:
        value = rows[name].to_numpy()
        thresholds = np.unique(np.quantile(value, np.linspace(0, 1, cuts + 1)[:-1]))
        order = np.argsort(value, kind="stable")
        hits = np.concatenate([[0], np.cumsum(bad[order])])
        below = np.searchsorted(value[order], thresholds, side="right")
        for above in (False, True):
            n = len(value) - below if above else below
            p = hits[-1] - hits[below] if above else hits[below]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / np.maximum(n, 1)) - before), 0)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (float(gain[at]), Condition(name, above, float(thresholds[at])))
    return best


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, measures: list[str], min_precision: float = 0.85,
                min_support: int = 5, max_conditions: int = 4, max_rules: int = 20, cuts: int = 200) -> list[Rule]:
    """Decision list covering rows marked ``bad``.

    A rule stays only if, on documents it was not grown on, at least
    ``min_support`` are covered and ``min_precision`` of them are bad.  No
    rows, or none that are bad, give an empty list, which rejects nothing.
    """
    rules: list[Rule] = []
    held = np.random.default_rng(7).random(len(rows)) < 1 / 3
    left = np.ones(len(rows), bool)
    while len(rules) < max_rules and bad[left & ~held].any():
        growing, conditions = left & ~held, []
        while len(conditions) < max_conditions and not bad[growing].all():
            condition = _best_condition(rows[growing], bad[growing], measures, cuts)[1]
            if condition is None:
                break
            conditions.append(condition)
            growing &= condition.holds(rows)

        def worth(k: int) -> tuple[float, int]:
            covered = left & held & Rule(tuple(conditions[:k])).holds(rows)
            return (bad[covered].sum() + 1) / (covered.sum() + 2), -k

        if not conditions:
            break
        rule = Rule(tuple(conditions[:max(range(1, len(conditions) + 1), key=worth)]))
        covered = left & rule.holds(rows)
        proof = covered & held
        if proof.sum() < min_support or bad[proof].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that rejects the row, null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    out = F.when(rules[0].column(), 1)
    for i, rule in enumerate(rules[1:], 2):
        out = out.when(rule.column(), i)
    return out


def apply_quality_rules(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                        max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Measure every document and judge it by rules learned from ``labels.quality``.

    Returns the columns ``keep`` (default doc_id), all counts and ratios, and
    ``rejected_by``: the number of the rule that rejects the document, null for
    documents to keep.  One row per input row; a null text counts as empty.
    """
    sample = labelled_measures(docs, labels, "quality", max_labelled)
    rules = learn_rules(sample, (sample["label"] == 0).to_numpy(), list(RATIOS))
    described = with_ratios(describe(docs, keep or ["doc_id"]))
    return described.withColumn("rejected_by", rejecting_rule(rules))


#: Documents too short or too repetitive to judge by learned rules.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
