"""Quality scores from a generalised additive model with pairwise interactions.

Each measure is cut into bins.  Boosting visits the measures in turn and fits a
tree with at most three leaves to the current residuals of the logistic loss,
adding its steps to the measure's lookup table; the pairs of measures that
explain most of what is left get two-dimensional tables in the same way.  A
document's score is the sum of its tables' entries, so every measure's effect can
be plotted, and scoring is a handful of array lookups per batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelwright.llm.text_statistics import RATIOS, describe, with_ratios


@dataclass
class AdditiveModel:
    measures: list[str]
    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: pd.DataFrame) -> np.ndarray:
        return np.stack([np.searchsorted(edges, rows[name].to_numpy(), side="left")
                         for name, edges in zip(self.measures, self.edges)])

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        """Probability of label 1."""
        at = self.bins(rows)
        total = np.full(len(rows), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[at[j]]
        for (a, b), table in self.pairs.items():
            total += table[at[a], at[b]]
        return 1 / (1 + np.exp(-total))


def _cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of a histogram of gradients and weights."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g.sum()**2 / (h.sum() + ridge)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _steps(g: np.ndarray, h: np.ndarray, ridge: float, leaves: int = 3) -> np.ndarray:
    """A shallow tree over bins: the value of each bin's leaf."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*_cut(g[a:b], h[a:b], ridge), a, b) for a, b in parts]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + ridge)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """A two-level tree over a grid: one cut of the rows, then one cut of the columns on each side."""
    _, at = _cut(g.sum(1), h.sum(1), ridge)
    out = np.zeros(g.shape)
    for part in (slice(0, at), slice(at, None)):
        if g[part].size:
            out[part] = _steps(g[part].sum(0), h[part].sum(0), ridge, 2)
    return out


def fit_additive_model(rows: pd.DataFrame, label: np.ndarray, measures: list[str], rounds: int = 120,
                       pair_rounds: int = 40, n_pairs: int = 6, rate: float = 0.15, max_bins: int = 32,
                       ridge: float = 5.0) -> AdditiveModel:
    """Fit to 0/1 labels.  Without rows, or with one class only, scores are constant."""
    y = label.astype(float)
    mean = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(rows[m], np.linspace(0, 1, max_bins + 1)[1:-1])) if len(rows) else np.empty(0)
             for m in measures]
    model = AdditiveModel(measures, edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    at, total = model.bins(rows), np.full(len(y), model.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = (np.bincount(at[j], x, len(table)) for x in residual())
            step = rate * _steps(g, h, ridge)
            table += step
            total += step[at[j]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = at[a] * shape[1] + at[b]
        g, h = residual()
        return np.bincount(cell, g, shape[0] * shape[1]).reshape(shape), np.bincount(cell, h, shape[0] * shape[1]).reshape(shape)

    def strength(pair: tuple[int, int]) -> float:
        g, h = grid(*pair)
        tree = _quadrants(g, h, ridge)
        return float((2 * tree * g - tree**2 * h).sum())

    for pair in sorted(combinations(range(len(measures)), 2), key=strength, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * _quadrants(*grid(a, b), ridge)
            table += step
            total += step[at[a], at[b]]
    return model


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default doc_id) and ``score`` for every document's whole text.

    Null and empty texts are scored like any other text, with measures of 0.
    """
    keep = keep or ["doc_id"]
    measured = with_ratios(describe(docs, keep)).select(*keep, *RATIOS)
    schema = T.StructType([*(measured.schema[c] for c in keep), T.StructField("score", T.DoubleType())])

    def run(batches):
        for rows in batches:
            yield rows[keep].assign(score=model.score(rows))

    return measured.mapInPandas(run, schema)
