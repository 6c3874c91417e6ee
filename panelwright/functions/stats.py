"""Small numeric helpers used inside Spark tasks (NumPy only).

``student_t_two_sided`` gives two-sided p values of Student's t through the
regularized incomplete beta function, evaluated with its continued fraction
(modified Lentz method).  ``solve_moments`` fits one least-squares model from
centred cross-product moments.
"""

from __future__ import annotations

import math

import numpy as np


def _beta_continued_fraction(a: float, b: float, x: float,
                             max_iter: int = 500, eps: float = 1e-15) -> float:
    tiny = 1e-300
    c = 1.0
    d = 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, max_iter + 1):
        # even step
        num = m * (b - m) * x / ((a + 2 * m - 1.0) * (a + 2 * m))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        # odd step
        num = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """2 P(T > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


# A predictor is dropped as collinear when the share of its centred sum of
# squares left after regressing it on the kept terms is below this bound.
COLLINEAR_TOLERANCE = 1e-10
# Of a predictor's plain sum of squares, the share around its mean that rounding
# alone can leave; a predictor with less is constant.
CONSTANT_TOLERANCE = 1e-24


def solve_moments(n: int, means: np.ndarray, cov: np.ndarray,
                  tol: float = COLLINEAR_TOLERANCE) -> dict:
    """Least squares of variable 0 on variables 1.. and an intercept.

    ``means`` and ``cov`` (population covariance) describe the n usable rows.
    Terms are tried in order; one that is (numerically) a linear combination
    of the intercept and the kept earlier terms gets a null estimate.  Solving
    happens in correlation scale, which keeps the system well conditioned
    whatever the units of the predictors.
    """
    p = len(means) - 1
    s = cov * n                      # centred cross-product sums
    syy = float(s[0, 0])
    sxx = s[1:, 1:]
    sxy = s[1:, 0]
    raw_sq = n * (np.diag(cov)[1:] + means[1:] ** 2)
    kept: list[int] = []
    for j in range(p):
        d = sxx[j, j]
        if not d > CONSTANT_TOLERANCE * raw_sq[j]:
            continue                 # constant: a multiple of the intercept
        if kept:
            scale = 1.0 / np.sqrt(np.diag(sxx)[kept])
            a = sxx[np.ix_(kept, kept)] * np.outer(scale, scale)
            v = sxx[kept, j] * scale / math.sqrt(d)
            left = 1.0 - v @ np.linalg.solve(a, v)
            if not left > tol:
                continue
        kept.append(j)
    est = np.full(p + 1, np.nan)
    se = np.full(p + 1, np.nan)
    rank = 1 + len(kept)
    if kept:
        scale = 1.0 / np.sqrt(np.diag(sxx)[kept])
        a = sxx[np.ix_(kept, kept)] * np.outer(scale, scale)
        a_inv = np.linalg.inv(a)
        z = a_inv @ (sxy[kept] * scale)
        beta = z * scale
        rss = syy - float(z @ (sxy[kept] * scale))
        inv_sxx = a_inv * np.outer(scale, scale)
    else:
        beta = np.zeros(0)
        rss = syy
        inv_sxx = np.zeros((0, 0))
    rss = max(rss, 0.0)
    xbar = means[1:][kept]
    est[0] = means[0] - float(xbar @ beta)
    for k, j in enumerate(kept):
        est[j + 1] = beta[k]
    df = n - rank
    if df > 0:
        sigma2 = rss / df
        se[0] = math.sqrt(sigma2 * (1.0 / n + float(xbar @ inv_sxx @ xbar)))
        for k, j in enumerate(kept):
            se[j + 1] = math.sqrt(sigma2 * inv_sxx[k, k])
    return {"estimates": est, "std_errors": se, "rank": rank, "rss": rss, "tss": syy, "df": df}
