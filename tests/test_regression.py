"""Least-squares fits: golden values, brute force against NumPy, collinearity."""

import numpy as np
import pytest

from panelwright.functions.stats import solve_moments, student_t_two_sided
from panelwright.operators import regression
from panelwright.plans.reports import ReportInputs


def moments(y, *xs):
    data = np.column_stack([y, *xs]).astype(float)
    return len(data), data.mean(axis=0), np.cov(data, rowvar=False, bias=True)


def test_golden_simple_regression():
    n, mean, cov = moments([2, 4, 5, 4, 5], [1, 2, 3, 4, 5])
    fit = solve_moments(n, mean, cov)
    est, se = fit["estimates"], fit["std_errors"]
    assert est == pytest.approx([2.2, 0.6])
    assert se == pytest.approx([0.9381, 0.2828], abs=1e-4)
    t = est / se
    assert t == pytest.approx([2.3452, 2.1213], abs=1e-4)
    assert student_t_two_sided(t[0], fit["df"]) == pytest.approx(0.1007, abs=1e-4)
    assert student_t_two_sided(t[1], fit["df"]) == pytest.approx(0.124, abs=1e-3)
    r2 = 1 - fit["rss"] / fit["tss"]
    assert r2 == pytest.approx(0.6)


def test_t_distribution_values():
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert student_t_two_sided(2.0, 1e6) == pytest.approx(0.0455003, abs=1e-6)
    assert student_t_two_sided(12.706204736, 1) == pytest.approx(0.05, abs=1e-8)


def test_collinear_and_constant_terms_are_dropped():
    x = np.array([1, 2, 3, 4, 5, 6.0])
    y = np.array([3, 5, 6, 9, 11, 12.0])
    n, mean, cov = moments(y, x, 2 * x + 1, np.ones(6) * 4, x ** 2)
    fit = solve_moments(n, mean, cov)
    est = fit["estimates"]
    assert np.isnan(est[2]) and np.isnan(est[3])        # later duplicate and constant dropped
    ref, *_ = np.linalg.lstsq(np.column_stack([np.ones(6), x, x ** 2]), y, rcond=None)
    assert [est[0], est[1], est[4]] == pytest.approx(ref)
    assert fit["rank"] == 3


def test_two_rows_have_no_inference():
    n, mean, cov = moments([1.0, 3.0], [0.0, 1.0])
    fit = solve_moments(n, mean, cov)
    assert fit["estimates"] == pytest.approx([1.0, 2.0])
    assert np.isnan(fit["std_errors"]).all() and fit["df"] == 0


def test_grouped_fits_match_numpy(spark, data_root):
    panel = ReportInputs(spark, f"{data_root}/sf0.001").panel()
    coef = regression.coefficients(regression.fit_groups(panel)).collect()
    got = {(r.jurisdiction, r.fy, r.term_order): (r.estimate, r.std_error) for r in coef}
    pdf = panel.toPandas().dropna(subset=regression.VARIABLES)
    checked = 0
    for (j, fy), g in pdf.groupby(["jurisdiction", "fy"]):
        x = np.column_stack([np.ones(len(g))] + [g[c].to_numpy() for c in regression.PREDICTORS])
        y = g[regression.RESPONSE].to_numpy()
        if len(g) <= x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        sigma2 = resid @ resid / (len(y) - x.shape[1])
        se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
        for k in range(x.shape[1]):
            e, s = got[(j, fy, k)]
            assert e == pytest.approx(beta[k], rel=1e-7, abs=1e-9)
            assert s == pytest.approx(se[k], rel=1e-6)
        checked += 1
    assert checked > 0


def test_predictor_with_little_variation_is_kept():
    rng = np.random.default_rng(9)
    x = 38_500 + 0.1 * rng.random(200)
    y = 3 * (x - 38_500) + 0.01 * rng.random(200)
    data = np.stack([y, x])
    got = solve_moments(200, data.mean(1), np.cov(data, bias=True))["estimates"][1]
    assert abs(got - np.polyfit(x - x.mean(), y, 1)[0]) < 1e-4
