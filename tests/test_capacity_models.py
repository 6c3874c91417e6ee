"""Comparisons of capacity models against NumPy least squares on a panel made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from panelwright.functions.stats import student_t_two_sided
from panelwright.operators.capacity_models import (capacity_change_drivers, formula_change_test, pooled_capacity_model,
                                                   restated_capacity)
from panelwright.operators.regression import PREDICTORS, VARIABLES

SCHEMA = ("source string, page int, row_no int, jurisdiction string, county string, fy int, adm double, "
          + ", ".join(f"{v} double" for v in VARIABLES))


def panel_rows():
    rng = random.Random(11)
    rows = []
    for j in ("A", "B"):
        for fy in (2020, 2021, 2022, 2024):
            for c in range(14):
                x = [rng.uniform(5e4, 2e5), rng.uniform(5e3, 2e4), 3e4 + 10 * c, rng.uniform(.2, .8), rng.uniform(.1, .2)]
                if j == "B" and fy == 2021:
                    x[3] = x[0] * 1e-6  # a combination of an earlier predictor
                y = 500 + x[0] * .01 + x[1] * .05 + x[3] * 90 + (fy - 2020) * 40 + c * 10 + rng.gauss(0, 60)
                rows.append([f"{j}{fy}", 1, c, j, f"County {c}", fy, 100.0 + c, y, *x])
    rows.append(["A2021", 2, 0, "A", "County 3", 2021, 50.0, *rows[3][7:]])  # a label that occurs twice
    rows.append(["A2022", 2, 0, "A", "Alone", 2022, 50.0, *rows[5][7:]])
    rows.append(["A2022", 2, 1, "A", "County 9", 2022, 50.0, None, *rows[5][8:]])
    return rows


@pytest.fixture(scope="module")
def rows():
    return panel_rows()


@pytest.fixture(scope="module")
def panel(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def fit(rows, group=lambda r: 1):
    """Coefficients (intercept first), residual sum of squares and rank; later dependent terms are 0."""
    x = np.array([[1, *r[8:]] for r in rows], float)
    y = np.array([r[7] for r in rows], float)
    kept = []
    for i in range(x.shape[1]):
        scaled = x[:, [*kept, i]] / np.linalg.norm(x[:, [*kept, i]], axis=0)
        if np.linalg.matrix_rank(scaled, tol=1e-7) > len(kept):
            kept.append(i)
    scale = np.linalg.norm(x[:, kept], axis=0)
    found = np.linalg.lstsq(x[:, kept] / scale, y, rcond=None)[0] / scale
    out = np.zeros(x.shape[1])
    out[kept] = found
    return out, float(((y - x @ out) ** 2).sum()), len(kept)


def by_year(rows):
    out = defaultdict(list)
    for r in rows:
        if r[7] is not None:
            out[r[3], r[5]].append(r)
    return out


def test_change_is_split_into_data_and_formula(panel, rows):
    fits = {k: fit(v)[0] for k, v in by_year(rows).items()}
    wanted = []
    for r in rows:
        for p in rows:
            if (p[3], p[4], p[5]) == (r[3], r[4], r[5] - 1):
                new, old = fits[r[3], r[5]], fits[r[3], p[5]]
                x, px = np.array([1, *r[8:]]), np.array([1, *p[8:]])
                wanted.append((r[3], r[4], r[5], px @ old, x @ new, x @ old - px @ old, x @ new - x @ old))
    got = sorted(map(tuple, capacity_change_drivers(panel).collect()))
    assert len(got) == len(wanted) > 50
    for g, w in zip(got, sorted(wanted)):
        assert g[:3] == w[:3] and g[3:] == pytest.approx(w[3:], rel=1e-6, abs=1e-4)
        assert g[3] + g[5] + g[6] == pytest.approx(g[4])


def test_unchanged_data_have_no_effect(spark, rows):
    first = [r for r in rows if r[:1] == ["A2020"]]
    later = [[*r[:5], 2021, r[6], r[7] * 2, *r[8:]] for r in first]
    got = capacity_change_drivers(spark.createDataFrame(first + later, SCHEMA)).collect()
    assert len(got) == 14 and {r.data_effect for r in got} == {0.0}


def test_formula_change_is_an_f_test(spark, panel, rows):
    groups, wanted = by_year(rows), {}
    for (j, fy), now in groups.items():
        if before := groups.get((j, fy - 1)):
            (_, s1, r1), (_, s2, r2), (_, s0, r0) = fit(before), fit(now), fit(before + now)
            df1, df2 = r1 + r2 - r0, len(before + now) - r1 - r2
            wanted[j, fy] = df1, df2, pytest.approx((s0 - s1 - s2) / df1 / ((s1 + s2) / df2), rel=1e-5)
    got = {(r.jurisdiction, r.fy): r for r in formula_change_test(panel).collect()}
    assert {k: tuple(r)[2:5] for k, r in got.items()} == wanted and len(wanted) == 4
    assert all(0 <= r.p_value <= 1 for r in got.values())
    first = [r for r in rows if r[0] == "A2020"]
    same = formula_change_test(spark.createDataFrame(first + [[*r[:5], 2021, *r[6:]] for r in first], SCHEMA)).first()
    assert (same.f_value, same.p_value) == (0.0, 1.0)


def test_pooled_model_has_levels_per_county_and_year(spark, panel, rows):
    used = [r for r in rows if r[7] is not None]
    levels = [np.array([k == g for k in map(key, used)], float)
              for key in (lambda r: (r[3], r[4]), lambda r: (r[3], r[5])) for g in sorted(set(map(key, used)))]
    x = np.column_stack([*levels, np.array([r[8:] for r in used], float)])
    x /= np.linalg.norm(x, axis=0)
    scale = np.linalg.norm(np.array([r[8:] for r in used], float), axis=0)
    y = np.array([r[7] for r in used])
    # The third predictor never changes within a county, so it has no estimate.
    x = np.delete(x, len(levels) + 2, axis=1)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    rank = np.linalg.matrix_rank(x)
    df = len(used) - rank
    sigma2 = ((y - x @ beta) ** 2).sum() / df
    errors = np.sqrt(np.diag(np.linalg.pinv(x.T @ x)) * sigma2)
    got = pooled_capacity_model(panel).orderBy("term_order").collect()
    assert [(r.term_order, r.term, r.n_used) for r in got] == [(i, p, len(used)) for i, p in enumerate(PREDICTORS, 1)]
    assert got[2].estimate is None and got[2].p_value is None
    for r, b, e, s in zip([r for r in got if r.term != "pci"], beta[-4:], errors[-4:], np.delete(scale, 2)):
        assert (r.estimate, r.std_error) == pytest.approx((b / s, e / s), rel=1e-6)
        assert r.p_value == pytest.approx(student_t_two_sided(b / e, df), rel=1e-5)
    moved = [[*r[:7], r[7] and r[7] + 1000 * (r[4] == "County 2") + 300 * (r[5] == 2021), *r[8:]] for r in rows if r[4] != "Alone"]
    again = pooled_capacity_model(spark.createDataFrame(moved, SCHEMA)).orderBy("term_order").collect()
    assert [r.estimate for r in again if r.estimate] == pytest.approx([r.estimate for r in got if r.estimate], rel=1e-6)
    assert len(pooled_capacity_model(panel.limit(0)).collect()) == 5


def test_restated_shares(spark, panel, rows):
    ids = {f"county {c}": f"{c:02d}" for c in range(14)}
    crosswalk = [(j, name, i) for j in "AB" for name, i in ids.items()] + [("A", "county 1", "77")]
    recomputed = [(j, i, fy, (100.0 + int(i)) * (1 if j == "B" else 1 + int(i) % 3 / 10) if i != "05" else 0.0)
                  for j in "AB" for i in ids.values() for fy in (2020, 2021, 2022)] * 2
    got = restated_capacity(panel, spark.createDataFrame(crosswalk, "jurisdiction string, county string, county_id string"),
                            spark.createDataFrame(recomputed, "jurisdiction string, county_id string, fy int, adm_calculated double")).collect()
    means = {r[:3]: r[3] for r in recomputed}
    groups, shares = defaultdict(list), defaultdict(lambda: [0, 0])
    for r in rows:
        i = ids.get(r[4].lower())
        if r[7] is not None and i and means.get((r[3], i, r[5]), 0) > 0 and (r[3], i) != ("A", "01"):
            groups[r[3], r[5]].append((r, means[r[3], i, r[5]]))
    wanted = {}
    for used in groups.values():
        changed = []
        for r, adm in used:
            q = r[6] / adm
            changed.append([*r[:7], r[7] * q, r[8] * q, r[9] * q, r[10], r[11], r[12] / q])
        plain, restated = fit([r for r, _ in used])[0], fit(changed)[0]
        for (r, _), c in zip(used, changed):
            wanted[tuple(r[:3])] = [1, *r[8:]] @ plain, [1, *c[8:]] @ restated
    assert {(r.source, r.page, r.row_no): (r.fitted_pp, r.restated_pp) for r in got} == {
        k: pytest.approx(v, rel=1e-6) for k, v in wanted.items()}
    for r in got:
        shares[r.jurisdiction, r.fy][0] += r.published_share
        shares[r.jurisdiction, r.fy][1] += r.restated_share
        if r.jurisdiction == "B" and (r.page, r.row_no) != (2, 0):
            assert r.published_share == pytest.approx(r.restated_share)
    assert all(s == pytest.approx([100, 100]) for s in shares.values())
