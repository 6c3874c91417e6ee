"""Approximate and model-based jobs checked against brute-force versions.

The sketches (quantiles, distinct counts) are checked against exact values
computed with pandas under their stated error bounds; the scored rows against
NumPy least squares; the CSV export by reading its files back as text.
"""

import glob
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelwright.operators import regression
from panelwright.plans import enrolment, reports
from panelwright.plans.reports import PANEL_EXPORT_COLUMNS, ReportInputs, export_panel_csv

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = reports.approx_measure_quantiles(spark, path).toPandas()
    panel = ReportInputs(spark, path).panel().toPandas()
    measures = sorted(got["variable"].unique())
    assert set(measures) <= {"rev_pp", "prop_pp", "sales_pp", "pci", "fc_pp"}
    expected_groups = 0
    for var in ["rev_pp", "prop_pp", "sales_pp", "pci", "fc_pp"]:
        for fy, g in panel.groupby("fy"):
            vals = np.sort(g[var].dropna().to_numpy(dtype=float))
            rows = got[(got["fy"] == fy) & (got["variable"] == var)]
            if len(vals) == 0:
                assert rows.empty
                continue
            expected_groups += 1
            n = len(vals)
            assert sorted(rows["q"]) == [0.1, 0.25, 0.5, 0.75, 0.9]
            assert (rows["n_values"] == n).all()
            for r in rows.itertuples():
                assert r.value in vals
                # Ranks the value can take, ties resolved in its favour.
                lo = int(np.searchsorted(vals, r.value, side="left")) + 1
                hi = int(np.searchsorted(vals, r.value, side="right"))
                target = math.ceil(r.q * n)
                dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
                assert dist <= 0.01 * n, (fy, var, r.q)
    assert len(got) == 5 * expected_groups


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_systems_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.school_year: r for r in enrolment.approx_distinct_systems(spark, path).collect()}
    panel = enrolment.enrolment_panel(spark, path).toPandas()
    with_id = panel[panel["id"].notna()]
    exact = with_id.groupby("school_year").apply(
        lambda g: len(set(zip(g["jurisdiction"], g["id"]))), include_groups=False)
    rows = with_id.groupby("school_year").size()
    assert set(got) == set(exact.index)
    for year, n in exact.items():
        assert abs(got[year].approx_systems - n) <= 0.05 * n
        assert got[year].n_rows == rows[year]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fitted_values_match_numpy(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = reports.fiscal_capacity_fitted(spark, path).toPandas()
    panel = ReportInputs(spark, path).panel().toPandas()
    got = got.set_index(["source", "page", "row_no"])
    assert got.index.is_unique
    x_cols = regression.PREDICTORS
    scored = 0
    emitted = set()
    for (j, fy), g in panel.groupby(["jurisdiction", "fy"]):
        train = g.dropna(subset=[regression.RESPONSE, *x_cols])
        x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in x_cols])
        if len(train) == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(x, train[regression.RESPONSE].to_numpy(float), rcond=None)
        rows = g.dropna(subset=x_cols)
        for r in rows.itertuples():
            key = (r.source, r.page, r.row_no)
            want = beta[0] + sum(b * getattr(r, c) for b, c in zip(beta[1:], x_cols))
            have = got.loc[key]
            assert have["fitted"] == pytest.approx(want, rel=1e-6, abs=1e-6)
            if pd.isna(r.rev_pp):
                assert pd.isna(have["residual"])
            else:
                assert have["residual"] == pytest.approx(r.rev_pp - want, rel=1e-6, abs=1e-6)
            emitted.add(key)
            scored += 1
    assert scored > 0
    assert emitted <= set(got.index)
    # Only rows with all five predictors are scored.
    complete = panel.dropna(subset=x_cols).set_index(["source", "page", "row_no"]).index
    assert set(got.index) <= set(complete)


def test_wide_table_agrees_with_three_year_table(spark, data_root):
    path = f"{data_root}/sf0.001"
    wide = reports.regression_wide_all_years(spark, path).toPandas()
    narrow = reports.regression_report(spark, path).toPandas()
    assert [c for c in wide.columns if c.startswith("FY")] == [f"FY{y}" for y in range(2017, 2027)]
    key = ["jurisdiction", "term_order"]
    both = narrow.merge(wide, on=key, suffixes=("", "_wide"))
    assert len(both) == len(narrow) == len(wide)
    for y in (2017, 2022, 2026):
        a = both[f"FY{y}"].fillna("<null>")
        b = both[f"FY{y}_wide"].fillna("<null>")
        assert (a == b).all()


def test_csv_export_files(spark, data_root, tmp_path):
    panel = ReportInputs(spark, f"{data_root}/odd").panel()
    out = str(tmp_path / "panel_csv")
    back = export_panel_csv(panel, out)
    want = panel.select(*PANEL_EXPORT_COLUMNS).toPandas()
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    lines = []
    for p in parts:
        with open(p) as f:
            body = f.read().splitlines()
        assert body[0] == ",".join(PANEL_EXPORT_COLUMNS)
        lines += body[1:]
    assert len(lines) == len(want)
    fy_pos = PANEL_EXPORT_COLUMNS.index("fy")
    years = [int(line.rsplit(",", 1)[1]) for line in lines]
    assert years == sorted(years)
    assert len(PANEL_EXPORT_COLUMNS) - 1 == fy_pos
    n_null = int(want.isna().sum().sum())
    assert sum(line.split(",").count("NA") for line in lines) >= n_null
    got = back.toPandas()
    assert len(got) == len(want)
    key = lambda df: sorted(map(repr, df.astype(object).where(df.notna(), None).values.tolist()))
    assert key(got) == key(want)
    # A second run replaces the files instead of adding to them.
    export_panel_csv(panel, out)
    assert spark.read.option("header", True).csv(out).count() == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fit_stats_match_numpy(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r.jurisdiction, r.fy): r for r in reports.ols_fit_stats(spark, path).collect()}
    panel = ReportInputs(spark, path).panel().toPandas()
    checked = 0
    for (j, fy), g in panel.groupby(["jurisdiction", "fy"]):
        used = g.dropna(subset=regression.VARIABLES)
        if used.empty:
            assert (j, fy) not in got
            continue
        r = got[(j, fy)]
        assert (r.n_used, r.n_dropped) == (len(used), len(g) - len(used))
        x = np.column_stack([np.ones(len(used))]
                            + [used[c].to_numpy(float) for c in regression.PREDICTORS])
        y = used[regression.RESPONSE].to_numpy(float)
        if len(used) <= x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        rss = float(((y - x @ beta) ** 2).sum())
        tss = float(((y - y.mean()) ** 2).sum())
        r2 = 1 - rss / tss
        n, p = len(y), x.shape[1] - 1
        assert r.rank == x.shape[1]
        assert r.r2 == pytest.approx(r2, rel=1e-7, abs=1e-9)
        assert r.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p - 1), rel=1e-7, abs=1e-9)
        assert r.sigma == pytest.approx(math.sqrt(rss / (n - x.shape[1])), rel=1e-6)
        checked += 1
    assert checked > 0 or folder == "odd"


def test_full_audit_counts_and_resume(spark, data_root, tmp_path):
    from panelwright.plans import audit, reconcile
    from panelwright.streaming.tables import current_rows

    def stored(name):
        return current_rows(spark, f"{out}/{name}", "jurisdiction string", "jurisdiction")

    path = f"{data_root}/sf0.001"
    out = str(tmp_path / "audit")
    everyone = audit.all_jurisdictions(spark, path)
    first, second = everyone[:1], everyone[:2]
    audit.run_full_audit(spark, path, out, first).collect()
    written = {name: stored(name).count() for name in audit.AUDIT_TABLES}
    summary = {r.jurisdiction: r for r in audit.run_full_audit(spark, path, out, second).collect()}
    assert set(summary) == set(second)
    # The first jurisdiction was finished before, so the second run skipped it.
    log = spark.read.parquet(f"{out}/_log").groupBy("jurisdiction").count().collect()
    assert {r.jurisdiction: r["count"] for r in log} == {j: 1 for j in second}
    for name in audit.AUDIT_TABLES:
        now = stored(name)
        assert now.filter(now.jurisdiction == first[0]).count() == written[name]

    def per_jurisdiction(df):
        return {r.jurisdiction: r["count"] for r in df.groupBy("jurisdiction").count().collect()}

    expected = {
        "panel_rows": per_jurisdiction(reports.fiscal_capacity_panel(spark, path)),
        "fit_years": per_jurisdiction(reports.ols_fit_stats(spark, path)),
        "county_years": per_jurisdiction(enrolment.county_adm_3yr(spark, path)),
        "compared": per_jurisdiction(reconcile.adm_reconciliation(spark, path)),
        "discrepancies": per_jurisdiction(reconcile.adm_discrepancies(spark, path)),
        "quarantined": per_jurisdiction(reports.report_row_quarantine(spark, path)),
    }
    for j in second:
        for column, counts in expected.items():
            assert summary[j][column] == counts.get(j, 0), (j, column)


def test_audit_reads_its_inputs_once_for_all_chunks(spark, data_root, tmp_path, monkeypatch):
    from panelwright.plans import audit

    path, made = f"{data_root}/sf0.01", []
    inputs = audit.ReconcileInputs
    monkeypatch.setattr(audit, "ReconcileInputs", lambda *args: made.append(args) or inputs(*args))
    chosen = audit.all_jurisdictions(spark, path)[:3]
    parts = audit.run_full_audit(spark, path, str(tmp_path / "parts"), chosen, chunk_size=2).collect()
    assert len(made) == 1
    whole = audit.run_full_audit(spark, path, str(tmp_path / "whole"), chosen).collect()
    assert sorted(parts) == sorted(whole) and sum(r.compared for r in whole) > 0


def test_audit_sees_which_jurisdictions_changed(spark, data_root, tmp_path):
    from panelwright.plans import audit
    from panelwright.sources.tables import Tables

    old, new = f"{data_root}/sf0.001", str(tmp_path / "changed")
    names = ["report_manifest", "workbook_manifest", "system_rules", "adm_ledger", "report_cells", "workbook_rows"]
    chosen = audit.all_jurisdictions(spark, old)[0]
    for name in names:
        df = Tables(spark, old).read(name)
        if name == "workbook_rows":   # one workbook row is delivered again, made up for the test
            of = Tables(spark, old).workbook_manifest().filter(F.col("jurisdiction") == chosen).select("source")
            extra = df.join(of, "source", "left_semi").limit(1)
            df = df.unionByName(extra)
        df.write.parquet(f"{new}/{name}.parquet")
    before, after = (dict(audit.input_states(spark, f).collect()) for f in (old, new))
    assert {j for j in before if before[j] != after[j]} == {chosen}


def test_statewide_weighted_check_matches_pandas(spark, data_root):
    from panelwright.operators import reports as R

    path = f"{data_root}/odd"
    r = ReportInputs(spark, path)
    panel, summary = r.panel(), r.summary()
    got = {(x.jurisdiction, x.fy, x.variable): x
           for x in R.statewide_weighted_check(panel, summary).collect()}
    p = panel.toPandas()
    s = summary.toPandas()
    s = s[s["county"] == "Statewide"].sort_values(["page", "row_no"])
    first = {(j, int(fy), v): x for (j, fy, v), x in
             s.groupby(["jurisdiction", "fy", "variable"], dropna=False)["published_value"]
             .first().items()}
    checked = 0
    for var in R.MEASURES:
        for (j, fy), g in p.groupby(["jurisdiction", "fy"]):
            key = (j, int(fy), var)
            if key not in first:
                assert key not in got
                continue
            row = got[key]
            vals = g[var].dropna()
            both = pd.DataFrame({"v": g[var], "w": g["adm"]}).dropna()
            plain = vals.mean() if len(vals) else None
            wsum = both["w"].sum()
            weighted = (both["v"] * both["w"]).sum() / wsum if len(both) and wsum != 0 else None
            for have, want in ((row.plain_mean, plain), (row.adm_weighted_mean, weighted)):
                if want is None or pd.isna(want):
                    assert have is None
                else:
                    assert have == pytest.approx(want, rel=1e-9, abs=1e-9)
            published = first[key]
            assert (row.published_statewide is None and pd.isna(published)) or \
                row.published_statewide == pytest.approx(published)
            checked += 1
    assert checked > 0


def test_statewide_weighted_check_zero_weights(spark):
    from panelwright.operators import reports as R

    # Made up for the test: one report whose county ADMs are all 0.
    cols = ["jurisdiction", "county", *R.MEASURES, "fy", "source", "page", "row_no"]
    county = ["J", "A", *[1.0] * 7, 0.0, *[1.0] * 3, 2020, "r.pdf", 1, 1]
    panel = spark.createDataFrame([tuple(county)], ", ".join(
        f"{c} {'string' if c in ('jurisdiction', 'county', 'source') else 'int' if c in ('fy', 'page', 'row_no') else 'double'}"
        for c in cols))
    summary = R.panel_long(panel.withColumn("county", R.F.lit("Statewide"))) \
        .withColumnRenamed("value", "published_value")
    out = {x.variable: x for x in R.statewide_weighted_check(panel, summary).collect()}
    assert out["rev_pp"].plain_mean == 1.0
    assert out["rev_pp"].adm_weighted_mean is None
