"""Yearly least-squares fits of revenue per pupil on five capacity measures.

One model per (jurisdiction, fy): rev_pp ~ prop_pp + sales_pp + pci +
res_farm_assess_ratio_pct + adm_pop_ratio_pct, with an intercept, over rows
where all six variables are present.

Plan: a single hash aggregation computes, per group, the row counts, means
and the 21 population covariances (Spark's numerically stable streaming
co-moments, merged map-side, so a group holding most of the data is still
aggregated in parallel).  The result has one row per group; a
``mapInPandas`` stage solves each group's 6x6 system and computes the
inference.  No group's rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.stats import solve_moments, student_t_two_sided
from panelwright.functions.text import format_rounded

RESPONSE = "rev_pp"
PREDICTORS = ["prop_pp", "sales_pp", "pci", "res_farm_assess_ratio_pct", "adm_pop_ratio_pct"]
VARIABLES = [RESPONSE, *PREDICTORS]
INTERCEPT = "(Intercept)"
TERMS = [INTERCEPT, *PREDICTORS]
ADJ_R2_TERM = "adj. R square"
GROUP = ["jurisdiction", "fy"]
# Fiscal years shown side by side by default in the regression report.
DEFAULT_REPORT_YEARS = (2017, 2022, 2026)

FIT_SCHEMA = ("jurisdiction string, fy int, n_used bigint, n_dropped bigint, rank int, "
              "rss double, tss double, estimates array<double>, std_errors array<double>, "
              "t_values array<double>, p_values array<double>")


def usable(cols: Sequence[str] = VARIABLES):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_moments(panel: DataFrame) -> DataFrame:
    """Per group: county rows, usable rows, means and population covariances."""
    ok = usable()
    v = {c: F.when(ok, F.col(c)) for c in VARIABLES}
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count(F.when(ok, 1)).alias("n_used")]
    aggs += [F.avg(v[c]).alias(f"mean_{i}") for i, c in enumerate(VARIABLES)]
    for i, a in enumerate(VARIABLES):
        for j in range(i, len(VARIABLES)):
            aggs.append(F.covar_pop(v[a], v[VARIABLES[j]]).alias(f"cov_{i}_{j}"))
    return panel.groupBy(*GROUP).agg(*aggs).filter(F.col("n_used") >= 1)


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    k = len(VARIABLES)
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            r = row._asdict()
            n = int(r["n_used"])
            means = np.array([r[f"mean_{i}"] for i in range(k)], dtype=float)
            cov = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    cov[i, j] = cov[j, i] = r[f"cov_{i}_{j}"]
            fit = solve_moments(n, means, cov)
            est, se = fit["estimates"], fit["std_errors"]
            with np.errstate(divide="ignore", invalid="ignore"):
                t = est / se
            p = np.array([student_t_two_sided(float(x), fit["df"]) if np.isfinite(s) else np.nan
                          for x, s in zip(t, se)])
            out.append({
                "jurisdiction": r["jurisdiction"], "fy": r["fy"], "n_used": n,
                "n_dropped": int(r["n_rows"]) - n, "rank": fit["rank"],
                "rss": fit["rss"], "tss": fit["tss"],
                "estimates": [None if np.isnan(x) else float(x) for x in est],
                "std_errors": [None if np.isnan(x) else float(x) for x in se],
                "t_values": [None if np.isnan(x) else float(x) for x in t],
                "p_values": [None if np.isnan(x) else float(x) for x in p],
            })
        yield pd.DataFrame(out, columns=["jurisdiction", "fy", "n_used", "n_dropped", "rank",
                                         "rss", "tss", "estimates", "std_errors", "t_values",
                                         "p_values"])


def fit_groups(panel: DataFrame) -> DataFrame:
    """One row per fitted group with the estimates and inference as arrays."""
    return fit_moments(panel).mapInPandas(_solve_batches, FIT_SCHEMA)


def _terms_array():
    return F.array(*[F.struct(F.lit(i).alias("term_order"), F.lit(t).alias("term"))
                     for i, t in enumerate(TERMS)])


def coefficients(fits: DataFrame) -> DataFrame:
    """(jurisdiction, fy, term_order, term, estimate, std_error, t_value, p_value)."""
    zipped = F.arrays_zip(_terms_array().alias("t"), F.col("estimates").alias("estimate"),
                          F.col("std_errors").alias("std_error"),
                          F.col("t_values").alias("t_value"),
                          F.col("p_values").alias("p_value"))
    return (fits.select(*GROUP, F.inline(zipped))
            .select(*GROUP, F.col("t.term_order").alias("term_order"),
                    F.col("t.term").alias("term"), "estimate", "std_error", "t_value",
                    "p_value"))


def fit_stats(fits: DataFrame) -> DataFrame:
    """Rows used and dropped, rank, R squared, adjusted R squared and sigma."""
    n, rank = F.col("n_used"), F.col("rank")
    r2 = F.when(F.col("tss") != 0, F.lit(1.0) - F.col("rss") / F.col("tss"))
    resid_df = n - (rank - 1) - 1
    adj = F.when((resid_df > 0) & r2.isNotNull(),
                 F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / resid_df)
    sigma = F.when(n != rank, F.sqrt(F.col("rss") / (n - rank)))
    return fits.select(*GROUP, "n_used", "n_dropped", "rank", r2.alias("r2"),
                       adj.alias("adj_r2"), sigma.alias("sigma"))


def display_cells(fits: DataFrame) -> DataFrame:
    """'estimate/t' cells (4 decimals, half to even) and the adjusted R squared."""
    coef = coefficients(fits)
    terms = coef.select(
        *GROUP, "term_order", "term",
        F.when(F.col("estimate").isNotNull(),
               F.concat(format_rounded(F.col("estimate")), F.lit("/"),
                        F.coalesce(format_rounded(F.col("t_value")), F.lit("NA"))))
        .alias("display"))
    adj = fit_stats(fits).select(*GROUP, F.lit(len(TERMS)).alias("term_order"),
                                 F.lit(ADJ_R2_TERM).alias("term"),
                                 format_rounded(F.col("adj_r2")).alias("display"))
    return terms.unionByName(adj)


def regression_table(fits: DataFrame, jurisdictions: DataFrame,
                     years: Sequence[int] = DEFAULT_REPORT_YEARS) -> DataFrame:
    """Seven rows per jurisdiction, one text column FY<year> per chosen year."""
    years = [int(y) for y in years]
    cells = (display_cells(fits).filter(F.col("fy").isin(*years))
             .groupBy("jurisdiction", "term_order")
             .pivot("fy", years).agg(F.first("display")))
    rows = F.array(*[F.struct(F.lit(i).alias("term_order"), F.lit(t).alias("term"))
                     for i, t in enumerate([*TERMS, ADJ_R2_TERM])])
    skeleton = jurisdictions.select("jurisdiction", F.inline(rows))
    return (skeleton.join(cells, ["jurisdiction", "term_order"], "left")
            .select("jurisdiction", "term_order", "term",
                    *[F.col(str(y)).alias(f"FY{y}") for y in years]))


def fitted_values(panel: DataFrame, fits: DataFrame) -> DataFrame:
    """Each county row scored with its year's model."""
    est = fits.select(*GROUP, *[F.col("estimates")[i].alias(f"b{i}") for i in range(len(TERMS))])
    fitted = F.col("b0")
    for i, x in enumerate(PREDICTORS, start=1):
        fitted = fitted + F.coalesce(F.col(f"b{i}"), F.lit(0.0)) * F.col(x)
    return (panel.filter(usable(PREDICTORS)).join(est, GROUP, "inner")
            .withColumn("fitted", fitted)
            .select("source", "page", "row_no", "jurisdiction", "county", "fy", "rev_pp",
                    "fitted", (F.col("rev_pp") - F.col("fitted")).alias("residual"),
                    F.col("fc_pp").alias("published_fc_pp"),
                    (F.col("fc_pp") - F.col("fitted")).alias("gap")))


def input_completeness(panel: DataFrame) -> DataFrame:
    """Missing values per group and model variable."""
    agg = panel.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(usable(), 1)).alias("n_complete"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in VARIABLES])
    per_var = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"null_{c}").alias("n_null"))
                        for c in VARIABLES])
    return agg.select(*GROUP, F.inline(per_var), "n_rows", "n_complete").select(
        *GROUP, "variable", "n_rows", "n_null", "n_complete")
