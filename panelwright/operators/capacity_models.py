"""Comparisons between capacity models: over time, after restating their data, and pooled.

All fits start from moments: the number of rows, the means and the sums of centred products
of the model's variables.  One aggregation gives them, and they can be added up, so a fit
over several groups needs no second look at the rows.  The small systems are solved in
tasks, one row per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.stats import regularized_beta, solve_moments, student_t_two_sided
from panelwright.operators.regression import GROUP, PREDICTORS, RESPONSE, TERMS, VARIABLES, fit_groups, usable

#: Of a sum of squares, the share that rounding alone can leave.
ROUNDING = 1e-12
#: Figures per pupil, which grow when the pupils they were divided by turn out fewer.
PER_PUPIL = [RESPONSE, "prop_pp", "sales_pp"]
PAIRS = [(i, j) for i in range(len(VARIABLES)) for j in range(i, len(VARIABLES))]


def _moments(variables: list[Column]) -> list[Column]:
    """Aggregates giving the means and population covariances of ``variables`` as two arrays."""
    return [F.array(*(F.avg(v) for v in variables)),
            F.array(*(F.covar_pop(variables[i], variables[j]) for i, j in PAIRS))]


def _symmetric(values: np.ndarray) -> np.ndarray:
    out = np.zeros((len(VARIABLES),) * 2)
    for (i, j), value in zip(PAIRS, values):
        out[i, j] = out[j, i] = value
    return out


def _applied(coefficients: Column, values: list[Column]) -> Column:
    """A model's value for a row; terms without an estimate count as 0."""
    out = F.coalesce(coefficients[0], F.lit(0.0))
    for i, value in enumerate(values, 1):
        out = out + F.coalesce(coefficients[i], F.lit(0.0)) * value
    return out


def capacity_change_drivers(panel: DataFrame) -> DataFrame:
    """The yearly change of each county's modelled revenue per pupil, split into data and formula.

    ``data_effect`` is what last year's formula makes of the county's new data, ``formula_effect``
    the rest.  Rows of a label that occurs several times are paired with each other all.
    """
    fits = fit_groups(panel).select(*GROUP, "estimates")
    scored = panel.filter(usable(PREDICTORS)).join(fits, GROUP).select(
        *GROUP, "county", F.array(*PREDICTORS).alias("x"), "estimates")
    prior = scored.select("jurisdiction", "county", (F.col("fy") + 1).alias("fy"), F.col("x").alias("prior_x"),
                          F.col("estimates").alias("prior_estimates"))
    terms = lambda c: [F.col(c)[i] for i in range(len(PREDICTORS))]
    pairs = scored.join(prior, ["jurisdiction", "county", "fy"]).withColumns({
        "prior_fitted": _applied(F.col("prior_estimates"), terms("prior_x")),
        "fitted": _applied(F.col("estimates"), terms("x")),
        "unchanged_formula": _applied(F.col("prior_estimates"), terms("x"))})
    return pairs.select("jurisdiction", "county", "fy", "prior_fitted", "fitted",
                        (F.col("unchanged_formula") - F.col("prior_fitted")).alias("data_effect"),
                        (F.col("fitted") - F.col("unchanged_formula")).alias("formula_effect"))


def _solve_both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for groups in batches:
        for side in ("published", "restated"):
            groups[side] = [np.nan_to_num(solve_moments(n, np.array(means), _symmetric(cov))["estimates"])
                            for n, means, cov in zip(groups["n"], groups[f"{side}_means"], groups[f"{side}_cov"])]
        yield groups[[*GROUP, "published", "restated"]]


def restated_capacity(panel: DataFrame, crosswalk: DataFrame, county_adm: DataFrame) -> DataFrame:
    """Each county's share of modelled capacity, as published and with restated membership.

    Rows need a label with a single county code, positive published and recomputed membership and
    all variables of the model.  Both models come from one aggregation over these rows.
    """
    codes = (crosswalk.groupBy("jurisdiction", F.col("county").alias("name"))
             .agg(F.min("county_id").alias("county_id"), F.max("county_id").alias("last"))
             .filter(F.col("county_id") == F.col("last")).drop("last"))
    recomputed = county_adm.groupBy("jurisdiction", "county_id", "fy").agg(F.max("adm_calculated").alias("adm_calculated"))
    rows = (panel.filter(usable() & (F.col("adm") > 0)).withColumn("name", F.lower("county"))
            .join(codes, ["jurisdiction", "name"]).join(recomputed.filter("adm_calculated > 0"), ["jurisdiction", "county_id", "fy"]))
    q = F.col("adm") / F.col("adm_calculated")
    restated = {c: F.col(c) * q if c in PER_PUPIL else F.col(c) / q if c == "adm_pop_ratio_pct" else F.col(c) for c in VARIABLES}
    sums = rows.groupBy(*GROUP).agg(F.count("*").alias("n"), *(
        column.alias(name) for side, values in (("published", [F.col(c) for c in VARIABLES]), ("restated", list(restated.values())))
        for column, name in zip(_moments(values), (f"{side}_means", f"{side}_cov"))))
    fits = sums.mapInPandas(_solve_both, "jurisdiction string, fy int, published array<double>, restated array<double>")
    fitted = rows.join(fits, GROUP).withColumns({
        "fitted_pp": _applied(F.col("published"), [F.col(c) for c in PREDICTORS]),
        "restated_pp": _applied(F.col("restated"), [restated[c] for c in PREDICTORS])})
    fitted = fitted.withColumns({"total": F.col("fitted_pp") * F.col("adm"), "restated_total": F.col("restated_pp") * F.col("adm_calculated")})
    totals = fitted.groupBy(*GROUP).agg(F.sum("total").alias("all"), F.sum("restated_total").alias("restated_all"))
    share = lambda part, whole: F.when(F.col(whole) != 0, F.col(part) / F.col(whole) * 100)
    return fitted.join(totals, GROUP).select(
        "source", "page", "row_no", "jurisdiction", "county", "fy", "adm", "adm_calculated", "fitted_pp", "restated_pp",
        share("total", "all").alias("published_share"), share("restated_total", "restated_all").alias("restated_share"))


def _compare_years(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        out = []
        for r in pairs.itertuples(index=False):
            n, m = r.n, r.prior_n
            means, prior = np.array(r.means), np.array(r.prior_means)
            cov, prior_cov = _symmetric(r.cov), _symmetric(r.prior_cov)
            apart = np.outer(means - prior, means - prior) * (n * m / (n + m))
            both = solve_moments(n + m, (n * means + m * prior) / (n + m), (n * cov + m * prior_cov + apart) / (n + m))
            each = [solve_moments(n, means, cov), solve_moments(m, prior, prior_cov)]
            rank = sum(x["rank"] for x in each)
            df1, df2 = rank - both["rank"], n + m - rank
            own = sum(x["rss"] for x in each)
            own = own if own > ROUNDING * both["tss"] else 0.0
            f = p = None
            if df1 and df2 and own:
                extra = both["rss"] - own
                f = max(extra, 0.0) / df1 / (own / df2) if extra > ROUNDING * both["tss"] else 0.0
                p = regularized_beta(df2 / 2, df1 / 2, df2 / (df2 + df1 * f))
            out.append((r.jurisdiction, r.fy, df1, df2, f, p))
        yield pd.DataFrame(out, columns=["jurisdiction", "fy", "df1", "df2", "f_value", "p_value"])


def formula_change_test(panel: DataFrame) -> DataFrame:
    """Whether a jurisdiction's yearly formula differs from the last one by more than chance.

    An F test of one formula for both years against one for each; the joint fit comes from the added
    moments of the two years.
    """
    means, cov = _moments([F.col(c) for c in VARIABLES])
    years = panel.filter(usable()).groupBy(*GROUP).agg(F.count("*").alias("n"), means.alias("means"), cov.alias("cov"))
    prior = years.select("jurisdiction", (F.col("fy") + 1).alias("fy"), *(F.col(c).alias(f"prior_{c}") for c in ("n", "means", "cov")))
    return years.join(prior, GROUP).mapInPandas(
        _compare_years, "jurisdiction string, fy int, df1 int, df2 bigint, f_value double, p_value double")


def _without_years(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take the jurisdiction's yearly levels out of its sums of products."""
    k = len(VARIABLES)
    for groups in batches:
        out = []
        for r in groups.itertuples(index=False):
            years = {y["fy"]: i for i, y in enumerate(r.years)}
            sums = np.array([y["sums"] for y in r.years], float).reshape(len(years), k)
            shared = np.diag([float(y["n"]) for y in r.years])
            for pair in r.pairs:
                shared[years[pair["a"]], years[pair["b"]]] -= pair["weight"]
            values, vectors = np.linalg.eigh(shared)
            free = values > 1e-9 * max(len(r.years), values.max(initial=0.0))
            spread = vectors[:, free].T @ sums / np.sqrt(values[free])[:, None]
            left = _symmetric(r.products) - spread.T @ spread
            out.append((r.n, r.counties + int(free.sum()), [left[i, j] for i, j in PAIRS], list(r.squares)))
        yield pd.DataFrame(out, columns=["n", "levels", "products", "squares"])


def _solve_pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for total in batches:
        r = total.iloc[0]
        n = int(r["n"])
        estimates = errors = np.full(len(PREDICTORS), np.nan)
        df = 0
        if n:
            products, squares = _symmetric(r["products"]), np.array(r["squares"], float)
            constant = np.diag(products) <= ROUNDING * squares
            products[constant] = products[:, constant] = 0.0
            fit = solve_moments(n, np.zeros(len(VARIABLES)), products / n)
            estimates, df = fit["estimates"][1:], n - int(r["levels"]) - (fit["rank"] - 1)
            if df > 0:  # the solver counts one constant; here there are many
                errors = fit["std_errors"][1:] * np.sqrt(fit["df"] / df)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = estimates / errors
        p = [student_t_two_sided(x, df) for x in t]
        table = pd.DataFrame({"term_order": range(1, len(TERMS)), "term": PREDICTORS, "estimate": estimates, "std_error": errors,
                              "t_value": t, "p_value": p})
        numbers = table.columns[2:]
        table[numbers] = table[numbers].astype(object).where(table[numbers].notna(), None)
        yield table.assign(n_used=n)


def pooled_capacity_model(panel: DataFrame) -> DataFrame:
    """One model of revenue per pupil over all jurisdictions and years: a row per predictor.

    Every county has a level of its own, and so has every year of a jurisdiction.  The counties' levels
    are taken out by subtracting each county's means, the years' levels by a small system per
    jurisdiction; what is left adds up over jurisdictions.  No group's rows are gathered.
    """
    rows = panel.filter(usable()).select("jurisdiction", "county", "fy", *VARIABLES)
    county = ["jurisdiction", "county"]
    means = rows.groupBy(*county).agg(F.count("*").alias("of_county"), *(F.avg(c).alias(f"mean_{c}") for c in VARIABLES))
    means = means.withColumnsRenamed({c: f"__{c}" for c in county})
    same = F.col("jurisdiction").eqNullSafe(F.col("__jurisdiction")) & F.col("county").eqNullSafe(F.col("__county"))
    centred = [F.col(c) - F.col(f"mean_{c}") for c in VARIABLES]
    joined = rows.join(means, same)
    years = joined.groupBy("jurisdiction", "fy").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, centred)).alias("sums"),
        F.array(*(F.sum(centred[i] * centred[j]) for i, j in PAIRS)).alias("products"),
        F.array(*(F.sum(F.col(c) * F.col(c)) for c in VARIABLES)).alias("squares"))
    added = lambda c, n: F.array(*(F.sum(F.col(c)[i]) for i in range(n))).alias(c)
    by_jurisdiction = years.groupBy("jurisdiction").agg(
        F.sum("n").alias("n"), added("products", len(PAIRS)), added("squares", len(VARIABLES)),
        F.collect_list(F.struct("fy", "n", "sums")).alias("years"))
    # how often two years meet in a county, each county weighing as much as it has rows
    seen = rows.groupBy(*county, "fy").agg(F.count("*").alias("n"))
    seen = seen.groupBy(*county).agg(F.collect_list(F.struct("fy", "n")).alias("a"), F.sum("n").alias("of_county"))
    pairs = (seen.select("jurisdiction", "of_county", F.explode("a").alias("a"), F.col("a").alias("b"))
             .select("jurisdiction", "of_county", "a", F.explode("b").alias("b"))
             .groupBy("jurisdiction", F.col("a.fy").alias("a"), F.col("b.fy").alias("b"))
             .agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("of_county")).alias("weight")))
    counties = seen.groupBy("jurisdiction").agg(F.count("*").alias("counties"))
    pairs = pairs.groupBy("jurisdiction").agg(F.collect_list(F.struct("a", "b", "weight")).alias("pairs"))
    left = (by_jurisdiction.join(pairs, "jurisdiction").join(counties, "jurisdiction")
            .mapInPandas(_without_years, "n bigint, levels bigint, products array<double>, squares array<double>"))
    total = left.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("levels"), F.lit(0)).alias("levels"),
                     added("products", len(PAIRS)), added("squares", len(VARIABLES)))
    return total.mapInPandas(_solve_pooled, "term_order int, term string, estimate double, std_error double, t_value double, "
                                            "p_value double, n_used bigint")
