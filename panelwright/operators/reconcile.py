"""Reconciliation of published county membership with the recomputed mean.

The published panel is keyed by county label; the recomputed one by county
code.  Labels are lower-cased and matched exactly to the county crosswalk, and
the pairs are joined on (jurisdiction, county_id, fy).  Both joins are plain
equi-joins on small per-county keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import round_half_even, signed_ratio

RECONCILIATION_COLUMNS = ["jurisdiction", "county", "adm", "fy", "county_id", "school_year",
                          "adm_calculated", "diff", "pct_diff"]


def published_county_ids(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Published rows with the county codes of their lower-cased label."""
    return (panel.select("source", "page", "row_no", "jurisdiction",
                         F.lower("county").alias("county"), "fy", "adm")
            .join(crosswalk.select("jurisdiction", "county", "county_id"),
                  ["jurisdiction", "county"], "inner")
            .select("source", "page", "row_no", "jurisdiction", "county", "county_id", "fy",
                    "adm"))


def adm_reconciliation(published: DataFrame, county_adm: DataFrame) -> DataFrame:
    """Published ADM beside the recomputed three-year mean, with differences.

    diff = adm - round(adm_calculated); pct_diff = diff / round(adm) * 100,
    rounding halves to even; x/0 is a signed infinity and 0/0 is null.
    """
    diff = F.col("adm") - round_half_even(F.col("adm_calculated"))
    r_adm = round_half_even(F.col("adm"))
    pct = F.when(r_adm == 0, signed_ratio(F.col("diff"), r_adm)) \
        .otherwise(F.col("diff") / r_adm * F.lit(100.0))
    return (published.select("jurisdiction", "county", "adm", "fy", "county_id")
            .join(county_adm, ["jurisdiction", "county_id", "fy"], "inner")
            .withColumn("diff", diff)
            .withColumn("pct_diff", pct)
            .select(*RECONCILIATION_COLUMNS))


def adm_discrepancies(reconciliation: DataFrame) -> DataFrame:
    """Rows whose percent difference is known and not zero (infinities kept)."""
    return reconciliation.filter(F.col("pct_diff").isNotNull() & (F.col("pct_diff") != 0)
                                 & ~F.isnan("pct_diff"))


def unmatched_published_counties(panel: DataFrame, crosswalk: DataFrame,
                                 county_adm: DataFrame) -> DataFrame:
    """Published rows that drop out of the reconciliation, with the reason."""
    rows = panel.select("source", "page", "row_no", "jurisdiction", "fy",
                        F.col("county").alias("label"), F.lower("county").alias("county"))
    matched = rows.join(crosswalk.select("jurisdiction", "county", "county_id"),
                        ["jurisdiction", "county"], "left")
    recomputed = (county_adm.select("jurisdiction", "county_id", "fy").distinct()
                  .withColumn("has_mean", F.lit(True)))
    per_row = (matched.join(recomputed, ["jurisdiction", "county_id", "fy"], "left")
               .groupBy("source", "page", "row_no", "jurisdiction", "fy", "label")
               .agg(F.min("county_id").alias("county_id"),
                    F.max(F.coalesce("has_mean", F.lit(False))).alias("any_mean")))
    return (per_row.filter(~F.col("any_mean"))
            .withColumn("reason", F.when(F.col("county_id").isNull(), "no_county")
                        .otherwise("no_recomputed"))
            .select("source", "page", "row_no", "jurisdiction", "fy", "label", "county_id",
                    "reason"))


def _comparable(label) -> Column:
    """A county name without differences in case, spacing or a word "county"."""
    spaced = F.trim(F.regexp_replace(F.lower(label), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, "^(.*?) county", "$1")


def county_label_suggestions(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """For each label without a county, the crosswalk counties at the smallest edit distance.

    A jurisdiction has at most a hundred county codes, so its counties travel as one array to its
    unmatched labels, and only the closest ones become rows.  A jurisdiction without a
    crosswalk gives one row per label with nulls.
    """
    names = crosswalk.select("jurisdiction", "county", "county_id").distinct()
    labels = (panel.select("jurisdiction", F.col("county").alias("label"), F.lower("county").alias("county"))
              .join(names.select("jurisdiction", "county").distinct(), ["jurisdiction", "county"], "left_anti")
              .groupBy("jurisdiction", "label").agg(F.count(F.lit(1)).alias("n_rows")))
    known = names.groupBy("jurisdiction").agg(F.collect_list(
        F.struct("county", "county_id", _comparable(F.col("county")).alias("name"))).alias("counties"))
    label = _comparable(F.col("label"))
    judged = F.transform("counties", lambda c: F.struct(
        F.levenshtein(label, c["name"]).alias("distance"), c["county"].alias("county"), c["county_id"].alias("county_id")))
    best = labels.join(known, "jurisdiction", "left").withColumn("judged", judged)
    closest = F.filter("judged", lambda c: c["distance"] == F.array_min(F.transform("judged", lambda x: x["distance"])))
    return (best.select("jurisdiction", "label", "n_rows", F.explode_outer(closest).alias("found"))
            .select("jurisdiction", "label", "n_rows", "found.county", "found.county_id", "found.distance"))


def reconciliation_summary_by_year(reconciliation: DataFrame) -> DataFrame:
    pct = F.col("pct_diff")
    finite = pct.isNotNull() & ~F.isnan(pct) & (F.abs(pct) != F.lit(float("inf")))
    return (reconciliation.groupBy("jurisdiction", "fy")
            .agg(F.count(F.lit(1)).alias("n_compared"),
                 F.count(F.when(F.col("diff") == 0, 1)).alias("n_equal"),
                 F.count(F.when(pct.isNotNull() & (pct != 0), 1)).alias("n_differ"),
                 F.count(F.when(pct.isNull(), 1)).alias("n_null"),
                 F.max(F.abs("diff")).alias("max_abs_diff"),
                 F.avg(F.when(finite, F.abs(pct))).alias("mean_abs_pct_diff")))
