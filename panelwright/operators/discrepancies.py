"""Why published and recomputed membership differ: earlier workbooks, missing totals, guessed ids or single amounts.

Membership is recomputed as it stood after every delivery of a jurisdiction's workbooks (see
``history``), so a report can be compared with the state that it was written from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.text import code_prefix, remove_first
from panelwright.operators import history
from panelwright.operators.county import COUNTY_KEY, WINDOW_ROWS, trailing_mean
from panelwright.operators.enrolment import CROSSWALK_ROW

#: Published membership is rounded, so values this close agree.
ROUNDING = 0.501
SNAPSHOT = history.SNAPSHOT
#: What the search for causes needs of each system row.
AMOUNT_COLUMNS = [*COUNTY_KEY, "school_year", "source", "row_no", "id", "adm_tot"]


def agrees(published: Column, recomputed: Column) -> Column:
    return F.coalesce(F.abs(published - recomputed) <= ROUNDING, F.lit(False))


def membership_over_time(typed: DataFrame, deliveries: DataFrame, rules: DataFrame,
                         adm_ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The trailing means after each delivery (``idx``), the county crosswalk with the deliveries it holds for, and their times.

    ``typed`` are the ``history.delivery_rows`` of all ``deliveries``.
    """
    times, pairs = history.snapshot_times(deliveries), history.pair_spans(typed)
    means = trailing_mean(history.snapshot_sums(typed, pairs, rules, adm_ledger), scope=["idx"])
    every = times.groupBy("jurisdiction").agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    extra = (rules.filter(F.col("kind") == CROSSWALK_ROW)
             .select("jurisdiction", F.col("match").alias("name"), F.col("target").alias("id")).join(every, "jurisdiction"))
    crosswalk = pairs.filter(F.col("id").endswith("0")).unionByName(extra).select(
        "jurisdiction", remove_first(F.col("name"), " county").alias("county"), code_prefix(F.col("id")).alias("county_id"), "first", "last")
    return means.select(*COUNTY_KEY, "idx", "fy", "adm_calculated"), crosswalk.distinct(), times


def report_vintage(panel: DataFrame, means: DataFrame, crosswalk: DataFrame, times: DataFrame) -> DataFrame:
    """For each report, the delivery after which most of its counties agree with the workbooks."""
    published = panel.select("jurisdiction", "fy", F.lower("county").alias("county"), "adm").distinct()
    compared = (published.join(crosswalk, ["jurisdiction", "county"]).join(means, [*COUNTY_KEY, "fy"])
                .filter(F.col("idx").between(F.col("first"), F.col("last"))))
    counties = (compared.groupBy("jurisdiction", "fy", "idx", "county_id")
                .agg(F.max(agrees(F.col("adm"), F.col("adm_calculated"))).alias("agrees")))
    states = counties.groupBy("jurisdiction", "fy", "idx").agg(
        F.count_if("agrees").alias("n_agree"), F.count(F.lit(1)).alias("n_compared"))
    last = times.groupBy("jurisdiction").agg(F.max("idx").alias("last"))
    best = (states.join(last, "jurisdiction").groupBy("jurisdiction", "fy")
            .agg(F.max("n_agree").alias("most"), F.collect_list(F.struct("idx", "n_agree", "n_compared")).alias("states"),
                 F.max(F.when(F.col("idx") == F.col("last"), F.col("n_agree"))).alias("latest"))
            .filter("most > 0"))
    first = F.array_min(F.filter("states", lambda s: s["n_agree"] == F.col("most")))
    found = best.select("jurisdiction", "fy", first.alias("state"), "latest").withColumn("idx", F.col("state.idx")).join(times, ["jurisdiction", "idx"])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (panel.select("jurisdiction", "fy").distinct().join(found, ["jurisdiction", "fy"], "left")
            .select("jurisdiction", "fy", F.col(SNAPSHOT).alias("vintage"), count("state.n_agree").alias("n_agree"),
                    count("state.n_compared").alias("n_compared"), count("latest").alias("n_agree_latest")))


def differences(reconciliation: DataFrame) -> DataFrame:
    """The compared rows whose difference rounding does not explain."""
    return reconciliation.filter(F.abs(F.col("adm") - F.col("adm_calculated")) > ROUNDING)


def discrepancy_causes(reconciliation: DataFrame, means_over_time: DataFrame, sums: DataFrame, adjusted: DataFrame,
                       backfilled: DataFrame, adm_ledger: DataFrame) -> DataFrame:
    """Possible causes of each difference that rounding does not explain.

    ``sums`` are the current county-years, ``adjusted`` their system rows and ``backfilled`` the rows that got
    their id by name, with the number of ids their name has.  A system or ledger entry is a suspect if
    published and recomputed membership agree once it alone is left out.
    """
    key = ["jurisdiction", "county", "county_id", "fy", "adm"]
    # The recomputed value is the same in repeated rows but for the order of summation.
    cases = differences(reconciliation).groupBy(*key).agg(F.min("adm_calculated").alias("adm_calculated"))
    earlier = (cases.join(means_over_time.withColumnRenamed("adm_calculated", "then"), [*COUNTY_KEY, "fy"])
               .groupBy(*key).agg(F.max(agrees(F.col("adm"), F.col("then"))).alias("revised")))

    window = Window.partitionBy(*COUNTY_KEY).orderBy("school_year").rowsBetween(1 - WINDOW_ROWS, 0)
    years = (trailing_mean(sums).select(*COUNTY_KEY, "fy", F.collect_list("school_year").over(window).alias("years"))
             .select(*COUNTY_KEY, "fy", F.explode("years").alias("school_year")))
    guessed = backfilled.filter("n_candidates > 1").select("source", "row_no", F.lit(True).alias("guessed")).distinct()
    rows = adjusted.select(*AMOUNT_COLUMNS)
    spread = cases.join(years, [*COUNTY_KEY, "fy"])
    without = lambda amount: agrees(F.col("adm"), F.col("adm_calculated") - amount / WINDOW_ROWS)
    listed = lambda which, c: F.array_sort(F.collect_set(F.when(which, F.col(c))))
    systems = spread.join(rows, [*COUNTY_KEY, "school_year"]).join(guessed, ["source", "row_no"], "left").groupBy(*key).agg(
        F.count_if(F.col("adm_tot").isNull()).alias("n_no_total"), F.count_if("guessed").alias("n_guessed"),
        listed(without(F.col("adm_tot")), "id").alias("suspect_ids"))
    reached = (adjusted.filter(F.col("adm_tot").isNotNull()).groupBy(*COUNTY_KEY, "school_year", "id").agg(F.count(F.lit(1)).alias("n_rows"))
               .join(adm_ledger.select("jurisdiction", "id", "school_year", "entry_id", "delta"), ["jurisdiction", "id", "school_year"]))
    entries = spread.join(reached, [*COUNTY_KEY, "school_year"]).groupBy(*key).agg(
        listed(without(F.col("delta") * F.col("n_rows")), "entry_id").alias("suspect_entries"))
    none = F.array().cast("array<bigint>")
    return (cases.join(earlier, key, "left").join(systems, key, "left").join(entries, key, "left")
            .select(*key, "adm_calculated", F.coalesce("revised", F.lit(False)).alias("revised"),
                    F.coalesce("n_no_total", F.lit(0)).cast("bigint").alias("n_no_total"),
                    F.coalesce("n_guessed", F.lit(0)).cast("bigint").alias("n_guessed"),
                    F.coalesce("suspect_ids", F.array().cast("array<string>")).alias("suspect_ids"),
                    F.coalesce("suspect_entries", none).alias("suspect_entries")))
