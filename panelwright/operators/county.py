"""County totals per school year and their trailing three-year mean.

Counties are summed with a partial hash aggregate.  The trailing mean is a
row-based window partitioned by (jurisdiction, county_id): a partition holds
one county's years (at most a few dozen rows), so the window never holds a
large group, and no global sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.text import signed_ratio
from panelwright.operators.workbooks import COUNT_COLUMNS

# Fiscal year t uses school years t-4 .. t-2: the mean ending at school
# year y is reported for fiscal year y + 2.
FISCAL_YEAR_OFFSET = 2
# Length of the trailing window, in rows (years with data), right-aligned.
WINDOW_ROWS = 3

COUNTY_KEY = ["jurisdiction", "county_id"]
# A county total that moves by at least this many percent from the county's
# previous year with data is flagged: whole systems missing from (or counted
# twice in) one year's workbook show up as jumps of this size.
YEAR_CHANGE_FLAG_PCT = 20.0


def sum_by_county_year(adjusted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Adjusted totals per county-year; all-null groups sum to 0."""
    return (adjusted.filter(F.col("county_id").isNotNull())
            .groupBy(*COUNTY_KEY, *scope, "school_year")
            .agg(F.coalesce(F.sum("adm_tot"), F.lit(0.0)).alias("adm"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("adm_tot").isNull(), 1)).alias("n_null_totals")))


def trailing_mean(sums: DataFrame, value: str = "adm", rows: int = WINDOW_ROWS,
                  scope: Sequence[str] = ()) -> DataFrame:
    """Right-aligned mean of ``rows`` consecutive rows per county; null until full.

    Rows count, not calendar years: a missing year is spanned.
    """
    w = (Window.partitionBy(*COUNTY_KEY, *scope).orderBy("school_year")
         .rowsBetween(-(rows - 1), Window.currentRow))
    full = F.count(F.col(value)).over(w) == rows
    return (sums
            .withColumn("adm_calculated", F.when(full, F.avg(value).over(w)))
            .withColumn("window_first_year", F.when(full, F.min("school_year").over(w)))
            .withColumn("fy", F.col("school_year") + F.lit(FISCAL_YEAR_OFFSET)))


def county_adm_trailing_mean(sums: DataFrame) -> DataFrame:
    return trailing_mean(sums).select(*COUNTY_KEY, "school_year", "adm", "adm_calculated",
                                      "window_first_year", "fy")


def county_adm_3yr(means: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Trailing means of counties listed in the crosswalk (one row per match)."""
    return (means.join(crosswalk.select(*COUNTY_KEY), COUNTY_KEY, "inner")
            .select(*COUNTY_KEY, "school_year", "adm_calculated", "fy"))


def county_adm_gaps(sums: DataFrame) -> DataFrame:
    """School years missing inside each county's run of years."""
    w = Window.partitionBy(*COUNTY_KEY).orderBy("school_year")
    prev = F.lag("school_year").over(w)
    return (sums.select(*COUNTY_KEY, "school_year", prev.alias("prev_year"))
            .filter(F.col("school_year") - F.col("prev_year") > 1)
            .select(*COUNTY_KEY, F.explode(F.sequence(F.col("prev_year") + 1,
                                                      F.col("school_year") - 1))
                    .alias("missing_year")))


def adm_by_grade_county_year(panel: DataFrame) -> DataFrame:
    """Sum of every count column per county-year (no ledger)."""
    return (panel.filter(F.col("county_id").isNotNull())
            .groupBy(*COUNTY_KEY, "school_year")
            .agg(F.count(F.lit(1)).alias("n_systems"),
                 *[F.sum(c).alias(c) for c in COUNT_COLUMNS]))


def year_over_year_change(sums: DataFrame,
                          flag_pct: float = YEAR_CHANGE_FLAG_PCT) -> DataFrame:
    """Each county total beside the county's previous year with data.

    The window is partitioned by county, so a partition holds one county's
    years.  A county's first year has no previous year and gives no row.
    ``pct_change`` is the change relative to the previous total, in percent
    (x/0 is a signed infinity, 0/0 is null); ``flagged`` marks changes of at
    least ``flag_pct`` percent either way.
    """
    w = Window.partitionBy(*COUNTY_KEY).orderBy("school_year")
    pct = signed_ratio((F.col("adm") - F.col("prev_adm")) * F.lit(100.0), F.col("prev_adm"))
    return (sums.select(*COUNTY_KEY, "school_year", "adm",
                        F.lag("school_year").over(w).alias("prev_school_year"),
                        F.lag("adm").over(w).alias("prev_adm"))
            .filter(F.col("prev_school_year").isNotNull())
            .withColumn("pct_change", pct)
            .select(*COUNTY_KEY, "school_year", "prev_school_year", "adm", "prev_adm",
                    (F.col("adm") - F.col("prev_adm")).alias("change"), "pct_change",
                    F.coalesce(F.abs("pct_change") >= F.lit(flag_pct), F.lit(False))
                    .alias("flagged")))
