"""The adjustment ledger: signed deltas to a system's yearly total.

Entries are keyed by (jurisdiction, id, school_year) and may repeat; every
pass (transfer, board, commission) adds up.  A delta applies to each matching
system row *before* counties are summed, so it is lost when the row is absent
or its total is missing.  The ledger is netted per key with a partial
aggregate first, so the join to the panel carries one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import digits_exactly

# Pass names of the ledger, in the order they are applied.
PASSES = ["transfer", "board", "commission"]

# School years covered by the enrolment workbooks.
FIRST_SCHOOL_YEAR = 2012
LAST_SCHOOL_YEAR = 2024

LEDGER_KEY = ["jurisdiction", "id", "school_year"]


def net_deltas(ledger: DataFrame) -> DataFrame:
    """(jurisdiction, id, school_year, delta_sum) over all passes."""
    return ledger.groupBy(*LEDGER_KEY).agg(F.sum("delta").alias("delta_sum"))


def ledger_net_by_key(ledger: DataFrame) -> DataFrame:
    """Ledger netted per key, split by pass."""
    by_pass = [F.sum(F.when(F.col("pass") == p, F.col("delta"))).alias(p) for p in PASSES]
    return ledger.groupBy(*LEDGER_KEY).agg(
        F.count(F.lit(1)).alias("n_entries"), *by_pass, F.sum("delta").alias("net"))


def ledger_transfer_balance(ledger: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Transfers per jurisdiction-year must net to zero."""
    d = F.col("delta")
    return (ledger.filter(F.col("pass") == "transfer")
            .groupBy("jurisdiction", "school_year")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0.0)).alias("credits"),
                 F.coalesce(F.sum(F.when(d < 0, d)), F.lit(0.0)).alias("debits"))
            .withColumn("total", F.col("credits") + F.col("debits"))
            .withColumn("balanced", F.abs("total") <= F.lit(tolerance)))


def apply_adjustments(panel: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the netted delta of its key to every panel row with a total.

    Adds ``adm_tot_raw`` (the printed total) and ``delta_sum`` (null when the
    key has no entries); ``adm_tot`` becomes the adjusted total.
    """
    return (panel.join(net_deltas(ledger), LEDGER_KEY, "left")
            .withColumn("adm_tot_raw", F.col("adm_tot"))
            .withColumn("adm_tot", F.col("adm_tot_raw") + F.coalesce("delta_sum", F.lit(0.0))))


def panel_key_usage(panel: DataFrame) -> DataFrame:
    """Per ledger key: panel rows and rows with a usable total."""
    return panel.groupBy(*LEDGER_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("adm_tot").alias("n_usable"))


def ledger_unmatched_entries(ledger: DataFrame, panel: DataFrame) -> DataFrame:
    """Entries whose delta is lost: no panel row with a usable total matches."""
    usage = panel_key_usage(panel)
    return (ledger.select("entry_id", "jurisdiction", "pass", "id", "school_year", "delta")
            .join(usage, LEDGER_KEY, "left")
            .filter(F.coalesce("n_usable", F.lit(0)) == 0)
            .withColumn("reason", F.when(F.coalesce("n_rows", F.lit(0)) > 0, "null_total")
                        .otherwise("no_row"))
            .select("entry_id", "jurisdiction", "pass", "id", "school_year", "delta", "reason"))


def ledger_validation(ledger: DataFrame, panel: DataFrame) -> DataFrame:
    """Entries failing any check, with the failed checks in a fixed order."""
    present = panel.select(*LEDGER_KEY).distinct().withColumn("has_system", F.lit(True))
    checks = F.array(
        F.when(~F.coalesce(F.col("pass").isin(*PASSES), F.lit(False)), F.lit("pass")),
        F.when(~digits_exactly(F.col("id"), 3), F.lit("id")),
        F.when(~F.coalesce(F.col("school_year").between(FIRST_SCHOOL_YEAR, LAST_SCHOOL_YEAR),
                           F.lit(False)), F.lit("year")),
        F.when(F.col("has_system").isNull(), F.lit("no_system")))
    return (ledger.select("entry_id", "jurisdiction", "pass", "id", "school_year", "delta")
            .join(present, LEDGER_KEY, "left")
            .withColumn("problems", F.filter(checks, lambda x: x.isNotNull()))
            .filter(F.size("problems") > 0)
            .select("entry_id", "jurisdiction", "pass", "id", "school_year", "delta",
                    "problems"))


def jurisdiction_adm_totals(adjusted: DataFrame) -> DataFrame:
    """Totals per jurisdiction-year before and after the ledger."""
    return (adjusted.groupBy("jurisdiction", "school_year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("adm_tot_raw"), F.lit(0.0)).alias("raw_total"),
                 F.coalesce(F.sum("adm_tot"), F.lit(0.0)).alias("adjusted_total"),
                 F.coalesce(F.sum(F.when(F.col("adm_tot_raw").isNotNull(), F.col("delta_sum"))),
                            F.lit(0.0)).alias("applied_delta")))
