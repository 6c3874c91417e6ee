"""Jobs that write the main tables and report what they set aside.

Each writer takes the input folder and an output folder, writes Parquet
tables partitioned for the way they are read (by jurisdiction, and by fiscal
year for the report panel), and returns a short summary.  Problems that stop
rows from loading (workbooks of an unknown layout, jurisdiction-years with
several workbooks) are reported by name through the ``panelwright`` logger; at
most ``max_named`` names (default: all) are collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from panelwright.operators import reconcile, reports, workbooks
from panelwright.plans.enrolment import EnrolmentInputs
from panelwright.plans.reconcile import ReconcileInputs
from panelwright.plans.reports import ReportInputs
from panelwright.sources.sinks import write_table

log = logging.getLogger("panelwright")


def _names(df, column: str, max_named: int | None) -> list[str]:
    return [str(r[0]) for r in (df.select(column) if max_named is None else df.select(column).limit(max_named)).collect()]


def write_enrolment_panel(spark: SparkSession, tables_dir: str, out_dir: str,
                          max_named: int | None = None) -> dict:
    """Write the enrolment panel partitioned by jurisdiction; name rejected workbooks."""
    with EnrolmentInputs(spark, tables_dir) as e:
        rejected = workbooks.rejected_sources(
            workbooks.staged_rows(e.rows, e.manifest, skip_ambiguous=False))
        ambiguous = (e.manifest.groupBy("jurisdiction", "school_year")
                     .agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") > 1)
                     .select(F.concat_ws(" ", "jurisdiction", "school_year").alias("key")))
        bad_sources = _names(rejected, "source", max_named)
        bad_years = _names(ambiguous, "key", max_named)
        if bad_sources:
            log.warning("workbooks of a width other than 16 or 17 were not loaded: %s",
                        ", ".join(bad_sources))
        if bad_years:
            log.warning("jurisdiction-years listing several workbooks were skipped: %s",
                        ", ".join(bad_years))
        write_table(e.panel(), f"{out_dir}/enrolment_panel", ["jurisdiction"])
    return {"rejected_workbooks": bad_sources, "ambiguous_years": bad_years}


def write_fiscal_capacity_panel(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the report panel by (jurisdiction, fy) and the rows set aside beside it."""
    with ReportInputs(spark, tables_dir) as r:
        scan = r.scan()
        write_table(reports.fiscal_capacity_panel(scan), f"{out_dir}/fiscal_capacity_panel",
                    ["jurisdiction", "fy"])
        write_table(reports.report_row_quarantine(scan), f"{out_dir}/report_row_quarantine",
                    ["jurisdiction"])
    return {"panel": f"{out_dir}/fiscal_capacity_panel",
            "quarantine": f"{out_dir}/report_row_quarantine"}


def write_county_adm_3yr(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write recomputed county ADM by jurisdiction, sorted by county and year inside files."""
    path = f"{out_dir}/county_adm_3yr"
    with EnrolmentInputs(spark, tables_dir) as e:
        # Range partitions on the whole sort key: a jurisdiction with most of
        # the counties spreads over several tasks (and files) instead of one.
        key = ["jurisdiction", "county_id", "school_year"]
        out = e.county_adm().repartitionByRange(*key).sortWithinPartitions(*key)
        write_table(out, path, ["jurisdiction"])
    return path


def write_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the comparison table and the discrepancy table, by jurisdiction."""
    with ReconcileInputs(spark, tables_dir) as inputs:
        comparison = inputs.reconciliation()
        write_table(comparison, f"{out_dir}/adm_reconciliation", ["jurisdiction"])
    written = spark.read.schema(comparison.schema).parquet(f"{out_dir}/adm_reconciliation")
    write_table(reconcile.adm_discrepancies(written), f"{out_dir}/adm_discrepancies",
                ["jurisdiction"])
    return {"comparison": f"{out_dir}/adm_reconciliation",
            "discrepancies": f"{out_dir}/adm_discrepancies"}
