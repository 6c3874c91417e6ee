"""The audit's tables, published together.

A release is a folder with all tables.  Readers find the current one through the list of
releases, to which a finished release is added by writing one small file.  Until then they go
on reading the last one, whatever happens to the run.  Folders of earlier releases stay, so
that running readers can finish; delete them when nobody reads them.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import enrolment, reconcile, regression, reports
from panelwright.plans.reconcile import ReconcileInputs
from panelwright.session import state_folder
from panelwright.sources.sinks import kept, write_table
from panelwright.streaming.tables import path_exists

LIST_SCHEMA = "release string, published_at bigint"
TABLES = ["fiscal_capacity_panel", "fc_summary_stats", "regression_report", "enrolment_panel", "county_crosswalk", "county_adm_3yr",
          "adm_reconciliation", "adm_discrepancies", "report_row_quarantine", "workbook_value_quarantine"]


def audit_tables(inputs: ReconcileInputs) -> dict[str, DataFrame]:
    """The tables of a release by name, all from the same input files."""
    scan, e = inputs.reports.scan(), inputs.enrolment
    # These are read by several tables.
    panel, county_adm = kept(inputs.reports.panel(), "release_panel"), kept(e.county_adm(), "release_county_adm")
    fits = kept(regression.fit_groups(panel), "release_fits")
    comparison = kept(reconcile.adm_reconciliation(reconcile.published_county_ids(panel, e.crosswalk()), county_adm), "release_comparison")
    frames = [panel, inputs.reports.summary(), regression.regression_table(fits, panel.select("jurisdiction").distinct()),
              e.panel(), e.crosswalk(), county_adm, comparison, reconcile.adm_discrepancies(comparison),
              reports.report_row_quarantine(scan), enrolment.workbook_value_quarantine(e.system_rows())]
    return dict(zip(TABLES, frames, strict=True))


def publish_release(root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as a new release under ``root`` and make it the current one; returns its name."""
    spark = next(iter(tables.values())).sparkSession
    release = f"release-{uuid.uuid4().hex}"
    for name, table in tables.items():
        write_table(table, f"{root}/{release}/{name}")
    # One file, which appears whole or not at all, makes all tables current.
    (spark.createDataFrame([(release, time.time_ns())], LIST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/releases"))
    return release


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the release published last under ``root``, if there is any."""
    if not path_exists(spark, f"{root}/releases"):
        return None
    last = spark.read.schema(LIST_SCHEMA).parquet(f"{root}/releases").agg(F.max_by("release", "published_at")).first()[0]
    return last and f"{root}/{last}"


def publish_audit(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Publish all audit tables under ``root`` and list them with their rows and jurisdictions."""
    inputs = ReconcileInputs(spark, tables_dir)
    inputs.store(unread=True)
    publish_release(root, audit_tables(inputs))
    folder = current_release(spark, root)
    counts = [spark.read.parquet(f"{folder}/{name}").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct("jurisdiction").alias("n_jurisdictions"))
        for name in TABLES]
    return reduce(DataFrame.unionByName, counts)


def audit_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the audit of this input folder, replacing its last release; lists the tables."""
    return publish_audit(spark, tables_dir, state_folder(spark, "audit_release", tables_dir))
