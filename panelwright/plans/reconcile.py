"""Reconciliation jobs: published against recomputed county membership."""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators import capacity_models, discrepancies, enrolment, reconcile
from panelwright.operators.county import county_adm_3yr, sum_by_county_year, trailing_mean
from panelwright.plans.enrolment import EnrolmentInputs
from panelwright.plans.reports import ReportInputs
from panelwright.sources.sinks import kept


class ReconcileInputs:
    def __init__(self, spark: SparkSession, tables_dir: str, jurisdictions: DataFrame | None = None):
        self.enrolment = EnrolmentInputs(spark, tables_dir, jurisdictions)
        self.reports = ReportInputs(spark, tables_dir, jurisdictions)

    def part(self, jurisdictions: DataFrame) -> ReconcileInputs:
        """These inputs for some of their jurisdictions, from what is stored for all."""
        chosen = copy.copy(self)
        chosen.enrolment, chosen.reports = self.enrolment.part(jurisdictions), self.reports.part(jurisdictions)
        return chosen

    def store(self, unread: bool = False) -> None:
        """Write what all results share once; ``unread`` as for the enrolment rows."""
        self.enrolment.store(unread)
        self.reports.store()

    def __enter__(self) -> ReconcileInputs:
        self.enrolment.__enter__()
        self.reports.__enter__()
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        self.enrolment.release()
        self.reports.release()

    def published(self) -> DataFrame:
        return reconcile.published_county_ids(self.reports.panel(), self.enrolment.crosswalk())

    def reconciliation(self) -> DataFrame:
        county_adm = self.enrolment.county_adm()  # stores the rows that the crosswalk reads too
        return reconcile.adm_reconciliation(self.published(), county_adm)


def published_county_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows with county codes from the enrolment crosswalk."""
    return ReconcileInputs(spark, tables_dir).published()


def adm_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published county ADM beside the recomputed three-year mean."""
    return ReconcileInputs(spark, tables_dir).reconciliation()


def adm_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-years where published and recomputed ADM disagree."""
    return reconcile.adm_discrepancies(ReconcileInputs(spark, tables_dir).reconciliation())


def unmatched_published_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows that drop out of the reconciliation."""
    r = ReconcileInputs(spark, tables_dir)
    return reconcile.unmatched_published_counties(r.reports.panel(), r.enrolment.crosswalk(),
                                                  r.enrolment.county_adm())


def reconciliation_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between published and recomputed ADM per report."""
    return reconcile.reconciliation_summary_by_year(
        ReconcileInputs(spark, tables_dir).reconciliation())


def county_label_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk counties closest to each published label that matches none."""
    r = ReconcileInputs(spark, tables_dir)
    return reconcile.county_label_suggestions(r.reports.panel(), r.enrolment.crosswalk())


def restated_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of modelled capacity as published and with recomputed membership."""
    r = ReconcileInputs(spark, tables_dir)
    return capacity_models.restated_capacity(r.reports.panel(), r.enrolment.crosswalk(), r.enrolment.county_adm())


def report_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of the workbook deliveries that each published report rests on."""
    r = ReconcileInputs(spark, tables_dir)
    e = r.enrolment
    typed, deliveries = e.deliveries()
    return discrepancies.report_vintage(
        r.reports.panel_with_copies(), *discrepancies.membership_over_time(typed, deliveries, e.rules, e.ledger()))


def discrepancy_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible causes of each difference between published and recomputed membership."""
    r = ReconcileInputs(spark, tables_dir)
    e = r.enrolment
    typed, deliveries = e.deliveries()
    # These feed several parts of the answer.
    adjusted = kept(e.adjusted().select(*discrepancies.AMOUNT_COLUMNS), "adjusted_rows")
    sums = kept(sum_by_county_year(adjusted), "county_sums")
    published = reconcile.published_county_ids(r.reports.panel_with_copies(), e.crosswalk())
    compared = reconcile.adm_reconciliation(published, county_adm_3yr(trailing_mean(sums), e.crosswalk()))
    cases = kept(discrepancies.differences(compared), "differences")
    means = kept(discrepancies.membership_over_time(typed, deliveries, e.rules, e.ledger())[0], "membership_over_time")
    backfilled = enrolment.backfill_report(e.system_rows(), enrolment.system_pairs(e.system_rows()))
    return discrepancies.discrepancy_causes(cases, means, sums, adjusted, backfilled, e.ledger())
