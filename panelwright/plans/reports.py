"""Published-report jobs: panel, summary rows, audits and yearly fits."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import capacity_models, regression, reports
from panelwright.sources.sinks import kept
from panelwright.sources.tables import Tables


class ReportInputs:
    def __init__(self, spark: SparkSession, tables_dir: str, jurisdictions: DataFrame | None = None):
        t = Tables(spark, tables_dir)
        self.cells = t.report_cells()
        self.cells_raw = t.report_cells_raw()
        self.manifest = t.report_manifest()
        self._scan: DataFrame | None = None
        if jurisdictions is not None:
            self._restrict(jurisdictions)

    def _restrict(self, jurisdictions: DataFrame) -> None:
        self.manifest = self.manifest.join(jurisdictions, "jurisdiction", "left_semi")
        if self._scan is not None:
            self._scan = self._scan.join(jurisdictions, "jurisdiction", "left_semi")

    def part(self, jurisdictions: DataFrame) -> ReportInputs:
        """These inputs for some of their jurisdictions, from the scan stored for all."""
        chosen = copy.copy(self)
        chosen._restrict(jurisdictions)
        return chosen

    def scan(self) -> DataFrame:
        """In-range report rows; kept for reuse only inside a ``with`` block."""
        if self._scan is None:
            # Leave out pages outside the reports' ranges before repeated rows are removed.
            listed = reports.in_page_range(self.cells_raw, self.manifest).distinct()
            self._scan = reports.report_page_scan(listed, self.manifest)
        return self._scan

    def store(self) -> None:
        """Write the scan shared by all results once."""
        self._scan = kept(self.scan(), "report_scan")

    def __enter__(self) -> ReportInputs:
        """Keep the scan shared by several outputs until the block ends."""
        self.scan().persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Drop the persisted scan once the job's outputs are written."""
        if self._scan is not None:
            self._scan.unpersist()
            self._scan = None

    def panel(self) -> DataFrame:
        return reports.fiscal_capacity_panel(self.scan())

    def panel_with_copies(self) -> DataFrame:
        """The panel with repeated rows, for results that count equal rows once anyway: no cells are exchanged."""
        return reports.fiscal_capacity_panel(reports.report_page_scan(self.cells_raw, self.manifest))

    def summary(self) -> DataFrame:
        return reports.fc_summary_stats(self.scan())

    def fits(self) -> DataFrame:
        return regression.fit_groups(self.panel())


def report_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted rows inside each report's page range, with jurisdiction and fy."""
    return ReportInputs(spark, tables_dir).scan()


def fiscal_capacity_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed county x fiscal-year panel of the published reports."""
    return ReportInputs(spark, tables_dir).panel()


def fc_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published Statewide, Min and Max rows, one row per measure."""
    return ReportInputs(spark, tables_dir).summary()


def measure_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure cell with its cleaned text and parsed number."""
    return reports.measure_text_parse(ReportInputs(spark, tables_dir).scan())


def report_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County rows that cannot enter the panel cleanly, one row per problem."""
    return reports.report_row_quarantine(ReportInputs(spark, tables_dir).scan())


def report_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts against the manifest: pages and rows found."""
    r = ReportInputs(spark, tables_dir)
    return reports.report_source_coverage(r.cells, r.manifest)


def panel_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county panel in long form."""
    return reports.panel_long(ReportInputs(spark, tables_dir).panel())


def summary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published Min/Max/Statewide against values computed from county rows."""
    r = ReportInputs(spark, tables_dir)
    return reports.summary_check(r.panel(), r.summary())


def prior_index_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior-year index against the previous report's index."""
    return reports.prior_index_consistency(ReportInputs(spark, tables_dir).panel())


def fiscal_capacity_identity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose total capacity is not per-pupil capacity times ADM."""
    return reports.fiscal_capacity_identity_audit(ReportInputs(spark, tables_dir).panel())


def fc_index_total_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index and total capacity summed over counties per report."""
    return reports.fc_index_total_by_year(ReportInputs(spark, tables_dir).panel())


def panel_duplicate_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County labels printed more than once in a report."""
    return reports.panel_duplicate_counties(ReportInputs(spark, tables_dir).panel())


def period_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fiscal year of each jurisdiction's span, gaps marked."""
    return reports.period_range(ReportInputs(spark, tables_dir).panel())


def approx_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the per-pupil measures per year."""
    return reports.approx_measure_quantiles(ReportInputs(spark, tables_dir).panel())


def grouped_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients per jurisdiction and fiscal year."""
    coef = regression.coefficients(ReportInputs(spark, tables_dir).fits())
    return coef.select("jurisdiction", "fy", "term_order", "term", "estimate")


def ols_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates with standard errors, t values and p values."""
    return regression.coefficients(ReportInputs(spark, tables_dir).fits())


def ols_fit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows used, rank, R squared and adjusted R squared per fit."""
    return regression.fit_stats(ReportInputs(spark, tables_dir).fits())


def regression_report(spark: SparkSession, tables_dir: str,
                      years: Sequence[int] = regression.DEFAULT_REPORT_YEARS) -> DataFrame:
    """'estimate/t' cells and adjusted R squared, chosen years side by side."""
    r = ReportInputs(spark, tables_dir)
    panel = r.panel()
    return regression.regression_table(regression.fit_groups(panel),
                                       panel.select("jurisdiction").distinct(), years)


def regression_wide_all_years(spark: SparkSession, tables_dir: str,
                              first_year: int = 2017, last_year: int = 2026) -> DataFrame:
    """The regression table with one column per fiscal year of the range."""
    return regression_report(spark, tables_dir, range(first_year, last_year + 1))


def fiscal_capacity_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County rows scored with their year's model."""
    panel = ReportInputs(spark, tables_dir).panel()
    return regression.fitted_values(panel, regression.fit_groups(panel))


def regression_input_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing model variables per jurisdiction and year."""
    return regression.input_completeness(ReportInputs(spark, tables_dir).panel())


def capacity_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly changes in modelled capacity, split into new data and new formula."""
    return capacity_models.capacity_change_drivers(ReportInputs(spark, tables_dir).panel())


def formula_change_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F test of each yearly formula against the one of the year before."""
    return capacity_models.formula_change_test(ReportInputs(spark, tables_dir).panel())


def pooled_capacity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One formula over all jurisdictions and years, with levels per county and per yearly report."""
    return capacity_models.pooled_capacity_model(ReportInputs(spark, tables_dir).panel())


PANEL_EXPORT_COLUMNS = ["jurisdiction", "county", *reports.MEASURES, "fy"]


def export_panel_csv(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as CSV (header, NA for nulls, ordered by fy) and read it back."""
    from panelwright.sources.sinks import read_csv, write_csv
    out = panel.select(*PANEL_EXPORT_COLUMNS)
    write_csv(out, path, order_by=["fy"])
    return read_csv(panel.sparkSession, path, out.schema).orderBy("fy")


def panel_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel written as CSV under the session's checkpoint folder, replacing the last export; returns the rows."""
    from panelwright.session import state_folder
    path = state_folder(spark, "panel_csv_export", tables_dir)
    return export_panel_csv(ReportInputs(spark, tables_dir).panel(), path)


def statewide_weighted_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published Statewide values against plain and ADM-weighted county means."""
    r = ReportInputs(spark, tables_dir)
    return reports.statewide_weighted_check(r.panel(), r.summary())
