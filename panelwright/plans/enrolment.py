"""Enrolment jobs: from workbook deliveries to county three-year membership.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import copy

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.text import code_prefix

from panelwright.operators import county, enrolment, history, ledger, workbooks
from panelwright.sources.sinks import kept
from panelwright.sources.tables import Tables


class EnrolmentInputs:
    """The enrolment tables of one folder and the shared intermediate frames."""

    def __init__(self, spark: SparkSession, tables_dir: str, jurisdictions: DataFrame | None = None):
        t = Tables(spark, tables_dir)
        self.rows = t.workbook_rows()
        self.manifest = t.workbook_manifest()
        self.rules = t.system_rules()
        # Read once, so that all results of one run come from the same files.
        self._ledger = t.adm_ledger()
        self._system_rows: DataFrame | None = None
        if jurisdictions is not None:
            self._restrict(jurisdictions)

    def _restrict(self, jurisdictions: DataFrame) -> None:
        self.manifest, self.rules, self._ledger = (
            df.join(jurisdictions, "jurisdiction", "left_semi") for df in (self.manifest, self.rules, self._ledger))
        self.rows = self.rows.join(self.manifest.select("source"), "source", "left_semi")
        if self._system_rows is not None:
            self._system_rows = self._system_rows.join(jurisdictions, "jurisdiction", "left_semi")

    def part(self, jurisdictions: DataFrame) -> EnrolmentInputs:
        """These inputs for some of their jurisdictions, from the rows stored for all."""
        chosen = copy.copy(self)
        chosen._restrict(jurisdictions)
        return chosen

    def ledger(self) -> DataFrame:
        return self._ledger

    def staged(self) -> DataFrame:
        return workbooks.staged_rows(self.rows, self.manifest)

    def system_rows(self) -> DataFrame:
        """Typed rows before backfill; kept for reuse only inside a ``with`` block."""
        if self._system_rows is None:
            self._system_rows = enrolment.system_rows(self.staged(), self.rules)
        return self._system_rows

    def store(self, unread: bool = False) -> None:
        """Write the rows shared by all results once, which also keeps the results' plans short.

        With ``unread`` they also hold the count cells that are not numbers.
        """
        rows = enrolment.system_rows(self.staged(), self.rules, unread=True) if unread else self.system_rows()
        self._system_rows = kept(rows, "system_rows")

    def deliveries(self) -> tuple[DataFrame, DataFrame]:
        """The rows of all deliveries, of which the latest become the rows shared by all results, and the deliveries."""
        found = history.deliveries_of(self.rows, self.manifest)
        spans = history.current_spans(found)
        typed = history.delivery_rows(self.rows, self.manifest, self.rules, spans)
        self._system_rows = kept(history.latest_rows(typed, spans), "system_rows")
        return typed, found

    def __enter__(self) -> EnrolmentInputs:
        """Keep the rows shared by several outputs until the block ends."""
        self.system_rows().persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self) -> None:
        """Drop the persisted rows once the job's outputs are written."""
        if self._system_rows is not None:
            self._system_rows.unpersist()
            self._system_rows = None

    def systems(self) -> DataFrame:
        return enrolment.distinct_systems(self.system_rows())

    def panel(self) -> DataFrame:
        if self._system_rows is None:
            self.store()
        rows = self.system_rows()
        panel = enrolment.backfill_ids(rows, enrolment.system_pairs(rows))
        # Rows taken from all deliveries have no grade counts.
        return panel.withColumn("county_id", code_prefix(F.col("id"))).select(
            *[c for c in enrolment.PANEL_COLUMNS if c == "county_id" or c in rows.columns])

    def crosswalk(self) -> DataFrame:
        return enrolment.county_crosswalk(enrolment.system_pairs(self.system_rows()), self.rules)

    def reassigned(self) -> DataFrame:
        return enrolment.reassign_counties(self.panel(), self.rules)

    def adjusted(self) -> DataFrame:
        return ledger.apply_adjustments(self.reassigned(), self.ledger())

    def sums(self) -> DataFrame:
        return county.sum_by_county_year(self.adjusted())

    def means(self) -> DataFrame:
        return county.trailing_mean(self.sums())

    def county_adm(self) -> DataFrame:
        return county.county_adm_3yr(self.means(), self.crosswalk())


def enrolment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed system x school-year rows of the latest workbook deliveries."""
    return EnrolmentInputs(spark, tables_dir).panel()


def distinct_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, id) school systems per jurisdiction with years seen."""
    return EnrolmentInputs(spark, tables_dir).systems()


def backfill_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id-less system rows with every candidate id found for their name."""
    e = EnrolmentInputs(spark, tables_dir)
    rows = e.system_rows()
    return enrolment.backfill_report(rows, enrolment.system_pairs(rows))


def county_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case county names to two-digit county codes per jurisdiction."""
    return EnrolmentInputs(spark, tables_dir).crosswalk()


def apply_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with the ledger applied: total before and after."""
    return EnrolmentInputs(spark, tables_dir).adjusted().select(
        "jurisdiction", "school_year", "source", "row_no", "id", "county_id",
        "adm_tot_raw", "delta_sum", "adm_tot")


def sum_by_county_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted membership per county and school year."""
    return EnrolmentInputs(spark, tables_dir).sums()


def county_adm_trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-row trailing mean of county membership, before the crosswalk."""
    return county.county_adm_trailing_mean(EnrolmentInputs(spark, tables_dir).sums())


def county_adm_3yr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed three-year average daily membership per county and fiscal year."""
    return EnrolmentInputs(spark, tables_dir).county_adm()


def county_adm_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School years missing inside a county's run of years."""
    return county.county_adm_gaps(EnrolmentInputs(spark, tables_dir).sums())


def county_adm_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County totals against the previous year with data; large jumps flagged."""
    return county.year_over_year_change(EnrolmentInputs(spark, tables_dir).sums())


def adm_by_grade_county_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership by grade per county and school year, after county moves."""
    return county.adm_by_grade_county_year(EnrolmentInputs(spark, tables_dir).reassigned())


def unresolved_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System rows that cannot reach a county total, with the reason."""
    e = EnrolmentInputs(spark, tables_dir)
    reassigned = e.reassigned()
    known = e.crosswalk().select("jurisdiction", "county_id").distinct() \
        .withColumn("known", F.lit(True))
    return (reassigned.join(known, ["jurisdiction", "county_id"], "left")
            .withColumn("reason", F.when(F.col("id").isNull(), "no_id")
                        .when(F.col("known").isNull(), "county_not_in_crosswalk"))
            .filter(F.col("reason").isNotNull())
            .select("jurisdiction", "school_year", "source", "row_no", "id", "name",
                    "county_id", "adm_tot", "reason"))


def jurisdiction_adm_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per jurisdiction-year before and after the ledger."""
    return ledger.jurisdiction_adm_totals(EnrolmentInputs(spark, tables_dir).adjusted())


def ledger_net_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger netted per system-year, split by pass."""
    return ledger.ledger_net_by_key(Tables(spark, tables_dir).adm_ledger())


def ledger_transfer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether transfers net to zero per jurisdiction-year."""
    return ledger.ledger_transfer_balance(Tables(spark, tables_dir).adm_ledger())


def ledger_unmatched_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries whose delta finds no usable system row."""
    e = EnrolmentInputs(spark, tables_dir)
    return ledger.ledger_unmatched_entries(e.ledger(), e.panel())


def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries failing a validity check."""
    e = EnrolmentInputs(spark, tables_dir)
    return ledger.ledger_validation(e.ledger(), e.panel())


def workbook_layout_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet width, layout and delivery history of every workbook."""
    e = EnrolmentInputs(spark, tables_dir)
    return workbooks.workbook_layout_profile(e.rows, e.manifest)


def workbook_year_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction-years without exactly one workbook, and unlisted workbooks."""
    e = EnrolmentInputs(spark, tables_dir)
    return workbooks.workbook_year_validation(e.rows, e.manifest)


def dropped_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows the panel drops, with the reason."""
    e = EnrolmentInputs(spark, tables_dir)
    return enrolment.dropped_workbook_rows(
        workbooks.staged_rows(e.rows, e.manifest, skip_ambiguous=False), e.manifest)


def workbook_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cells that hold text other than a number."""
    rows = enrolment.system_rows(EnrolmentInputs(spark, tables_dir).staged(), None, unread=True)
    return enrolment.workbook_value_quarantine(rows)


def ambiguous_system_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carrying several ids, with the rows they add in backfill."""
    e = EnrolmentInputs(spark, tables_dir)
    rows = e.system_rows()
    return enrolment.ambiguous_system_names(rows, enrolment.system_pairs(rows))


def system_id_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Systems printed with different ids over the years (before overrides)."""
    e = EnrolmentInputs(spark, tables_dir)
    return enrolment.system_id_changes(enrolment.system_rows(e.staged(), None))


def county_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County codes with several crosswalk names."""
    return enrolment.county_name_conflicts(EnrolmentInputs(spark, tables_dir).crosswalk())


def grade_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System rows whose grade counts miss the printed total."""
    return enrolment.grade_total_audit(EnrolmentInputs(spark, tables_dir).panel())


def approx_distinct_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of reporting systems per school year."""
    return enrolment.approx_distinct_systems(EnrolmentInputs(spark, tables_dir).panel())


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrived with repeated identical rows."""
    return workbooks.duplicate_load_report(Tables(spark, tables_dir).workbook_rows())


def late_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks revised after their first delivery."""
    return workbooks.late_revision_report(Tables(spark, tables_dir).workbook_rows())


def system_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable identities linking renamed and renumbered systems."""
    from panelwright.operators.identity import system_identity_components as components
    return components(EnrolmentInputs(spark, tables_dir).systems())


def system_rules_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key rules that conflict, are malformed or of unknown kind."""
    from panelwright.operators.rules import system_rules_validation as validate
    return validate(Tables(spark, tables_dir).system_rules())


def county_adm_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every county-year total over the delivery history.

    Computed in one pass from all stored deliveries.  To keep a stored history
    table current as deliveries arrive, use
    ``panelwright.plans.maintenance.update_revision_history``.
    """
    from panelwright.operators.history import county_adm_revision_history as history
    e = EnrolmentInputs(spark, tables_dir)
    return history(e.rows, e.manifest, e.rules, e.ledger())
