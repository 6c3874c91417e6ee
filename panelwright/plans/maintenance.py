"""Jobs that keep persistent tables current: upserts and streams.

Each query function keeps its table for an input folder in one place under the
shared location that the cluster names in ``spark.checkpoint.dir``, in every
run: a stopped run resumes there, a repeated one applies only what is new.  It
returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import reports
from panelwright.session import checkpoint_root, input_state, state_folder
from panelwright.sources.tables import Tables
from panelwright.streaming import tables as T
from panelwright.streaming.workbooks import WorkbookStreamJob

# Number of batches the stored deliveries are replayed in, by load year.
REPLAY_BATCHES = 3


def _folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{state_folder(spark, job, tables_dir)}/{input_state(spark, tables_dir)}"


def _load_year_batches(rows: DataFrame, n: int) -> list[list[int]]:
    years = sorted(r[0] for r in rows.select(F.year("loaded_at")).distinct().collect())
    size = max(1, -(-len(years) // n))
    return [years[i:i + size] for i in range(0, len(years), size)]


def upsert_workbook_rows(spark: SparkSession, rows: DataFrame, table_path: str,
                         batches: int = REPLAY_BATCHES) -> DataFrame:
    """Apply deliveries in load-time order, in batches, into the current-rows table."""
    checkpoint_root(spark)
    for years in _load_year_batches(rows, batches):
        T.merge_deliveries(spark, table_path, rows.filter(F.year("loaded_at").isin(*years)))
    return T.current_rows(spark, table_path, rows.select(*T.ROW_COLUMNS).schema, "source")


def workbook_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current workbook rows after applying every delivery: latest per workbook."""
    rows = Tables(spark, tables_dir).workbook_rows()
    return upsert_workbook_rows(spark, rows, _folder(spark, "workbook_upsert", tables_dir))


def upsert_report_panel(spark: SparkSession, cells: DataFrame, manifest: DataFrame,
                        table_path: str, groups: int = REPLAY_BATCHES) -> DataFrame:
    """Process report extracts group by group (one group twice) into the panel table.

    ``cells`` may hold copies of rows.
    """
    checkpoint_root(spark)
    extracts = reports.extract_contents(cells, manifest).checkpoint()
    group = F.pmod(F.xxhash64("source"), F.lit(groups))
    for g in [*range(groups), 0]:
        rows = reports.fiscal_capacity_panel(reports.report_page_scan(cells.filter(group == g), manifest))
        T.merge_report_extracts(table_path, rows, extracts.filter(group == g))
    return T.current_rows(spark, table_path, rows.schema, "source")


def panel_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persistent county panel after (re)processing every report extract."""
    t = Tables(spark, tables_dir)
    panel = upsert_report_panel(spark, t.report_cells_raw(), t.report_manifest(),
                                _folder(spark, "panel_upsert", tables_dir))
    return panel.select("jurisdiction", "county", *reports.MEASURES, "fy", *reports.ROW_KEY)


def streaming_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrolment panel maintained by the streaming intake of deliveries."""
    job = WorkbookStreamJob(spark, tables_dir, _folder(spark, "streaming_workbook_ingest", tables_dir))
    job.run()
    return job.panel()


def streaming_county_adm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County three-year membership maintained by the streaming intake."""
    job = WorkbookStreamJob(spark, tables_dir, _folder(spark, "streaming_county_adm", tables_dir))
    job.run()
    return job.county_adm()


def update_revision_history(spark: SparkSession, rows: DataFrame, manifest: DataFrame,
                            rules: DataFrame, adm_ledger: DataFrame,
                            table_path: str) -> DataFrame:
    """Bring the stored county-year revision history up to date with ``rows``.

    The table keeps one row per version with ``valid_from`` and ``valid_to``,
    and for each jurisdiction the number of deliveries, of rows and the latest
    load it was built from.  Jurisdictions whose deliveries differ from that (new
    deliveries, revisions, late ones with an older load time, or more rows of
    a delivery that arrived in parts) get their history recomputed from all
    their deliveries: versions before the new deliveries come out unchanged,
    the version that was open is closed by the first new one, and the new
    versions are appended.  Other jurisdictions are not touched, and re-running
    with the same deliveries changes nothing.
    """
    from panelwright.operators.history import county_adm_revision_history as history

    checkpoint_root(spark)
    bound = rows.join(manifest.select("source", "jurisdiction"), "source")
    seen = (bound.groupBy("jurisdiction")
            .agg(F.countDistinct("source", "loaded_at").alias("n_deliveries"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.max("loaded_at").alias("latest_load")))
    state = ["jurisdiction", "n_deliveries", "n_rows", "latest_load"]
    done = T.current_keys(spark, table_path, seen.select(*state).schema)
    touched = seen.join(done, state, "left_anti").select(*state).checkpoint()
    chosen = touched.select("jurisdiction")
    t_manifest = manifest.join(chosen, "jurisdiction", "left_semi")
    versions = history(rows.join(t_manifest.select("source"), "source", "left_semi"),
                       t_manifest, rules.join(chosen, "jurisdiction", "left_semi"),
                       adm_ledger.join(chosen, "jurisdiction", "left_semi"))
    if not touched.isEmpty():
        T.replace_rows(table_path, versions, touched)
    return T.current_rows(spark, table_path, versions.schema, "jurisdiction")
