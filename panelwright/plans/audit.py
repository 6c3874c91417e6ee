"""The full audit run: panel, yearly fits, recomputed ADM and reconciliation.

What all results share is computed and stored once for all jurisdictions to be audited.
Jurisdictions are then processed in chunks.  Each chunk's results are written to
``<out>/<table>``, replacing the chosen jurisdictions' rows only.  A log of finished jurisdictions and the state of
their inputs (``<out>/_log``) lets a stopped run resume after the last finished
chunk; a jurisdiction whose inputs have changed since is audited again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import reconcile, regression, reports
from panelwright.plans.reconcile import ReconcileInputs
from panelwright.session import checkpoint_root, state_folder
from panelwright.sources.sinks import kept
from panelwright.sources.tables import Tables
from panelwright.streaming.tables import current_rows, path_exists, replace_jurisdictions

# Result tables of the run and the summary column counting each one's rows.
AUDIT_TABLES = {
    "panel": "panel_rows",
    "fit_stats": "fit_years",
    "county_adm": "county_years",
    "comparison": "compared",
    "discrepancies": "discrepancies",
    "quarantine": "quarantined",
}
# Jurisdictions per chunk, and the most chunks of a run: with more jurisdictions chunks are larger,
# as each one reads the stored rows again.
CHUNK_SIZE = 200
MAX_CHUNKS = 8


def all_jurisdictions(spark: SparkSession, tables_dir: str) -> list[str]:
    t = Tables(spark, tables_dir)
    js = (t.report_manifest().select("jurisdiction")
          .union(t.workbook_manifest().select("jurisdiction")).distinct())
    return sorted(r[0] for r in js.collect())


def input_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(jurisdiction, state): a hash of all input rows of each jurisdiction, in any order."""
    t = Tables(spark, tables_dir)

    def hashed(df: DataFrame, key: str) -> DataFrame:
        row = F.xxhash64(*df.columns).cast("decimal(38,0)")
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("rows"))

    parts = [hashed(df, "jurisdiction") for df in
             (t.report_manifest(), t.workbook_manifest(), t.system_rules(), t.adm_ledger())]
    for rows, manifest in ((t.report_cells_raw(), t.report_manifest()), (t.workbook_rows(), t.workbook_manifest())):
        owners = manifest.select("source", "jurisdiction").distinct()
        parts.append(hashed(rows, "source").join(owners, "source").select("jurisdiction", "n", "rows"))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return (every.groupBy("jurisdiction").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
            .select("jurisdiction", F.xxhash64("n", "rows").alias("state")))


def _finished(spark: SparkSession, out_dir: str, states: DataFrame) -> set[str]:
    """Jurisdictions whose last audit saw the inputs as they are now."""
    log = f"{out_dir}/_log"
    if not path_exists(spark, log):
        return set()
    last = (spark.read.schema("jurisdiction string, state bigint, finished_at timestamp").parquet(log)
            .groupBy("jurisdiction").agg(F.max_by("state", "finished_at").alias("state")))
    return {r[0] for r in last.join(states, ["jurisdiction", "state"]).select("jurisdiction").collect()}


def _chunk_tables(r: ReconcileInputs) -> dict[str, DataFrame]:
    scan = r.reports.scan()
    panel = kept(reports.fiscal_capacity_panel(scan), "audit_panel")
    county_adm = kept(r.enrolment.county_adm(), "audit_county_adm")
    comparison = kept(reconcile.adm_reconciliation(
        reconcile.published_county_ids(panel, r.enrolment.crosswalk()), county_adm), "audit_comparison")
    return {
        "panel": panel,
        "fit_stats": regression.fit_stats(regression.fit_groups(panel)),
        "county_adm": county_adm,
        "comparison": comparison,
        "discrepancies": reconcile.adm_discrepancies(comparison),
        "quarantine": reports.report_row_quarantine(scan),
    }


def run_full_audit(spark: SparkSession, tables_dir: str, out_dir: str,
                   jurisdictions: Sequence[str] | None = None,
                   chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Run (or resume) the audit for the chosen jurisdictions; return the run summary."""
    checkpoint_root(spark)
    chosen = sorted(set(jurisdictions)) if jurisdictions is not None else \
        all_jurisdictions(spark, tables_dir)
    states = input_states(spark, tables_dir).checkpoint()
    done = _finished(spark, out_dir, states)
    todo = [j for j in chosen if j not in done]
    chunk_size = max(chunk_size, -(-len(todo) // MAX_CHUNKS))

    def named(some: list[str]) -> DataFrame:
        return spark.createDataFrame([(j,) for j in some], "jurisdiction string")

    if todo:
        inputs = ReconcileInputs(spark, tables_dir, F.broadcast(named(todo)))
        inputs.store()
    for i in range(0, len(todo), chunk_size):
        audited = named(todo[i:i + chunk_size])
        for name, df in _chunk_tables(inputs.part(F.broadcast(audited))).items():
            replace_jurisdictions(f"{out_dir}/{name}", df, audited)
        (audited.join(states, "jurisdiction", "left")
         .withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(f"{out_dir}/_log"))
    written = reduce(DataFrame.unionByName, (
        current_rows(spark, f"{out_dir}/{name}", "jurisdiction string", "jurisdiction")
        .groupBy("jurisdiction").agg(F.count(F.lit(1)).alias("n")).withColumn("column", F.lit(column))
        for name, column in AUDIT_TABLES.items()))
    return (named(chosen).join(written, "jurisdiction", "left").groupBy("jurisdiction")
            .agg(*[F.coalesce(F.sum(F.when(F.col("column") == c, F.col("n"))), F.lit(0)).cast("bigint").alias(c)
                   for c in AUDIT_TABLES.values()]))


def full_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every jurisdiction of the manifests whose inputs changed since its last audit; per-jurisdiction summary."""
    return run_full_audit(spark, tables_dir, state_folder(spark, "full_audit_run", tables_dir))
