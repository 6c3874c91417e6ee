"""Streaming intake of workbook deliveries.

``workbook_rows`` is read with Structured Streaming.  Each micro-batch is
merged into the current-rows table (latest delivery per workbook wins, see
``tables.merge_deliveries``), and the enrolment panel and the county
three-year membership are recomputed for the jurisdictions the batch touched
only, replacing their rows.  A jurisdiction is the unit of
recomputation because ids are backfilled across all its years.

Exactly-once comes from the stream checkpoint plus idempotent merges: a
micro-batch replayed after a failure finds its deliveries applied and
recomputes the jurisdictions once more.  The result does not depend on how deliveries are split into
micro-batches, nor on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import county, enrolment, ledger, workbooks
from panelwright.session import checkpoint_root
from panelwright.sources.sinks import kept
from panelwright.sources.tables import WORKBOOK_ROWS, Tables, table_path
from panelwright.streaming.tables import ROW_COLUMNS, current_rows, merge_deliveries, replace_jurisdictions

PANEL_SCHEMA = ("jurisdiction string, school_year int, source string, row_no int, id string, "
                "name string, county_id string, "
                + ", ".join(f"{c} double" for c in workbooks.COUNT_COLUMNS))
COUNTY_SCHEMA = "jurisdiction string, county_id string, school_year int, adm_calculated double, fy int"


class WorkbookStreamJob:
    """Keeps ``<out>/current_rows``, ``<out>/enrolment_panel`` and ``<out>/county_adm`` current."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.source_path = table_path(tables_dir, WORKBOOK_ROWS)
        self.out = out_dir.rstrip("/")
        self.max_files = max_files_per_trigger

    @property
    def current_path(self) -> str:
        return f"{self.out}/current_rows"

    @property
    def panel_path(self) -> str:
        return f"{self.out}/enrolment_panel"

    @property
    def county_path(self) -> str:
        return f"{self.out}/county_adm"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        manifest = self.tables.workbook_manifest()
        tagged = batch.join(manifest.select("source", "jurisdiction"), "source", "left")
        tagged = tagged.withColumn("jurisdiction", F.coalesce("jurisdiction", F.lit("_unlisted")))
        tagged.persist()
        try:
            merge_deliveries(self.spark, self.current_path, tagged, "jurisdiction")
            touched = (tagged.select("jurisdiction").distinct()
                       .filter(F.col("jurisdiction") != "_unlisted").checkpoint())
            if not touched.isEmpty():
                self._recompute(touched)
        finally:
            tagged.unpersist()

    def _recompute(self, touched: DataFrame) -> None:
        rules = self.tables.system_rules()
        schema = self.tables.workbook_rows().select(*ROW_COLUMNS).schema.add("jurisdiction", "string")
        current = (current_rows(self.spark, self.current_path, schema, "source")
                   .join(touched, "jurisdiction", "left_semi").drop("jurisdiction"))
        # The table holds each workbook's latest delivery without copies, so its rows are typed as they are.
        rows = kept(enrolment.system_rows(workbooks.data_rows(current, self.tables.workbook_manifest()), rules), "system_rows")
        replace_jurisdictions(self.panel_path, enrolment.enrolment_panel_from_rows(rows), touched)
        panel = self.panel().join(touched, "jurisdiction", "left_semi")
        crosswalk = enrolment.county_crosswalk(enrolment.system_pairs(rows), rules)
        adjusted = ledger.apply_adjustments(enrolment.reassign_counties(panel, rules),
                                            self.tables.adm_ledger())
        means = county.trailing_mean(county.sum_by_county_year(adjusted))
        replace_jurisdictions(self.county_path, county.county_adm_3yr(means, crosswalk), touched)

    def run(self) -> None:
        """Consume everything available, then stop (restartable from its checkpoint)."""
        checkpoint_root(self.spark)
        schema = self.spark.read.parquet(self.source_path).schema
        reader = self.spark.readStream.schema(schema)
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        folder, glob = stream_location(self.spark, self.source_path)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        stream = reader.parquet(folder)
        query = (stream.writeStream.foreachBatch(self._apply)
                 .option("checkpointLocation", f"{self.out}/_stream_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def panel(self) -> DataFrame:
        panel = current_rows(self.spark, self.panel_path, PANEL_SCHEMA, "jurisdiction")
        return panel.select(*enrolment.PANEL_COLUMNS)

    def county_adm(self) -> DataFrame:
        return current_rows(self.spark, self.county_path, COUNTY_SCHEMA, "jurisdiction")


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single-file table streams its folder, filtered by name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return str(p.getParent().toString()), p.getName()
