"""Workbook deliveries: latest-delivery choice, manifest binding, layouts.

A workbook (``source``) may be delivered several times; each delivery is the
set of rows sharing one ``loaded_at``.  The current content of a workbook is
its latest delivery, and rows repeated inside a delivery count once.

Scale notes: the latest load per source is found with a hash aggregate
(partial aggregation before the shuffle), then applied as a semi join, so no
window ever holds a whole workbook.  The manifest is joined on ``source``;
Spark broadcasts it when AQE measures it under the broadcast threshold and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import trim_cell

# Sheet layout: rows 0-3 are preamble, row 4 the header, data starts at row 5.
FIRST_DATA_ROW = 5

# The 15 count columns of an enrolment sheet, in sheet order.
COUNT_COLUMNS = [
    "adm_k", "adm_1st", "adm_2nd", "adm_3rd", "adm_4th", "adm_5th", "adm_6th",
    "adm_7th", "adm_8th", "adm_9th", "adm_10th", "adm_11th", "adm_12th",
    "adm_special", "adm_tot",
]
GRADE_COLUMNS = COUNT_COLUMNS[:-1]

# Sheet widths: with an id column (id, name, 15 counts) or without it.
WIDTH_WITH_ID = 17
WIDTH_WITHOUT_ID = 16
ACCEPTED_WIDTHS = (WIDTH_WITH_ID, WIDTH_WITHOUT_ID)


def latest_deliveries(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rows of each source's latest ``loaded_at``, each (source, row_no) once.

    Rows equal in (source, row_no, loaded_at) are copies, so ``distinct``
    removes them; it runs as a hash aggregate (partial, then final) instead
    of sorting array-valued rows.
    """
    keys = ["source", *scope]
    latest = rows.groupBy(*keys).agg(F.max("loaded_at").alias("loaded_at"))
    return rows.join(latest, [*keys, "loaded_at"], "left_semi").distinct()


def single_source_years(manifest: DataFrame) -> DataFrame:
    """Manifest rows of jurisdiction-years listing exactly one workbook."""
    ambiguous = (manifest.groupBy("jurisdiction", "school_year")
                 .agg(F.count(F.lit(1)).alias("n_sources"))
                 .filter(F.col("n_sources") > 1))
    return manifest.join(ambiguous, ["jurisdiction", "school_year"], "left_anti")


def bind_manifest(rows: DataFrame, manifest: DataFrame,
                  skip_ambiguous: bool = True) -> DataFrame:
    """Give workbook rows their jurisdiction and school year from the manifest."""
    m = single_source_years(manifest) if skip_ambiguous else manifest
    m = m.select("source", "jurisdiction", "school_year")
    return rows.join(m, "source", "inner")


def staged_rows(rows: DataFrame, manifest: DataFrame, scope: Sequence[str] = (),
                skip_ambiguous: bool = True) -> DataFrame:
    """Data rows of the latest delivery of each listed workbook.

    Columns: jurisdiction, school_year, source, row_no, width, cells (raw text).
    """
    latest = latest_deliveries(rows.select("source", "row_no", "cells", "loaded_at", *scope),
                               scope)
    return data_rows(latest, manifest, scope, skip_ambiguous)


def data_rows(latest: DataFrame, manifest: DataFrame, scope: Sequence[str] = (),
              skip_ambiguous: bool = True) -> DataFrame:
    """``staged_rows`` of rows that are already each workbook's latest delivery, without copies."""
    return (bind_manifest(latest, manifest, skip_ambiguous)
            .filter(F.col("row_no") >= FIRST_DATA_ROW)
            .select("jurisdiction", "school_year", "source", "row_no", *scope,
                    F.size("cells").alias("width"), "cells"))


def layout_of(width: Column) -> Column:
    return (F.when(width == WIDTH_WITH_ID, F.lit("with_id"))
            .when(width == WIDTH_WITHOUT_ID, F.lit("without_id"))
            .otherwise(F.lit("rejected")))


def name_cells_by_layout(staged: DataFrame, counts: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Name the id, the name and the chosen counts by position; rows of rejected widths are left out.

    17 cells: id, name, 15 counts.  16 cells: name, 15 counts, null id.
    Every cell is trimmed of edge white space (empty becomes null); the count
    cells stay text.  They are trimmed as one array, exploded as a single element,
    so that a cell is trimmed once however often its column is used.
    """
    w = F.col("width")
    offset = w - F.lit(len(COUNT_COLUMNS))  # 2 with an id column, 1 without
    cells = {"id": F.when(w == WIDTH_WITH_ID, F.get("cells", 0)), "name": F.get("cells", offset - 1)}
    cells |= {c: F.get("cells", offset + i) for i, c in enumerate(COUNT_COLUMNS) if c in counts}
    keep = [c for c in staged.columns if c not in ("cells",)]
    trimmed = F.explode(F.array(F.transform(F.array(*cells.values()), trim_cell))).alias("cells")
    return (staged.filter(w.isin(*ACCEPTED_WIDTHS)).select(*keep, trimmed)
            .select(*keep, *[F.get("cells", i).alias(c) for i, c in enumerate(cells)]))


def rejected_sources(staged: DataFrame) -> DataFrame:
    """Workbooks whose sheet width is neither 16 nor 17, with the widths seen."""
    return (staged.filter(~F.col("width").isin(*ACCEPTED_WIDTHS))
            .groupBy("source").agg(F.array_sort(F.collect_set("width")).alias("widths")))


def workbook_layout_profile(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per source: width, layout, row counts of the latest delivery and load history."""
    loads = rows.groupBy("source").agg(
        F.countDistinct("loaded_at").alias("n_loads"),
        F.max("loaded_at").alias("latest_load"))
    latest = latest_deliveries(rows.select("source", "row_no", "cells", "loaded_at"))
    prof = latest.groupBy("source").agg(
        F.max(F.size("cells")).alias("width"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("row_no") >= FIRST_DATA_ROW, 1)).alias("n_data_rows"))
    m = manifest.select("source", "jurisdiction", "school_year")
    return (prof.join(loads, "source").join(m, "source", "left")
            .select("source", "jurisdiction", "school_year",
                    F.col("width").cast("int").alias("width"),
                    layout_of(F.col("width")).alias("layout"),
                    "n_rows", "n_data_rows", "n_loads", "latest_load"))


def workbook_year_validation(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each jurisdiction-year must list exactly one workbook that has rows."""
    with_rows = rows.select("source").distinct().withColumn("has_rows", F.lit(1))
    listed = (manifest.select("jurisdiction", "school_year", "source")
              .join(with_rows, "source", "left")
              .groupBy("jurisdiction", "school_year")
              .agg(F.count(F.lit(1)).alias("n_sources"),
                   F.count("has_rows").alias("n_with_rows"),
                   F.min("source").alias("any_source")))
    listed = listed.select(
        "jurisdiction", "school_year",
        F.when(F.col("n_sources") == 1, F.col("any_source")).alias("source"),
        "n_sources", "n_with_rows",
        F.when(F.col("n_sources") > 1, "ambiguous")
         .when(F.col("n_with_rows") == 0, "missing")
         .otherwise("ok").alias("status"))
    unlisted = (with_rows.join(manifest.select("source"), "source", "left_anti")
                .select(F.lit(None).cast("string").alias("jurisdiction"),
                        F.lit(None).cast("int").alias("school_year"),
                        "source",
                        F.lit(0).cast("bigint").alias("n_sources"),
                        F.lit(1).cast("bigint").alias("n_with_rows"),
                        F.lit("unlisted").alias("status")))
    return listed.unionByName(unlisted)


def duplicate_load_report(rows: DataFrame) -> DataFrame:
    """Deliveries holding repeated identical rows."""
    per_row = rows.groupBy("source", "loaded_at", "row_no", "cells").agg(
        F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("source", "loaded_at")
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .filter(F.col("n_rows") > F.col("n_distinct"))
            .withColumn("extra_rows", F.col("n_rows") - F.col("n_distinct")))


def late_revision_report(rows: DataFrame) -> DataFrame:
    """Workbooks delivered again later: delay and number of changed rows."""
    loads = (rows.groupBy("source")
             .agg(F.countDistinct("loaded_at").alias("n_loads"),
                  F.min("loaded_at").alias("first_load"),
                  F.max("loaded_at").alias("latest_load"))
             .filter(F.col("n_loads") >= 2))
    ends = (rows.select("source", "row_no", "cells", "loaded_at")
            .join(loads.select("source", "first_load", "latest_load"), "source")
            .filter((F.col("loaded_at") == F.col("first_load"))
                    | (F.col("loaded_at") == F.col("latest_load"))))
    # One row per (source, row_no): the cells of the first and the latest load.
    per_row = ends.groupBy("source", "row_no").agg(
        F.max(F.when(F.col("loaded_at") == F.col("first_load"), F.lit(1))).alias("in_first"),
        F.max(F.when(F.col("loaded_at") == F.col("latest_load"), F.lit(1))).alias("in_latest"),
        F.min(F.when(F.col("loaded_at") == F.col("first_load"), F.col("cells"))).alias("first_cells"),
        F.min(F.when(F.col("loaded_at") == F.col("latest_load"), F.col("cells"))).alias("latest_cells"))
    changed = per_row.groupBy("source").agg(F.count(F.when(
        F.col("in_first").isNull() | F.col("in_latest").isNull()
        | ~F.col("first_cells").eqNullSafe(F.col("latest_cells")), 1)).alias("changed_rows"))
    return (loads.join(changed, "source", "left")
            .select("source", "n_loads", "first_load", "latest_load",
                    F.timestamp_diff("DAY", "first_load", "latest_load").cast("int").alias("days_late"),
                    F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows")))
