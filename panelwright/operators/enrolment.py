"""The enrolment panel: typed school-system rows per school year.

Steps, in order: latest delivery per workbook, manifest binding, data rows,
edge trimming, naming by layout, lower-cased names, zero-padded ids, the
``id_for_name`` rule override, name filters, number parsing, and finally
backfilling of ids for rows printed without one (id-less layouts) from the
(name, id) pairs seen in other years of the same jurisdiction.

Rule tables are tiny and per jurisdiction; they join as broadcast hash joins
under AQE's size check.  Backfill joins id-less rows to the distinct
(name, id) pairs on (jurisdiction, name); a name carried by many ids (a
charter network present in many counties) multiplies rows on purpose, which is
bounded by the number of ids per name inside one jurisdiction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import (code_prefix, contains_any, pad_code,
                                        parse_plain_number, remove_first)
from panelwright.operators.workbooks import (COUNT_COLUMNS, GRADE_COLUMNS,
                                             name_cells_by_layout, staged_rows)
from panelwright.sources.sinks import kept

# Substrings (after lower-casing) that mark rows which are not school systems:
# totals, the special school district rows and repeated title rows.
DROPPED_NAME_PATTERNS = ["grand total", "special school district", "average daily membership"]

# Kinds of per-jurisdiction key rules.
ID_FOR_NAME = "id_for_name"
COUNTY_FOR_ID = "county_for_id"
CROSSWALK_ROW = "crosswalk_row"

PANEL_KEY = ["jurisdiction", "school_year", "source", "row_no"]


def id_for_name_rules(rules: DataFrame) -> DataFrame:
    """(jurisdiction, name, forced_id): the smallest target per name."""
    return (rules.filter(F.col("kind") == ID_FOR_NAME)
            .groupBy("jurisdiction", F.col("match").alias("name"))
            .agg(F.min("target").alias("forced_id")))


def county_for_id_rules(rules: DataFrame) -> DataFrame:
    """(jurisdiction, id, county_override): county code reassignments."""
    return (rules.filter(F.col("kind") == COUNTY_FOR_ID)
            .groupBy("jurisdiction", F.col("match").alias("id"))
            .agg(F.min("target").alias("county_override")))


def dropped_name(name: Column) -> Column:
    return contains_any(name, DROPPED_NAME_PATTERNS)


def named_rows(staged: DataFrame, counts: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Rows of accepted widths with lower-cased names and padded ids, counts as text."""
    return (name_cells_by_layout(staged, counts)
            .withColumn("name", F.lower("name"))
            .withColumn("id", pad_code(F.col("id"))))


def override_ids(named: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply ``id_for_name`` rules: a listed name takes the rule's id."""
    forced = id_for_name_rules(rules)
    return (named.join(forced, ["jurisdiction", "name"], "left")
            .withColumn("id", F.coalesce("forced_id", "id"))
            .drop("forced_id"))


def keep_systems(named: DataFrame) -> DataFrame:
    """Drop rows without a name and total/title rows."""
    return named.filter(F.col("name").isNotNull() & ~dropped_name(F.col("name")))


def parse_counts(df: DataFrame, unread: bool = False) -> DataFrame:
    """The count columns as numbers; with ``unread`` also an array of the cells that are not plain numbers."""
    counts = [c for c in COUNT_COLUMNS if c in df.columns]
    others = [c for c in df.columns if c not in counts]
    texts = F.array(*counts)
    # Exploding a single element parses each cell once however often its column is used.
    parsed = df.select(*others, texts.alias("texts"), F.explode(F.array(F.transform(texts, parse_plain_number))).alias("counts"))
    columns = {c: F.get("counts", i) for i, c in enumerate(counts)}
    out = [columns[c].alias(c) if c in columns else c for c in df.columns]
    if unread:
        names = F.array(*[F.lit(c) for c in counts])
        cells = F.arrays_zip(names.alias("column"), F.col("texts").alias("raw"), F.col("counts").alias("count"))
        out.append(F.filter(cells, lambda x: x["raw"].isNotNull() & x["count"].isNull()).alias("unread"))
    return parsed.select(*out)


def system_rows(staged: DataFrame, rules: DataFrame | None, unread: bool = False,
                counts: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Enrolment rows before backfill (override applied when rules are given); ``unread`` as in ``parse_counts``."""
    named = named_rows(staged, counts)
    if rules is not None:
        named = override_ids(named, rules)
    return parse_counts(keep_systems(named), unread)


def distinct_systems(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct (name, id) pairs with an id, per jurisdiction, with years seen."""
    return (rows.filter(F.col("id").isNotNull())
            .groupBy("jurisdiction", *scope, "name", "id")
            .agg(F.countDistinct("school_year").alias("n_years")))


def system_pairs(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct (name, id) pairs with an id: what backfill and the crosswalk need.

    A plain ``distinct`` (one shuffle of partial aggregates) instead of the
    year count of ``distinct_systems``.
    """
    return (rows.filter(F.col("id").isNotNull())
            .select("jurisdiction", *scope, "name", "id").distinct())


def backfill_ids(rows: DataFrame, systems: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Give id-less rows every id their name has; unmatched rows keep a null id.

    Only id-less rows are joined, so a name that most rows share moves no row that has
    its id.  ``rows`` are read twice: pass a stored table.
    """
    keys = ["jurisdiction", *scope, "name"]
    found = rows.filter(F.col("id").isNull()).drop("id").join(systems.select(*keys, "id"), keys, "left")
    return rows.filter(F.col("id").isNotNull()).unionByName(found)


def backfill_report(rows: DataFrame, systems: DataFrame) -> DataFrame:
    """The id-less rows with each candidate id and the number of candidates."""
    counts = systems.groupBy("jurisdiction", "name").agg(F.count(F.lit(1)).alias("n_candidates"))
    pairs = systems.select("jurisdiction", "name", "id")
    return (rows.filter(F.col("id").isNull())
            .select("jurisdiction", "school_year", "source", "row_no", "name")
            .join(pairs, ["jurisdiction", "name"], "left")
            .join(counts, ["jurisdiction", "name"], "left")
            .select("jurisdiction", "school_year", "source", "row_no", "name", "id",
                    F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates")))


PANEL_COLUMNS = ["jurisdiction", "school_year", "source", "row_no", "id", "name",
                 "county_id", *COUNT_COLUMNS]


def enrolment_panel_from_staged(staged: DataFrame, rules: DataFrame,
                                scope: Sequence[str] = ()) -> DataFrame:
    """Typed, backfilled system rows from staged sheet rows."""
    return enrolment_panel_from_rows(kept(system_rows(staged, rules), "system_rows"), scope)


def enrolment_panel_from_rows(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The panel from stored system rows (see ``backfill_ids``)."""
    panel = backfill_ids(rows, system_pairs(rows, scope), scope)
    return panel.withColumn("county_id", code_prefix(F.col("id"))).select(
        *PANEL_COLUMNS[:4], *scope, *PANEL_COLUMNS[4:])


def enrolment_panel(workbook_rows: DataFrame, manifest: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """The enrolment panel from workbook deliveries (latest delivery per workbook)."""
    return enrolment_panel_from_staged(staged_rows(workbook_rows, manifest), rules)


def county_crosswalk(systems: DataFrame, rules: DataFrame) -> DataFrame:
    """County names to two-digit codes: county-level systems plus configured rows."""
    county_systems = (systems.filter(F.col("id").endswith("0"))
                      .select("jurisdiction", "name", "id"))
    extra = (rules.filter(F.col("kind") == CROSSWALK_ROW)
             .select("jurisdiction", F.col("match").alias("name"), F.col("target").alias("id")))
    return (county_systems.unionByName(extra)
            .select("jurisdiction",
                    remove_first(F.col("name"), " county").alias("county"),
                    code_prefix(F.col("id")).alias("county_id")))


def reassign_counties(panel: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply ``county_for_id`` rules: listed systems count for another county."""
    moves = county_for_id_rules(rules)
    return (panel.join(moves, ["jurisdiction", "id"], "left")
            .withColumn("county_id", F.coalesce("county_override", "county_id"))
            .drop("county_override"))


def system_id_changes(rows: DataFrame) -> DataFrame:
    """Systems whose printed id changed between years (rows before overrides)."""
    per_id = (rows.filter(F.col("id").isNotNull())
              .groupBy("jurisdiction", "name", "id")
              .agg(F.min("school_year").alias("first_year"),
                   F.max("school_year").alias("last_year"),
                   F.count(F.lit(1)).alias("n_rows")))
    multi = (per_id.groupBy("jurisdiction", "name").agg(F.count(F.lit(1)).alias("n_ids"))
             .filter(F.col("n_ids") >= 2).drop("n_ids"))
    return per_id.join(multi, ["jurisdiction", "name"], "left_semi")


def ambiguous_system_names(rows: DataFrame, systems: DataFrame) -> DataFrame:
    """Names with several ids and the extra rows they cause during backfill."""
    multi = (systems.groupBy("jurisdiction", "name")
             .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
             .filter(F.col("n_ids") >= 2))
    idless = (rows.filter(F.col("id").isNull())
              .groupBy("jurisdiction", "name").agg(F.count(F.lit(1)).alias("n_idless_rows")))
    return (multi.join(idless, ["jurisdiction", "name"], "left")
            .withColumn("n_idless_rows", F.coalesce("n_idless_rows", F.lit(0)).cast("bigint"))
            .withColumn("extra_rows", F.col("n_idless_rows") * (F.col("n_ids") - 1))
            .select("jurisdiction", "name", "n_ids", "ids", "n_idless_rows", "extra_rows"))


def county_name_conflicts(crosswalk: DataFrame) -> DataFrame:
    """County codes with more than one crosswalk row."""
    return (crosswalk.groupBy("jurisdiction", "county_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("county")).alias("names"))
            .filter(F.col("n_rows") >= 2))


def dropped_workbook_rows(staged: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data rows the panel leaves out, with the first reason that applies.

    ``staged`` has the rows of all listed workbooks, also of years that list several.
    """
    several = (manifest.groupBy("jurisdiction", "school_year").agg(F.count(F.lit(1)).alias("n_listed"))
               .filter("n_listed > 1"))
    reason = (F.when(F.col("name").isNull(), "no_name")
              .when(dropped_name(F.col("name")), "pattern")
              .when(F.col("n_listed").isNotNull(), "several_workbooks"))
    return (named_rows(staged).join(several, ["jurisdiction", "school_year"], "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("jurisdiction", "school_year", "source", "row_no", "name", "reason",
                    F.col("adm_tot").alias("adm_tot_raw")))


def workbook_value_quarantine(rows: DataFrame) -> DataFrame:
    """Count cells with text that is not a plain number, one row per cell, from ``system_rows`` with ``unread`` cells."""
    return (rows.select("jurisdiction", "school_year", "source", "row_no", "name", F.inline("unread"))
            .drop("count"))


def grade_total_audit(panel: DataFrame) -> DataFrame:
    """Rows whose 14 grade counts do not add up to the printed total."""
    grades = F.array(*[F.col(c) for c in GRADE_COLUMNS])
    # Exploding a single element computes the counts once; filters on their sum would
    # otherwise be pushed down with a copy of all the parsing for every mention of it.
    parsed = panel.select("jurisdiction", "school_year", "source", "row_no", "id", "name", "adm_tot",
                          F.explode(F.array(grades)).alias("grades"))
    summed = parsed.select(
        "jurisdiction", "school_year", "source", "row_no", "id", "name", "adm_tot",
        F.when(~F.exists("grades", lambda x: x.isNull()),
               F.aggregate("grades", F.lit(0.0), lambda acc, x: acc + x)).alias("grade_sum"))
    return (summed.filter(F.col("adm_tot").isNotNull() & F.col("grade_sum").isNotNull())
            .withColumn("gap", F.col("adm_tot") - F.col("grade_sum"))
            .filter(F.abs("gap") > F.lit(0.01) * F.abs("adm_tot") + F.lit(0.5)))


def approx_distinct_systems(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (jurisdiction, id) per school year (HyperLogLog++)."""
    return (panel.filter(F.col("id").isNotNull())
            .groupBy("school_year")
            .agg(F.approx_count_distinct(F.concat_ws("\u0001", "jurisdiction", "id"), rsd)
                 .alias("approx_systems"),
                 F.count(F.lit(1)).alias("n_rows")))
