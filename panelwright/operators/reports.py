"""The published fiscal-capacity panel, cleaned from extracted report rows.

Report rows arrive as arrays of text cells (one array per table row of a
report page).  A manifest gives each report its jurisdiction, fiscal year and
the inclusive page range of the county table.  Everything here is a
projection, a filter, or a small equi-join on ``source``, so the panel is
built in one pass without a shuffle besides the manifest join (broadcast by
AQE when the manifest is measured small, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.text import is_unparsable, parse_plain_number, strip_number_format

# The 11 measures of a county row, in cell order after the county label.
MEASURES = [
    "rev_pp", "prop_pp", "sales_pp", "pci", "res_farm_assess_ratio_pct",
    "adm_pop_ratio_pct", "fc_pp", "adm", "tot_fc", "fc_index", "prior_fy_fc_index_pct",
]
# Ratios printed as percents and stored as fractions; the two index columns
# stay as printed.
PERCENT_MEASURES = ["res_farm_assess_ratio_pct", "adm_pop_ratio_pct"]
# Number of cells of a well-formed row: the label and the 11 measures.
ROW_WIDTH = 1 + len(MEASURES)
# Labels of rows that repeat the header or summarise the counties.
HEADER_LABEL = "County Area"
SUMMARY_LABELS = ["Statewide", "Min", "Max"]
NOT_COUNTY_LABELS = ["", HEADER_LABEL, *SUMMARY_LABELS]

ROW_KEY = ["source", "page", "row_no"]


def in_page_range(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """The rows that lie in a listed report's page range, unchanged."""
    m, c = manifest.alias("m"), cells.alias("c")
    inside = (F.col("c.source") == F.col("m.source")) & F.col("c.page").between(F.col("m.start_page"), F.col("m.stop_page"))
    return c.join(m, inside, "left_semi")


def report_page_scan(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows inside each listed report's page range, tagged with jurisdiction and fy."""
    m = manifest.select("source", "jurisdiction", "fy", "start_page", "stop_page")
    return (cells.join(m, "source", "inner")
            .filter(F.col("page").between(F.col("start_page"), F.col("stop_page")))
            .select("source", "jurisdiction", "fy", "page", "row_no", "cells"))


def extract_contents(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """(source, content): a hash of each extract's rows, in any order, and of its manifest entry."""
    def hashed(df: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*df.columns).cast("decimal(38,0)")
        return df.groupBy("source").agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))

    found = hashed(cells.select("source", "page", "row_no", "cells"), "found")
    listed = hashed(manifest.select("source", "jurisdiction", "fy", "start_page", "stop_page"), "listed")
    return found.join(listed, "source", "left").select("source", F.xxhash64("found", "listed").alias("content"))


def label_of(cells: Column) -> Column:
    return F.get(cells, 0)


def is_county_label(label: Column) -> Column:
    return label.isNotNull() & ~label.isin(*NOT_COUNTY_LABELS)


def parsed_rows(scan: DataFrame) -> DataFrame:
    """Well-formed (12-cell) rows with the label and the 11 parsed measures."""
    # Cleaned first and exploded as a single element, so that each cell is cleaned and parsed once.
    cleaned = F.transform(F.slice("cells", 2, len(MEASURES)), strip_number_format)
    values = F.explode(F.array(F.transform(cleaned, parse_plain_number))).alias("values")
    measures = []
    for i, m in enumerate(MEASURES):
        v = F.get("values", i)
        if m in PERCENT_MEASURES:
            v = v / F.lit(100.0)
        measures.append(v.alias(m))
    others = ["fy", "source", "page", "row_no"]
    return (scan.filter(F.size("cells") == ROW_WIDTH)
            .select("jurisdiction", label_of(F.col("cells")).alias("county"), values, *others)
            .select("jurisdiction", "county", *measures, *others))


def fiscal_capacity_panel(scan: DataFrame) -> DataFrame:
    """County x fiscal-year rows: headers, blanks and summary rows dropped."""
    return parsed_rows(scan).filter(is_county_label(F.col("county")))


def panel_long(panel: DataFrame) -> DataFrame:
    """One row per county row and measure (nulls kept)."""
    return (panel.unpivot(["jurisdiction", "county", "fy", "source", "page", "row_no"],
                          MEASURES, "variable", "value"))


def fc_summary_stats(scan: DataFrame) -> DataFrame:
    """Published Statewide, Min and Max rows as long rows, nulls kept."""
    rows = parsed_rows(scan).filter(F.col("county").isin(*SUMMARY_LABELS))
    return (rows.unpivot(["jurisdiction", "county", "fy", "source", "page", "row_no"],
                         MEASURES, "variable", "published_value")
            .select("jurisdiction", "county", "fy", "variable", "published_value",
                    "source", "page", "row_no"))


def measure_cells(scan: DataFrame) -> DataFrame:
    """Well-formed rows exploded to (column, raw) cells of the 11 measures."""
    cells = F.array(*[F.struct(F.lit(m).alias("column"), F.get("cells", i).alias("raw"))
                      for i, m in enumerate(MEASURES, start=1)])
    return (scan.filter(F.size("cells") == ROW_WIDTH)
            .select(*ROW_KEY, "jurisdiction", "fy",
                    label_of(F.col("cells")).alias("county"), F.inline(cells)))


def measure_text_parse(scan: DataFrame) -> DataFrame:
    """Every measure cell with its cleaned text and parsed value (unscaled)."""
    return (measure_cells(scan)
            .withColumn("cleaned", strip_number_format(F.col("raw")))
            .withColumn("value", parse_plain_number(F.col("cleaned")))
            .select(*ROW_KEY, "column", "raw", "cleaned", "value"))


def report_row_quarantine(scan: DataFrame) -> DataFrame:
    """In-range county rows that cannot enter the panel cleanly, one row per problem."""
    county_rows = scan.filter(is_county_label(label_of(F.col("cells"))))
    width = (county_rows.filter(F.size("cells") != ROW_WIDTH)
             .select(*ROW_KEY, "jurisdiction", "fy",
                     label_of(F.col("cells")).alias("county"),
                     F.lit("width").alias("reason"),
                     F.lit(None).cast("string").alias("column"),
                     F.lit(None).cast("string").alias("raw")))
    bad = (measure_cells(county_rows).filter(is_unparsable(F.col("raw")))
           .select(*ROW_KEY, "jurisdiction", "fy", "county",
                   F.lit("unparsable").alias("reason"), "column", "raw"))
    return width.unionByName(bad)


def report_source_coverage(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per extract: pages expected and found, rows in and out of range, county rows."""
    m = manifest.select("source", "jurisdiction", "fy", "start_page", "stop_page")
    tagged = (cells.join(m.select("source", "start_page", "stop_page"), "source", "left")
              .withColumn("in_range", F.coalesce(
                  F.col("page").between(F.col("start_page"), F.col("stop_page")), F.lit(False))))
    label = label_of(F.col("cells"))
    found = tagged.groupBy("source").agg(
        F.countDistinct(F.when(F.col("in_range"), F.col("page"))).alias("pages_found"),
        F.count(F.when(F.col("in_range"), 1)).alias("rows_in_range"),
        F.count(F.when(~F.col("in_range"), 1)).alias("rows_out_of_range"),
        F.count(F.when(F.col("in_range") & (F.size("cells") == ROW_WIDTH)
                       & is_county_label(label), 1)).alias("county_rows"))
    listed = F.col("start_page").isNotNull()
    return (m.join(found, "source", "full")
            .select("source", "jurisdiction", "fy",
                    listed.alias("in_manifest"),
                    F.when(listed, F.col("stop_page") - F.col("start_page") + 1)
                     .cast("int").alias("pages_expected"),
                    F.when(listed, F.coalesce("pages_found", F.lit(0))).cast("int")
                     .alias("pages_found"),
                    F.coalesce("rows_in_range", F.lit(0)).cast("bigint").alias("rows_in_range"),
                    F.coalesce("rows_out_of_range", F.lit(0)).cast("bigint")
                     .alias("rows_out_of_range"),
                    F.coalesce("county_rows", F.lit(0)).cast("bigint").alias("county_rows")))


def relative_match(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """True when a and b agree within ``rel`` relative; null if either is null."""
    return F.when(a.isNotNull() & b.isNotNull(),
                  F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))


def summary_check(panel: DataFrame, summary: DataFrame) -> DataFrame:
    """Published Min, Max and Statewide against values computed from county rows."""
    keys = ["jurisdiction", "fy", "variable"]
    computed = (panel_long(panel).groupBy(*keys)
                .agg(F.min("value").alias("computed_min"),
                     F.max("value").alias("computed_max"),
                     F.avg("value").alias("computed_mean")))
    first = (summary.groupBy(*keys, "county")
             .agg(F.min_by("published_value", F.struct("page", "row_no")).alias("v")))
    published = first.groupBy(*keys).agg(
        F.max(F.when(F.col("county") == "Min", F.col("v"))).alias("published_min"),
        F.max(F.when(F.col("county") == "Max", F.col("v"))).alias("published_max"),
        F.max(F.when(F.col("county") == "Statewide", F.col("v"))).alias("published_statewide"))
    return (computed.join(published, keys, "full")
            .withColumn("min_match", relative_match(F.col("published_min"), F.col("computed_min")))
            .withColumn("max_match", relative_match(F.col("published_max"), F.col("computed_max")))
            .select(*keys, "computed_min", "computed_max", "computed_mean", "published_min",
                    "published_max", "published_statewide", "min_match", "max_match"))


def prior_index_consistency(panel: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Prior-year index of each row against last year's index of the same label."""
    cur = panel.select("jurisdiction", "county", "fy", "prior_fy_fc_index_pct")
    prev = panel.select("jurisdiction", "county", (F.col("fy") + 1).alias("fy"),
                        F.col("fc_index").alias("index_last_year"))
    diff = F.col("prior_fy_fc_index_pct") - F.col("index_last_year")
    return (cur.join(prev, ["jurisdiction", "county", "fy"], "inner")
            .select("jurisdiction", "county", "fy",
                    F.col("prior_fy_fc_index_pct").alias("prior_reported"),
                    "index_last_year", diff.alias("difference"))
            .withColumn("consistent", F.abs("difference") <= F.lit(tolerance)))


def fiscal_capacity_identity_audit(panel: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Rows where total capacity differs from per-pupil capacity times ADM."""
    expected = F.col("fc_pp") * F.col("adm")
    return (panel.filter(F.col("fc_pp").isNotNull() & F.col("adm").isNotNull()
                         & F.col("tot_fc").isNotNull())
            .withColumn("expected", expected)
            .withColumn("gap", F.col("tot_fc") - F.col("expected"))
            .filter(F.abs("gap") > F.lit(tolerance))
            .withColumn("rel_gap", F.when(F.col("expected") != 0,
                                          F.col("gap") / F.col("expected")))
            .select(*ROW_KEY, "jurisdiction", "county", "fy", "tot_fc", "expected", "gap",
                    "rel_gap"))


def fc_index_total_by_year(panel: DataFrame) -> DataFrame:
    return (panel.groupBy("jurisdiction", "fy")
            .agg(F.count(F.lit(1)).alias("n_counties"),
                 F.sum("fc_index").alias("index_sum"),
                 F.sum("tot_fc").alias("tot_fc_sum"),
                 F.count(F.when(F.col("fc_index").isNull(), 1)).alias("n_null_index")))


def panel_duplicate_counties(panel: DataFrame) -> DataFrame:
    """Labels printed more than once in one report; whether the copies agree."""
    values = F.struct(*[F.col(m) for m in MEASURES])
    return (panel.groupBy("jurisdiction", "fy", "county")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(values).alias("lo"), F.max(values).alias("hi"))
            .filter(F.col("n_rows") >= 2)
            .select("jurisdiction", "fy", "county", "n_rows",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def period_range(panel: DataFrame) -> DataFrame:
    """Every fiscal year between each jurisdiction's first and last, gaps marked."""
    counts = panel.groupBy("jurisdiction", "fy").agg(F.count(F.lit(1)).alias("n"))
    span = (counts.groupBy("jurisdiction")
            .agg(F.min("fy").alias("lo"), F.max("fy").alias("hi"))
            .select("jurisdiction", F.explode(F.sequence("lo", "hi")).alias("fy")))
    return (span.join(counts, ["jurisdiction", "fy"], "left")
            .select("jurisdiction", "fy", F.col("n").isNotNull().alias("has_rows"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))


def approx_measure_quantiles(panel: DataFrame,
                             measures: tuple[str, ...] = ("rev_pp", "prop_pp", "sales_pp",
                                                          "pci", "fc_pp"),
                             probs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per fiscal year and measure (rank error 1/accuracy).

    ``percentile_approx`` merges per-partition sketches, so a year holding
    most of the rows is still aggregated in parallel.
    """
    long = (panel.select("fy", *measures)
            .unpivot(["fy"], list(measures), "variable", "value")
            .filter(F.col("value").isNotNull()))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    agg = long.groupBy("fy", "variable").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("n_values"))
    return agg.select("fy", "variable",
                      F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
                      "n_values")


def statewide_weighted_check(panel: DataFrame, summary: DataFrame) -> DataFrame:
    """Published Statewide values against plain and ADM-weighted county means.

    Per (jurisdiction, fy, variable): the Statewide value printed first in the
    report, the plain mean of the county rows, the mean weighted by each
    county's ADM (rows with both present), and the gaps of both means.  A
    statewide per-pupil figure is a ratio of totals, which the ADM-weighted
    mean reproduces when the published ADM is the weight.
    """
    keys = ["jurisdiction", "fy", "variable"]
    long = panel_long(panel).join(
        panel.select("source", "page", "row_no", F.col("adm").alias("weight")),
        ["source", "page", "row_no"])
    both = F.col("value").isNotNull() & F.col("weight").isNotNull()
    # Null, not an error, when a report's weights are all 0.
    means = long.groupBy(*keys).agg(
        F.avg("value").alias("plain_mean"),
        F.try_divide(F.sum(F.when(both, F.col("value") * F.col("weight"))),
                     F.sum(F.when(both, F.col("weight")))).alias("adm_weighted_mean"))
    statewide = (summary.filter(F.col("county") == "Statewide").groupBy(*keys)
                 .agg(F.min_by("published_value", F.struct("page", "row_no"))
                      .alias("published_statewide")))
    return (statewide.join(means, keys, "inner")
            .select(*keys, "published_statewide", "plain_mean", "adm_weighted_mean",
                    (F.col("published_statewide") - F.col("plain_mean")).alias("plain_gap"),
                    (F.col("published_statewide") - F.col("adm_weighted_mean"))
                    .alias("weighted_gap")))
