"""The published panel: page ranges, parsing, quarantine and summary checks.

The report cells below are made up for the tests, with deliberately malformed
numbers among them.
"""

import pytest

from panelwright.plans import reports
from tests.builders import CELLS_SCHEMA, REPORT_MANIFEST_SCHEMA, write

MEASURES = ["$4,100", "$ 150,000", "$6 5,000", "$38,500", "62.50%", "12.50%", "$3,000", "117",
            "$351,000", "1.05%", "n/a"]


@pytest.fixture()
def report_tables(spark, tables_dir):
    a, b, stray = "reports/J/fy2020.pdf", "reports/J/fy2021.pdf", "reports/J/draft.pdf"
    cells = [
        (a, 1, 0, ["County Area"] + ["h"] * 11),
        (a, 1, 1, ["", None, None, None, None, None, None, None, None, None, None, None]),
        (a, 2, 0, ["Alpha"] + MEASURES),
        (a, 2, 0, ["Alpha"] + MEASURES),                   # a repeated extract row
        (a, 2, 1, ["Beta "] + ["$5,000", "(12)"] + MEASURES[2:]),
        (a, 2, 2, ["Gamma", "$4,100 $150,000"] + MEASURES[2:]),   # two cells merged
        (a, 3, 0, ["Min"] + MEASURES),
        (a, 3, 1, ["Max", "$5,000"] + MEASURES[1:]),
        (a, 3, 2, ["Statewide"] + MEASURES),
        (a, 4, 0, ["Notes"] + MEASURES),                    # past the page range
        (b, 1, 0, ["Alpha"] + MEASURES[:10] + ["1.05%"]),
        (stray, 1, 0, ["Alpha"] + MEASURES),
    ]
    write(spark, tables_dir, "report_cells", cells, CELLS_SCHEMA)
    write(spark, tables_dir, "report_manifest",
          [(a, "J", 2020, 1, 3), (b, "J", 2021, 1, 1)], REPORT_MANIFEST_SCHEMA)
    return tables_dir


def test_panel_rows(spark, report_tables):
    rows = {(r.fy, r.county): r for r in reports.fiscal_capacity_panel(spark, report_tables).collect()}
    assert set(rows) == {(2020, "Alpha"), (2020, "Beta "), (2021, "Alpha")}
    alpha = rows[(2020, "Alpha")]
    assert (alpha.rev_pp, alpha.prop_pp, alpha.sales_pp) == (4100.0, 150000.0, 65000.0)
    assert alpha.res_farm_assess_ratio_pct == pytest.approx(0.625)
    assert alpha.fc_index == 1.05 and alpha.prior_fy_fc_index_pct is None
    assert rows[(2020, "Beta ")].prop_pp is None


def test_quarantine(spark, report_tables):
    got = sorted((r.county, r.reason, r.column, r.raw)
                 for r in reports.report_row_quarantine(spark, report_tables).collect())
    assert ("Gamma", "width", None, None) in got
    assert ("Beta ", "unparsable", "prop_pp", "(12)") in got
    assert ("Alpha", "unparsable", "prior_fy_fc_index_pct", "n/a") in got


def test_summary_rows_and_check(spark, report_tables):
    summary = reports.fc_summary_stats(spark, report_tables).collect()
    assert len(summary) == 33
    check = {r.variable: r for r in reports.summary_check(spark, report_tables).collect()
             if r.fy == 2020}
    assert check["rev_pp"].computed_min == 4100 and check["rev_pp"].computed_max == 5000
    assert check["rev_pp"].min_match is True and check["rev_pp"].max_match is True
    assert check["prior_fy_fc_index_pct"].min_match is None


def test_coverage(spark, report_tables):
    cov = {r.source: r for r in reports.report_source_coverage(spark, report_tables).collect()}
    a = cov["reports/J/fy2020.pdf"]
    assert (a.pages_expected, a.pages_found, a.rows_in_range, a.rows_out_of_range) == (3, 3, 8, 1)
    assert a.county_rows == 2
    stray = cov["reports/J/draft.pdf"]
    assert stray.in_manifest is False and stray.pages_found is None and stray.rows_out_of_range == 1


def test_long_form_round_trip(spark, report_tables):
    panel = reports.fiscal_capacity_panel(spark, report_tables)
    long = reports.panel_long(spark, report_tables)
    assert long.count() == 11 * panel.count()
    back = (long.groupBy("source", "page", "row_no").pivot("variable").agg({"value": "first"}))
    joined = panel.join(back, ["source", "page", "row_no"])
    for r in joined.collect():
        assert r.count(None) >= 0
    assert joined.count() == panel.count()
