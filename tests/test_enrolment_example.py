"""The enrolment chain on a small jurisdiction whose results are known by hand."""

import pytest

from panelwright.plans import enrolment, reconcile
from tests.builders import worked_example


@pytest.fixture()
def example(spark, tables_dir):
    worked_example(spark, tables_dir)
    return tables_dir


def test_crosswalk(spark, example):
    got = sorted(tuple(r) for r in enrolment.county_crosswalk(spark, example)
                 .select("county", "county_id").collect())
    assert got == [("anderson", "01"), ("davidson", "23"), ("shelby", "79"), ("state", "98")]


def test_panel_normalises_and_backfills(spark, example):
    rows = {(r.school_year, r.name): r for r in enrolment.enrolment_panel(spark, example).collect()}
    assert rows[(2013, "anderson county")].id == "010"          # trimmed, lower-cased, padded
    assert rows[(2012, "shelby county")].id == "794"            # rule override on an id-less row
    assert rows[(2013, "shelby county")].id == "794"
    assert rows[(2012, "clinton")].id == "011"                  # backfilled from later years
    assert rows[(2012, "closed city")].id is None               # never resolved
    assert rows[(2013, "clinton")].adm_tot is None              # '*' is not a number
    assert rows[(2014, "anderson county")].adm_tot == 120.0     # latest delivery wins
    assert all("grand total" not in r[1] for r in rows)
    assert len(rows) == 15


def test_sums_and_trailing_mean(spark, example):
    sums = {(r.county_id, r.school_year): r.adm
            for r in enrolment.sum_by_county_year(spark, example).collect()}
    assert sums[("01", 2012)] == 110 and sums[("01", 2013)] == 110 and sums[("01", 2014)] == 132
    assert sums[("23", 2012)] == 1000 and sums[("23", 2013)] == 1050
    assert sums[("23", 2014)] == 1080
    assert sums[("79", 2012)] == 2000 and sums[("79", 2013)] == 2270 and sums[("79", 2014)] == 2360


def test_flagship(spark, example):
    out = {(r.county_id, r.fy): r.adm_calculated
           for r in enrolment.county_adm_3yr(spark, example).collect()}
    assert len(out) == 9
    assert out[("01", 2014)] is None and out[("01", 2015)] is None
    assert out[("01", 2016)] == pytest.approx(352 / 3)
    assert out[("23", 2016)] == pytest.approx(3130 / 3)
    assert out[("79", 2016)] == pytest.approx(2210)


def test_ledger_entries_lost(spark, example):
    got = {r.entry_id: r.reason for r in enrolment.ledger_unmatched_entries(spark, example).collect()}
    assert got == {5: "null_total", 6: "no_row"}


def test_reconciliation(spark, example):
    rows = {r.county_id: r for r in reconcile.adm_reconciliation(spark, example).collect()}
    assert set(rows) == {"01", "23", "79"}
    assert rows["01"].diff == 0 and rows["01"].pct_diff == 0
    assert rows["23"].diff == -3 and rows["23"].pct_diff == pytest.approx(-0.288462, abs=1e-6)
    assert rows["79"].diff == 0
    assert [r.county_id for r in reconcile.adm_discrepancies(spark, example).collect()] == ["23"]
    unmatched = {r.label: r.reason
                 for r in reconcile.unmatched_published_counties(spark, example).collect()}
    assert unmatched["Nowhere"] == "no_county"


def test_queries_keep_nothing_in_memory(spark, example):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    enrolment.sum_by_county_year(spark, example).collect()
    reconcile.adm_reconciliation(spark, example).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
