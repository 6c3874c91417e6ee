"""Releases appear whole or not at all; labels without a county find the closest one; dropped rows are complete."""

import os

import pytest

from panelwright.operators import reconcile
from panelwright.plans import enrolment, release, reports
from panelwright.plans.reconcile import ReconcileInputs


def test_tables_of_a_release_equal_their_jobs(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    listed = {r.table_name: r for r in release.publish_audit(spark, tables, str(tmp_path)).collect()}
    folder = release.current_release(spark, str(tmp_path))
    assert sorted(listed) == sorted(release.TABLES)
    for job in (reports.fiscal_capacity_panel, enrolment.workbook_value_quarantine, enrolment.county_adm_3yr):
        wanted = job(spark, tables)
        written = spark.read.parquet(f"{folder}/{job.__name__}").select(wanted.columns)
        rows = lambda frame: sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in frame.collect())
        assert rows(written) == rows(wanted)
        assert listed[job.__name__].n_rows == written.count()


def test_tables_of_a_release_share_one_reading_of_the_cells(spark, data_root):
    inputs = ReconcileInputs(spark, os.path.join(data_root, "sf0.001"))
    inputs.store(unread=True)
    read = [f for table in release.audit_tables(inputs).values() for f in table.inputFiles()]
    assert read and not any(name in f for f in read for name in ("workbook_rows", "report_cells"))


def test_a_failed_run_leaves_the_last_release(spark, tmp_path):
    root, number = str(tmp_path / "audit"), spark.range(3).selectExpr("id as n")
    assert release.current_release(spark, root) is None
    release.publish_release(root, {"a": number, "b": number})
    before = release.current_release(spark, root)
    with pytest.raises(Exception):
        release.publish_release(root, {"a": number.limit(1), "b": number.selectExpr("raise_error('made up for the test') as n")})
    assert release.current_release(spark, root) == before
    assert [spark.read.parquet(f"{before}/{t}").count() for t in "ab"] == [3, 3]
    release.publish_release(root, {"a": number.limit(1), "b": number.limit(2)})
    after = release.current_release(spark, root)
    assert after != before and [spark.read.parquet(f"{after}/{t}").count() for t in "ab"] == [1, 2]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_labels_find_the_closest_counties(spark):
    counties = [("A", "oak", "01"), ("A", "ash", "02"), ("A", "ask", "03"), ("A", "elm hill", "04"), ("A", "élm", "05")]
    labels = ["Oak", " Oak", "ELM  Hill  County", "As", "As", "Elm", "Birchwood", "Oak County"]
    rows = [("A", x) for x in labels] + [("B", "Oak")]
    got = reconcile.county_label_suggestions(
        spark.createDataFrame(rows, "jurisdiction string, county string"),
        spark.createDataFrame(counties + counties[:1], "jurisdiction string, county string, county_id string")).collect()
    wanted = [("B", "Oak", 1, None, None, None)]
    for label in set(labels) - {"Oak"}:
        plain = " ".join(label.lower().split()).replace(" county", "", 1)
        far = {c: distance(plain, c[1]) for c in counties}
        wanted += [("A", label, labels.count(label), c[1], c[2], d) for c, d in far.items() if d == min(far.values())]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, wanted))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_every_workbook_row_is_in_the_panel_or_listed_as_dropped(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows, listed = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("workbook_rows", "workbook_manifest"))
    rows.createOrReplaceTempView("deliveries")
    considered = spark.sql("""select distinct source, row_no from deliveries join
        (select source, max(loaded_at) loaded_at from deliveries group by source) using (source, loaded_at)
        where row_no >= 5 and size(cells) in (16, 17)""").join(listed.select("source"), "source", "left_semi")
    key = lambda frame: {tuple(r) for r in frame.select("source", "row_no").collect()}
    dropped = enrolment.dropped_workbook_rows(spark, folder)
    kept = key(enrolment.enrolment_panel(spark, folder))
    assert kept.isdisjoint(key(dropped)) and kept | key(dropped) == key(considered)
    assert dropped.count() == len(key(dropped))
    assert dropped.filter("reason = 'several_workbooks'").count() > 0 or tables == "odd"
