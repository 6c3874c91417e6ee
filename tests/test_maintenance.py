"""Upserts, streaming intake and revision history agree with batch recomputation."""

import uuid
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelwright.operators import county, enrolment, history, identity, ledger, workbooks
from panelwright.plans import enrolment as enrolment_plans
from panelwright.plans import maintenance
from panelwright.session import checkpoint_root
from panelwright.sources.tables import Tables
from panelwright.streaming import tables as T
from panelwright.streaming.workbooks import WorkbookStreamJob
from tests.builders import worked_example


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def fresh(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


@pytest.fixture()
def revised(spark, tables_dir):
    worked_example(spark, tables_dir, revision=True)
    return tables_dir


def test_workbook_upsert_keeps_latest_delivery(spark, revised):
    rows = Tables(spark, revised).workbook_rows()
    path = fresh(spark)
    got = maintenance.upsert_workbook_rows(spark, rows, path, batches=2)
    want = workbooks.latest_deliveries(rows).select(*T.ROW_COLUMNS)
    cols = ["source", "row_no", "loaded_at"]
    assert rows_of(got, cols) == rows_of(want, cols)
    # applying everything again, in one batch, changes nothing
    n_changes = spark.read.parquet(f"{path}/versions").count()
    again = maintenance.upsert_workbook_rows(spark, rows, path, batches=1)
    assert rows_of(again, cols) == rows_of(want, cols)
    assert spark.read.parquet(f"{path}/versions").count() == n_changes


DELIVERY = "source string, row_no int, cells array<string>, loaded_at timestamp"


def delivery(spark, source, day, row_nos):
    """Rows of one delivery, made up for the test."""
    return spark.createDataFrame([(source, n, [f"{day}-{n}"], datetime(2020, 1, day)) for n in row_nos], DELIVERY)


def held(spark, path):
    return sorted((r.source, r.row_no, r.cells[0]) for r in T.current_rows(spark, path, DELIVERY, "source").collect())


def test_deliveries_in_parts_late_and_shorter(spark):
    path = fresh(spark)
    T.merge_deliveries(spark, path, delivery(spark, "a", 2, [1, 2]).union(delivery(spark, "b", 1, [1])))
    T.merge_deliveries(spark, path, delivery(spark, "a", 2, [2, 3]))         # the rest of the same delivery
    T.merge_deliveries(spark, path, delivery(spark, "a", 1, [1, 2, 3, 4]))   # older than what is held
    assert held(spark, path) == [("a", 1, "2-1"), ("a", 2, "2-2"), ("a", 3, "2-3"), ("b", 1, "1-1")]
    T.merge_deliveries(spark, path, delivery(spark, "a", 3, [1]))
    assert held(spark, path) == [("a", 1, "3-1"), ("b", 1, "1-1")]


def test_a_stopped_change_loses_nothing_and_shows_nothing(spark):
    path = fresh(spark)
    T.merge_deliveries(spark, path, delivery(spark, "a", 1, [1, 2]))
    before = held(spark, path)
    new = delivery(spark, "a", 2, [1])
    failing = new.select("source", F.expr("raise_error('made up for the test')").cast("timestamp").alias("loaded_at"))
    with pytest.raises(Exception, match="made up for the test"):
        T.replace_rows(path, new, failing)   # stops after its rows are written
    assert spark.read.schema(DELIVERY).parquet(f"{path}/rows").count() == 3
    assert held(spark, path) == before
    T.merge_deliveries(spark, path, new)
    assert held(spark, path) == [("a", 1, "2-1")]


def test_stored_tables_do_not_grow_a_folder_per_key(spark):
    path, keys = fresh(spark), spark.range(500).select(F.concat(F.lit("J"), "id").alias("jurisdiction"))
    T.replace_jurisdictions(path, keys.withColumn("n", F.lit(1)), keys)
    T.replace_jurisdictions(path, keys.limit(0).withColumn("n", F.lit(1)), keys.filter("jurisdiction = 'J7'"))
    files = spark.read.parquet(f"{path}/rows").select(F.input_file_name()).distinct().count()
    assert files <= 16
    left = T.current_rows(spark, path, "jurisdiction string, n int", "jurisdiction")
    assert left.count() == 499 and left.filter("jurisdiction = 'J7'").isEmpty()


def test_registered_jobs_resume_in_their_folder(spark, revised):
    first = rows_of(maintenance.workbook_upsert(spark, revised), ["source", "row_no", "loaded_at"])
    folder = maintenance._folder(spark, "workbook_upsert", revised)
    n_changes = spark.read.parquet(f"{folder}/versions").count()
    assert rows_of(maintenance.workbook_upsert(spark, revised), ["source", "row_no", "loaded_at"]) == first
    assert spark.read.parquet(f"{folder}/versions").count() == n_changes


def test_panel_upsert_replaces_reports(spark, revised):
    t = Tables(spark, revised)
    got = maintenance.upsert_report_panel(spark, t.report_cells(), t.report_manifest(), fresh(spark))
    from panelwright.plans.reports import ReportInputs
    want = ReportInputs(spark, revised).panel()
    cols = ["source", "page", "row_no", "county", "adm"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_panel_upsert_writes_only_changed_reports(spark, revised):
    t, path = Tables(spark, revised), fresh(spark)
    manifest, cols = t.report_manifest(), ["source", "page", "row_no", "county", "adm", "fy"]
    first = rows_of(maintenance.upsert_report_panel(spark, t.report_cells_raw(), manifest, path), cols)
    n_changes = spark.read.parquet(f"{path}/versions").count()
    copies = t.report_cells_raw().union(t.report_cells_raw())   # the same rows, each twice
    assert rows_of(maintenance.upsert_report_panel(spark, t.report_cells_raw(), manifest, path), cols) == first
    assert spark.read.parquet(f"{path}/versions").count() == n_changes == 1
    assert rows_of(maintenance.upsert_report_panel(spark, copies, manifest, path), cols) == first
    later = manifest.withColumn("fy", F.col("fy") + 1)          # a corrected manifest entry, made up for the test
    again = rows_of(maintenance.upsert_report_panel(spark, t.report_cells_raw(), later, path), cols)
    assert again == [(*r[:-1], r[-1] + 1) for r in first]


def test_stream_types_the_rows_of_a_batch_once(spark, revised, monkeypatch):
    calls, typed = [], enrolment.system_rows
    monkeypatch.setattr(enrolment, "system_rows", lambda *a: calls.append(a) or typed(*a))
    job = WorkbookStreamJob(spark, revised, fresh(spark))
    job.run()
    assert len(calls) == 1 and job.panel().count() > 0 and job.county_adm().count() > 0


def test_stream_equals_batch(spark, revised):
    job = WorkbookStreamJob(spark, revised, fresh(spark))
    job.run()
    job.run()   # a restart finds nothing new and changes nothing
    cols = ["source", "row_no", "id", "adm_tot"]
    assert rows_of(job.panel(), cols) == rows_of(enrolment_plans.enrolment_panel(spark, revised), cols)
    cols = ["county_id", "school_year", "adm_calculated"]
    assert rows_of(job.county_adm(), cols) == rows_of(
        enrolment_plans.county_adm_3yr(spark, revised), cols)


def test_revision_history_matches_replay(spark, revised):
    t = Tables(spark, revised)
    rows, manifest, rules, led = t.workbook_rows(), t.workbook_manifest(), t.system_rules(), \
        t.adm_ledger()
    got = history.county_adm_revision_history(rows, manifest, rules, led).collect()
    times = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    # brute force: recompute the sums from the rows visible at every delivery time
    versions, last = [], {}
    for when in times:
        visible = rows.filter(F.col("loaded_at") <= F.lit(when))
        panel = enrolment.enrolment_panel(visible, manifest, rules)
        sums = county.sum_by_county_year(
            ledger.apply_adjustments(enrolment.reassign_counties(panel, rules), led))
        for r in sums.collect():
            key = (r.county_id, r.school_year)
            if key not in last or last[key] != pytest.approx(r.adm):
                versions.append((key, when, r.adm))
            last[key] = r.adm
    assert sorted((r.county_id, r.school_year, r.valid_from) for r in got) == \
        sorted((k[0], k[1], w) for k, w, _ in versions)
    current = {(r.county_id, r.school_year): r.adm for r in got if r.valid_to is None}
    assert current == pytest.approx({k: v for k, v in last.items()})


def test_identity_components_match_union_find(spark):
    pairs = [("J", "a", "001"), ("J", "a", "002"), ("J", "b", "002"), ("J", "c", "003"),
             ("J", "d", "004"), ("J", "e", "004"), ("J", "e", "005"), ("J", "f", "005"),
             ("K", "a", "009"), ("K", "z", "001")]
    systems = spark.createDataFrame(pairs, "jurisdiction string, name string, id string")
    got = {(r.jurisdiction, r.name, r.id): (r.identity, r.n_ids, r.n_names)
           for r in identity.system_identity_components(systems).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for j, n, i in pairs:
        parent[find((j, "n", n))] = find((j, "i", i))
    comps = {}
    for j, n, i in pairs:
        comps.setdefault(find((j, "i", i)), []).append((n, i))
    for j, n, i in pairs:
        members = comps[find((j, "i", i))]
        want = (min(m[1] for m in members), len({m[1] for m in members}),
                len({m[0] for m in members}))
        assert got[(j, n, i)] == want


def test_printed_systems_take_a_row_per_span_not_per_snapshot(spark):
    # Made-up deliveries: one system printed in snapshots 1-3, 2-4, 5-6 and 9, its workbooks overlapping.
    spans = spark.createDataFrame([("a", 1, 1, 3), ("b", 2, 2, 4), ("a", 5, 5, 6), ("c", 9, 9, 9)],
                                  "source string, loaded_at int, first int, last int")
    typed = spans.selectExpr("'J' AS jurisdiction", "'clinton' AS name", "'011' AS id", "source", "loaded_at")
    got = history.pair_spans(typed, spans)
    assert rows_of(got, ["name", "id", "first", "last"]) == [("clinton", "011", 1, 6), ("clinton", "011", 9, 9)]


def test_history_table_appends_and_closes_versions(spark, revised):
    t = Tables(spark, revised)
    rows, manifest, rules, led = t.workbook_rows(), t.workbook_manifest(), t.system_rules(), \
        t.adm_ledger()
    times = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    cut = times[len(times) // 2]
    path = fresh(spark)
    cols = ["jurisdiction", "county_id", "school_year", "valid_from", "valid_to", "adm"]

    empty = maintenance.update_revision_history(
        spark, rows.limit(0), manifest, rules, led, path)
    assert empty.count() == 0 and set(cols) <= set(empty.columns)
    early = rows_of(maintenance.update_revision_history(
        spark, rows.filter(F.col("loaded_at") < F.lit(cut)), manifest, rules, led, path), cols)
    final = maintenance.update_revision_history(spark, rows, manifest, rules, led, path)
    got = rows_of(final, cols)
    want = rows_of(history.county_adm_revision_history(rows, manifest, rules, led), cols)
    assert got == want
    # Versions closed before the later deliveries stay as they were; open ones
    # are closed by the first later version or stay open.
    assert {r for r in early if r[4] is not None} <= set(got)
    opened = {(r[0], r[1], r[2], r[3]) for r in got}
    assert {(r[0], r[1], r[2], r[3]) for r in early} <= opened
    closed_later = ({r[:4] for r in early if r[4] is None}
                    & {r[:4] for r in got if r[4] is not None})
    assert early and closed_later
    # Nothing new: the table and its list of changes stay as they are.
    n_changes = spark.read.parquet(f"{path}/versions").count()
    again = rows_of(maintenance.update_revision_history(spark, rows, manifest, rules, led, path),
                    cols)
    assert again == got
    assert spark.read.parquet(f"{path}/versions").count() == n_changes


def emptied(spark, folder, tables_dir):
    """The tables with a later delivery, made up for the test, that leaves each workbook only a heading row."""
    for name in ("workbook_manifest", "system_rules", "adm_ledger", "report_manifest", "report_cells"):
        try:
            Tables(spark, tables_dir).read(name).write.parquet(f"{folder}/{name}.parquet")
        except AnalysisException:
            continue  # the worked example has no reports
    rows = Tables(spark, tables_dir).workbook_rows()
    last = rows.agg(F.max("loaded_at")).first()[0]
    later = (rows.groupBy("source").agg(F.first("cells").alias("cells"))
             .withColumn("row_no", F.lit(1).cast(rows.schema["row_no"].dataType))
             .withColumn("loaded_at", F.lit(last) + F.expr("interval 1 day")))
    return rows, later.select(*rows.columns), last


def test_stream_and_history_follow_a_delivery_without_usable_rows(spark, revised):
    folder = fresh(spark)
    rows, later, last = emptied(spark, folder, revised)
    rows.write.parquet(f"{folder}/workbook_rows.parquet")
    job = WorkbookStreamJob(spark, folder, fresh(spark))
    job.run()
    assert job.panel().count() > 0 and job.county_adm().count() > 0
    later.write.mode("append").parquet(f"{folder}/workbook_rows.parquet")
    job.run()
    assert enrolment_plans.enrolment_panel(spark, folder).count() == 0
    assert job.panel().count() == 0 and job.county_adm().count() == 0

    t = Tables(spark, folder)
    again = rows.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1000 days"))
    every = t.workbook_rows().unionByName(again)
    versions = history.county_adm_revision_history(every, t.workbook_manifest(), t.system_rules(), t.adm_ledger())
    # Nothing was known in between, so every total that returns starts a new version.
    assert versions.filter(F.col("valid_from") > F.lit(last)).count() > 0
