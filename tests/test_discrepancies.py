"""Vintages and causes of differences against plain recomputation, one state of the deliveries at a time."""

import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from panelwright.operators.workbooks import GRADE_COLUMNS
from panelwright.plans import enrolment, reconcile
from panelwright.session import checkpoint_root

TABLES = ["workbook_manifest", "system_rules", "adm_ledger", "report_cells", "report_manifest"]


def close(a, b):
    return a is not None and b is not None and abs(a - b) <= 0.501


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def states(spark, folder, tmp_path_factory):
    """For every load time of the workbooks: reconciliation and trailing means over the rows loaded by then.

    Jurisdictions do not depend on each other, so each state is added as jurisdictions of its own.
    """
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    loads = defaultdict(set)
    for r in table("workbook_rows").join(table("workbook_manifest"), "source").select("jurisdiction", "loaded_at").distinct().collect():
        loads[r.jurisdiction].add(r.loaded_at)
    times = sorted(set().union(*loads.values()))
    numbered = spark.createDataFrame(list(enumerate(times)), "state int, until timestamp")
    at = str(tmp_path_factory.mktemp("states"))
    for name in [*TABLES, "workbook_rows"]:
        copies = table(name).crossJoin(numbered)
        if name == "workbook_rows":
            copies = copies.filter("loaded_at <= until")
        keys = {c: F.concat_ws("@", c, "state") for c in ("source", "jurisdiction") if c in copies.columns}
        copies.withColumns(keys).drop("state", "until").coalesce(4).write.parquet(f"{at}/{name}.parquet")
    out = {t: ([], []) for t in times}
    for i, job in enumerate((reconcile.adm_reconciliation, enrolment.county_adm_trailing_mean)):
        for r in job(spark, at).collect():
            jurisdiction, state = r.jurisdiction.split("@")
            out[times[int(state)]][i].append(Row(**{**r.asDict(), "jurisdiction": jurisdiction}))
    return loads, out


def test_vintage_is_the_state_with_most_agreement(spark, folder, states):
    loads, by_time = states
    got = {(r.jurisdiction, r.fy): (r.vintage, r.n_agree, r.n_compared, r.n_agree_latest)
           for r in reconcile.report_vintage(spark, folder).collect()}
    found = defaultdict(dict)
    for t, (rows, _) in by_time.items():
        for r in rows:
            if t in loads[r.jurisdiction]:
                found[r.jurisdiction, r.fy].setdefault(t, defaultdict(bool))[r.county_id] |= close(r.adm, r.adm_calculated)
    wanted = {}
    for key in got:
        counts = {t: (sum(c.values()), len(c)) for t, c in found[key].items()}
        best = max((n for n, _ in counts.values()), default=0)
        t = min((t for t, (n, _) in counts.items() if n == best), default=None)
        wanted[key] = (t, *counts[t], counts.get(max(loads[key[0]]), (0,))[0]) if best else (None, 0, 0, 0)
    assert got == wanted and any(v[0] for v in got.values())


def test_causes_are_found_by_leaving_out_each_amount(spark, folder, states):
    loads, by_time = states
    current = by_time[max(by_time)]
    rows, years = defaultdict(list), defaultdict(list)
    several = {(r.source, r.row_no) for r in enrolment.backfill_ids(spark, folder).collect() if r.n_candidates > 1}
    for r in enrolment.apply_adjustments(spark, folder).collect():
        rows[r.jurisdiction, r.county_id, r.school_year].append(r)
    for r in sorted(current[1], key=lambda r: r.school_year):
        years[r.jurisdiction, r.county_id].append(r.school_year)
    entries = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/adm_ledger.parquet").collect():
        entries[r.jurisdiction, r.id, r.school_year].append(r)
    then = defaultdict(list)
    for t, (_, means) in by_time.items():
        for r in means:
            if t < max(by_time):
                then[r.jurisdiction, r.county_id, r.fy].append(r.adm_calculated)
    wanted = {}
    for r in current[0]:
        if r.adm is None or r.adm_calculated is None or close(r.adm, r.adm_calculated):
            continue
        place = (r.jurisdiction, r.county_id)
        at = years[place].index(r.school_year)
        mine = [x for y in years[place][at - 2:at + 1] for x in rows[*place, y]]
        amounts = defaultdict(float)
        for x in mine:
            for e in entries[x.jurisdiction, x.id, x.school_year] if x.adm_tot is not None else []:
                amounts[e.entry_id] += e.delta
        wanted[r.jurisdiction, r.county, r.county_id, r.fy, r.adm] = (
            any(close(r.adm, x) for x in then[*place, r.fy]), sum(x.adm_tot is None for x in mine),
            sum((x.source, x.row_no) in several for x in mine),
            sorted({x.id for x in mine if x.adm_tot is not None and close(r.adm, r.adm_calculated - x.adm_tot / 3)}),
            sorted(i for i, d in amounts.items() if close(r.adm, r.adm_calculated - d / 3)))
    got = reconcile.discrepancy_causes(spark, folder).collect()
    assert {tuple(r)[:5]: tuple(r)[6:] for r in got} == wanted and len(got) == len(wanted) > 0


def test_only_needed_columns_are_stored_for_the_causes(spark, folder):
    stored = lambda: set(glob.glob(checkpoint_root(spark).removeprefix("file:") + "/panelwright/*/*"))
    before = stored()
    reconcile.discrepancy_causes(spark, folder)
    columns = {c for path in stored() - before for c in spark.read.parquet(path).columns}
    assert "adm_tot" in columns and columns.isdisjoint({"cells", *GRADE_COLUMNS})
