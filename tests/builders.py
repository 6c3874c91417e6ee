"""Small input tables built by the tests, written as Parquet folders.

Every workbook, report row, system name, id and count here is made up for the
tests; none comes from a published report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

WORKBOOK_ROWS_SCHEMA = "source string, row_no int, cells array<string>, loaded_at timestamp_ntz"
WORKBOOK_MANIFEST_SCHEMA = "source string, jurisdiction string, school_year int"
RULES_SCHEMA = "jurisdiction string, kind string, match string, target string"
LEDGER_SCHEMA = ("entry_id bigint, jurisdiction string, pass string, id string, "
                 "school_year int, delta double, memo string")
CELLS_SCHEMA = "source string, page int, row_no int, cells array<string>"
REPORT_MANIFEST_SCHEMA = "source string, jurisdiction string, fy int, start_page int, stop_page int"

PREAMBLE = [["Table 7. Average Daily Membership"], [], ["School Year"], []]
HEADER = ["District Name", "K"] + [f"Grade {i}" for i in range(1, 13)] + ["Special Ed", "Total ADM"]


def sheet_rows(source, loaded_at, systems, with_id, start=0):
    """Rows of one workbook delivery: preamble, header, then one row per system.

    ``systems`` holds (id, name, total) tuples; grade cells are left empty.
    """
    width = 17 if with_id else 16
    rows = []
    for i, cells in enumerate(PREAMBLE):
        rows.append((source, i, (cells + [None] * width)[:width], loaded_at))
    header = (["ID"] if with_id else []) + HEADER
    rows.append((source, 4, header, loaded_at))
    for k, (sid, name, total) in enumerate(systems):
        cells = ([sid] if with_id else []) + [name] + [None] * 14 + [total]
        rows.append((source, 5 + k + start, cells, loaded_at))
    return rows


def write(spark: SparkSession, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def ts(year, month=9, day=1):
    return dt.datetime(year, month, day)


def worked_example(spark: SparkSession, folder: str, revision: bool = False) -> None:
    """Three school years of a small jurisdiction with the known expected results.

    Cells are ``id / total``; the 2012 workbook has no id column.
    """
    j = "J1"
    src = {y: f"workbooks/{j}/asr_{y - 2001:02d}{y - 2000:02d}/Table 7 ADM.xlsx"
           for y in (2012, 2013, 2014)}
    rows = []
    rows += sheet_rows(src[2012], ts(2012), [
        (None, "Anderson County", "100"), (None, "Clinton", "10"),
        (None, "Davidson County", "1000"), (None, "Shelby County", "2000"),
        (None, "Closed City", "7"), (None, "GRAND TOTAL", "3117"), (None, None, None)],
        with_id=False)
    rows += sheet_rows(src[2013], ts(2013), [
        ("10", " ANDERSON COUNTY ", "110"), ("11", "clinton", "*"),
        ("230", "Davidson County", "1010"), ("790", "Shelby County", "2010"),
        ("986", "Achievement School District", "300")], with_id=True)
    rows += sheet_rows(src[2014], ts(2014), [
        ("010", "Anderson County", "120"), ("011", "Clinton", "12"),
        ("230", "Davidson County", "1020"), ("794", "Shelby County", "2020"),
        ("986", "Achievement School District", "400")], with_id=True)
    # the 2014 workbook's first delivery has a different total, replaced later
    early = sheet_rows(src[2014], ts(2014, 8, 1), [("010", "Anderson County", "999")],
                       with_id=True)
    rows += early
    if revision:
        rows += sheet_rows(src[2013], ts(2016), [
            ("10", "Anderson County", "140"), ("11", "clinton", "5"),
            ("230", "Davidson County", "1010"), ("790", "Shelby County", "2010"),
            ("986", "Achievement School District", "300")], with_id=True)
    # a repeated delivery row counts once
    rows.append(rows[-1])
    write(spark, folder, "workbook_rows", rows, WORKBOOK_ROWS_SCHEMA)
    write(spark, folder, "workbook_manifest", [(src[y], j, y) for y in src],
          WORKBOOK_MANIFEST_SCHEMA)
    write(spark, folder, "system_rules", [
        (j, "id_for_name", "shelby county", "794"),
        (j, "county_for_id", "986", "79"),
        (j, "crosswalk_row", "shelby county", "790"),
        (j, "crosswalk_row", "state", "980")], RULES_SCHEMA)
    write(spark, folder, "adm_ledger", [
        (1, j, "transfer", "230", 2013, 40.0, "moved"),
        (2, j, "transfer", "794", 2013, -40.0, "moved"),
        (3, j, "transfer", "230", 2014, 60.0, "moved"),
        (4, j, "transfer", "794", 2014, -60.0, "moved"),
        (5, j, "board", "011", 2013, 50.0, "lost: total is not a number"),
        (6, j, "commission", "555", 2014, 9.0, "no such system")], LEDGER_SCHEMA)
    report = f"reports/{j}/fiscal_capacity_fy2016.pdf"
    measures = ["$4,100", "$ 150,000", "$6 5,000", "$38,500", "62.50%", "12.50%", "$3,000"]
    tail = ["$351,000", "1.05%", "n/a"]
    write(spark, folder, "report_cells", [
        (report, 1, 0, ["County Area"] + ["x"] * 11),
        (report, 1, 1, ["Anderson"] + measures + ["117"] + tail),
        (report, 1, 2, ["Davidson"] + measures + ["1,040"] + tail),
        (report, 2, 0, ["Shelby"] + measures + ["2,210"] + tail),
        (report, 2, 1, ["Nowhere"] + measures + ["5"] + tail),
        (report, 2, 2, ["Statewide"] + measures + ["1,122"] + tail),
        (report, 3, 0, ["Anderson"] + measures + ["1"] + tail),
    ], CELLS_SCHEMA)
    write(spark, folder, "report_manifest", [(report, j, 2016, 1, 2)], REPORT_MANIFEST_SCHEMA)
