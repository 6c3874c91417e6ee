"""The writer jobs produce readable, partitioned tables equal to the queries."""

import logging

from panelwright.plans import enrolment, reconcile, reports, writers
from tests.builders import WORKBOOK_MANIFEST_SCHEMA, worked_example, write


def test_writers_round_trip(spark, tables_dir, tmp_path, caplog):
    worked_example(spark, tables_dir)
    # a second workbook listed for 2014 makes that jurisdiction-year ambiguous
    rows = spark.read.parquet(f"{tables_dir}/workbook_manifest.parquet").collect()
    write(spark, tables_dir, "workbook_manifest",
          [tuple(r) for r in rows] + [("workbooks/J1/asr_1314/Table 7a ADM.xlsx", "J1", 2014)],
          WORKBOOK_MANIFEST_SCHEMA)
    out = str(tmp_path / "out")
    with caplog.at_level(logging.WARNING, logger="panelwright"):
        summary = writers.write_enrolment_panel(spark, tables_dir, out)
    assert summary["ambiguous_years"] == ["J1 2014"]
    assert "J1 2014" in caplog.text
    panel = spark.read.parquet(f"{out}/enrolment_panel")
    assert panel.count() == enrolment.enrolment_panel(spark, tables_dir).count() == 10

    writers.write_fiscal_capacity_panel(spark, tables_dir, out)
    assert spark.read.parquet(f"{out}/fiscal_capacity_panel").count() == \
        reports.fiscal_capacity_panel(spark, tables_dir).count()

    path = writers.write_county_adm_3yr(spark, tables_dir, out)
    got = sorted(tuple(r) for r in spark.read.parquet(path)
                 .select("jurisdiction", "county_id", "school_year", "fy").collect())
    want = sorted(tuple(r) for r in enrolment.county_adm_3yr(spark, tables_dir)
                  .select("jurisdiction", "county_id", "school_year", "fy").collect())
    assert got == want

    paths = writers.write_reconciliation(spark, tables_dir, out)
    # 2014 is skipped, so fiscal year 2016 has no three-year mean to compare
    assert reconcile.adm_reconciliation(spark, tables_dir).count() == 0
    worked_example(spark, tables_dir)
    paths = writers.write_reconciliation(spark, tables_dir, str(tmp_path / "out2"))
    assert spark.read.parquet(paths["comparison"]).count() == 3
    assert spark.read.parquet(paths["discrepancies"]).count() == 1
