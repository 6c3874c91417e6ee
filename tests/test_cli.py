"""The command line runs a job over a tables folder and writes its result."""

from panelwright.__main__ import jobs, main
from tests.builders import worked_example


def test_jobs_listed():
    names = jobs()
    assert "county_adm_3yr" in names and "fiscal_capacity_panel" in names
    assert "all_jurisdictions" not in names
    # Jobs that need an output folder besides the tables are not runnable this way.
    assert "run_archive_ingest" not in names and "run_full_audit" not in names


def test_run_job(spark, tables_dir, tmp_path):
    worked_example(spark, tables_dir)
    out = str(tmp_path / "county_adm")
    main(["county_adm_3yr", "--tables", tables_dir, "--out", out, "--partition-by", "jurisdiction"])
    assert spark.read.parquet(out).count() == 9


def test_run_job_that_writes_its_own_tables(spark, tables_dir, tmp_path):
    worked_example(spark, tables_dir)
    out = str(tmp_path / "written")
    main(["write_county_adm_3yr", "--tables", tables_dir, "--out", out])
    assert spark.read.parquet(f"{out}/county_adm_3yr").count() == 9
