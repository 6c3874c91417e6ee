"""Reading the input tables.

Every job reads its inputs from a folder holding one Parquet dataset per
table (``<folder>/<name>.parquet``).  Only the columns a job selects are read:
Catalyst prunes the scan, so wide tables such as the ledger (with its long
``memo`` text) cost only the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORKBOOK_ROWS = "workbook_rows"
WORKBOOK_MANIFEST = "workbook_manifest"
REPORT_CELLS = "report_cells"
REPORT_MANIFEST = "report_manifest"
ADM_LEDGER = "adm_ledger"
SYSTEM_RULES = "system_rules"
EDU_ARCHIVES = "edu_archives"
REPORT_FILES = "report_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """The project's input tables in one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def workbook_rows(self) -> DataFrame:
        return self.read(WORKBOOK_ROWS)

    def workbook_manifest(self) -> DataFrame:
        return self.read(WORKBOOK_MANIFEST)

    def report_cells(self) -> DataFrame:
        """Extracted report rows; copies of one (source, page, row_no) count once.

        Copies are equal in every column, so a hash ``distinct`` removes them.
        """
        return self.read(REPORT_CELLS).distinct()

    def report_cells_raw(self) -> DataFrame:
        return self.read(REPORT_CELLS)

    def report_manifest(self) -> DataFrame:
        return self.read(REPORT_MANIFEST)

    def adm_ledger(self) -> DataFrame:
        return self.read(ADM_LEDGER)

    def system_rules(self) -> DataFrame:
        return self.read(SYSTEM_RULES)

    def edu_archives(self) -> DataFrame:
        return self.read(EDU_ARCHIVES)

    def report_files(self) -> DataFrame:
        return self.read(REPORT_FILES)
