"""Writing results: CSV exports and partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelwright.session import work_folder


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (),
              null_value: str = "NA") -> None:
    """Write CSV files with a header line, nulls as ``null_value``, replacing ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order are in that order.  Text is written as it is:
    Spark's CSV writer would otherwise trim edge white space from strings.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite").option("header", True).option("nullValue", null_value)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             null_value: str = "NA") -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("nullValue", null_value)
            .csv(path))


def kept(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new work folder and read back, so that what uses it several times computes it once."""
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                replace_partitions: bool = False) -> None:
    """Write Parquet; with ``replace_partitions`` only the partitions present are replaced."""
    w = df.write.mode("overwrite")
    if replace_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
