"""Stored tables whose rows are replaced by key, safely.

Each change writes the new rows of some keys (workbooks, reports, jurisdictions) beside what
the table holds and never touches a written file.  A table's folder has three parts:

* ``rows/version=V``: the rows that change V wrote;
* ``keys/version=V``: the keys whose rows it replaced, also those left without any, with what
  is known about each (such as the load time of a workbook's delivery);
* ``versions``: the changes that are complete, one small file each.

A reader takes each key's rows of its latest complete change.  A run stopped half-way therefore
loses nothing and shows nothing, and its repetition starts from the state before.  The cost of a
change grows with the rows it brings, not with the table.  One job at a time may change a table.

Rows of one key lie together in few files, whose statistics let readers skip the others.  There is
no folder per key: writing and listing those takes longer than the rows once there are thousands.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from panelwright.operators.reports import ROW_KEY
from panelwright.sources.sinks import write_table

ROW_COLUMNS = ["source", "row_no", "cells", "loaded_at"]
# What a table of deliveries knows about each workbook: the delivery held, its rows and their hash.
DELIVERY_KEYS = "source string, loaded_at timestamp, n_rows bigint, content decimal(38,0)"
# What a table of report rows knows about each report.
REPORT_KEYS = "source string, content bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], StructType([*schema.fields]).add("version", LongType()))
    return (spark.read.schema(StructType([*schema.fields]).add("version", LongType())).parquet(path)
            .select(*schema.names, "version"))


def replace_rows(table_path: str, rows: DataFrame, keys: DataFrame, cluster_by: str | None = None,
                 clustered: bool = False) -> None:
    """Replace all rows of ``keys`` (one row each) by ``rows``, which belong to these keys only.

    Files hold the rows by ``cluster_by`` (default: the first column of ``keys``); ``clustered`` rows
    are already partitioned by it.
    """
    version = time.time_ns()
    cluster_by = cluster_by or keys.columns[0]
    rows = rows if clustered else rows.hint("rebalance", cluster_by)
    write_table(rows.sortWithinPartitions(cluster_by), f"{table_path}/rows/version={version}")
    write_table(keys, f"{table_path}/keys/version={version}")
    # One file, which appears whole or not at all, makes the change visible.
    (keys.sparkSession.range(1).select(F.lit(version).cast("bigint").alias("version")).coalesce(1)
     .write.mode("append").parquet(f"{table_path}/versions"))


def current_keys(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame:
    """The table's keys, each as its latest complete change left it, with that ``version``.

    ``schema`` starts with the key; further columns are what was stored about it.
    """
    if not path_exists(spark, f"{table_path}/versions"):
        return _read(spark, f"{table_path}/versions", schema)
    complete = spark.read.schema("version bigint").parquet(f"{table_path}/versions")
    keys = _read(spark, f"{table_path}/keys", schema).join(complete, "version", "left_semi")
    key, *known = [c for c in keys.columns if c != "version"]
    latest = keys.groupBy(key).agg(F.max_by(F.struct(*known, "version"), "version").alias("latest"))
    return latest.select(key, "latest.*")


def current_rows(spark: SparkSession, table_path: str, schema: StructType | str, key: str) -> DataFrame:
    """The table's rows; ``schema`` is theirs, ``key`` the column by which they are replaced."""
    latest = current_keys(spark, table_path, f"{key} string").select(key, "version")
    return _read(spark, f"{table_path}/rows", schema).join(latest, [key, "version"], "left_semi").drop("version")


def merge_deliveries(spark: SparkSession, table_path: str, batch: DataFrame,
                     cluster_by: str | None = None) -> None:
    """Merge workbook deliveries so that each source keeps only its latest delivery.

    ``batch`` holds workbook rows (``source, row_no, cells, loaded_at``) and the column
    ``cluster_by``, if given, by which files hold them.  Deliveries older than what the table holds, and those it holds already, are
    ignored.  Further rows of the delivery it holds are added, so a delivery split over several
    batches ends up whole.
    """
    incoming = batch.select(*ROW_COLUMNS, *([cluster_by] if cluster_by else []))
    # What changed is found from hashes of the rows, so that their cells are not exchanged for it.
    content = F.sum(F.col("row").cast("decimal(38,0)")).cast("decimal(38,0)")
    deliveries = (incoming.select("source", "loaded_at", F.xxhash64("row_no", "cells").alias("row"))
                  .groupBy("source", "loaded_at", "row").agg(F.count("*").alias("copies"))
                  .groupBy("source", "loaded_at")
                  .agg(F.count("*").alias("n_rows"), content.alias("content"), F.max("copies").alias("copies")))
    latest = F.max(F.struct("loaded_at", "n_rows", "content", "copies")).alias("latest")
    held = (current_keys(spark, table_path, DELIVERY_KEYS)
            .select("source", F.struct("loaded_at", "n_rows", "content").alias("held")))
    changed = (deliveries.groupBy("source").agg(latest).select("source", "latest.*")
               .join(held, "source", "left")
               .filter("held IS NULL OR loaded_at > held.loaded_at OR loaded_at = held.loaded_at "
                       "AND NOT (n_rows <=> held.n_rows AND content <=> held.content)")
               .withColumn("continued", F.coalesce(F.expr("loaded_at = held.loaded_at"), F.lit(False)))
               .drop("held").checkpoint())
    if changed.isEmpty():
        return
    delivery = ["source", "loaded_at"]
    rows = incoming.join(changed.filter("copies = 1"), delivery, "left_semi")
    repeated = changed.filter("copies > 1")
    if not repeated.isEmpty():
        rows = rows.unionByName(incoming.join(repeated, delivery, "left_semi").distinct())
    continued = changed.filter("continued")
    if not continued.isEmpty():
        before = current_rows(spark, table_path, incoming.schema, "source").join(continued, "source", "left_semi")
        rows = rows.unionByName(before).distinct()
    # Rows and hash of a delivery that came in parts are left open: its parts may come again in other batches.
    known = [F.when(~F.col("continued"), F.col(c)).alias(c) for c in ("n_rows", "content")]
    replace_rows(table_path, rows, changed.select("source", "loaded_at", *known), cluster_by)


def replace_jurisdictions(table_path: str, rows: DataFrame, touched: DataFrame) -> None:
    """Replace all rows of the ``touched`` jurisdictions, also of those left without any."""
    replace_rows(table_path, rows, touched.select("jurisdiction").distinct())


def merge_report_extracts(table_path: str, panel_rows: DataFrame, processed: DataFrame) -> None:
    """Replace all panel rows of the ``processed`` reports by their new rows.

    ``processed`` has one row per report: ``source`` and ``content``, a hash of what its rows are made
    from.  Reports that the table holds with the same content stay as they are.
    """
    held = current_keys(processed.sparkSession, table_path, REPORT_KEYS)
    changed = processed.join(held, ["source", "content"], "left_anti").select("source", "content").checkpoint()
    if changed.isEmpty():
        return
    # Partitioned by report, copies of a row are together and so are the rows of a file.
    rows = panel_rows.join(changed, "source", "left_semi").repartition("source").dropDuplicates(ROW_KEY)
    replace_rows(table_path, rows, changed, clustered=True)
