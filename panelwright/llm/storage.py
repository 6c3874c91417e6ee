"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.session import work_folder


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's address names, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and a result used several times is computed once.
    """
    path = work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered_as_written(table: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: the number of each row, from 0, in the order in which ``table`` was written.

    ``table`` is read from Parquet files that Spark wrote, whose names begin with the
    number of the partition.  One row per file is held by Spark's driver.
    """
    files = table.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("n")).collect()
    before, rows = 0, []
    for r in sorted(files, key=lambda r: (int(re.match(r"part-(\d+)", r.file)[1]), r.file)):
        rows.append((r.file, before))
        before += r.n
    starts = pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64()))], names=["__file", "__start"])
    placed = table.select("*", F.col("_metadata.file_name").alias("__name"), F.col("_metadata.row_index").alias("__row"))
    return (placed.join(table.sparkSession.createDataFrame(starts), F.col("__name") == F.col("__file"))
            .withColumn(name, F.col("__start") + F.col("__row")).drop("__name", "__row", "__file", "__start"))
