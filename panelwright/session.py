"""Spark session helpers."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Archive and workbook bytes cross to Python workers in Arrow batches;
    # cap batches by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "panelwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and work tables.

    Jobs that cut lineage or keep persistent state write under this folder.
    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); the library never invents a machine-local one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that keep state")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/panelwright/{job}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """The folder in which ``job`` keeps its tables for the input folder ``inputs``, in every run.

    It lies under ``spark.checkpoint.dir``, or under the context's checkpoint folder if only that is set.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    return f"{root.rstrip('/')}/panelwright/{job}/{hashlib.sha256(inputs.rstrip('/').encode()).hexdigest()[:16]}"


def input_state(spark: SparkSession, tables_dir: str) -> str:
    """Names what the input folder holds, for jobs that apply each stored delivery once.

    Files added to a table's folder are further deliveries of the same input.  A table that is a
    single file can only be replaced, which makes the input a new one.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    single = sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files if f.isFile())
    return hashlib.sha256("\n".join(single).encode()).hexdigest()[:16]
