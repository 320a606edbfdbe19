"""Where the jobs read their tables and keep their outputs."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The folder for job outputs, state and checkpoints that all executors share.

    This is the checkpoint folder the session names (``spark.checkpoint.dir``
    or the one set on the context). A session on one machine that names none
    gets a new temporary folder; on a cluster that is an error, since
    executors would not see each other's files.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        found = tempfile.mkdtemp(prefix="invoicelab-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return found.rstrip("/")


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job's outputs over one folder of input tables go.

    The folder is named by the job and by the input folder's name and a short
    hash of its full path, so runs over different inputs never share outputs
    while a rerun over the same input replaces its own.
    """
    import hashlib

    clean = tables_dir.rstrip("/")
    tag = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    leaf = clean.rsplit("/", 1)[-1] or "tables"
    return f"{shared_dir(spark)}/invoicelab/{job}/{leaf}-{tag}"
